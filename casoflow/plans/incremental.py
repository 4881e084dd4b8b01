"""Incremental runs: refresh the trusted table with new landings, merge landings into case state.

`refresh_trusted` applies rows that landed after the stored ones: it takes
their latest row per case, enriches it as the trusted job does, and rewrites
only the report-date partitions that hold one of those cases before or
after the update.

The case state is a stored table with one current row per case. A batch of landed rows
is merged into it: new cases are added, and a stored row gives way only to one that landed later. So a batch may span
any number of landing days, and merging it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casoflow import schemas
from casoflow.functions import utc_date
from casoflow.operators.dimensions import population_dimension
from casoflow.operators.keyed_table import merge_latest, newer_rows, read_keyed, read_latest
from casoflow.operators.partitions import refresh_partitions
from casoflow.plans.trusted import ANALYSIS_FEED_COLUMNS, current_cases, read_trusted, run_trusted, trusted_projection
from casoflow.workspace import stored_rows


def refresh_trusted(spark: SparkSession, newer: DataFrame, population: DataFrame, path: str) -> list[str]:
    """Apply feed rows that all landed after the stored table's rows; returns the rewritten partitions."""
    changed = trusted_projection(current_cases(newer), population_dimension(population))
    with stored_rows(spark, changed, "changed-cases") as rows:
        return refresh_partitions(spark, read_trusted, rows, path, "id_de_caso", schemas.TRUSTED_PARTITIONS)


def replace_trusted_days(
    spark: SparkSession, feed: DataFrame, population: DataFrame, path: str, cut
) -> list[str]:
    """Build trusted from rows landed before `cut`, then refresh it with the rest."""
    before = F.col("cargado_en") < F.lit(cut).cast("timestamp")
    run_trusted(spark, feed.where(before), population, path)
    return refresh_trusted(spark, feed.where(~before), population, path)


def merge_landings(landed: DataFrame, path: str) -> list[int]:
    """Merge feed rows of one or more landing days into the case state at `path`; returns the parts that got rows."""
    return merge_latest(landed.sparkSession, landed, path, "id_de_caso", "cargado_en", ANALYSIS_FEED_COLUMNS)


def merge_day_by_day(feed: DataFrame, path: str, days: int) -> None:
    """Merge everything landed before the last `days` landing days at once, then these days one by one."""
    day = utc_date("cargado_en")
    last = [r["day"] for r in feed.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(days).collect()]
    if last:
        merge_landings(feed.where(day < last[-1]), path)
    for landed in reversed(last):
        merge_landings(feed.where(day == landed), path)


def case_state(spark: SparkSession, path: str) -> DataFrame:
    """The merged row of every case, with the feed's columns."""
    return read_latest(spark, schemas.FEED, path, "id_de_caso", "cargado_en", ANALYSIS_FEED_COLUMNS)


def newer_cases(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """The latest landed row of each case that is new or landed later than its state at `path`.

    `_previous` holds the report date text that the case had until then; it is null for new cases. Only the parts of the state that hold
    these cases are read.
    """
    stored = read_keyed(spark, schemas.FEED, path)
    return newer_rows(stored, landed, "id_de_caso", "cargado_en", ANALYSIS_FEED_COLUMNS, previous="fecha_reporte_web")
