"""Every version of each case with the time it held, and the case table as of any moment.

A version starts with a row that differs from the case's state before it in any column but the landing time,
and holds until the next one starts. A state that comes back is a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casoflow import schemas
from casoflow.plans.trusted import current_cases

UNTIL = "vigente_hasta"


def case_versions(feed: DataFrame) -> DataFrame:
    """One row per version of a case: the feed row that starts it, and when the next version does.

    A case's rows move once, to one task, where re-sends are merged before versions are compared.
    """
    # Rows of a case that share a time: one of them counts, the same as in the current cases.
    states = current_cases(feed.select(*schemas.FEED_COLUMNS, F.col("cargado_en").alias("_time")), per=["_time"]).drop("_time")
    content = F.struct(*[c for c in schemas.FEED_COLUMNS if c not in ("id_de_caso", "cargado_en")])
    in_time = Window.partitionBy("id_de_caso").orderBy("cargado_en")
    same = F.lag(content).over(in_time).eqNullSafe(content)
    return states.withColumn("_same", same).where("not _same").select(*schemas.FEED_COLUMNS, F.lead("cargado_en").over(in_time).alias(UNTIL))


def store_versions(feed: DataFrame, path: str) -> None:
    """Replace the table of versions at `path`; its files hold one span of landing times each."""
    case_versions(feed).repartitionByRange("cargado_en").write.mode("overwrite").parquet(path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions."""
    return spark.read.parquet(path)


def cases_as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The case table as it stood at `moment`: one row per case landed by then."""
    held = (F.col("cargado_en") <= moment) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > moment))
    return versions.where(held).drop(UNTIL)
