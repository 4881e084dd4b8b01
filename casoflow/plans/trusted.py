"""Raw to trusted: the current state of each case, enriched with population.

Per case the latest landed row is kept; the report date is parsed by the date
rule and split into `anio`, `mes`, `dia`; the department is matched to the
population table by the code rule. Feed values pass through as read, under
the trusted zone's column names. The table is stored as Parquet partitioned
by report date, and rows without a usable date land in the NULL partition.

The write shuffles once more on the partition columns with a rebalance: each
date goes to few tasks, so the table gets few, large files per date, and
adaptive execution splits a date that is too big for one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casoflow import schemas
from casoflow.functions import DEPARTMENT_WIDTH, normalize_code
from casoflow.functions.dates import with_feed_dates
from casoflow.operators.dimensions import KeyedDimension, attach, population_dimension
from casoflow.operators.snapshot import latest_per_key
from casoflow.sources.tables import conform

POPULATION_COLUMNS = ["codigo_departamento", "departamento_nombre_normalizado", "poblacion"]

# The feed columns the analysis base needs; the reports read only these.
ANALYSIS_FEED_COLUMNS = [
    "id_de_caso",
    "fecha_reporte_web",
    "fecha_diagnostico",
    "fecha_recuperado",
    "departamento_nom",
    "ciudad_municipio_nom",
    "sexo",
    "edad",
    "estado",
    "recuperado",
    "cargado_en",
]


def current_cases(feed: DataFrame, columns: list[str] | None = None, per: list[str] | None = None) -> DataFrame:
    """One row per case (and per value of the columns `per`): its row with the latest `cargado_en`.

    With `columns`, only those feed columns are read and shuffled. As long as
    the analysis columns are among them, ties fall to the same row as without.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["id_de_caso", "cargado_en", *columns]))
        feed = feed.select(*keep)
    return latest_per_key(feed, ["id_de_caso", *(per or [])], "cargado_en", ANALYSIS_FEED_COLUMNS)


def with_report_date(cases: DataFrame) -> DataFrame:
    """Add the parsed report date and its year, month and day."""
    return with_feed_dates(cases, {"fecha_reporte_web_date": "fecha_reporte_web"}).withColumns(
        {
            "anio": F.year("fecha_reporte_web_date"),
            "mes": F.month("fecha_reporte_web_date"),
            "dia": F.dayofmonth("fecha_reporte_web_date"),
        }
    )


def analysis_input(cases: DataFrame) -> DataFrame:
    """The trusted columns the analysis base reads, from current cases, without population."""
    return with_feed_dates(cases, {"fecha_reporte_web_date": "fecha_reporte_web"}).withColumnRenamed(
        "ciudad_municipio_nom", "nombre_municipio"
    )


def department_key() -> F.Column:
    return normalize_code("departamento", DEPARTMENT_WIDTH)


def trusted_projection(cases: DataFrame, population: KeyedDimension | None) -> DataFrame:
    """The 30 trusted columns from current cases; population columns NULL without a dimension."""
    df = with_report_date(cases)
    if population is not None:
        df = attach(df, department_key(), population, POPULATION_COLUMNS)
    else:
        df = df.withColumns(
            {
                "codigo_departamento": F.lit(None).cast("string"),
                "departamento_nombre_normalizado": F.lit(None).cast("string"),
                "poblacion": F.lit(None).cast("bigint"),
            }
        )
    renamed = df.withColumnsRenamed(
        {
            "departamento": "codigo_divipola_departamento",
            "ciudad_municipio": "codigo_divipola_municipio",
            "ciudad_municipio_nom": "nombre_municipio",
        }
    )
    return renamed.select(*schemas.TRUSTED_COLUMNS)


@dataclass
class TrustedMetrics:
    """Row counts observed while a trusted table is written."""

    feed: Observation
    trusted: Observation

    def as_dict(self) -> dict[str, int]:
        out = dict(self.feed.get)
        out.update(self.trusted.get)
        return {k: int(v) for k, v in out.items()}


def build_trusted(feed: DataFrame, population: DataFrame) -> tuple[DataFrame, TrustedMetrics]:
    """Trusted rows from the feed and population, with observed counts.

    Counts: feed rows, cases, cases whose report date text did not parse, and
    cases whose department matched no population row. They are filled when
    the returned DataFrame is first executed (for instance by the write).
    """
    dim = population_dimension(population)
    feed_obs = Observation("feed")
    trusted_obs = Observation("trusted")
    observed_feed = feed.observe(feed_obs, F.count(F.lit(1)).alias("filas_feed"))
    trusted = trusted_projection(current_cases(observed_feed), dim)
    observed = trusted.observe(
        trusted_obs,
        F.count(F.lit(1)).alias("casos"),
        F.count(
            F.when(F.col("fecha_reporte_web").isNotNull() & F.col("fecha_reporte_web_date").isNull(), 1)
        ).alias("fechas_no_leidas"),
        F.count(F.when(F.col("fecha_reporte_web_date").isNull(), 1)).alias("fecha_reporte_nula"),
        F.count(F.when(F.col("codigo_departamento").isNull(), 1)).alias("sin_poblacion"),
    )
    return observed, TrustedMetrics(feed_obs, trusted_obs)


def write_trusted(trusted: DataFrame, path: str) -> None:
    """Replace the whole trusted table at `path`, partitioned by anio, mes, dia."""
    (
        trusted.hint("rebalance", *schemas.TRUSTED_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*schemas.TRUSTED_PARTITIONS)
        .parquet(path)
    )


def read_trusted(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored trusted table back in the trusted column order.

    The partition columns come back from the directory layout, the NULL
    partition included, and are moved back to their places.
    """
    return conform(spark.read.schema(schemas.TRUSTED).parquet(path), schemas.TRUSTED, "trusted")


def run_trusted(spark: SparkSession, feed: DataFrame, population: DataFrame, path: str) -> dict[str, int]:
    """Build, write and count the trusted table; returns the observed counts."""
    trusted, metrics = build_trusted(feed, population)
    write_trusted(trusted, path)
    return metrics.as_dict()
