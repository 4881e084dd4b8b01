"""The analysis base: the narrow table every report reads.

`fecha` is the diagnosis date, or else the report date; cases with neither
are dropped before the join. Hospital beds are attached by municipality
name: capacity names are first replaced through the alias table, then both
sides are folded (case, accents and blanks ignored) and must be equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casoflow import schemas
from casoflow.functions import fold_name
from casoflow.functions.dates import with_feed_dates
from casoflow.operators.dimensions import KeyedDimension, attach, capacity_dimension

# Internal column holding the matched capacity id; NULL when no row matched.
CAPACITY_MATCH = "_id_municipio"


def with_fecha(trusted: DataFrame) -> DataFrame:
    """Trusted rows with the parsed diagnosis and recovery dates and `fecha`."""
    return with_feed_dates(
        trusted, {"_fecha_diagnostico": "fecha_diagnostico", "_fecha_recuperado": "fecha_recuperado"}
    ).withColumn("fecha", F.coalesce(F.col("_fecha_diagnostico"), F.col("fecha_reporte_web_date")))


def with_capacity(df: DataFrame, capacity: KeyedDimension) -> DataFrame:
    """Attach beds by folded municipality name, keeping the matched id."""
    dim = KeyedDimension(capacity.df.withColumnRenamed("id_municipio", CAPACITY_MATCH), capacity.rows)
    return attach(df, fold_name("nombre_municipio"), dim, [CAPACITY_MATCH, "camas", "camas_uci"])


def base_with_match(trusted: DataFrame, capacity: KeyedDimension, extra: tuple[str, ...] = ()) -> DataFrame:
    """Analysis base rows plus the internal capacity match id and any extra trusted columns."""
    df = with_capacity(with_fecha(trusted).where(F.col("fecha").isNotNull()), capacity)
    return df.select(
        "id_de_caso",
        "fecha",
        F.col("_fecha_diagnostico").alias("fecha_diagnostico"),
        F.col("_fecha_recuperado").alias("fecha_recuperado"),
        "departamento_nom",
        F.col("nombre_municipio").alias("municipio_nom"),
        "sexo",
        "edad",
        "estado",
        "recuperado",
        "camas",
        "camas_uci",
        CAPACITY_MATCH,
        *extra,
    )


def analysis_base(trusted: DataFrame, capacity: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Analysis base rows from trusted rows and the capacity and alias tables."""
    dim = capacity_dimension(capacity, aliases)
    return base_with_match(trusted, dim).select(*schemas.ANALYSIS_BASE_COLUMNS)
