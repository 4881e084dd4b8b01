"""Read the stored input tables and bind them to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casoflow import schemas


class SchemaError(ValueError):
    """A table lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns by name, in declared order, cast to their types.

    Fails naming every declared column that is missing; extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{table}: missing declared columns {missing}")
    return df.select(
        *[
            (F.col(f"`{f.name}`") if df.schema[f.name].dataType == f.dataType else F.col(f"`{f.name}`").cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema."""
    return conform(spark.read.parquet(path), schema, table)


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed case feed (`casos_feed`)."""
    return read_parquet_table(spark, _path(folder, "casos_feed"), schemas.FEED, "casos_feed")


def read_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population by department (`poblacion_departamento`)."""
    return read_parquet_table(
        spark, _path(folder, "poblacion_departamento"), schemas.POPULATION, "poblacion_departamento"
    )


def read_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital capacity by municipality (`capacidad_municipio`)."""
    return read_parquet_table(
        spark, _path(folder, "capacidad_municipio"), schemas.CAPACITY, "capacidad_municipio"
    )


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Name forms of the capacity table (`alias_municipio`)."""
    return read_parquet_table(spark, _path(folder, "alias_municipio"), schemas.ALIASES, "alias_municipio")
