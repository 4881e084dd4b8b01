"""Keyed dimensions and the left joins that attach them to cases.

A dimension is joined on a normalized key. Before joining, the key is checked:
a key that repeats would multiply the cases it matches, so the job fails and
names the repeated keys. Spark decides by the dimension's size whether to
broadcast it; a shuffle join can still be turned into a broadcast, or split for
skewed keys, by adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casoflow.functions import DEPARTMENT_WIDTH, fold_name, normalize_code

KEY = "_clave"


class DimensionKeyError(ValueError):
    """A dimension key repeats after normalization."""


@dataclass(frozen=True)
class KeyedDimension:
    """A dimension with its normalized join key in column `_clave`."""

    df: DataFrame
    rows: int

    def for_join(self) -> DataFrame:
        return self.df


def repeated_keys(df: DataFrame, key: Column) -> DataFrame:
    """Normalized keys held by two or more rows, with their row count `filas`."""
    return (
        df.select(key.alias(KEY))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("filas"))
        .where(F.col("filas") >= 2)
    )


def key_dimension(df: DataFrame, key: Column, table: str, column: str) -> KeyedDimension:
    """Add the normalized key, fail on a repeated key, and count the rows."""
    keyed = df.withColumn(KEY, key)
    stats = (
        keyed.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.when((F.col("n") >= 2) & F.col(KEY).isNotNull(), 1)).alias("repeated"),
        )
        .first()
    )
    if stats["repeated"]:
        keys = [r[KEY] for r in repeated_keys(keyed, F.col(KEY)).orderBy(KEY).collect()]
        raise DimensionKeyError(f"{table}.{column}: {len(keys)} normalized keys repeat: {keys}")
    return KeyedDimension(keyed, int(stats["rows"] or 0))


def population_dimension(population: DataFrame) -> KeyedDimension:
    """Population keyed by the department code rule (width 2)."""
    dim = population.select(
        "codigo_departamento",
        F.col("departamento").alias("departamento_nombre_normalizado"),
        "poblacion",
    )
    return key_dimension(
        dim,
        normalize_code("codigo_departamento", DEPARTMENT_WIDTH),
        "poblacion_departamento",
        "codigo_departamento",
    )


def capacity_names(capacity: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Capacity rows with `municipio` replaced by its feed spelling where an alias names it."""
    if aliases is None:
        return capacity
    a = aliases.select(F.col("alias").alias("_alias"), F.col("municipio").alias("_feed_name"))
    return (
        capacity.join(a, capacity["municipio"] == a["_alias"], "left")
        .withColumn("municipio", F.coalesce(F.col("_feed_name"), F.col("municipio")))
        .drop("_alias", "_feed_name")
    )


def capacity_dimension(capacity: DataFrame, aliases: DataFrame | None) -> KeyedDimension:
    """Capacity keyed by folded municipality name after alias replacement."""
    dim = capacity_names(capacity, aliases).select("id_municipio", "municipio", "camas", "camas_uci")
    return key_dimension(dim, fold_name("municipio"), "capacidad_municipio", "municipio")


def attach(df: DataFrame, key: Column, dim: KeyedDimension, columns: list[str]) -> DataFrame:
    """Left join: every row of df kept once, with the dimension columns or NULLs."""
    left = df.withColumn("_join_key", key)
    right = dim.for_join().select(F.col(KEY).alias("_dim_key"), *columns)
    return left.join(right, left["_join_key"] == right["_dim_key"], "left").drop("_join_key", "_dim_key")
