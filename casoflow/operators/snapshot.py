"""Current state of each case: per key, the row with the latest landing time.

The feed re-sends rows and lands later versions of a case with its final
status. The latest `cargado_en` per `id_de_caso` is the case's current state.
Ties between differing rows that share that time are broken by a hash of the
columns that analyses read, then by a hash of all columns. So reruns keep the
same row, and so do jobs that read the analysis columns alone.

Rows first move to their key's task as they are. Most cases land once or twice,
so merging rows before they move would save little, but each reading task would
have to hold and sort all rows it reads. An aggregate then keeps one row per
key, however many rows a key has, and its result stays in place for later
windows and joins on the first key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def landing_order(df: DataFrame, order: str, first_tied: list[str] | None = None, within: str = "") -> Column:
    """By what the rows of a key are compared: `order`, then a hash of the columns `first_tied`, then one of all.

    `within` goes before each column's name, as in `_row.` for rows kept in a struct.
    """
    first = [c for c in first_tied or [] if c in df.columns] or df.columns
    column = {c: F.col(f"{within}`{c}`") for c in df.columns}
    return F.struct(column[order], *[F.xxhash64(*[column[c] for c in names]) for names in (first, df.columns)])


def latest_per_key(
    df: DataFrame, keys: list[str], order: str = "cargado_en", first_tied: list[str] | None = None
) -> DataFrame:
    """One row per key: the row with the greatest `order` value; rows with a NULL key are left out.

    Among rows that tie, those are compared first by a hash of the columns
    `first_tied` (as far as df has them), then by a hash of the whole row.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    keyed = df.where(" and ".join(f"`{k}` is not null" for k in keys)).repartition(F.col(f"`{keys[0]}`"))
    latest = keyed.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max_by(row, landing_order(df, order, first_tied)).alias("_row"))
    return latest.select(*[F.col(f"`{c}`") if c in keys else F.col("_row")[c].alias(c) for c in df.columns])
