"""Compare two builds of a keyed table column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_changes(old: DataFrame, new: DataFrame, key: str, null_keys: bool = True) -> DataFrame:
    """Per column of `new`, the rows in both tables whose value stayed, changed, was lost or was gained.

    Rows meet by `key`, which must be unique in each table; null keys count as one value. Two nulls are the same
    value. The row of the key itself counts the rows in both tables, only in the old and only in the new one.
    Both tables must have the same columns. One join and one aggregate serve all columns. Without `null_keys`, no key
    may be null; tables that are already distributed by their key then meet without moving again.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns in only one of the tables: {sorted(set(old.columns) ^ set(new.columns))}")
    sides = [df.select(F.col(f"`{key}`").alias(f"{side}_key"), F.struct("*").alias(side)) for side, df in (("old", old), ("new", new))]
    same = F.col("old_key").eqNullSafe(F.col("new_key")) if null_keys else F.col("old_key") == F.col("new_key")
    met = sides[0].join(sides[1], same, "full")
    in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()

    def counts(column: str) -> F.Column:
        if column == key:
            found = [in_old & in_new, F.lit(False), in_old & ~in_new, in_new & ~in_old]
        else:
            a, b = F.col("old")[column], F.col("new")[column]
            found = [a.eqNullSafe(b), a != b, a.isNotNull() & b.isNull(), a.isNull() & b.isNotNull()]
            found = [in_old & in_new & f for f in found]
        names = ("iguales", "cambiados", "perdidos", "ganados")
        return F.struct(F.lit(column).alias("columna"), *[F.count_if(f).alias(n) for n, f in zip(names, found)])

    return met.agg(F.array(*[counts(c) for c in new.columns]).alias("rows")).select(F.inline("rows"))
