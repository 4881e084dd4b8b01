"""Joining a label to rows when some keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than this share of the rows, so there are at most 1,000 such keys.
FREQUENT = 1 / 1000


def with_labels(rows: DataFrame, labels: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """`rows` with the columns of `labels`, which has each key of the rows once, and in `copies` its number of rows.

    Rows of a frequent key stay where they are and meet their label by broadcast; only the others move to
    their label's task. `rows` and `labels` are read twice, so both should be stored.
    """
    total = labels.agg(F.coalesce(F.sum(copies), F.lit(0))).first()[0]
    often = F.col(copies) > F.lit(total * FREQUENT)
    frequent, others = labels.where(often).drop(copies), labels.where(~often).drop(copies)
    seldom = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(seldom.join(others, key))
