"""Connected components of a table of links, with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """id, component (its smallest id) for every id in the links (a, b).

    Each round gives every id the smallest component among its neighbours, then the component of that
    component. Rounds grow with the logarithm of the longest chain of links.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        asked = both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = found.join(asked, "id").select("id", "component", F.least("component", "near").alias("next"))
        heads = found.select(F.col("id").alias("next"), F.col("component").alias("head"))
        moved = nearer.join(heads, "next", "left").select("id", "component", F.least("next", "head").alias("next")).checkpoint()
        found = moved.select("id", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            return found
