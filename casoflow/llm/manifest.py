"""A tamper-evident manifest of a table: hash trees over the rows of each group, and one over the groups.

Each row becomes a leaf, the hash of its columns. The leaves of a group stand in order, and every 16
consecutive nodes become the hash of their joined hashes, until one is left: the group's subroot. The
subroots become the leaves of one more tree, whose root stands for the whole table. A row's proof lists
the siblings met on the way from its leaf to the root, so one row can be checked without any other.

A level's siblings come from a window with lag and lead at fixed offsets, over one run of nodes at a
time, and the first child of each run hashes the parent. So no task ever holds more than its share, even
if one group holds most rows: a group's rows get their places from a sort of the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casoflow.workspace import checkpoint_root

#: Consecutive nodes that become one parent.
RUN = 16

_SIBLINGS = "array<struct<before string, after string>>"


def row_hash(columns: list[str | Column]) -> Column:
    """SHA-256, in hexadecimal, of a row: per column its length in bytes, a colon and its text, or `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _in_places(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`nodes` with `at`, their place from 0 on within their `tree`, and `n`, the tree's number of nodes.

    The table is sorted as a whole. Each sorted part then needs to know only how many nodes of its first
    tree stand in earlier parts.
    """
    lined_up = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    lined_up = lined_up.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    lined_up = lined_up.withColumn("part", F.shiftright("number", 33))
    pieces = lined_up.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("tree")
    before = F.sum("held").over(whole.orderBy("part")) - F.col("held")
    pieces = pieces.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(whole).alias("n"))
    return lined_up.join(pieces, ["tree", "part"]).withColumn("at", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def _by_run(nodes: DataFrame) -> DataFrame:
    """`nodes`, stored with the number of their run of siblings."""
    return nodes.withColumn("run", F.expr(f"at div {RUN}")).checkpoint()


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """`nodes` with the joined hashes of their siblings `before` and `after` them."""
    run = Window.partitionBy("tree", "run").orderBy("at")
    slot, length = F.col("at") - F.col("run") * RUN, F.least(F.lit(RUN), F.col("n") - F.col("run") * RUN)
    before = [F.when(slot >= k, F.lag("hash", k).over(run)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(run)) for k in range(1, RUN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _parents(siblings: DataFrame) -> DataFrame:
    """The next level: each run's first child hashes itself and the children after it."""
    return siblings.where(F.col("at") == F.col("run") * RUN).select(
        "tree",
        F.col("run").alias("at"),
        F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"),
        F.sha2(F.concat("hash", "after").cast("binary"), 256).alias("hash"),
    )


def _levels(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The stored levels of all trees over `leaves` (tree, hash and any others), leaves first.

    A tree ends at the level where it has one node left.
    """
    levels = [_by_run(_in_places(leaves, order))]
    largest = levels[0].agg(F.max("n")).first()[0] or 0
    while largest > 1:
        levels.append(_by_run(_parents(_with_siblings(levels[-1].where("n > 1")))))
        largest = -(-largest // RUN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [level.where("n = 1").select("tree", "hash") for level in levels])


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with `siblings`, and the other columns that `tops` has for each tree.

    From the top level down, every node takes over its parent's way to the root and puts its own siblings in
    front. `siblings` of `tops` is the way that is left from a tree's top to the root.
    """
    taken = [c for c in tops.columns if c not in ("tree", "siblings")]
    above = None
    for level in reversed(levels):
        done = level.where("n = 1").join(tops, "tree")
        if above is not None:
            upper = above.select("tree", F.col("at").alias("run"), *taken, F.col("siblings").alias("upper"))
            below = _with_siblings(level.where("n > 1")).join(upper, ["tree", "run"])
            own = F.array(F.struct("before", "after"))
            done = done.unionByName(below.withColumn("siblings", F.concat(own, "upper")).drop("before", "after", "upper"))
        above = done if level is levels[0] else done.checkpoint()
    return above


def hash_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Every row of `leaves` with its group's `subroot`, the table's `root` and its `siblings` on the way there.

    `leaves` has the row's hash in column `leaf` (see row_hash). Within a group, rows stand by `order`, null
    first, and groups by the bytes of their name, null first. Rows with equal `order` stand by their leaf, so
    repeated rows give the same manifest in any order. An empty table gives an empty manifest. Other columns
    are kept; `subroot`, `root` and `siblings` replace columns of the same name.
    """
    checkpoint_root(leaves.sparkSession)
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = leaves.drop("subroot", "root", "siblings")
    rows = kept.select(name.alias("tree"), F.col(order).alias("place"), F.col("leaf").alias("hash"), F.struct("*").alias("row"))
    levels = _levels(rows.checkpoint(), ["place", "hash"])

    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    group_levels = _levels(subroots, ["name"])
    root = _tops(group_levels).select("tree", F.col("hash").alias("root"), F.array().cast(_SIBLINGS).alias("siblings"))
    groups = _proofs(group_levels, root).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "siblings")
    return _proofs(levels, groups.checkpoint()).select("row.*", "subroot", "root", "siblings")


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the manifest's if the row was changed."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def proof_hash(siblings: Column) -> Column:
    """SHA-256 of all siblings from leaf to root, in order; that of an empty text if there are none."""
    joined = F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), "")
    return F.sha2(joined.cast("binary"), 256)
