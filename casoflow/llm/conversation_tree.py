"""The tree of shared beginnings of conversations: what a cache of prompt prefixes can save.

A node is a sequence of turns with which at least one conversation begins; the root is the empty one. Turns
become ids of 16 bytes, and a conversation the sequence of its ids, so texts are read once and never moved.
Equal conversations are merged first. The different ones are sorted and dealt out in ranges; each task puts
its range into an adaptive radix tree and reads the nodes off at the depths where a turn ends.

Only the beginnings that the first or last sequence of a range shares with its neighbour can stand in
several ranges. Each task also gets these two neighbours, so that it knows which nodes began before its
range, and counts a node's text once in all. So the parts of a node only have to be added up.

A conversation's ids, not its texts, must fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casoflow.llm.frequent_keys import with_labels
from casoflow.llm.radix_tree import RadixTree
from casoflow.workspace import checkpoint_root

#: Bytes of a turn's id.
WIDTH = 16
#: Ids of equal conversations are joined in blocks of this range before they meet in one task.
_ID_BLOCK = 1024

TURNS = "array<struct<id binary, size long>>"
_SEQUENCES = pa.schema([("key", pa.binary()), ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
_NODES = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_sequences(df: DataFrame) -> DataFrame:
    """conv_id and `turns` (id and UTF-8 bytes of the text of each) of every conversation.

    Turns stand by `turn`, null first; those with the same number stand by their id, repeats included. Null
    roles and texts count as empty, rows without conv_id are left out, and so are other columns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.substring(F.unhex(F.sha2(told.cast("binary"), 256)), 1, WIDTH)
    turns = df.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn_id.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("t")
    )
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns"))


def _merged_sequences(sequences: DataFrame) -> DataFrame:
    """Each different sequence once: key, sizes, n conversations, the smallest conv_id and the hash of all of them."""
    key = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    keyed = sequences.select("conv_id", key.alias("key"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
    blocks = keyed.groupBy("key", F.expr(f"conv_id div {_ID_BLOCK}").alias("block")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.array_sort(F.collect_list("conv_id")).alias("ids")
    )
    blocks = blocks.select("key", "block", "sizes", "n", F.col("ids")[0].alias("conv_id"), F.array_join("ids", ",").alias("ids"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["key"] != current["key"]:
                    if current is not None:
                        done.append(current | {"ends_sha256": digest.hexdigest()})
                    current, digest = row, hashlib.sha256(row["ids"].encode())
                else:
                    current["n"] += row["n"]
                    digest.update(b"," + row["ids"].encode())
            yield _records(done, _SEQUENCES)
        if current is not None:
            yield _records([current | {"ends_sha256": digest.hexdigest()}], _SEQUENCES)

    in_order = blocks.repartition("key").sortWithinPartitions("key", "block")
    return in_order.mapInArrow(merged, "key binary, sizes array<long>, n long, conv_id long, ends_sha256 string")


def _records(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


class _Below:
    """What is known of the part of a tree below some point."""

    __slots__ = ("after", "before", "children", "conv_id", "deeper", "ends", "leaves", "n", "saved", "sizes", "waiting")

    def __init__(self):
        self.n = self.children = self.leaves = self.saved = 0
        self.conv_id = self.sizes = self.ends = None
        self.before = self.after = self.deeper = False
        self.waiting: list[dict] = []

    def add(self, other: _Below) -> None:
        self.n += other.n
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.before |= other.before
        self.after |= other.after
        self.deeper |= other.deeper
        self.waiting += other.waiting
        if other.n:
            self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
            self.sizes = other.sizes


def _names(key: bytes | None) -> list[bytes]:
    """A short name of each beginning of a sequence, the empty one first."""
    digest, names = hashlib.sha256(), []
    for at in range(0, len(key or b"") + 1, WIDTH):
        names.append(digest.digest()[:WIDTH])
        digest.update((key or b"")[at : at + WIDTH])
    return names


def tree_nodes(sequences: list[dict], before: bytes | None, after: bytes | None) -> list[dict]:
    """The nodes of a range of different sequences, between the keys that stand before and after it.

    Nodes that a neighbouring range may have too carry a name in `node`, and their children in `parent`.
    """
    tree = RadixTree()
    for row in sequences:
        tree.insert(row["key"], row)
    beside = {"before": _names(before), "after": _names(after)}
    for side, key in (("before", before), ("after", after)):
        if key is not None:
            tree.insert(key, side)

    visits = [(tree.root, 0, 0)]
    for at, (node, _, end) in enumerate(visits):
        visits.extend((child, at, end + len(child.path)) for child in node.in_order())
    known = [_Below() for _ in visits]
    rows = []
    for at in range(len(visits) - 1, -1, -1):
        node, above, end = visits[at]
        here = known[at]
        if isinstance(node.value, str):
            setattr(here, node.value, True)
        elif node.value is not None:
            own = node.value
            here.n, here.sizes, here.ends = here.n + own["n"], own["sizes"], own["ends_sha256"]
            here.conv_id = own["conv_id"] if here.conv_id is None else min(here.conv_id, own["conv_id"])
        first = (end - len(node.path)) // WIDTH if at else -1
        for depth in range(end // WIDTH, first, -1):
            _close(here, depth, beside, rows)
        if at:
            known[above].add(here)
        known[at] = None
    return rows


def _close(here: _Below, depth: int, beside: dict[str, list[bytes]], rows: list[dict]) -> None:
    """Make what lies below a depth at which a turn ends into a node, unless only neighbours have it."""
    begun = bool(here.n) and not here.before
    if here.n:
        size = here.sizes[depth - 1] if depth else 0
        here.saved += (here.n - begun) * size
        here.leaves += not here.deeper
        side = "before" if here.before else "after" if here.after else None
        name = beside[side][depth] if side else None
        row = {
            "node": name, "parent": None, "depth": depth, "conv_id": here.conv_id, "parent_conv_id": None, "n_convs": here.n,
            "n_children": here.children, "n_leaves": here.leaves, "saved_tokens": here.saved, "ends_sha256": here.ends,
        }
        for child in here.waiting:
            child["parent"], child["parent_conv_id"] = name, here.conv_id
        rows.append(row)
        here.waiting = [row]
    here.children, here.deeper, here.ends = int(begun), True, None


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """Every node of the tree over `sequences` (conv_id, turns; each conv_id once), the root included.

    Per node: conv_id, its smallest conversation, and depth, which name it together; parent_conv_id; n_convs;
    n_children; n_leaves, the nodes without children in its subtree; saved_tokens, the bytes of last texts in
    its subtree that need no second reading; ends_sha256, the hash of the conversations that end here, as
    text in ascending order with commas. A conversation without turns ends at the root; no conversations
    give no nodes.
    """
    checkpoint_root(sequences.sparkSession)
    ranges = _merged_sequences(sequences).checkpoint().repartitionByRange("key").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row per range.
    edges = ranges.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    in_turn = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(in_turn).alias("before"), F.lead("first").over(in_turn).alias("after"))
    marks = edges.unpivot("part", ["before", "after"], "side", "key")
    marked = ranges.withColumn("side", F.lit(None).cast("string")).unionByName(marks, allowMissingColumns=True)

    def of_range(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        beside = {r["side"]: r["key"] for r in rows if r["side"]}
        return pa.Table.from_pylist(tree_nodes([r for r in rows if not r["side"]], beside["before"], beside["after"]), _node_schema())

    nodes = marked.groupBy("part").applyInArrow(of_range, _NODES).checkpoint()
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *added, F.max("ends_sha256").alias("ends_sha256")
    ).checkpoint()
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("copies"))
    inside = nodes.where("node is null")
    asking = inside.drop("parent_conv_id").unionByName(shared).where("parent is not null")
    top = shared.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    all_nodes = inside.where("parent is null").unionByName(with_labels(asking, parents, "parent")).unionByName(top)
    return all_nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _node_schema() -> pa.Schema:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in _NODES.split(", "))])


def conversation_tree(df: DataFrame) -> DataFrame:
    """The tree of shared beginnings of the conversations in a table of turns (conv_id, turn, role, text)."""
    return prefix_tree(turn_sequences(df))
