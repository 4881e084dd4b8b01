"""Balanced sharding that keeps linked documents together.

Documents are linked when their texts are equal or share a line; the fewer texts have the line, the more the
link counts. Texts start in the shard of their rarest shared line. In each round every line asks for the shard
most of its texts are in, every text goes where its lines, weighted by rarity, want it most, and a shard
lets no more texts in than its quota allows. Rounds go on while fewer texts move each time, until hardly
any does. At last the texts are lined up by shard, copies next to each other, and cut into shards
whose document counts differ by one at most. So a group of copies is parted only where a cut falls into
it, however large it is.

Everything up to the last cut runs on distinct texts and on counts, never on pairs of documents. A line in
very many texts reaches them by broadcast. Null texts count as empty ones, and blank lines link nothing.
Fewer documents than shards leave shards empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casoflow.llm.frequent_keys import with_labels
from casoflow.workspace import checkpoint_root

#: Rounds end once at most this share of the documents would move.
MOVING = 0.005
#: How far a shard may grow over its even part before the last cut.
SLACK = 1.05


def _linked_texts(documents: DataFrame) -> DataFrame:
    """Each distinct text with its number of copies and its shared lines (n texts, line), the rarest first."""
    ties = documents.select("text_key", F.explode("lines").alias("line")).distinct().checkpoint()
    shared = ties.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").withColumn("copies", F.col("n")).checkpoint()
    lines = with_labels(ties, shared, "line").groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("n", "line"))).alias("lines"))
    texts = documents.groupBy("text_key").agg(F.count("*").alias("copies")).join(lines, "text_key", "left")
    return texts.withColumn("anchor", F.coalesce(F.get("lines", F.lit(0))["line"], "text_key"))


def _wishes(texts: DataFrame) -> DataFrame:
    """The texts with `wanted`, the shard that their lines want them in; without shared lines, their own."""
    ties = texts.select("text_key", "copies", "shard", F.inline("lines"))
    per_shard = ties.groupBy("line", "n", "shard").agg(F.sum("copies").alias("held"))
    asked = per_shard.groupBy("line", "n").agg(F.max(F.struct("held", (-F.col("shard")).alias("s"))).alias("most"))
    asked = asked.select("line", (-F.col("most.s")).alias("asked"), F.col("n").alias("copies")).checkpoint()
    votes = with_labels(ties.select("text_key", "n", "line"), asked, "line").groupBy("text_key", "asked").agg(F.sum(1 / F.col("n")).alias("votes"))
    wanted = votes.groupBy("text_key").agg(F.max(F.struct(F.round("votes", 9), (-F.col("asked")).alias("s"))).alias("most"))
    wanted = wanted.select("text_key", (-F.col("most.s")).alias("wanted"))
    return texts.join(wanted, "text_key", "left").withColumn("wanted", F.coalesce("wanted", "shard"))


def _propagated(texts: DataFrame, shards: int) -> DataFrame:
    """The texts in the shards that they end up in by following their lines, under the shards' quotas."""
    before = None
    while True:
        wishes = _wishes(texts).checkpoint()
        flows = wishes.groupBy("shard", "wanted").agg(F.sum("copies").alias("n")).collect()  # at most shards * shards rows
        total = sum(r["n"] for r in flows)
        share, moving = [], 0.0
        for s in range(shards):
            held = sum(r["n"] for r in flows if r["shard"] == s)
            coming = sum(r["n"] for r in flows if r["wanted"] == s != r["shard"])
            leaving = sum(r["n"] for r in flows if r["shard"] == s != r["wanted"])
            share.append(min(1.0, max(0.0, SLACK * total / shards - held + leaving / 2) / coming) if coming else 1.0)
            moving += share[s] * coming
        if moving <= MOVING * total or (before is not None and moving >= before):
            return texts
        before = moving
        allowed = F.element_at(F.array(*map(F.lit, share)), (F.col("wanted") + 1).cast("int"))
        # Texts with the same rarest line are let in together: the line decides, not the text.
        draw = F.pmod(F.xxhash64("anchor", "wanted"), F.lit(1_000_000)) / 1_000_000
        texts = wishes.withColumn("shard", F.when(draw < allowed, F.col("wanted")).otherwise(F.col("shard"))).drop("wanted")


def assign_shards(df: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place within the shard, from 0) for every document."""
    checkpoint_root(df.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.trim(line) != "")
    documents = df.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("text_key"),
        F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))).alias("lines"),
    ).checkpoint()

    texts = _linked_texts(documents).withColumn("shard", F.pmod("anchor", F.lit(shards)).cast("long")).checkpoint()
    labels = _propagated(texts, shards).select("text_key", "copies", "anchor", "shard").checkpoint()
    placed = with_labels(documents.drop("lines"), labels, "text_key")
    order = ["shard", "anchor", "text_key", "doc_id"]
    lined_up = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "size", "text_crc32").checkpoint()

    # monotonically_increasing_id() is the partition's number times 2^33 plus the row's place in it.
    numbered = lined_up.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
    before, total = {}, 0
    for r in numbered.groupBy("part").count().orderBy("part").collect():
        before[r["part"]], total = total, total + r["count"]
    offsets = df.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "part long, before long")
    place = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.expr(f"((place + 1) * {shards} - 1) div {max(total, 1)}")
    return (
        numbered.join(F.broadcast(offsets), "part")
        .withColumn("place", place)
        .withColumn("shard", shard.cast("int"))
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.expr(f"shard * {total}L div {shards}")).alias("slot")
        )
    )


def document_shards(spark, folder: str) -> DataFrame:
    """All documents in 16 shards whose document counts differ by one at most."""
    shards = assign_shards(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
