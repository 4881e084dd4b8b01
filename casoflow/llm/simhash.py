"""SimHash fingerprints of texts, and the groups of texts whose fingerprints nearly agree.

A text's fingerprint has a bit set if more than half of its three-word runs have it set in their hash.
Two fingerprints are linked if they differ in at most two bits. To find such pairs without comparing
all, every distinct fingerprint is sent to itself and to its 64 neighbours at one bit: fingerprints that
differ in two bits or fewer meet at the value halfway, and whatever meets there is linked. At most 65
fingerprints can meet at one value, so a place to meet is kept as a mask of the bits by which its
visitors differ from it, and never grows with the data. Copies of a text count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casoflow.llm.components import connected_components
from casoflow.llm.frequent_keys import with_labels
from casoflow.workspace import checkpoint_root

WORDS = 3
RADIUS = 2
_SEED = 42
#: Hashes whose bits are counted at once.
_BLOCK = 1 << 18


def fingerprints(texts: list[bytes | None], words: int = WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each UTF-8 text; zero for null and for texts without words.

    Only A-Z are lower-cased, and words end at ASCII white space only. A text with fewer words than a run
    needs is one run.
    """
    found = np.zeros(len(texts), np.uint64)
    hashes: list[int] = []
    runs_of: list[tuple[int, int]] = []

    def count_bits() -> None:
        if not runs_of:
            return
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        lengths = np.array([n for _, n in runs_of])
        ones = np.add.reduceat(bits, np.cumsum(lengths) - lengths, axis=0, dtype=np.int64)
        majority = np.packbits(2 * ones > lengths[:, None], axis=1, bitorder="little")
        found[[row for row, _ in runs_of]] = np.ascontiguousarray(majority).view("<u8")[:, 0]
        hashes.clear()
        runs_of.clear()

    for row, text in enumerate(texts):
        parts = text.lower().split() if text else []
        if not parts:
            continue
        joined = b" ".join(parts)
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        runs = max(len(parts) - words + 1, 1)
        last = ends[min(words, len(parts)) - 1 :]
        if runs > _BLOCK:
            found[row] = _long_text(joined, starts[:runs], last)
            continue
        hashes.extend([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts[:runs].tolist(), last.tolist())])
        runs_of.append((row, runs))
        if len(hashes) >= _BLOCK:
            count_bits()
    count_bits()
    return found


def _long_text(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> int:
    """The fingerprint of one text with very many runs, counted block by block."""
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), _BLOCK):
        spans = zip(starts[k : k + _BLOCK].tolist(), ends[k : k + _BLOCK].tolist())
        block = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fingerprints(batch.column(1).to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    kind = df.schema[doc_id].dataType.simpleString()
    columns = df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return columns.mapInArrow(computed, f"doc_id {kind}, fingerprint long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint`s which differ in at most RADIUS bits.

    Each place where fingerprints meet links its visitors to the smallest of them. The others are not linked
    to each other again, as they are in the same group already.
    """
    one = F.lit(1).cast("long")
    bits = F.explode(F.sequence(F.lit(-1), F.lit(63)))
    sent = prints.select("fingerprint", bits.alias("bit")).select(
        F.when(F.col("bit") < 0, F.col("fingerprint"))
        .otherwise(F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", one, F.col("bit"))))
        .alias("place"),
        F.when(F.col("bit") < 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", one, F.col("bit"))).alias("flip"),
    )
    met = sent.groupBy("place").agg(F.bit_or("flip").alias("flips"), F.min(F.col("flip") != 0).alias("only_near"))
    met = met.where(F.bit_count("flips") + F.when(F.col("only_near"), 0).otherwise(1) > 1)
    near = F.expr("transform(filter(sequence(0, 63), b -> getbit(flips, b) = 1), b -> place ^ shiftleft(1L, b))")
    visitors = met.select(F.when(F.col("only_near"), near).otherwise(F.concat(near, F.array("place"))).alias("visitors"))
    pairs = visitors.select(F.array_min("visitors").alias("a"), F.explode("visitors").alias("b")).where("a <> b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS).distinct()


def group_by_fingerprint(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (long) and component_id: the smallest doc_id that links lead to, for every row.

    Equal fingerprints are linked, those of texts without words and of null texts included. Rows with the
    same doc_id and text appear as often as they came; other columns are left out. An empty table gives none.
    """
    checkpoint_root(df.sparkSession)
    rows = with_fingerprints(df, doc_id, text).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    members = connected_components(fingerprint_links(prints).checkpoint()).withColumnRenamed("id", "fingerprint")
    placed = prints.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = placed.join(first, "component").select("fingerprint", "copies", "component_id").checkpoint()
    return with_labels(rows, labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of every document."""
    grouped = group_by_fingerprint(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
