"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids of fixed width, with a separator id after each document. The
files are scanned in blocks, all at once: a block finds its separators with one array comparison and
tells how many there are and where the last one is. A prefix scan over these few numbers gives each block
the last separator before it and the number of documents before it. With them every block is scanned
again, on its own, and measures the documents that end in it. Positions never leave their block's task.

A document without tokens has length 0. Tokens after the last separator are a document that was cut
off (`complete` false). Empty files have no documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def document_lengths(
    spark: SparkSession, paths: list[str], separator: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """path, document (from 0), first_token, n_tokens, complete: every document of the token files.

    `paths` are files or folders that both Spark and Arrow's file systems can read; ids are unsigned
    and little-endian.
    """
    block_bytes -= block_bytes % token_bytes
    files = spark.read.format("binaryFile").load(paths).select("path", "length").where("length > 0")
    offsets = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    blocks = files.select("path", "length", F.explode(offsets).alias("offset"))
    tasks = min(int((files.agg(F.sum("length")).first()[0] or 0) // block_bytes) or 1, 100_000)

    def separators(row: dict) -> np.ndarray:
        """Where in its file, in tokens, the separators of a block are."""
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(row["path"])
        with system.open_input_file(path) as file:
            data = file.read_at(min(block_bytes, row["length"] - row["offset"]), row["offset"])
        tokens = np.frombuffer(data, f"<u{token_bytes}", len(data) // token_bytes)
        return np.flatnonzero(tokens == separator) + row["offset"] // token_bytes

    def count(batches):
        for row in (r for b in batches for r in b.to_pylist()):
            ends = separators(row)
            yield pa.RecordBatch.from_pylist([{**row, "found": len(ends), "last": int(ends[-1]) if len(ends) else -1}], counted)

    def measure(batches):
        for row in (r for b in batches for r in b.to_pylist()):
            ends, tokens = separators(row), row["length"] // token_bytes
            previous = ends[-1] if len(ends) else row["previous"]
            if row["final"] and previous < tokens - 1:
                ends = np.append(ends, tokens)
            starts = np.append(row["previous"], ends)[:-1] + 1
            columns = [pa.repeat(row["path"], len(ends)), row["documents"] + np.arange(len(ends)), starts, ends - starts, ends < tokens]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["path", "document", "first_token", "n_tokens", "complete"])

    counted = pa.schema([("path", pa.string()), ("length", pa.int64()), ("offset", pa.int64()), ("found", pa.int64()), ("last", pa.int64())])
    counts = blocks.repartition(tasks, "path", "offset").mapInArrow(count, "path string, length long, offset long, found long, last long")
    in_file = Window.partitionBy("path").orderBy("offset")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    stitched = counts.select(
        "path",
        "length",
        "offset",
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum("found").over(before), F.lit(0)).alias("documents"),
        F.lead("offset").over(in_file).isNull().alias("final"),
    )
    return stitched.repartition(tasks, "path", "offset").mapInArrow(
        measure, "path string, document long, first_token long, n_tokens long, complete boolean"
    )
