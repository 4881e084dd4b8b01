"""CSV in the raw zone: write with a header, read back by header name with declared types.

Writing doubles inner quotes (`escape='"'`), keeps leading and trailing
blanks, writes NULL as an empty field and empty text as `""`, and writes
timestamps with microseconds and their UTC offset, so a read with the same
options gives back exactly the rows written.

Reading never infers types and never binds by position: every column is read
as text under its header name, the declared columns are selected by name, and
each is converted to its declared type. `multiLine` lets quoted fields hold
line breaks; each file is then read by one task, and the files of a landing
give the parallelism.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casoflow import schemas
from casoflow.sources.tables import SchemaError

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A quoted empty field reads as this marker, so it stays apart from an unquoted
# empty field (NULL); the marker is turned back into empty text after the read.
_EMPTY_MARK = "\u0001"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
}

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "emptyValue": '""',
}

READ_OPTIONS = {
    **CSV_OPTIONS,
    "inferSchema": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "emptyValue": _EMPTY_MARK,
}


#: A file is read by one task, so larger tables get more files rather than larger ones.
FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Replace the CSV files at `path` with df, header first in each file, which holds at most `file_rows` rows."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=file_rows).csv(path)


#: Files up to this size are read to their end, as a task that stops early costs a new Python process.
_SMALL_FILE = 4 << 20


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line a task reads, if it is the first of its file; the rest of a large file isn't read."""
    first = True
    for batch in batches:
        if first and batch.num_rows:
            first = False
            if batch.column("file_block_start")[0].as_py() == 0:
                yield batch.slice(0, 1).select(["value", "file_path"])
            if batch.column("file_size")[0].as_py() > _SMALL_FILE:
                return


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at `path` under their headers, found by one job that reads each file's first line.

    A header is one line. Files without any line are counted under the empty header.
    """
    # In a session of its own, every file gets a task of its own, which stops after the first lines.
    single = spark.newSession()
    single.conf.set("spark.sql.files.openCostInBytes", single.conf.get("spark.sql.files.maxPartitionBytes"))
    single.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    lines = single.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", "_metadata.file_size")
    found: dict[tuple[str, ...], list[str]] = {}
    rows = lines.mapInArrow(_first_lines, "value string, file_path string").collect()
    for row in sorted(rows, key=lambda r: r["file_path"]):
        names = next(csv.reader([row["value"].removeprefix("\ufeff")]), [])
        header = tuple(f"{name}{k}" if names.count(name) > 1 else name for k, name in enumerate(names))
        found.setdefault(header, []).append(unquote(row["file_path"]))
    empty = len(lines.inputFiles()) - len(rows)
    return found | ({(): [f"{empty} empty files"]} if empty else {})


def read_header(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """The columns that every file at `path` has, and those beyond the declared ones that any file has."""
    headers = list(files_by_header(spark, path))
    every = [c for c in dict.fromkeys(c for h in headers for c in h)]
    return [c for c in every if c not in schema.fieldNames() or all(c in h for h in headers)]


def schema_drift(header: list[str], schema: T.StructType) -> list[tuple[str, str]]:
    """Differences between a header and the declared columns: (name, 'falta' | 'sobra')."""
    declared = schema.fieldNames()
    missing = [(c, "falta") for c in declared if c not in header]
    extra = [(c, "sobra") for c in header if c not in declared]
    return missing + extra


def _typed(raw: F.Column, data_type: T.DataType) -> F.Column:
    text = F.when(raw == _EMPTY_MARK, F.lit("")).otherwise(raw)
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampType):
        return F.to_timestamp(text, TIMESTAMP_FORMAT)
    return text.cast(data_type)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, table: str = "csv") -> DataFrame:
    """Read CSV files by header name into the declared schema; fails naming missing columns.

    Files may order their columns differently: those with the same header are read together.
    """
    parts = []
    for header, files in files_by_header(spark, path).items():
        missing = [name for name, problem in schema_drift(list(header), schema) if problem == "falta"]
        if missing:
            raise SchemaError(f"{table}: missing declared columns {missing} in {files}")
        texts = T.StructType([T.StructField(name, T.StringType()) for name in header])
        raw = spark.read.options(**READ_OPTIONS).schema(texts).csv(files)
        parts.append(raw.select(*[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields]))
    if not parts:
        raise SchemaError(f"{table}: no files at {path}")
    return reduce(DataFrame.unionByName, parts)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed case feed in CSV, with the feed's declared types."""
    return read_csv(spark, path, schemas.FEED, "casos_feed")
