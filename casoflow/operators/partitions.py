"""Replacing the rows of changed keys in a Parquet table partitioned by date.

Only the partitions that hold a changed key before or after the change are
rewritten; every other partition's files are left untouched.

A refresh can be stopped at any point. The rows of the affected partitions are
first staged beside the table, in a folder that its readers skip, followed by
the list of these partitions. From then on the refresh is redone from the
staged rows, by the next refresh or by `finish_refresh`, until the list is
emptied. A stop before the list is complete leaves the table as it was.

A partition that loses all its rows is replaced by one without rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(columns: list[str]) -> Column:
    """The folder of a row's partition, relative to the table; the columns hold whole numbers."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NULL_PART))) for c in columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_list(spark: SparkSession, partitions: list[tuple[str, bool]], path: str) -> None:
    listed = spark.createDataFrame(partitions, "folder string, emptied boolean")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{path}/_staged/partitions")


def finish_refresh(spark: SparkSession, path: str, partitions: list[str]) -> None:
    """Put staged rows in place, if a refresh of the table at `path` was stopped before it had."""
    if not path_exists(spark, f"{path}/_staged/partitions/_SUCCESS"):
        return
    staged = spark.read.parquet(f"{path}/_staged/partitions").collect()
    if not staged:
        return
    rows = spark.read.parquet(f"{path}/_staged/rows")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )
    nothing = spark.createDataFrame([], rows.drop(*partitions).schema)
    for partition in staged:
        if partition["emptied"]:
            nothing.write.mode("overwrite").parquet(f"{path}/{partition['folder']}")
    _write_list(spark, [], path)


def replace_partitions(spark: SparkSession, rows: DataFrame, folders: list[str], path: str, partitions: list[str]) -> None:
    """Replace the partitions in `folders` by `rows`, which holds all that is to be in them."""
    # Gathered by partition here, the rows need not move again when they are put in place.
    rows.hint("rebalance", *partitions).write.mode("overwrite").parquet(f"{path}/_staged/rows")
    staged = spark.read.parquet(f"{path}/_staged/rows").select(partition_folder(partitions).alias("folder")).distinct()
    filled = {r["folder"] for r in staged.collect()}
    _write_list(spark, [(folder, folder not in filled) for folder in folders], path)
    finish_refresh(spark, path, partitions)


def refresh_partitions(
    spark: SparkSession,
    read: Callable[[SparkSession, str], DataFrame],
    changed: DataFrame,
    path: str,
    key: str,
    partitions: list[str],
    held: DataFrame | None = None,
) -> list[str]:
    """Replace the rows of `changed` keys in the table at `path`; returns the folders of the rewritten partitions.

    `read` reads the table; `changed` holds the new rows, one per key, with the
    table's columns. It is used more than once, so it should be stored or
    checkpointed. `held` has the partition columns of the places where these keys
    stand now; without it, all keys of the table are read to find them.
    """
    finish_refresh(spark, path, partitions)
    stored = read(spark, path)
    keys = changed.select(key)
    folder = partition_folder(partitions)
    if held is None:
        held = stored.join(keys, key, "left_semi")
    places = held.select(folder.alias("folder")).union(changed.select(folder)).distinct()
    folders = sorted(r["folder"] for r in places.collect())
    if folders:
        kept = stored.where(folder.isin(folders)).join(keys, key, "left_anti")
        replace_partitions(spark, kept.unionByName(changed), folders, path, partitions)
    return folders
