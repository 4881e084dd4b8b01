"""Publish the reports, and the whole daily run from landed feed to reports.

`publish_reports` computes the eight reports from one analysis base and
writes each as its own unpartitioned Parquet table under one root, replacing
the previous version. The base is persisted once, narrow (the twelve columns
the reports read), and the two shared pre-aggregates are persisted on top of
it. One action fills each of them before the reports start, so that no block is
computed by several reports at once. Persisted blocks lost with an
executor are recomputed from lineage, which is short here: a scan and a join.
The eight writes are independent small jobs and are submitted concurrently.

`run_daily` chains the stages: trusted table written, read back from the
same location, analysis base, reports. A failing stage raises and stops the
run; no later stage runs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casoflow.plans.base import analysis_base
from casoflow.plans.reports import PUBLISHED, department_daily, in_report_order, municipality_totals, published_reports
from casoflow.plans.trusted import read_trusted, run_trusted


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def store_report(base: DataFrame, report: str, path: str) -> DataFrame:
    """Write one report as its own table, replacing it, and read it back in the report's order."""
    write_table(published_reports(base)[report], path)
    return in_report_order(base.sparkSession.read.parquet(path), report)


def table_counts(spark: SparkSession, paths: dict[str, str], name_column: str, count_column: str) -> DataFrame:
    """One row per stored table: its name and row count, read from the files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias(count_column)).select(
            F.lit(name).alias(name_column), count_column
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_reports(base: DataFrame, root: str) -> dict[str, str]:
    """Write the eight reports under `root`; returns report name -> table path."""
    root = root.rstrip("/")
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    daily = department_daily(base).persist(StorageLevel.MEMORY_AND_DISK)
    towns = municipality_totals(base).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {name: f"{root}/{name}" for name in PUBLISHED}
    try:
        daily.count()
        towns.count()
        # The reports are small and independent: their jobs run concurrently.
        built = published_reports(base, daily, towns)
        with ThreadPoolExecutor(max_workers=len(built)) as pool:
            futures = [pool.submit(write_table, report, paths[name]) for name, report in built.items()]
            for f in futures:
                f.result()
    finally:
        towns.unpersist()
        daily.unpersist()
        base.unpersist()
    return paths


def run_daily(
    spark: SparkSession,
    feed: DataFrame,
    population: DataFrame,
    capacity: DataFrame,
    aliases: DataFrame | None,
    trusted_path: str,
    reports_root: str,
) -> dict[str, str]:
    """Feed and dimensions to the trusted table, then to the eight reports.

    Returns table name -> path for `trusted` and each report.
    """
    run_trusted(spark, feed, population, trusted_path)
    trusted = read_trusted(spark, trusted_path)
    base = analysis_base(trusted, capacity, aliases)
    paths = {"trusted": trusted_path}
    paths.update(publish_reports(base, reports_root))
    return paths
