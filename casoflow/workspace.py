"""Where jobs keep the tables they write when the caller gives no location.

Jobs that must cut lineage or write intermediate tables use the shared folder
the cluster names in `spark.checkpoint.dir`. On a local session without that
setting, a fresh temporary folder is made and registered as the checkpoint
directory; on a cluster the setting is required, because a machine-local
folder is not visible to other executors and does not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting one up only for local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="casoflow-")
    sc.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_rows(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows of df, computed once and kept as compressed files while the block runs."""
    path = new_location(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
