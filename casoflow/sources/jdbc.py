"""Database tables: a parallel key-range scan, a key-checked load, and a CSV export.

`read_table` reads a whole table in parallel ranges of an integer key: Spark
issues one query per range, and the first and last ranges are open-ended, so
rows outside the given bounds are still read, each exactly once. Without
bounds they are taken from one `min`/`max` query on the database.

`load_dimension` checks the key before anything is written (no NULL, no
repeat, names within their declared length) and fails naming the offending
keys. It creates the table with declared column types and a primary key when
it does not exist, then replaces its rows (truncate and insert), keeping the
table's definition.

`export_table` snapshots a table into the raw zone as UTF-8 CSV with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casoflow.sources.csv import write_csv

# Declared columns of the hospital-capacity table.
CAPACITY_DDL = {
    "id_municipio": "INTEGER NOT NULL",
    "municipio": "VARCHAR(150)",
    "camas": "INTEGER",
    "camas_uci": "INTEGER",
}
CAPACITY_NAME_LIMIT = 150


class LoadRejected(ValueError):
    """A dimension failed its checks and nothing was written."""


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """The least and greatest key in the table, from one aggregate query on the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Every row and column of a table, read in `partitions` key ranges when `column` is given."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, url, table, column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if upper <= lower:
        partitions, upper = 1, lower + 1
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=max(1, partitions),
        properties=properties,
    )


def key_problems(df: DataFrame, key: str, name: str | None = None, name_limit: int | None = None) -> DataFrame:
    """Rows describing every NULL key, repeated key and over-long name: (clave, problema, filas)."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("filas"))
    nulls = counted.where(F.col(key).isNull()).select(F.lit(None).cast("string").alias("clave"), F.lit("nula").alias("problema"), "filas")
    repeats = counted.where(F.col(key).isNotNull() & (F.col("filas") > 1)).select(
        F.col(key).cast("string").alias("clave"), F.lit("repetida").alias("problema"), "filas"
    )
    out = nulls.unionByName(repeats)
    if name is not None and name_limit is not None:
        long_names = (
            df.where(F.length(name) > name_limit)
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("filas"))
            .select(F.col(key).cast("string").alias("clave"), F.lit("nombre_largo").alias("problema"), "filas")
        )
        out = out.unionByName(long_names)
    return out


def check_dimension(df: DataFrame, key: str, name: str | None = None, name_limit: int | None = None) -> None:
    """Raise LoadRejected naming the offending keys, if any."""
    problems = key_problems(df, key, name, name_limit).orderBy("problema", "clave").collect()
    if problems:
        listed = [(r["clave"], r["problema"], r["filas"]) for r in problems]
        raise LoadRejected(f"{key}: rejected keys {listed}")


def _execute(spark: SparkSession, url: str, properties: dict, statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(statement)
        finally:
            stmt.close()
    finally:
        conn.close()


def _table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    try:
        spark.read.jdbc(url, f"(SELECT 1 AS uno FROM {table} WHERE 1 = 0) probe", properties=properties).collect()
        return True
    except Exception:
        return False


def load_dimension(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    key: str = "id_municipio",
    columns: dict[str, str] = CAPACITY_DDL,
    name: str | None = "municipio",
    name_limit: int | None = CAPACITY_NAME_LIMIT,
) -> None:
    """Check the key, create the table with declared types and a primary key if needed, replace its rows."""
    check_dimension(df, key, name, name_limit)
    if not _table_exists(spark, url, table, properties):
        cols = ", ".join(f"{c} {t}" for c, t in columns.items())
        _execute(spark, url, properties, f"CREATE TABLE {table} ({cols}, PRIMARY KEY ({key}))")
    (
        df.select(*columns)
        .write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties)
    )


def export_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    path: str,
    column: str | None = None,
    partitions: int = 8,
) -> None:
    """Snapshot a table into the raw zone as UTF-8 CSV with a header, replacing the previous export."""
    write_csv(read_table(spark, url, table, properties, column, partitions=partitions), path)
