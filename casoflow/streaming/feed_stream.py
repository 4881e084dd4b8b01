"""Structured Streaming jobs over the landed feed, read as a stream of files.

All three jobs keep their progress in a checkpoint location, so a stopped
job restarts where it left off, and none uses a watermark: a row that lands
200 days after its report date is applied like any other.

- `stream_case_state`: each micro-batch is merged into the case state
  (`merge_landings`): older rows and re-sends change nothing, so a batch
  replayed after a restart is harmless.
- `stream_trusted`: each micro-batch first finds the cases whose state it
  changes and where they stand, refreshes these trusted partitions, and only then
  adds these rows to the case state. A batch replayed after a stop between
  the two writes finds the same changes again and refreshes the same partitions.
- `stream_daily_counts`: distinct cases per report date, with streaming
  de-duplication on (date, case) in the state store, so a restart counts no
  row twice. The counts table is replaced after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casoflow import schemas
from casoflow.functions import parse_feed_date
from casoflow.operators.dimensions import population_dimension
from casoflow.operators.keyed_table import append_rows
from casoflow.operators.partitions import path_exists, refresh_partitions
from casoflow.plans.incremental import merge_landings, newer_cases
from casoflow.plans.trusted import read_trusted, trusted_projection, with_report_date, write_trusted
from casoflow.workspace import stored_rows


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed feed's Parquet files as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, checkpoint: str, handler, name: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_case_state(
    spark: SparkSession, landing: str, state_path: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start merging the feed stream into the case-state table; returns the running query."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_landings(batch, state_path)

    return _start(feed_stream(spark, landing, files_per_batch), checkpoint, apply, "case_state")


def stream_trusted(
    spark: SparkSession,
    landing: str,
    population: DataFrame,
    state_path: str,
    trusted_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start keeping the partitioned trusted table current from the feed stream."""
    dim = population_dimension(population)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with stored_rows(session, newer_cases(session, batch, state_path), "newer-cases") as newer:
            rows = trusted_projection(newer, dim)
            if path_exists(session, trusted_path):
                moved = with_report_date(newer.where("_previous is not null").select("_previous.*"))
                refresh_partitions(
                    session, read_trusted, rows, trusted_path, "id_de_caso", schemas.TRUSTED_PARTITIONS, moved
                )
            else:
                write_trusted(rows, trusted_path)
            append_rows(newer.drop("_previous"), state_path)

    return _start(feed_stream(spark, landing, files_per_batch), checkpoint, apply, "trusted")


def daily_counts(stream: DataFrame) -> DataFrame:
    """Distinct cases per report date over a feed stream (NULL date included)."""
    dated = stream.select(parse_feed_date("fecha_reporte_web").alias("fecha"), "id_de_caso")
    return dated.dropDuplicates(["fecha", "id_de_caso"]).groupBy("fecha").agg(F.count(F.lit(1)).alias("casos"))


def stream_daily_counts(
    spark: SparkSession, landing: str, counts_path: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start keeping the distinct-cases-per-date table current from the feed stream."""

    def replace(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(counts_path)

    counts = daily_counts(feed_stream(spark, landing, files_per_batch))
    writer = (
        counts.writeStream.queryName("daily_counts")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
        .trigger(availableNow=True)
    )
    return writer.start()
