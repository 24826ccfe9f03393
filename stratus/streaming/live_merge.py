"""Structured Streaming ingest of landed current-conditions polls into the store.

Landed poll files are read as a stream. Each micro-batch runs the
insert-if-absent merge against the store itself, which serves as the state:
a reading whose (city file, day) is already stored, from an earlier batch or an
earlier run, is skipped. A log of the polls of every applied batch, kept in the
checkpoint folder, drops later copies of a poll, also of one that was rejected
at first and differs now. A replayed batch ignores its own log entries, which
makes it harmless, and progress is kept in the stream's checkpoint folder so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.plans.storage import append_live
from stratus.schemas import CURRENT_PAYLOAD_SCHEMA
from stratus.sources.tables import read_or_empty


def merge_polls(batch: DataFrame, batch_id: int, store_path: str, log_path: str, rejects_path: str | None = None) -> None:
    """Apply the polls of one batch that no earlier batch delivered, then log them."""
    spark = batch.sparkSession
    log_schema = f"seen_id {batch.schema['poll_id'].dataType.simpleString()}, batch_id bigint"
    seen = read_or_empty(spark, log_path, log_schema).where(F.col("batch_id") < batch_id)
    fresh = batch.join(seen, F.col("poll_id").eqNullSafe(F.col("seen_id")), "left_anti")
    append_live(spark, store_path, fresh, rejects_path)
    entries = fresh.select(F.col("poll_id").alias("seen_id"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    entries.distinct().write.mode("append").parquet(log_path)


def start_live_merge(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    checkpoint_dir: str,
    rejects_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the landed files are consumed."""
    reader = spark.readStream.schema(CURRENT_PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(landing_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_polls(batch, batch_id, store_path, f"{checkpoint_dir.rstrip('/')}/applied-polls", rejects_path)

    writer = polls.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_live_merge(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_dir: str, **kwargs) -> None:
    """Consume every landed file available now, then return."""
    query = start_live_merge(spark, landing_dir, store_path, checkpoint_dir, **kwargs)
    query.awaitTermination()
