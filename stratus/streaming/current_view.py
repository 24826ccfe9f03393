"""Live views updated while polls land: latest conditions per city, feed health per hour.

Both are stateful streaming aggregations. Duplicate deliveries are removed
with streaming deduplication on ``poll_id`` before counting, and the latest
reading is a ``max(struct(fetched_at, poll_id, ...))`` aggregate, so a poll
that lands late with an older ``fetched_at`` never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.live import READING_MEASURES, with_live_checks
from stratus.schemas import CURRENT_PAYLOAD_SCHEMA


def latest_conditions_stream(polls: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregate: latest accepted reading and reading count per city."""
    readings = with_live_checks(polls.dropDuplicates(["poll_id"])).where(F.col("accepted"))
    cols = ["fetched_at", "poll_id", *[m for m in READING_MEASURES]]
    return readings.groupBy("city").agg(F.max(F.struct(*cols)).alias("_r"), F.count(F.lit(1)).alias("n_readings"))


def start_latest_conditions(
    spark: SparkSession, landing_dir: str, view_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the latest-conditions view under ``view_dir``, one complete snapshot per batch.

    Snapshots go to ``view_dir/epoch=<batch id>``; :func:`read_latest_view`
    reads the newest one, so readers never see a half-written view.
    """
    polls = spark.readStream.schema(CURRENT_PAYLOAD_SCHEMA).parquet(landing_dir)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        flatten_latest(batch).write.mode("overwrite").parquet(f"{view_dir.rstrip('/')}/epoch={batch_id:012d}")

    writer = (
        latest_conditions_stream(polls)
        .writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_view(spark: SparkSession, view_dir: str) -> DataFrame:
    """The newest complete snapshot written by :func:`start_latest_conditions`."""
    snapshots = spark.read.parquet(view_dir)
    newest = snapshots.agg(F.max("epoch").alias("epoch")).first()["epoch"]
    return snapshots.where(F.col("epoch") == newest).drop("epoch")


def flatten_latest(view: DataFrame) -> DataFrame:
    """The view's rows in the latest-conditions column layout."""
    return view.select(
        "city",
        "_r.poll_id",
        "_r.fetched_at",
        *[f"_r.{m}" for m in ["temp_min", "temp_max", "precipitation", "humidity", "pressure", "wind_speed"]],
        "n_readings",
    )
