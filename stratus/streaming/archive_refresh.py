"""Structured Streaming refresh of the store as archive responses land.

State lives in two tables next to the stream's checkpoint: a log of accepted
responses that became the newest of their (city, kind, window) when they
arrived, and the store itself. Each micro-batch keeps only responses newer than
the logged winner of their window (so a late response with an older
``fetched_at`` changes nothing), appends them to the log, and re-derives the
days of the affected windows from all logged winners that cover them, rewriting
only those cities' archive partitions. Every step is idempotent, so a replayed batch
leaves the store as it was, and the final store equals a batch refresh over
all responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions import slug
from stratus.operators import archive
from stratus.plans.storage import append_rejects, replace_archive_partitions
from stratus.schemas import ARCHIVE_PAYLOAD_SCHEMA
from stratus.session import write_once
from stratus.sources.tables import read_or_empty

PAYLOAD_COLUMNS = [f.name for f in ARCHIVE_PAYLOAD_SCHEMA.fields]


def refresh_batch(batch: DataFrame, store_path: str, log_path: str, rejects_path: str | None = None) -> None:
    """Apply one batch of landed archive responses to the store."""
    spark = batch.sparkSession
    keys = archive.WINDOW_KEYS
    # Bodies are parsed once here; whatever is compared below goes without them.
    checked = write_once(archive.archive_payload_validation(batch), "batch-checks")
    if rejects_path:
        append_rejects(checked.where(~F.col("accepted")), rejects_path, "payload_id")
    log = read_or_empty(spark, log_path, ARCHIVE_PAYLOAD_SCHEMA)
    rank = F.struct("fetched_at", "payload_id")
    logged_best = log.groupBy(*keys).agg(F.max(rank).alias("_logged"))
    batch_best = checked.where("accepted").groupBy(*keys).agg(F.max(rank).alias("_best"))
    improved_keys = batch_best.join(logged_best, keys, "left").where(
        F.col("_logged").isNull() | (F.col("_best") >= F.col("_logged"))
    )
    # A winner that is logged already may come from a batch that stopped before
    # it reached the store, so it is applied again but not logged again.
    improved = write_once(improved_keys.select(*keys, "_best.*", F.col("_logged").eqNullSafe(F.col("_best")).alias("_known")), "improved-windows")
    if improved.isEmpty():
        return
    # Most responses of a batch are new winners, so the short list of the others is looked up.
    named = [*keys, "fetched_at", "payload_id"]
    others = checked.select(*named).join(improved.where(~F.col("_known")), named, "left_anti").distinct()
    fresh = batch.select(*PAYLOAD_COLUMNS).dropna(subset=named).join(write_once(others, "passed-over-responses"), named, "left_anti")
    fresh.write.mode("append").parquet(log_path)

    # Windows may overlap: those that share days with an improved one give rows to these days too.
    affected = improved.select(slug("city").alias("_slug"), F.col("start_date").alias("_start"), F.col("end_date").alias("_end")).distinct()
    affected = write_once(affected, "affected-windows")
    log = read_or_empty(spark, log_path, ARCHIVE_PAYLOAD_SCHEMA)
    shares_days = (F.col("start_date") <= F.col("_end")) & (F.col("end_date") >= F.col("_start"))
    parsed = archive.parsed_archive(log.join(affected, (slug("city") == F.col("_slug")) & shares_days, "left_semi"))
    winners = write_once(archive.latest_from_checked(parsed), "archive-winners")
    is_affected = (slug("city") == F.col("_slug")) & (F.col("start_date") == F.col("_start")) & (F.col("end_date") == F.col("_end"))
    windows = archive.contributing_windows(winners).join(affected, is_affected, "left_semi")
    days = archive.covered_dates(windows)
    history = archive.daily_history_from(parsed, winners)
    history = history.join(days, (slug("city") == F.col("_slug")) & (F.col("obs_date") == F.col("_time")), "left_semi")
    replace_archive_partitions(spark, store_path, windows, archive.history_rows_as_store(history))


def start_archive_refresh(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    checkpoint_dir: str,
    log_path: str,
    rejects_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(ARCHIVE_PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    payloads = reader.parquet(landing_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, store_path, log_path, rejects_path)

    writer = payloads.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_archive_refresh(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_dir: str, log_path: str, **kwargs) -> None:
    start_archive_refresh(spark, landing_dir, store_path, checkpoint_dir, log_path, **kwargs).awaitTermination()
