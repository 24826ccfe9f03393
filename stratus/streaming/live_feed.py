"""Hours of the live feed, kept up to date by a stream: feed health and daily summaries.

Each micro-batch is reduced to one part per city and clock hour of fetch:
counts, extremes and exact sums, which add up in any order. A poll that lands
late adds a part to its own hour. Parts are written per batch, so a replayed
batch replaces what it wrote before, and reading merges the parts of an hour.

Only the first delivery of a poll counts. The ids of polls seen in earlier
batches lie in a table beside the parts, not in the memory of the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.live import checked_polls
from stratus.schemas import CURRENT_PAYLOAD_SCHEMA
from stratus.session import write_once
from stratus.sources.tables import read_or_empty

HOUR = ["city", "hour_start"]
COUNTS = ["n_polls", "n_failed", "n_rejected", "n_late", "n_readings"]
#: Measures whose hourly value is a mean; sums keep twelve decimals, so they don't depend on the order of polls.
MEANS = ["precipitation", "humidity", "pressure", "wind_speed"]
EXACT = "decimal(38,12)"
PARTS_SCHEMA = ", ".join([
    "city string, hour_start timestamp_ntz, max_delay_seconds bigint, temp_min double, temp_max double",
    *[f"{c} bigint" for c in COUNTS], *[f"sum_{m} {EXACT}, n_{m} bigint" for m in MEANS]])
MS_TO_KMH = 3.6


def hourly_parts(checked: DataFrame) -> DataFrame:
    """One mergeable part per city and hour of checked polls (see :func:`stratus.operators.live.checked_polls`)."""
    delay = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("fetched_at").cast("timestamp"))
    taken = lambda c: F.when(F.col("accepted"), F.col(c))
    counted = lambda condition: F.count(F.when(condition, 1))
    rows = checked.withColumn("hour_start", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz"))
    parts = rows.groupBy(*HOUR).agg(
        F.max(F.floor(delay / 1_000_000)).alias("max_delay_seconds"),
        F.min(taken("temp_min")).alias("temp_min"),
        F.max(taken("temp_max")).alias("temp_max"),
        F.count(F.lit(1)).alias("n_polls"),
        counted(F.col("status").isNull() | (F.col("status") != 200)).alias("n_failed"),
        counted(~F.col("accepted")).alias("n_rejected"),
        counted(delay > 3600 * 1_000_000).alias("n_late"),
        counted(F.col("accepted")).alias("n_readings"),
        *[F.sum(taken(m).try_cast(EXACT)).alias(f"sum_{m}") for m in MEANS],
        *[F.count(taken(m).try_cast(EXACT)).alias(f"n_{m}") for m in MEANS],
    )
    return parts.select(*[F.col(c.split()[0]).cast(c.split()[1]).alias(c.split()[0]) for c in PARTS_SCHEMA.split(", ")])


def merged_hours(parts: DataFrame) -> DataFrame:
    """One row per city and hour from any number of parts."""
    return parts.groupBy(*HOUR).agg(
        F.max("max_delay_seconds").alias("max_delay_seconds"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        *[F.sum(c).alias(c) for c in COUNTS],
        *[F.sum(c).cast(t).alias(c) for m in MEANS for c, t in ((f"sum_{m}", EXACT), (f"n_{m}", "bigint"))],
    )


def feed_health(hours: DataFrame) -> DataFrame:
    """Polls, failures, rejects and late arrivals per city and hour of fetch."""
    return hours.select(*HOUR, "n_polls", "n_failed", "n_rejected", "n_late", "max_delay_seconds")


def daily_summary(hours: DataFrame) -> DataFrame:
    """One record per city and day with a reading, comparable with archive days.

    Extremes are those of all readings. The other measures are means of hourly
    means, rain their sum, wind in km/h; hours without a value don't count.
    """
    value = {m: F.try_divide(F.col(f"sum_{m}").cast("double"), F.col(f"n_{m}")) for m in MEANS}
    hours = hours.where(F.col("n_readings") > 0).select("*", *[v.alias(m) for m, v in value.items()])
    return hours.groupBy("city", F.to_date("hour_start").alias("obs_date")).agg(
        F.sum("n_readings").alias("n_readings"),
        F.count(F.lit(1)).alias("n_hours"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.sum("precipitation").alias("precipitation"),
        F.mean("humidity").alias("humidity"),
        F.mean("pressure").alias("pressure"),
        (F.mean("wind_speed") * MS_TO_KMH).alias("wind_speed"),
    )


def apply_batch(batch: DataFrame, batch_id: int, state_dir: str, copies_within: dt.timedelta | None = None) -> None:
    """Write the parts of one batch; polls that an earlier batch delivered are left out.

    ``copies_within`` bounds how far back ids are looked up: a copy that lands
    later than that after the first delivery counts again. By default all are.
    """
    spark = batch.sparkSession
    seen = read_or_empty(spark, f"{state_dir}/polls", "poll_id bigint, landed_at timestamp_ntz, batch bigint").where(F.col("batch") < batch_id)
    if copies_within is not None:
        first = batch.agg(F.min("landed_at")).first()[0]
        seen = seen.where(F.col("landed_at") >= F.lit((first or dt.datetime.min + copies_within) - copies_within))
    fresh = checked_polls(batch).join(seen.select(F.col("poll_id").alias("seen_id")), F.col("poll_id").eqNullSafe(F.col("seen_id")), "left_anti")
    fresh = write_once(fresh, "first-deliveries")
    hourly_parts(fresh).write.mode("overwrite").parquet(f"{state_dir}/parts/batch={batch_id}")
    fresh.select("poll_id", "landed_at").write.mode("overwrite").parquet(f"{state_dir}/polls/batch={batch_id}")


def start_live_feed(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    copies_within: dt.timedelta | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over landed poll files; with ``available_now`` it ends once they are consumed."""
    reader = spark.readStream.schema(CURRENT_PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    apply = lambda batch, batch_id: apply_batch(batch, batch_id, state_dir, copies_within)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_live_feed(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, **kwargs) -> None:
    """Consume every landed file available now, then return."""
    start_live_feed(spark, landing_dir, state_dir, checkpoint_dir, **kwargs).awaitTermination()


def read_hours(spark: SparkSession, state_dir: str) -> DataFrame:
    """The feed's hours as the batches so far left them."""
    return merged_hours(read_or_empty(spark, f"{state_dir}/parts", PARTS_SCHEMA))
