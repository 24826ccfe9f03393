"""Answer requests from recorded responses instead of the network.

Raw responses are kept as they land, so a store can be loaded again, or a fetch
rehearsed, without asking the providers. Requests are matched to recordings in
Spark; only the identifiers take part in picking a recording, and its body is
joined to the request afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import scrub_api_key
from stratus.session import write_once

PLACE = ["city", "latitude", "longitude"]
REQUEST_KEYS = [*PLACE, "kind", "start_date", "end_date"]
#: Recordings of one place are ranked in this many parts first, so a place with a third of all polls is not one task.
RANK_PARTS = 32


def _recordings(archive_payloads: DataFrame, current_payloads: DataFrame, polls_from: dt.date) -> tuple[DataFrame, DataFrame]:
    """Both kinds of recordings in one layout; ``answer_id`` is unique per kind but for repeated polls."""
    archive = archive_payloads.select(
        *REQUEST_KEYS, F.col("payload_id").alias("answer_id"), "fetched_at", F.col("fetched_at").alias("landed_at"), "status", "body", "error")
    polls = current_payloads.where(F.col("fetched_at") >= F.lit(polls_from).cast("timestamp_ntz")).select(
        *PLACE, F.lit("current").alias("kind"), F.lit(polls_from).alias("start_date"), F.lit(polls_from).alias("end_date"),
        F.col("poll_id").alias("answer_id"), "fetched_at", "landed_at", "status", "body", "error")
    return archive, polls


def _answered(requests: DataFrame, picked: DataFrame, recordings: DataFrame, keys: list[str]) -> DataFrame:
    """Join requests to their picked recordings; one without a recording gets status 404 and no body."""
    rows = [*REQUEST_KEYS, "answer_id", "fetched_at", "landed_at", "status"]
    # Written without bodies, so that Spark knows how few recordings a late round needs and moves no others.
    named = requests.join(picked, keys, "left").withColumn("request", F.monotonically_increasing_id())
    named = write_once(named, "named-recordings")
    known = F.forall(F.array(*[F.col(c).isNotNull() for c in rows]), lambda x: x)
    # Spark rewrites fractional join keys, and would then move all bodies again to drop copies; a range is no key.
    plain = [c for c in rows if c not in ("latitude", "longitude")]
    asked = named.where(known).withColumnsRenamed({"latitude": "at_latitude", "longitude": "at_longitude"})
    same_place = F.col("latitude").between(F.col("at_latitude"), F.col("at_latitude")) & F.col("longitude").between(F.col("at_longitude"), F.col("at_longitude"))
    found = recordings.select(*rows, "body", "error").join(asked, plain).where(same_place).drop("at_latitude", "at_longitude")
    # A recording that was kept twice answers once.
    found = found.dropDuplicates([*plain, "request"])
    answer = ["answer_id", "fetched_at", "landed_at"]
    lost = {"status": F.lit(404), "body": F.lit(None), "error": F.lit(None), **{c: F.lit(None) for c in answer}}
    found = found.unionByName(named.where(~known).withColumns({c: v.cast(found.schema[c].dataType) for c, v in lost.items()}))
    return found.select(*requests.columns, *answer, F.col("status").cast("int").alias("status"), "body", scrub_api_key("error").alias("error"))


def latest_answers(requests: DataFrame, archive_payloads: DataFrame, current_payloads: DataFrame, polls_from: dt.date) -> DataFrame:
    """One answer per request: the latest recording of an archive window, the first poll of a place from ``polls_from`` on."""
    archive, polls = _recordings(archive_payloads, current_payloads, polls_from)
    order = ["fetched_at", "answer_id", "landed_at", "status"]
    last = archive.groupBy(*REQUEST_KEYS).agg(F.max(F.struct(*order)).alias("r"))
    first = polls.groupBy(*REQUEST_KEYS).agg(F.min(F.struct("fetched_at", "landed_at", "answer_id", "status")).alias("r"))
    picked = last.select(*REQUEST_KEYS, *[f"r.{c}" for c in order]).unionByName(first.select(*REQUEST_KEYS, *[f"r.{c}" for c in order]))
    return _answered(requests, picked, archive.unionByName(polls), REQUEST_KEYS)


def numbered_answers(requests: DataFrame, archive_payloads: DataFrame, current_payloads: DataFrame, polls_from: dt.date, attempts: int = 5) -> DataFrame:
    """The answer to each ``attempt`` of a request: its recordings in order of time, the last one for all later attempts."""
    recordings = [r.withColumn("part", F.pmod(F.xxhash64("answer_id", "landed_at"), F.lit(RANK_PARTS)))
                  for r in _recordings(archive_payloads, current_payloads, polls_from)]
    recordings = recordings[0].unionByName(recordings[1])
    order = ["fetched_at", F.when(F.col("kind") == "current", F.col("landed_at")), "answer_id", "status"]
    rows = recordings.select(*REQUEST_KEYS, "part", "answer_id", "fetched_at", "landed_at", "status")
    for keys in ([*REQUEST_KEYS, "part"], REQUEST_KEYS):
        rows = rows.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("n") <= attempts)
    last = Window.partitionBy(*REQUEST_KEYS)
    reach = F.when(F.col("n") == F.max("n").over(last), F.lit(attempts)).otherwise(F.col("n"))
    picked = rows.withColumn("reach", reach).withColumn("attempt", F.explode(F.sequence("n", "reach"))).drop("n", "part", "reach")
    return _answered(requests, picked, recordings, [*REQUEST_KEYS, "attempt"])
