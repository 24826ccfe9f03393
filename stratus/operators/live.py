"""Live side of the job: current-conditions polls, insert-if-absent, feed health.

A poll body is parsed into ``map<string,string>`` levels, which keeps raw JSON
text per key: that tells an absent key from a JSON null and a number from a
number sent as a string, without any Python. The insert-if-absent step picks
the first-landed reading per city file and day with a ``min(struct(...))``
aggregate (map-side combined, so a city that receives a third of all polls is
still spread over many tasks) and then anti-joins the store on (slug, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import is_decimal_text, json_object, keep_when, scrub_api_key, slug, store_slug
from stratus.schemas import LIVE_SOURCE, STORE_COLUMNS

# Required leaves of a current-conditions body: (object, key, engine measure).
REQUIRED_FIELDS = [
    ("main", "temp_min", "temp_min"),
    ("main", "temp_max", "temp_max"),
    ("main", "humidity", "humidity"),
    ("main", "pressure", "pressure"),
    ("wind", "speed", "wind_speed"),
]
READING_MEASURES = ["temp_min", "temp_max", "precipitation", "humidity", "pressure", "wind_speed"]
POLL_COLUMNS = ["poll_id", "city", "latitude", "longitude", "fetched_at", "landed_at", "status", "body", "error"]


def with_live_checks(polls: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` and the six parsed measures to each poll row.

    Checks, in order: http_status; bad_json (body NULL or not a JSON object);
    missing_field (a required leaf absent; a JSON null passes); bad_value (a
    required leaf holding text that is not a decimal number, or an object or
    array). Numbers sent as JSON strings count as numbers. Precipitation is
    ``rain.1h``, or 0 when rain is absent, null or has no '1h'.
    """
    top = json_object("body", "map<string,string>")
    # Each level is parsed behind inline(): the optimizer cannot copy the parser into every use.
    df = polls.select("*", F.inline(F.array(F.struct(top.alias("_top")))))
    objects = [F.from_json(F.col("_top")[name], "map<string,string>").alias(f"_{name}") for name in ("main", "wind", "rain")]
    df = df.select("*", F.inline(F.array(F.struct(*objects))))
    present = [
        F.coalesce(F.map_contains_key(F.col(f"_{obj}"), key), F.lit(False)) for obj, key, _ in REQUIRED_FIELDS
    ]
    texts = [F.col(f"_{obj}")[key] for obj, key, _ in REQUIRED_FIELDS]
    bad_values = [t.isNotNull() & ~is_decimal_text(t) for t in texts]
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(F.col("_top").isNull(), F.lit("bad_json"))
        .when(F.exists(F.array(*present), lambda p: ~p), F.lit("missing_field"))
        .when(F.exists(F.array(*bad_values), lambda b: b), F.lit("bad_value"))
    )
    rain = F.col("_rain")["1h"].try_cast("double")
    return df.select(
        *polls.columns,
        reason.alias("reason"),
        *[t.try_cast("double").alias(m) for t, (_, _, m) in zip(texts, REQUIRED_FIELDS)],
        F.coalesce(rain, F.lit(0.0)).alias("precipitation"),
    ).withColumn("accepted", F.col("reason").isNull())


def checked_polls(polls: DataFrame) -> DataFrame:
    """Each poll_id once, checked and parsed, as its earliest-landed delivery.

    Copies of a poll may differ, and only the first one counts. Bodies are
    parsed before the copies are compared, so no body is shuffled.
    """
    checked = with_live_checks(polls).drop("body", "accepted")
    rest = [c for c in checked.columns if c not in ("poll_id", "landed_at")]
    return (
        checked.groupBy("poll_id")
        .agg(F.min(F.struct("landed_at", *rest)).alias("_d"))
        .select("poll_id", "_d.*")
        .withColumn("accepted", F.col("reason").isNull())
    )


def live_payload_validation(polls: DataFrame) -> DataFrame:
    """One row per distinct poll: accepted or its first failing check, with the key scrubbed."""
    return validation_of_checked(checked_polls(polls))


def validation_of_checked(checked: DataFrame) -> DataFrame:
    """:func:`live_payload_validation` of polls that :func:`checked_polls` has parsed."""
    return checked.select(
        "poll_id",
        "city",
        "fetched_at",
        "landed_at",
        "status",
        "accepted",
        "reason",
        scrub_api_key("error").alias("error_scrubbed"),
    )


def parse_current_payloads(polls: DataFrame) -> DataFrame:
    """One reading per accepted poll with the six measures and its UTC date."""
    checked = checked_polls(polls).withColumn("obs_date", F.to_date("fetched_at"))
    return keep_when(
        checked,
        F.col("accepted"),
        ["poll_id", "city", "latitude", "longitude", "fetched_at", "landed_at", "obs_date", *READING_MEASURES],
    )


def live_new_rows(polls: DataFrame, store: DataFrame) -> DataFrame:
    """Live rows to add to the store: first-landed reading per (slug, day) the store lacks.

    A poll counts as its first delivery says: one that was rejected then is not
    let in by a later copy.
    """
    return new_rows_from_checked(checked_polls(polls), store)


def new_rows_from_checked(checked: DataFrame, store: DataFrame) -> DataFrame:
    """:func:`live_new_rows` of polls that :func:`checked_polls` has parsed."""
    readings = (
        checked
        .withColumn("_slug", slug("city"))
        .withColumn("_day", F.to_date("fetched_at"))
    )
    reading = F.struct("landed_at", "fetched_at", "poll_id", "city", "latitude", "longitude", *READING_MEASURES)
    first = (
        readings.groupBy("_slug", "_day")
        .agg(F.min(F.when(F.col("accepted"), reading)).alias("_r"))
        .where(F.col("_r").isNotNull())
    )
    store_keys = store.select(store_slug("file_name").alias("_slug"), F.col("time").alias("_day"))
    fresh = first.join(store_keys, ["_slug", "_day"], "left_anti")
    return fresh.select(
        F.concat(F.lit("meteo_"), F.col("_slug"), F.lit(".csv")).alias("file_name"),
        F.col("_day").alias("time"),
        F.col("_r.temp_min").alias("temperature_2m_min"),
        F.col("_r.temp_max").alias("temperature_2m_max"),
        F.col("_r.precipitation").alias("precipitation_sum"),
        F.col("_r.humidity").alias("humidity"),
        F.col("_r.pressure").alias("pressure"),
        F.col("_r.wind_speed").alias("wind_speed"),
        F.col("_r.city").alias("ville"),
        F.lit(LIVE_SOURCE).alias("source"),
        F.col("_r.latitude").alias("latitude"),
        F.col("_r.longitude").alias("longitude"),
        F.col("_r.poll_id").alias("poll_id"),
    )


def merge_live(store: DataFrame, polls: DataFrame) -> DataFrame:
    """The store plus the new live rows; existing rows are never touched."""
    return store.select(*STORE_COLUMNS).unionByName(live_new_rows(polls, store).drop("poll_id"))


def current_conditions_latest(polls: DataFrame) -> DataFrame:
    """Latest accepted reading per city (greatest fetched_at, then poll_id)."""
    readings = parse_current_payloads(polls)
    cols = ["fetched_at", "poll_id", "temp_min", "temp_max", "precipitation", "humidity", "pressure", "wind_speed"]
    return (
        readings.groupBy("city")
        .agg(F.max(F.struct(*cols)).alias("_r"), F.count(F.lit(1)).alias("n_readings"))
        .select("city", "_r.poll_id", "_r.fetched_at", *[f"_r.{c}" for c in cols[2:]], "n_readings")
    )


def poll_health_hourly(polls: DataFrame) -> DataFrame:
    """Polls, failures, rejects and late arrivals per city and hour of fetch."""
    checked = checked_polls(polls)
    delay = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("fetched_at").cast("timestamp"))
    return (
        checked.withColumn("hour_start", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz"))
        .withColumn("_delay_us", delay)
        .groupBy("city", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.count(F.when(F.col("status").isNull() | (F.col("status") != 200), 1)).alias("n_failed"),
            F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected"),
            F.count(F.when(F.col("_delay_us") > 3600 * 1_000_000, 1)).alias("n_late"),
            F.max(F.floor(F.col("_delay_us") / 1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def duplicate_poll_report(polls: DataFrame) -> DataFrame:
    """Polls delivered more than once, with delivery times and whether the copies agree."""
    content = F.struct(*[c for c in POLL_COLUMNS if c != "landed_at"])
    return (
        polls.groupBy("poll_id")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("city").alias("city"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min(content).eqNullSafe(F.max(content)).alias("same_content"),
        )
        .where(F.col("n_deliveries") > 1)
        .select("poll_id", "city", "n_deliveries", "first_landed_at", "last_landed_at", "same_content")
    )


def poll_heavy_hitters(polls: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Cities holding at least ``threshold`` of the distinct polls, with their counts.

    Counts are exact: distinct polls are counted per city with a map-side
    combined aggregate, and the one-row total is joined back by broadcast.
    """
    per_city = (
        polls.select("poll_id", "city").groupBy("poll_id").agg(F.min("city").alias("city"))
        .groupBy("city").agg(F.count(F.lit(1)).alias("est_polls"))
    )
    total = per_city.agg(F.sum("est_polls").alias("total")).withColumn("_k", F.lit(1))
    return (
        per_city.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .withColumn("share", F.col("est_polls") / F.col("total"))
        .where(F.col("share") >= threshold)
        .select("city", "est_polls", F.col("total").cast("long").alias("total"), "share")
    )


# Reference SQL (DuckDB, over the landed ``current_payloads`` table).
DUPLICATE_POLL_REPORT_SQL = """
SELECT poll_id, min(city) AS city, count(*) AS n_deliveries, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       count(DISTINCT (city, latitude, longitude, fetched_at, status, body, error)) = 1 AS same_content
FROM current_payloads GROUP BY poll_id HAVING count(*) > 1"""

POLL_HEAVY_HITTERS_SQL = """
WITH polls AS (SELECT poll_id, min(city) AS city FROM current_payloads GROUP BY poll_id),
per_city AS (SELECT city, count(*) AS est_polls FROM polls GROUP BY city),
total AS (SELECT sum(est_polls) AS total FROM per_city)
SELECT city, est_polls, CAST(total AS BIGINT) AS total, est_polls / total AS share
FROM per_city, total WHERE est_polls / total >= 0.05"""
