"""Archive side of the job: request plan, payload checks, winners, parsing, refresh.

Landed archive responses carry one JSON body of parallel arrays per calendar
month window. Everything here stays in Spark SQL functions: the body is parsed
once with ``from_json`` into typed arrays, checks are array expressions, and
rows are produced with ``inline`` over a zipped array. Winners are picked with
an aggregate of ``max(struct(...))``, which combines map-side, so a window that
was fetched many times never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import json_object, keep_when, slug, store_slug
from stratus.schemas import (
    ARCHIVE_ARRAY_TO_MEASURE,
    ARCHIVE_ARRAYS,
    ARCHIVE_SOURCE,
    STORE_COLUMNS,
)
from stratus.session import write_once

# History span requested by the daily job, both ends inclusive.
HISTORY_START = dt.date(2020, 1, 1)
HISTORY_END = dt.date(2025, 7, 3)
KINDS = ("daily", "hourly")

WINDOW_KEYS = ["city", "kind", "start_date", "end_date"]
DAILY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HOURLY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def _block_ddl(kind: str) -> str:
    arrays = ", ".join(f"{name}: array<double>" for name in ARCHIVE_ARRAYS[kind])
    return f"struct<time: array<string>, {arrays}>"


# One schema for both kinds; only the block named by ``kind`` is used.
BODY_DDL = f"struct<daily: {_block_ddl('daily')}, hourly: {_block_ddl('hourly')}>"


# ---------------------------------------------------------------------------
# Request plan
# ---------------------------------------------------------------------------


def archive_request_plan(cities: DataFrame, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END) -> DataFrame:
    """One archive request per distinct city location, kind and calendar-month window.

    Windows are clipped to ``[start, end]``; for each location and kind they are
    disjoint and cover every date of the span once.
    """
    months = F.sequence(F.trunc(F.lit(start), "MM"), F.lit(end), F.expr("interval 1 month"))
    locations = cities.select("city", "latitude", "longitude").distinct()
    return (
        locations.select(
            "city",
            "latitude",
            "longitude",
            F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"),
            F.explode(months).alias("month"),
        )
        .select(
            "city",
            "latitude",
            "longitude",
            "kind",
            F.greatest(F.col("month"), F.lit(start)).alias("start_date"),
            F.least(F.last_day("month"), F.lit(end)).alias("end_date"),
        )
        .withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))
    )


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------


def _normalised(block: F.Column, kind: str) -> F.Column:
    """The block as ``struct<time, m0, m1, m2>``, measures in kind order."""
    arrays = ARCHIVE_ARRAYS[kind]
    return F.when(
        block.isNotNull(),
        F.struct(block["time"].alias("time"), *[block[a].alias(f"m{i}") for i, a in enumerate(arrays)]),
    )


def _block(parsed: F.Column, kind: F.Column) -> F.Column:
    return F.when(kind == "daily", _normalised(parsed["daily"], "daily")).when(
        kind == "hourly", _normalised(parsed["hourly"], "hourly")
    )


def _array(block: F.Column, kind: F.Column, position: int) -> F.Column:
    """The ``position``-th measure array of the normalised block."""
    return block[f"m{position}"]


def _valid_times(kind: F.Column, time: F.Column) -> F.Column:
    """True when every element is a date (daily) or a date and minute (hourly) that exists, written in full."""
    days = F.forall(time, lambda x: x.isNotNull() & x.rlike(DAILY_TIME) & F.try_to_date(x, "yyyy-MM-dd").isNotNull())
    # A cast is much cheaper than a parse by format, but takes other spellings too; the pattern rules these out.
    exist = F.forall(time.try_cast("array<timestamp_ntz>"), lambda t: t.isNotNull())
    hours = exist & F.forall(time, lambda x: x.rlike(HOURLY_TIME))
    return F.when(kind == "daily", days).otherwise(hours)


def with_archive_checks(payloads: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason``, ``n_elements`` and the parsed ``block`` to each payload.

    ``reason`` is the first failing check, in order: http_status, bad_json,
    missing_block, missing_time, missing_measure (hourly only), ragged,
    bad_time. JSON nulls inside arrays are allowed, and an absent daily measure
    array is allowed.
    """
    kind = F.col("kind")
    # The body is parsed behind inline(): the optimizer cannot copy the parser into every use.
    parsed = F.struct(json_object("body", BODY_DDL).alias("_parsed"))
    df = payloads.select("*", F.inline(F.array(parsed))).withColumn("block", _block(F.col("_parsed"), kind))
    block = F.col("block")
    time = block["time"]
    arrays = [_array(block, kind, i) for i in range(3)]
    missing_measure = (kind == "hourly") & F.exists(F.array(*arrays), lambda a: a.isNull())
    ragged = F.exists(
        F.array(*arrays), lambda a: a.isNotNull() & (F.size(a) != F.size(time))
    )
    bad_time = ~_valid_times(kind, time)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(F.col("_parsed").isNull(), F.lit("bad_json"))
        .when(block.isNull(), F.lit("missing_block"))
        .when(time.isNull(), F.lit("missing_time"))
        .when(missing_measure, F.lit("missing_measure"))
        .when(ragged, F.lit("ragged"))
        .when(bad_time, F.lit("bad_time"))
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("n_elements", F.when(time.isNotNull(), F.size(time)).cast("int"))
        .drop("_parsed")
    )


def parsed_archive(payloads: DataFrame) -> DataFrame:
    """All responses, checked and parsed once: a written table with the arrays of accepted ones and no JSON text."""
    checked = with_archive_checks(payloads).drop("body", "error")
    return write_once(checked.withColumn("block", F.when(F.col("accepted"), F.col("block"))), "parsed-archive")


def archive_payload_validation(payloads: DataFrame) -> DataFrame:
    """One row per landed archive response: accepted or the first failing check."""
    return with_archive_checks(payloads).select(
        "payload_id",
        "city",
        "kind",
        "start_date",
        "end_date",
        "fetched_at",
        "status",
        "accepted",
        "reason",
        "n_elements",
    )


def archive_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine table of rejected archive responses, without body or error text."""
    return archive_payload_validation(payloads).where(~F.col("accepted"))


# ---------------------------------------------------------------------------
# Winners
# ---------------------------------------------------------------------------


def latest_archive_payloads(payloads: DataFrame) -> DataFrame:
    """Most recent accepted response per (city, kind, start_date, end_date).

    The winner has the latest ``fetched_at``, ties going to the larger
    ``payload_id``; ``n_accepted`` and ``n_fetched`` count the group's
    accepted and landed responses.
    """
    return latest_from_checked(archive_payload_validation_with_coords(payloads))


def latest_from_checked(checked: DataFrame) -> DataFrame:
    """Winners from already validated payload metadata (see :func:`latest_archive_payloads`)."""
    winner = F.max(
        F.when(
            F.col("accepted"),
            F.struct("fetched_at", "payload_id", "latitude", "longitude"),
        )
    )
    return (
        checked.groupBy(*WINDOW_KEYS)
        .agg(
            winner.alias("w"),
            F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
            F.count(F.lit(1)).alias("n_fetched"),
        )
        .where(F.col("w").isNotNull())
        .select(
            *WINDOW_KEYS,
            F.col("w.payload_id").alias("payload_id"),
            F.col("w.latitude").alias("latitude"),
            F.col("w.longitude").alias("longitude"),
            F.col("w.fetched_at").alias("fetched_at"),
            "n_accepted",
            "n_fetched",
        )
    )


def archive_payload_validation_with_coords(payloads: DataFrame) -> DataFrame:
    return with_archive_checks(payloads).select(
        "payload_id", *WINDOW_KEYS, "latitude", "longitude", "fetched_at", "status", "accepted", "reason"
    )


# ---------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------


def _zipped_rows(checked: DataFrame, kind: str, time_col: F.Column, names: list[str]) -> DataFrame:
    place, block = ["payload_id", "city", "latitude", "longitude"], F.col("block")
    times = F.when(F.col("accepted") & (F.col("kind") == kind), block["time"])
    # Measures are looked up by position: building a struct for each element costs several times more.
    measures = [F.get(block[f"m{k}"], F.col("pos")).alias(n) for k, n in enumerate(names)]
    rows = checked.select(*place, "block", F.posexplode(times).alias("pos", "_t"))
    return rows.select(*place, "pos", time_col.alias("_t"), *measures)


def parse_daily_payloads(payloads: DataFrame) -> DataFrame:
    """One row per day of every accepted daily response, arrays zipped by position."""
    return daily_rows(with_archive_checks(payloads.where(F.col("kind") == "daily")))


def daily_rows(checked: DataFrame) -> DataFrame:
    """The days of checked and parsed daily responses."""
    names = ["temp_min", "temp_max", "precipitation"]
    rows = _zipped_rows(checked, "daily", F.col("_t").try_cast("date"), names)
    return rows.select(
        "payload_id", F.col("pos").cast("int"), "city", "latitude", "longitude",
        F.col("_t").alias("obs_date"), *names,
    )


def parse_hourly_payloads(payloads: DataFrame) -> DataFrame:
    """One row per hour of every accepted hourly response, arrays zipped by position."""
    return hourly_rows(with_archive_checks(payloads.where(F.col("kind") == "hourly")))


def hourly_rows(checked: DataFrame) -> DataFrame:
    """The hours of checked and parsed hourly responses."""
    names = ["humidity", "pressure", "wind_speed"]
    rows = _zipped_rows(checked, "hourly", F.col("_t").try_cast("timestamp_ntz"), names)
    return rows.select(
        "payload_id", F.col("pos").cast("int"), "city", "latitude", "longitude",
        F.col("_t").alias("observed_at"), *names,
    )


def winning_hourly_rows(payloads: DataFrame) -> DataFrame:
    """Parsed hourly rows of the winning hourly responses only."""
    parsed = parsed_archive(payloads.where(F.col("kind") == "hourly"))
    return hourly_rows(of_winners(parsed, latest_from_checked(parsed), "hourly"))


def of_winners(parsed: DataFrame, winners: DataFrame, kind: str) -> DataFrame:
    """The accepted responses of one ``kind`` among ``parsed`` that ``winners`` names.

    Most responses win, so the short list of the others is written and looked
    up; the parsed arrays need not be shuffled for that.
    """
    accepted = parsed.where(F.col("accepted") & (F.col("kind") == kind) & F.col("payload_id").isNotNull())
    others = accepted.select("payload_id").join(winners.select("payload_id"), "payload_id", "left_anti").distinct()
    return accepted.join(write_once(others, "superseded-responses"), "payload_id", "left_anti")


# ---------------------------------------------------------------------------
# Daily rollup and refreshed history
# ---------------------------------------------------------------------------


def hourly_means(hourly_rows: DataFrame) -> DataFrame:
    """UTC-day means of humidity, pressure and wind per city from parsed hourly rows.

    Means skip NULLs and are computed from exact decimal sums; ``n_hours``
    counts rows, NULLs included.
    """
    from stratus.functions import nearest_mean

    return (
        hourly_rows.withColumn("obs_date", F.to_date("observed_at"))
        .groupBy("city", "obs_date")
        .agg(
            nearest_mean("humidity").alias("humidity"),
            nearest_mean("pressure").alias("pressure"),
            nearest_mean("wind_speed").alias("wind_speed"),
            F.count(F.lit(1)).alias("n_hours"),
        )
    )


def hourly_to_daily_means(payloads: DataFrame) -> DataFrame:
    """UTC-day means of the winning hourly responses, per city and date."""
    return hourly_means(winning_hourly_rows(payloads))


def contributing_windows(winners: DataFrame) -> DataFrame:
    """Daily winners whose window also has an hourly winner.

    Columns: city, start_date, end_date, payload_id (the daily winner).
    """
    keys = ["city", "start_date", "end_date"]
    daily = winners.where(F.col("kind") == "daily").select(*keys, "payload_id")
    hourly = winners.where(F.col("kind") == "hourly").select(*keys)
    return daily.join(hourly, keys, "left_semi")


def daily_history_from(parsed: DataFrame, winners: DataFrame) -> DataFrame:
    """Refreshed archive history (see :func:`daily_history`) of parsed responses and their winners."""
    means = hourly_means(hourly_rows(of_winners(parsed, winners.where(F.col("kind") == "hourly"), "hourly")))
    days = daily_rows(of_winners(parsed, contributing_windows(winners), "daily"))
    return (
        days.join(means.drop("n_hours"), ["city", "obs_date"], "left")
        .select(
            "city",
            "latitude",
            "longitude",
            "obs_date",
            "temp_min",
            "temp_max",
            "precipitation",
            "humidity",
            "pressure",
            "wind_speed",
            F.lit(ARCHIVE_SOURCE).alias("source"),
        )
    )


def daily_history(payloads: DataFrame) -> DataFrame:
    """Refreshed archive history: one row per day of each contributing daily winner.

    A window contributes only when it has a winner of both kinds. Hourly means
    of the same city and date fill humidity, pressure and wind (NULL when the
    day has no hourly rows); days found only in hourly data are dropped. Each
    body is parsed once.
    """
    parsed = parsed_archive(payloads)
    return daily_history_from(parsed, latest_from_checked(parsed))


def history_rows_as_store(history: DataFrame) -> DataFrame:
    """Daily history rows in store layout (``meteo_<slug>.csv`` files)."""
    return history.select(
        F.concat(F.lit("meteo_"), slug("city"), F.lit(".csv")).alias("file_name"),
        F.col("obs_date").alias("time"),
        F.col("temp_min").alias("temperature_2m_min"),
        F.col("temp_max").alias("temperature_2m_max"),
        F.col("precipitation").alias("precipitation_sum"),
        "humidity",
        "pressure",
        "wind_speed",
        F.col("city").alias("ville"),
        "source",
        "latitude",
        "longitude",
    )


def covered_dates(windows: DataFrame) -> DataFrame:
    """(slug, time) for every date inside a contributing window."""
    return windows.select(
        slug("city").alias("_slug"),
        F.explode(F.sequence("start_date", "end_date")).alias("_time"),
    ).distinct()


def replace_windows(store: DataFrame, windows: DataFrame, history: DataFrame) -> DataFrame:
    """Drop archive rows of ``store`` inside ``windows`` and add ``history`` rows.

    Live rows, unknown sources, NaN, NULL and repeated rows outside the
    refreshed windows are kept unchanged.
    """
    covered = covered_dates(windows)
    keyed = store.withColumn("_store_slug", store_slug("file_name"))
    kept = keyed.join(
        covered,
        (keyed["_store_slug"] == covered["_slug"])
        & (keyed["time"] == covered["_time"])
        & (keyed["source"] == F.lit(ARCHIVE_SOURCE)),
        "left_anti",
    ).select(*STORE_COLUMNS)
    return kept.unionByName(history_rows_as_store(history))


def history_refresh(store: DataFrame, payloads: DataFrame) -> DataFrame:
    """The store with every refreshed archive window replaced by its new daily history."""
    parsed = parsed_archive(payloads)
    winners = latest_from_checked(parsed)
    return replace_windows(store, contributing_windows(winners), daily_history_from(parsed, winners))


# ---------------------------------------------------------------------------
# Reports over the archive
# ---------------------------------------------------------------------------


def missing_archive_windows(plan: DataFrame, payloads: DataFrame) -> DataFrame:
    """Planned requests with no accepted response, with their attempts and last attempt."""
    checked = archive_payload_validation(payloads)
    attempts = checked.groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("accepted"), 1)).alias("_n_ok"),
        F.max(F.struct("fetched_at", "payload_id", "status", "reason")).alias("_last"),
    )
    joined = plan.join(attempts, WINDOW_KEYS, "left")
    return joined.where(F.coalesce(F.col("_n_ok"), F.lit(0)) == 0).select(
        "city",
        "latitude",
        "longitude",
        "kind",
        "start_date",
        "end_date",
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long").alias("n_attempts"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.reason").alias("last_reason"),
    )


def hourly_coverage(payloads: DataFrame) -> DataFrame:
    """City days whose winning hourly data has fewer than 24 complete hours."""
    at = F.col("observed_at")
    rows = winning_hourly_rows(payloads).withColumn("obs_date", F.to_date(at)).withColumn("_minute", F.minute(at))
    complete = F.col("humidity").isNotNull() & F.col("pressure").isNotNull() & F.col("wind_speed").isNotNull()
    # Times are whole minutes: one bit per hour tells those with the same minute apart, and days combine before the shuffle.
    bit = F.expr("shiftleft(1, hour(observed_at))")
    distinct = lambda bits: F.coalesce(F.sum(F.bit_count(bits)), F.lit(0)).cast("long")
    missing = {f"missing_{name}": column for name, column in (("humidity", "humidity"), ("pressure", "pressure"), ("wind", "wind_speed"))}
    return (
        rows.groupBy("city", "obs_date", "_minute")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.bit_or(bit).alias("_hours"),
            F.bit_or(F.when(complete, bit)).alias("_complete"),
            *[F.count(F.when(F.col(column).isNull(), 1)).alias(name) for name, column in missing.items()],
        )
        .groupBy("city", "obs_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            distinct("_hours").alias("n_hours"),
            distinct("_complete").alias("n_complete"),
            *[F.sum(name).alias(name) for name in missing],
        )
        .where(F.col("n_complete") < 24)
    )


def diurnal_hourly_profile(payloads: DataFrame) -> DataFrame:
    """Each city's average day: mean humidity, pressure and wind per UTC hour."""
    from stratus.functions import nearest_mean

    return (
        winning_hourly_rows(payloads)
        .withColumn("hour", F.hour("observed_at").cast("int"))
        .groupBy("city", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            nearest_mean("humidity").alias("mean_humidity"),
            nearest_mean("pressure").alias("mean_pressure"),
            nearest_mean("wind_speed").alias("mean_wind"),
        )
    )


def approx_hourly_wind_quantiles(payloads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile hourly wind per city (rank error about 1/accuracy)."""
    q = F.percentile_approx("wind_speed", [0.5, 0.95, 0.99], accuracy)
    return (
        winning_hourly_rows(payloads)
        .where(F.col("wind_speed").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def archive_revision_diff(payloads: DataFrame) -> DataFrame:
    """Values revised between the first and the latest accepted fetch of each window.

    Elements are matched by equal time text; an absent array counts as all NULL.
    """
    checked = with_archive_checks(payloads)
    accepted = keep_when(checked, F.col("accepted"), [*WINDOW_KEYS, "payload_id", "fetched_at", "block"])
    groups = (
        accepted.groupBy(*WINDOW_KEYS)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.struct("fetched_at", "payload_id")).alias("_old"),
            F.max(F.struct("fetched_at", "payload_id")).alias("_new"),
        )
        .where(F.col("_n") >= 2)
        .select(*WINDOW_KEYS, F.col("_old.payload_id").alias("old_payload_id"), F.col("_new.payload_id").alias("new_payload_id"))
    )

    def elements(side: str) -> DataFrame:
        ids = groups.select(*WINDOW_KEYS, F.col(f"{side}_payload_id").alias("payload_id"))
        picked = accepted.join(ids, [*WINDOW_KEYS, "payload_id"], "left_semi")
        block = F.col("block")
        kind = F.col("kind")
        zipped = F.transform(
            block["time"],
            lambda t, i: F.struct(
                t.alias("_t"),
                *[F.get(_array(block, kind, k), i).alias(f"v{k}") for k in range(3)],
            ),
        )
        return picked.select(*WINDOW_KEYS, F.inline(zipped)).select(
            *WINDOW_KEYS, "_t", *[F.col(f"v{k}").alias(f"{side}{k}") for k in range(3)]
        )

    matched = elements("old").join(elements("new"), [*WINDOW_KEYS, "_t"], "inner")
    measure_name = [
        F.when(F.col("kind") == "daily", F.lit(ARCHIVE_ARRAYS["daily"][k])).otherwise(F.lit(ARCHIVE_ARRAYS["hourly"][k]))
        for k in range(3)
    ]
    per_measure = matched.select(
        *WINDOW_KEYS,
        F.inline(
            F.array(
                *[
                    F.struct(measure_name[k].alias("measure"), F.col(f"old{k}").alias("o"), F.col(f"new{k}").alias("n"))
                    for k in range(3)
                ]
            )
        ),
    )
    changed = ~F.col("o").eqNullSafe(F.col("n"))
    stats = per_measure.groupBy(*WINDOW_KEYS, "measure").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.count(F.when(changed, 1)).alias("n_changed"),
        F.max(F.abs(F.col("n") - F.col("o"))).alias("max_abs_change"),
    )
    all_measures = groups.select(
        *WINDOW_KEYS,
        "old_payload_id",
        "new_payload_id",
        F.explode(
            F.when(F.col("kind") == "daily", F.array(*[F.lit(m) for m in ARCHIVE_ARRAYS["daily"]])).otherwise(
                F.array(*[F.lit(m) for m in ARCHIVE_ARRAYS["hourly"]])
            )
        ).alias("measure"),
    )
    return all_measures.join(stats, [*WINDOW_KEYS, "measure"], "left").select(
        *WINDOW_KEYS,
        "measure",
        "old_payload_id",
        "new_payload_id",
        F.coalesce(F.col("n_matched"), F.lit(0)).cast("long").alias("n_matched"),
        F.coalesce(F.col("n_changed"), F.lit(0)).cast("long").alias("n_changed"),
        "max_abs_change",
    )


__all__ = [
    "ARCHIVE_ARRAY_TO_MEASURE",
    "archive_payload_validation",
    "archive_rejects",
    "archive_request_plan",
    "archive_revision_diff",
    "approx_hourly_wind_quantiles",
    "contributing_windows",
    "daily_history",
    "diurnal_hourly_profile",
    "history_refresh",
    "hourly_coverage",
    "hourly_to_daily_means",
    "latest_archive_payloads",
    "missing_archive_windows",
    "parse_daily_payloads",
    "parse_hourly_payloads",
    "replace_windows",
]


# Reference SQL (DuckDB, over the landed ``cities`` table).
ARCHIVE_REQUEST_PLAN_SQL = """
WITH loc AS (SELECT DISTINCT city, latitude, longitude FROM cities),
months AS (SELECT CAST(m AS DATE) AS month
           FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS m)),
w AS (
  SELECT city, latitude, longitude, kind,
         greatest(month, DATE '2020-01-01') AS start_date,
         least(CAST(last_day(month) AS DATE), DATE '2025-07-03') AS end_date
  FROM loc, months, (VALUES ('daily'), ('hourly')) AS k(kind)
)
SELECT *, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS days FROM w"""
