"""Refreshes that empty partitions or overlap, stopped compactions, and polls beside archive hours."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratus.operators import archive, comparison, live
from stratus.schemas import ARCHIVE_PAYLOAD_SCHEMA, STORE_SCHEMA
from stratus.session import new_run_dir
from stratus.sources import tables
from tests.compare import duckdb_result, rows_of

DAY = dt.date(2025, 3, 1)


def response(payload_id, kind, first, last, value, days=None, end=""):
    """A made-up archive response for days ``first`` to ``last`` of March 2025 with one value everywhere."""
    dates = [DAY.replace(day=d).isoformat() for d in (range(first, last + 1) if days is None else days)]
    names = archive.ARCHIVE_ARRAYS[kind]
    times = dates if kind == "daily" else [f"{d}T00:00" for d in dates]
    body = json.dumps({kind: {"time": times, **{n: [float(value)] * len(dates) for n in names}}}) + end
    fetched = dt.datetime(2025, 4, 1) + dt.timedelta(hours=payload_id)
    return (payload_id, "Lune", 1.0, 2.0, kind, DAY.replace(day=first), DAY.replace(day=last), fetched, 200, body, None)


def same_rows(a, b):
    return rows_of(a.toPandas(), 9) == rows_of(b.toPandas(), 9)


def test_text_after_the_object_is_bad_json(spark):
    # Made-up broken endings of an otherwise good body.
    ends = ["", " \n", " xyz}", "}", "]", ",{}", "],[{}", "],{}", " {}", "/**/}"]
    payloads = spark.createDataFrame([response(i, "daily", 1, 2, 1, end=e) for i, e in enumerate(ends)], ARCHIVE_PAYLOAD_SCHEMA)
    reasons = {r.payload_id: r.reason for r in archive.archive_payload_validation(payloads).collect()}
    assert reasons == {i: None if i < 2 else "bad_json" for i in range(len(ends))}


def test_nearest_archive_hours_match_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    polls, payloads = tables.current_payloads(spark, d), tables.archive_payloads(spark, d)
    # Made up: all polls of 23 to 27 June move to the half hour, so that ties occur.
    half = F.expr("make_timestamp_ntz(year(fetched_at), month(fetched_at), day(fetched_at), hour(fetched_at), 30, 0)")
    polls = polls.withColumn("fetched_at", F.when(F.day("fetched_at").between(23, 27), half).otherwise(F.col("fetched_at")))
    run = new_run_dir(spark, "test-nearest")
    live.parse_current_payloads(polls).coalesce(1).write.parquet(f"{run}/readings")
    winners = archive.latest_archive_payloads(payloads).select("payload_id")
    archive.parse_hourly_payloads(payloads).join(winners, "payload_id", "left_semi").coalesce(1).write.parquet(f"{run}/hours")
    root = "/" + run.removeprefix("file:").lstrip("/")
    want = duckdb_result(d, f"""
        SELECT r.poll_id, r.city, r.fetched_at, h.observed_at, r.humidity, h.humidity AS archive_humidity, r.pressure,
               h.pressure AS archive_pressure, r.wind_speed * 3.6 AS wind_kmh, h.wind_speed AS archive_wind_kmh
        FROM '{root}/readings/*.parquet' r LEFT JOIN (SELECT * FROM '{root}/hours/*.parquet'
             WHERE humidity IS NOT NULL AND pressure IS NOT NULL AND wind_speed IS NOT NULL) h
          ON r.city = h.city AND h.observed_at BETWEEN r.fetched_at - INTERVAL 3 HOUR AND r.fetched_at + INTERVAL 3 HOUR
        QUALIFY row_number() OVER (PARTITION BY r.poll_id ORDER BY abs(epoch_us(h.observed_at) - epoch_us(r.fetched_at)) NULLS LAST,
                                   h.observed_at, h.payload_id, h.pos) = 1""")
    got = comparison.polls_against_archive_hours(polls, payloads).toPandas()
    assert rows_of(got, 9) == rows_of(want, 9) and got["observed_at"].notna().sum() > 100
