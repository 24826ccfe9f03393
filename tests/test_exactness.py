"""Means are the nearest doubles, broken JSON is rejected, and a missing store is empty."""

from __future__ import annotations

import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stratus.functions import nearest_mean
from stratus.operators import archive, live
from stratus.plans import jobs
from stratus.sources import tables


def test_mean_is_the_nearest_double(spark):
    rows = [(g, round(((g * 37 + k * 91) % 1000) / 7, 1)) for g in range(300) for k in range(24)]
    got = spark.createDataFrame(rows, "g int, x double").groupBy("g").agg(nearest_mean("x").alias("m")).collect()
    for row in got:
        own = [Fraction(str(x)) for g, x in rows if g == row.g]
        assert row.m == float(sum(own) / len(own))


def test_mean_rounds_to_six_places_and_never_overflows(spark):
    groups = {1: [0.0000005, 0.0], 2: [-0.0000005, 0.0], 3: [500000000000.0] * 32, 4: [-1.25, float("nan"), None, 1e12], 5: [None]}
    rows = [(g, x) for g, values in groups.items() for x in values]
    got = spark.createDataFrame(rows, "g int, x double").groupBy("g").agg(nearest_mean("x").alias("m")).collect()
    assert {r.g: r.m for r in got} == {1: 0.0000005, 2: -0.0000005, 3: 500000000000.0, 4: -1.25, 5: None}


def test_missing_store_is_empty(spark, tmp_path):
    assert jobs.city_history_lookup(spark, str(tmp_path)).count() == 0
    (tmp_path / "broken.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        tables.read_store_or_empty(spark, str(tmp_path / "broken.parquet")).collect()


def test_text_after_the_json_is_rejected(spark):
    # Deliberately corrupted bodies, made up for the test.
    daily = '{"daily": {"time": ["2024-01-01"], "temperature_2m_min": [1.0], "temperature_2m_max": [2.0], "precipitation_sum": [0.0]}}'
    now = datetime.datetime(2024, 1, 2)
    rows = [(k, "A", 1.0, 1.0, "daily", now.date(), now.date(), now, 200, None, daily + tail) for k, tail in enumerate(("", " \n", " xyz"))]
    payloads = spark.createDataFrame(rows, "payload_id bigint, city string, latitude double, longitude double, kind string, start_date date, "
                                           "end_date date, fetched_at timestamp, status int, error string, body string")
    assert {r.payload_id: r.reason for r in archive.with_archive_checks(payloads).collect()} == {0: None, 1: None, 2: "bad_json"}
    polls = payloads.select(F.col("payload_id").alias("poll_id"), "city", "latitude", "longitude", "fetched_at",
                            F.col("fetched_at").alias("landed_at"), "status", "error", F.lit('{"main": {}} xyz').alias("body"))
    assert {r.reason for r in live.with_live_checks(polls).collect()} == {"bad_json"}
