"""End-to-end worked example and unit checks on small rows built here.

The payloads below are made up for the test: two cities, a few days of archive
data and a handful of live polls, chosen so that each rule of the job shows up
in the expected fact table.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratus.functions import city_from_file, round2, scrub_api_key, slug
from stratus.operators import archive, live, star
from stratus.schemas import ARCHIVE_PAYLOAD_SCHEMA, CURRENT_PAYLOAD_SCHEMA, STORE_SCHEMA

NY = ("New York", 40.71, -74.0)
DUBAI = ("Dubai", 25.2, 55.27)
T0 = dt.datetime(2024, 3, 5, 0, 0)


def _archive_rows():
    daily = {"daily": {"time": ["2024-02-28", "2024-02-29", "2024-03-01"],
                       "temperature_2m_min": [-1.0, 10.0, None],
                       "temperature_2m_max": [4.5, 10.25, 8.0],
                       "precipitation_sum": [0.0, 0.004, 2.5]}}
    hourly = {"hourly": {"time": ["2024-02-28T00:00", "2024-02-28T23:00", "2024-02-29T00:00", "2024-02-29T01:00",
                                  "2024-03-02T00:00"],
                         "relative_humidity_2m": [80, 85, 70, None, 50],
                         "pressure_msl": [1010.0, 1011.0, None, None, 1000.0],
                         "windspeed_10m": [10.0, 10.25, 5.0, 6.0, 1.0]}}
    start, end = dt.date(2024, 2, 28), dt.date(2024, 3, 2)
    return [
        (1, *NY, "daily", start, end, T0, 200, json.dumps(daily), None),
        (2, *NY, "hourly", start, end, T0, 200, json.dumps(hourly), None),
    ]


def _poll(poll_id, city, fetched, body, landed=None, status=200, error=None):
    return (poll_id, *city, fetched, landed or fetched + dt.timedelta(seconds=5), status,
            None if body is None else json.dumps(body), error)


def _current_rows():
    return [
        _poll(10, NY, dt.datetime(2024, 3, 1, 8), {"main": {"temp_min": 1, "temp_max": 2, "humidity": 99, "pressure": 999}, "wind": {"speed": 9}}),
        _poll(11, NY, dt.datetime(2024, 3, 2, 8), {"main": {"temp_min": 3, "temp_max": 6, "humidity": 60, "pressure": 1015}, "wind": {"speed": 4.12}}),
        _poll(12, NY, dt.datetime(2024, 3, 2, 20), {"main": {"temp_min": 7, "temp_max": 9, "humidity": 55, "pressure": 1016}, "wind": {"speed": 2}}),
        _poll(13, DUBAI, dt.datetime(2024, 3, 2, 8), {"main": {"temp_min": 24.96, "temp_max": 27, "humidity": 40, "pressure": 1008}, "wind": {"speed": 3.6}, "rain": {"1h": 0.25}}),
        _poll(14, DUBAI, dt.datetime(2024, 3, 3, 8), {"main": {"temp_min": 25, "temp_max": 28, "humidity": 41, "pressure": 1009}}),
    ]


@pytest.fixture
def payloads(spark):
    return spark.createDataFrame(_archive_rows(), ARCHIVE_PAYLOAD_SCHEMA)


@pytest.fixture
def polls(spark):
    return spark.createDataFrame(_current_rows(), CURRENT_PAYLOAD_SCHEMA)


def test_worked_example_fact_table(spark, payloads, polls):
    empty_store = spark.createDataFrame([], STORE_SCHEMA)
    refreshed = archive.history_refresh(empty_store, payloads)
    merged = live.merge_live(refreshed, polls)
    built = star.build_star(merged)
    dates = {r["obs_date"].isoformat(): r["date_id"] for r in built.dim_date.collect()}
    assert dates == {"2024-02-28": 1, "2024-02-29": 2, "2024-03-01": 3, "2024-03-02": 4}
    cities = {r["city"]: r["city_id"] for r in built.dim_city.collect()}
    assert cities == {"Dubai": 1, "New York": 2}
    got = [tuple(r) for r in built.fact.orderBy("id").collect()]
    expected = [
        (4, 1, 2, 24.96, 27.0, 25.98, 0.25, 40.0, 1008.0, 3.6, 1, 1),
        (1, 2, 1, -1.0, 4.5, 1.75, 0.0, 82.5, 1010.5, 10.12, 0, 2),
        (2, 2, 1, 10.0, 10.25, 10.12, 0.0, 70.0, 0.0, 5.5, 0, 3),
        (3, 2, 1, 0.0, 8.0, 4.0, 2.5, 0.0, 0.0, 0.0, 1, 4),
        (4, 2, 2, 3.0, 6.0, 4.5, 0.0, 60.0, 1015.0, 4.12, 0, 5),
    ]
    assert got == expected


def test_second_merge_adds_nothing(spark, polls):
    store = spark.createDataFrame([], STORE_SCHEMA)
    once = live.merge_live(store, polls)
    assert live.live_new_rows(polls, once).count() == 0
    assert once.count() == 3


def test_live_validation_reasons(spark):
    # Made-up polls for the test, one per failure kind; the API key is fake.
    rows = [
        _poll(1, NY, T0, None, status=401, error="401 for url: https://x.invalid/w?lat=1&appid=abc123&units=metric"),
        (2, *NY, T0, T0, 200, '{"main": {"temp_min": 1', None),
        _poll(3, NY, T0, {"main": {"temp_min": 1, "temp_max": 2, "humidity": 3}, "wind": {"speed": 1}}),
        _poll(4, NY, T0, {"main": {"temp_min": "x", "temp_max": 2, "humidity": 3, "pressure": 4}, "wind": {"speed": 1}}),
        _poll(5, NY, T0, {"main": {"temp_min": None, "temp_max": "20.5", "humidity": 3, "pressure": 4}, "wind": {"speed": 1}, "rain": None}),
        _poll(5, NY, T0, {"main": {"temp_min": None, "temp_max": "20.5", "humidity": 3, "pressure": 4}, "wind": {"speed": 1}, "rain": None}, landed=T0 + dt.timedelta(days=1)),
    ]
    polls = spark.createDataFrame(rows, CURRENT_PAYLOAD_SCHEMA)
    got = {r["poll_id"]: (r["reason"], r["error_scrubbed"]) for r in live.live_payload_validation(polls).collect()}
    assert got[1] == ("http_status", "401 for url: https://x.invalid/w?lat=1&appid=***&units=metric")
    assert got[2][0] == "bad_json"
    assert got[3][0] == "missing_field"
    assert got[4][0] == "bad_value"
    assert got[5][0] is None
    parsed = live.parse_current_payloads(polls).collect()
    assert len(parsed) == 1 and parsed[0]["temp_max"] == 20.5 and parsed[0]["temp_min"] is None
    assert parsed[0]["precipitation"] == 0.0
    assert parsed[0]["landed_at"] == T0 + dt.timedelta(seconds=5)


def test_archive_validation_reasons(spark):
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    good_hourly = {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "relative_humidity_2m": [1, 2],
                   "pressure_msl": [1, 2], "windspeed_10m": [1, None]}
    bodies = {
        1: ("daily", 500, None),
        2: ("daily", 200, '{"daily": {"time": ["2024-01-01"'),
        3: ("daily", 200, json.dumps({"other": {}})),
        4: ("daily", 200, json.dumps({"daily": {"temperature_2m_min": [1]}})),
        5: ("hourly", 200, json.dumps({"hourly": {k: v for k, v in good_hourly.items() if k != "pressure_msl"}})),
        6: ("daily", 200, json.dumps({"daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_min": [1]}})),
        7: ("daily", 200, json.dumps({"daily": {"time": ["2024-01-01", "2024-02-30"]}})),
        8: ("hourly", 200, json.dumps({"hourly": good_hourly})),
        9: ("daily", 200, json.dumps({"daily": {"time": ["2024-01-01", "2024-01-02"], "precipitation_sum": [0.1, None]}})),
    }
    rows = [(pid, *NY, kind, start, end, T0, status, body, None) for pid, (kind, status, body) in bodies.items()]
    df = spark.createDataFrame(rows, ARCHIVE_PAYLOAD_SCHEMA)
    got = {r["payload_id"]: r["reason"] for r in archive.archive_payload_validation(df).collect()}
    assert got == {1: "http_status", 2: "bad_json", 3: "missing_block", 4: "missing_time", 5: "missing_measure",
                   6: "ragged", 7: "bad_time", 8: None, 9: None}
    daily = archive.parse_daily_payloads(df).where(F.col("payload_id") == 9).orderBy("pos").collect()
    assert [(r["pos"], r["temp_min"], r["precipitation"]) for r in daily] == [(0, None, 0.1), (1, None, None)]


def test_rounding_and_names(spark):
    df = spark.createDataFrame(
        [(0.005, "New York"), (0.125, "saint-denis"), (1.015, "n'djamena"), (-0.004, "NATION_7")], "x double, c string"
    )
    out = df.select(
        round2("x").alias("r"),
        city_from_file(F.concat(F.lit("meteo_"), slug("c"), F.lit(".csv"))).alias("back"),
    ).collect()
    assert [r["r"] for r in out] == [0.0, 0.12, 1.01, 0.0]
    assert [r["back"] for r in out] == ["New York", "Saint-Denis", "N'Djamena", "Nation 7"]
    assert str(out[3]["r"]) == "0.0"


def test_scrub_leaves_null(spark):
    df = spark.createDataFrame([(None,), ("?appid=k&x=1",)], "e string")
    assert [r[0] for r in df.select(scrub_api_key("e")).collect()] == [None, "?appid=***&x=1"]


def test_fanout_and_unknown_source(spark):
    rows = [
        ("meteo_a.csv", dt.date(2024, 1, 1), 1.0, 2.0, 0.0, 50.0, 1000.0, 3.0, "A", "open-meteo", 1.0, 2.0),
        ("meteo_a.csv", dt.date(2024, 1, 2), 1.0, 2.0, 0.0, 50.0, 1000.0, 3.0, "A", "openweather", 1.5, 2.5),
        ("meteo_a.csv", dt.date(2024, 1, 5), 1.0, 2.0, 0.0, 50.0, 1000.0, 3.0, "A", "other", 1.0, 2.0),
    ]
    store = spark.createDataFrame(rows, STORE_SCHEMA)
    built = star.build_star(store)
    assert built.dim_city.count() == 2
    assert built.fact.count() == 4
    assert sorted(r["date_id"] for r in built.dim_date.collect()) == [1, 2, 3]
    ids = sorted(r["id"] for r in built.fact.collect())
    assert ids == [1, 2, 3, 4]
    report = star.fact_fanout_report(built.observations).collect()[0]
    assert (report["n_obs"], report["n_pairs"], report["n_unknown_source"], report["n_facts"], report["extra_facts"]) == (3, 2, 1, 4, 2)
