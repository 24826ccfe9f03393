"""Archive jobs leave the parsed arrays where they are and combine days before they shuffle."""

from __future__ import annotations

import json
from datetime import date, datetime

from stratus.operators import archive
from stratus.schemas import ARCHIVE_PAYLOAD_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _hourly(payload_id, city, times, day=1):
    """A made-up hourly response; every third humidity is missing."""
    block = {"time": times, "relative_humidity_2m": [None if i % 3 == 2 else 50.0 for i in range(len(times))],
             "pressure_msl": [1000.0] * len(times), "windspeed_10m": [5.0] * len(times)}
    values = {"payload_id": payload_id, "city": city, "latitude": 1.0, "longitude": 2.0, "kind": "hourly", "start_date": date(2024, 1, day),
              "end_date": date(2024, 1, 31), "fetched_at": datetime(2024, 2, 1, payload_id), "status": 200, "body": json.dumps({"hourly": block})}
    return tuple(values.get(f.name) for f in ARCHIVE_PAYLOAD_SCHEMA.fields)


def test_winners_are_found_without_shuffling_arrays(spark):
    times = ["2024-01-01T00:00", "2024-01-01T01:00"]
    payloads = spark.createDataFrame([_hourly(1, "A", times), _hourly(2, "A", times), _hourly(3, "B", times)], ARCHIVE_PAYLOAD_SCHEMA)
    parsed = archive.parsed_archive(payloads)
    won = archive.of_winners(parsed, archive.latest_from_checked(parsed).checkpoint(), "hourly")
    assert "Exchange hashpartitioning" not in _plan(won)
    assert sorted(r.payload_id for r in won.collect()) == [2, 3]


def test_coverage_counts_repeated_and_half_hours_once(spark):
    times = ["2024-01-01T00:00", "2024-01-01T00:30", "2024-01-01T01:00"]
    payloads = spark.createDataFrame([_hourly(1, "A", times), _hourly(2, "A", times[::-1], day=2)], ARCHIVE_PAYLOAD_SCHEMA)
    coverage = archive.hourly_coverage(payloads)
    assert "Expand" not in _plan(coverage)
    assert [tuple(r) for r in coverage.collect()] == [("A", date(2024, 1, 1), 6, 3, 3, 2, 0, 0)]


def test_hours_are_laid_out_in_generated_code(spark, tmp_path):
    times = ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-02T00:00"]
    checked = archive.with_archive_checks(spark.createDataFrame([_hourly(1, "A", times)], ARCHIVE_PAYLOAD_SCHEMA))
    checked.drop("body").write.parquet(str(tmp_path / "checked"))
    means = archive.hourly_means(archive.hourly_rows(spark.read.parquet(str(tmp_path / "checked"))))
    rows = sorted(tuple(r) for r in means.collect())
    assert rows == [("A", date(2024, 1, 1), 50.0, 1000.0, 5.0, 2), ("A", date(2024, 1, 2), None, 1000.0, 5.0, 1)]
    plan = means._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    assert "Generate posexplode" in plan


def test_only_full_and_existing_hours_are_accepted(spark):
    # Times made up for the test; most are broken on purpose.
    good = ["2024-02-29T23:59", "2000-02-29T00:00", "9999-12-31T00:00"]
    bad = ["2023-02-29T00:00", "1900-02-29T00:00", "2024-01-01T24:00", "2024-01-01T00:60", "2024-13-01T00:00", "2024-01-01 00:00", "2024-01-01T00:0Z",
           "2024-01-01T00:0 ", "2024-1-01T00:00:0", "2024-01-01T00:00\n", " 2024-01-01T00:00", "2024-01-01T00:00:00", "2024-01-01", "", None]
    payloads = [_hourly(i % 24, str(i), ["2024-01-01T00:00", t]) for i, t in enumerate(good + bad)]
    checked = archive.archive_payload_validation(spark.createDataFrame(payloads, ARCHIVE_PAYLOAD_SCHEMA)).collect()
    assert {int(r.city) for r in checked if r.accepted} == set(range(len(good)))
    assert {r.reason for r in checked} == {None, "bad_time"}
