"""Differing copies, stopped batches, odd CSV files and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.operators import live
from stratus.schemas import CURRENT_PAYLOAD_SCHEMA, STORE_COLUMNS
from stratus.sources import tables
from stratus.sources.csv_history import read_history_csv_dir

# Made-up poll body for these tests.
BODY = '{"main": {"temp_min": %s, "temp_max": 9, "humidity": 50, "pressure": 1000}, "wind": {"speed": 1}}'


def _polls(spark, rows):
    day = dt.datetime(2025, 7, 1, 8)
    values = [
        {"poll_id": i, "city": "Lune", "latitude": 1.0, "longitude": 2.0, "fetched_at": day,
         "landed_at": day + dt.timedelta(hours=h), "status": 200, "body": body, "error": None}
        for i, h, body in rows
    ]
    names = CURRENT_PAYLOAD_SCHEMA.names
    return spark.createDataFrame([tuple(v[n] for n in names) for v in values], CURRENT_PAYLOAD_SCHEMA)


def test_a_poll_counts_as_its_first_delivery(spark):
    polls = _polls(spark, [(1, 1, "{broken"), (1, 2, BODY % 3), (2, 3, BODY % 4), (2, 4, BODY % 5)])
    rows = live.live_new_rows(polls, spark.createDataFrame([], tables.STORE_SCHEMA)).collect()
    assert [(r["poll_id"], r["temperature_2m_min"]) for r in rows] == [(2, 4.0)]


def test_csv_files_with_absent_and_many_columns(spark, tmp_path):
    (tmp_path / "meteo_a+b.csv").write_text('time,ville,temperature_2m_min\n2025-01-01,"A ""x"", B",1.5\n')
    extra = [f"x{i}" for i in range(20)]
    (tmp_path / "meteo_c.csv").write_text(f"time,{','.join(extra)},pressure\n2025-01-02,{','.join('7' * 20)},1000\n")
    rows = {r["file_name"]: r for r in read_history_csv_dir(spark, str(tmp_path)).collect()}
    assert set(rows["meteo_c.csv"].asDict()) == set(STORE_COLUMNS)
    assert (rows["meteo_a+b.csv"]["ville"], rows["meteo_a+b.csv"]["pressure"]) == ('A "x", B', None)
    assert (rows["meteo_c.csv"]["pressure"], rows["meteo_c.csv"]["ville"]) == (1000.0, None)
