"""A store loaded from requests equals the batch operators over the matching recorded responses."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.operators import archive, live
from stratus.plans.initial_load import initial_load
from stratus.schemas import ARCHIVE_PAYLOAD_SCHEMA, CURRENT_PAYLOAD_SCHEMA, STORE_SCHEMA
from stratus.session import new_run_dir
from stratus.sources import replay, tables
from tests.compare import duckdb_result, rows_of

#: What a request plan over the city list gets from the recordings.
ANSWERED_ARCHIVE_SQL = """
SELECT p.* FROM archive_payloads p SEMI JOIN (SELECT DISTINCT city, latitude, longitude FROM cities) c USING (city, latitude, longitude)
WHERE start_date = greatest(date_trunc('month', start_date), DATE '2020-01-01')
  AND end_date = least(last_day(start_date), DATE '2025-07-03') AND start_date BETWEEN DATE '2020-01-01' AND DATE '2025-07-03'
QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude, kind, start_date, end_date ORDER BY fetched_at DESC, payload_id DESC) = 1"""
ANSWERED_POLLS_SQL = """
SELECT p.* FROM current_payloads p SEMI JOIN (SELECT DISTINCT city, latitude, longitude FROM cities) c USING (city, latitude, longitude)
WHERE fetched_at >= DATE '2025-07-04'
QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY fetched_at, landed_at, poll_id) = 1"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_store_equals_batch_operators(spark, data_root, folder):
    d, run, day = f"{data_root}/{folder}", new_run_dir(spark, "test-initial-load"), dt.date(2025, 7, 4)
    answer = lambda requests: replay.latest_answers(requests, tables.archive_payloads(spark, d), tables.current_payloads(spark, d), day)
    store = initial_load(spark, tables.cities(spark, d), answer, run, day)

    ids = [duckdb_result(d, sql) for sql in (ANSWERED_ARCHIVE_SQL, ANSWERED_POLLS_SQL)]
    payloads = tables.archive_payloads(spark, d).where(f"payload_id in ({','.join(map(str, ids[0]['payload_id']))})")
    first = spark.createDataFrame([(int(i), t.to_pydatetime()) for i, t in zip(ids[1]["poll_id"], ids[1]["landed_at"])], "poll_id bigint, landed_at timestamp_ntz")
    polls = tables.current_payloads(spark, d).join(first, ["poll_id", "landed_at"], "left_semi")
    want = live.merge_live(archive.history_refresh(spark.createDataFrame([], STORE_SCHEMA), payloads), polls)
    assert rows_of(store.toPandas(), 9) == rows_of(want.toPandas(), 9) != []

    landed = spark.read.parquet(f"{run}/landed")
    assert landed.count() == spark.read.parquet(f"{run}/requests").count()
    assert landed.where("status = 404 and body is null").count() == landed.where("answer_id is null").count()
    assert landed.where("error like '%appid=%' and error not like '%appid=***%'").count() == 0
    assert spark.read.parquet(f"{run}/star/commits").count() == 1


def test_bodies_move_once_to_their_requests(spark):
    at, day = dt.datetime(2025, 2, 1), dt.date(2025, 1, 1)
    # Made-up responses: one kept twice, and one of another place with the same id.
    row = lambda latitude, body: (7, "Lune", latitude, 2.0, "daily", day, day, at, 200, body, None)
    archive_payloads = spark.createDataFrame([row(1.0, "a"), row(1.0, "a"), row(3.0, "b")], ARCHIVE_PAYLOAD_SCHEMA)
    requests = spark.createDataFrame([("Lune", x, 2.0, "daily", day, day) for x in (1.0, 3.0, 5.0)],
                                     "city string, latitude double, longitude double, kind string, start_date date, end_date date")
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "-1")
    try:
        answers = replay.latest_answers(requests, archive_payloads, spark.createDataFrame([], CURRENT_PAYLOAD_SCHEMA), day)
        # One for the recordings and one for the requests.
        assert answers._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert sorted((r.latitude, r.status, r.body) for r in answers.collect()) == [(1.0, 200, "a"), (3.0, 200, "b"), (5.0, 404, None)]
    finally:
        spark.conf.set(key, before)
