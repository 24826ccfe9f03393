"""A fetch that is stopped sends no logged attempt again and keeps to pauses and budgets."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from stratus.session import new_run_dir
from stratus.sources import replay, tables
from stratus.sources.fetch import answer_batches, fetch_payloads, fetch_requests
from stratus.sources.fetch_log import fetch_with_log, settled_answers
from tests.compare import duckdb_result

DAY = dt.date(2025, 7, 4)


def test_stopped_fetch_goes_on_where_it_ended(spark, data_root):
    d, log_path = f"{data_root}/sf0.01", f"{new_run_dir(spark, 'test-fetch')}/log"
    requests = fetch_requests(tables.cities(spark, d), poll_date=DAY)
    answer = lambda due: replay.numbered_answers(due, tables.archive_payloads(spark, d), tables.current_payloads(spark, d), DAY)
    start, half = dt.datetime(2025, 7, 4), requests.count() // 2
    assert fetch_with_log(spark, requests, answer, log_path, start, per_minute=50, run_limit=half).count() == half
    log = fetch_with_log(spark, requests, answer, log_path, start, per_minute=50).collect()
    assert max(Counter((r.kind == "current", r.sent_at.replace(second=0, microsecond=0)) for r in log).values()) <= 50

    recorded = defaultdict(list)
    for r in duckdb_result(d, "SELECT * FROM archive_payloads ORDER BY fetched_at, payload_id").itertuples():
        recorded[r.city, r.latitude, r.longitude, r.kind, r.start_date.date(), r.end_date.date()].append((r.status, r.payload_id))
    for r in duckdb_result(d, "SELECT * FROM current_payloads WHERE fetched_at >= DATE '2025-07-04' ORDER BY fetched_at, landed_at, poll_id, status").itertuples():
        recorded[r.city, r.latitude, r.longitude, "current", DAY, DAY].append((r.status, r.poll_id))
    tries = defaultdict(list)
    for r in sorted(log, key=lambda r: r.attempt):
        tries[r[:6]].append(r)
    assert len(tries) == requests.count()
    for key, sent in tries.items():
        want = []
        for n in range(5):
            want.append(recorded[key][min(n, len(recorded[key]) - 1)] if recorded[key] else (404, None))
            if want[-1][0] != 429 and want[-1][0] < 500:
                break
        assert [(r.status, r.answer_id) for r in sent] == want and [r.attempt for r in sent] == list(range(1, len(want) + 1))
        assert all((b.sent_at - a.sent_at).total_seconds() >= 2**a.attempt for a, b in zip(sent, sent[1:]))
    again = fetch_with_log(spark, requests, answer, log_path, start)
    assert again.count() == len(log) and settled_answers(again).count() == len(tries)


def test_fetch_over_a_transport_is_logged(spark, data_root):
    # Made up: a provider that fails once for every request and names the key in its error.
    log_path = f"{new_run_dir(spark, 'test-fetch')}/log"
    requests = fetch_requests(tables.cities(spark, f"{data_root}/sf0.01"), dt.date(2025, 7, 1), dt.date(2025, 7, 3))

    def transport(request):
        return 503, None, "503 for url: https://x.invalid/?appid=SECRET&x=1"

    log = fetch_with_log(spark, requests, lambda due: fetch_payloads(due, transport), log_path, dt.datetime(2020, 1, 1), max_attempts=2)
    assert {(r.attempt, r.error) for r in log.collect()} == {(n, "503 for url: https://x.invalid/?appid=***&x=1") for n in (1, 2)}


def test_recorded_bodies_are_moved_once(spark, data_root):
    d = f"{data_root}/sf0.01"
    requests = fetch_requests(tables.cities(spark, d), poll_date=DAY).withColumn("attempt", F.lit(1))
    answers = replay.numbered_answers(requests, tables.archive_payloads(spark, d), tables.current_payloads(spark, d), DAY)
    plan = answers._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert answers.count() == requests.count()


def test_answers_leave_a_task_in_small_batches():
    # Made-up answers of a million characters each.
    requests = pd.DataFrame({"city": ["A"] * 20, "latitude": 1.0, "longitude": 2.0, "kind": "daily", "start_date": DAY, "end_date": DAY})
    columns = [*requests.columns, "fetched_at", "status", "body", "error"]
    landed = list(answer_batches(iter([requests]), lambda request: (200, "x" * 1_000_000, None), columns))
    assert sum(map(len, landed)) == 20 and max(map(len, landed)) <= 5
