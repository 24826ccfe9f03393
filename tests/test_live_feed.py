"""The live-feed stream ends where plain batch counts and means do."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators import live
from stratus.session import new_run_dir
from stratus.sources import tables
from stratus.streaming import live_feed
from tests.compare import rows_of


def plain_days(readings):
    hours = defaultdict(lambda: defaultdict(list))
    for r in readings:
        hours[r.city, r.obs_date][r.fetched_at.hour].append(r)
    mean = lambda values: sum(values) / len(values) if values else None
    for (city, day), by_hour in hours.items():
        rows = [r for hour in by_hour.values() for r in hour]
        hourly = {m: [mean([r[m] for r in hour if r[m] is not None]) for hour in by_hour.values()] for m in live_feed.MEANS}
        known = {m: [v for v in values if v is not None] for m, values in hourly.items()}
        wind = mean(known["wind_speed"])
        yield (city, day, len(rows), len(by_hour), min((r.temp_min for r in rows if r.temp_min is not None), default=None),
               max((r.temp_max for r in rows if r.temp_max is not None), default=None), sum(known["precipitation"]) if known["precipitation"] else None,
               mean(known["humidity"]), mean(known["pressure"]), None if wind is None else wind * 3.6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch_across_restarts_and_replays(spark, data_root, folder):
    polls, run = tables.current_payloads(spark, f"{data_root}/{folder}"), new_run_dir(spark, "test-feed")
    micros = F.unix_micros(F.col("landed_at").cast("timestamp"))
    middle = polls.select(F.percentile_approx(micros, 0.4)).first()[0]
    for part in (polls.where(micros <= middle), polls.where(micros > middle)):
        part.write.mode("append").parquet(f"{run}/landing")
        live_feed.run_live_feed(spark, f"{run}/landing", f"{run}/state", f"{run}/checkpoint")
    live_feed.apply_batch(polls.where(micros > middle), 1, f"{run}/state")
    hours = live_feed.read_hours(spark, f"{run}/state")
    assert rows_of(live_feed.feed_health(hours).toPandas(), 9) == rows_of(live.poll_health_hourly(polls).toPandas(), 9)
    days = live_feed.daily_summary(hours)
    want = spark.createDataFrame(list(plain_days(live.parse_current_payloads(polls).collect())), days.schema)
    assert rows_of(days.toPandas(), 6) == rows_of(want.toPandas(), 6) != []
