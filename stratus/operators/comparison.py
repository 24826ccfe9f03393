"""Comparisons that keep the two sources apart, or set one beside the other in the same units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import city_from_file
from stratus.operators import archive, live
from stratus.operators.numbering import competition_rank
from stratus.operators.trends import daily_values
from stratus.schemas import KNOWN_SOURCES, LIVE_SOURCE

MS_TO_KMH = 3.6
HOUR_MICROS = 3_600_000_000


def polls_against_archive_hours(polls: DataFrame, payloads: DataFrame, reach_hours: int = 3) -> DataFrame:
    """Every live reading beside the archive hour of its city nearest in time, at most ``reach_hours`` away.

    Each reading looks into the clock hours within reach, so readings and
    archive hours meet by equal city and clock hour, however many polls a city
    has. Ties go to the earlier hour, then the smaller payload id and position.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    clock = lambda c: F.floor(micros(c) / HOUR_MICROS)
    parsed = archive.parsed_archive(payloads.where(F.col("kind") == "hourly"))
    hours = archive.hourly_rows(archive.of_winners(parsed, archive.latest_from_checked(parsed), "hourly"))
    hours = hours.where("humidity is not null and pressure is not null and wind_speed is not null").select(
        "city", clock("observed_at").alias("clock"), F.struct("observed_at", "payload_id", "pos", "humidity", "pressure", "wind_speed").alias("hour"))
    reading = ["poll_id", "city", "fetched_at", "humidity", "pressure", "wind_kmh"]
    readings = live.parse_current_payloads(polls).withColumn("wind_kmh", F.col("wind_speed") * MS_TO_KMH).select(*reading)
    around = F.sequence(clock("fetched_at") - reach_hours, clock("fetched_at") + reach_hours)
    pairs = readings.withColumn("clock", F.explode(around)).join(hours, ["city", "clock"], "left")
    away = F.abs(F.unix_micros(F.col("hour.observed_at").cast("timestamp")) - micros("fetched_at"))
    nearest = F.min(F.when(away <= reach_hours * HOUR_MICROS, F.struct(away.alias("away"), "hour"))).alias("near")
    return pairs.groupBy(*reading).agg(nearest).select(
        "poll_id", "city", "fetched_at", "near.hour.observed_at",
        "humidity", F.col("near.hour.humidity").alias("archive_humidity"),
        "pressure", F.col("near.hour.pressure").alias("archive_pressure"),
        "wind_kmh", F.col("near.hour.wind_speed").alias("archive_wind_kmh"))


def source_separated_comparison(store: DataFrame) -> DataFrame:
    """Heat, stability and variability of each city within each source, with missing values left out.

    A day's temperature is the midpoint of its extremes. Ranks are taken within
    the source: warmest, steadiest and most variable first.
    """
    keys = ["file_name", "source"]
    days = daily_values(store.where(F.col("source").isin(*KNOWN_SOURCES)), *keys)
    days = days.withColumn("temp", (F.col("temperature_2m_min") + F.col("temperature_2m_max")) / 2)
    # A window holds one row per day of one city.
    previous = Window.partitionBy(*keys).orderBy("time")
    follows = F.datediff("time", F.lag("time").over(previous)) == 1
    days = days.withColumn("change", F.when(follows, F.abs(F.col("temp") - F.lag("temp").over(previous))))
    wind = F.avg("wind_speed") * F.when(F.col("source") == LIVE_SOURCE, MS_TO_KMH).otherwise(1.0)
    cities = days.groupBy(*keys).agg(
        F.count("temp").alias("n_days"),
        F.avg("temp").alias("mean_temp"),
        F.avg("change").alias("mean_abs_change"),
        F.stddev_samp("temp").alias("sd_temp"),
        F.avg(F.when(F.col("precipitation_sum").isNotNull(), (F.col("precipitation_sum") > 0).cast("double"))).alias("rainy_share"),
        wind.alias("mean_wind_kmh"),
    ).withColumn("city", city_from_file("file_name")).checkpoint(eager=True)
    ranked = None
    for source in KNOWN_SOURCES:
        part = cities.where(F.col("source") == source)
        for value, rank, descending in (("mean_temp", "rank_heat", True), ("mean_abs_change", "rank_stable", False), ("sd_temp", "rank_variable", True)):
            part = competition_rank(part, value, rank, descending)
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked.select(*keys, "city", "n_days", "mean_temp", "mean_abs_change", "sd_temp", "rainy_share", "mean_wind_kmh",
                         "rank_heat", "rank_stable", "rank_variable")


# Reference SQL (DuckDB, over the landed ``history_store`` table).
SOURCE_SEPARATED_COMPARISON_SQL = r"""
WITH days AS (
  SELECT file_name, source, time,
         avg(temperature_2m_min) FILTER (NOT isnan(temperature_2m_min)) AS lo, avg(temperature_2m_max) FILTER (NOT isnan(temperature_2m_max)) AS hi,
         avg(precipitation_sum) FILTER (NOT isnan(precipitation_sum)) AS rain, avg(wind_speed) FILTER (NOT isnan(wind_speed)) AS wind
  FROM history_store WHERE source IN ('open-meteo', 'openweather') GROUP BY ALL
),
steps AS (
  SELECT *, (lo + hi) / 2 AS t, CASE WHEN time - lag(time) OVER w = 1 THEN abs((lo + hi) / 2 - lag((lo + hi) / 2) OVER w) END AS change
  FROM days WINDOW w AS (PARTITION BY file_name, source ORDER BY time)
),
cities AS (
  SELECT file_name, source,
         array_to_string(list_transform(regexp_extract_all(replace(replace(replace(file_name, 'meteo_', ''), '.csv', ''), '_', ' '), '(\p{L}+|\P{L}+)'),
                                        lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') AS city,
         count(t) AS n_days, avg(t) AS mean_temp, avg(change) AS mean_abs_change, stddev_samp(t) AS sd_temp,
         avg(CASE WHEN rain > 0 THEN 1.0 WHEN rain IS NOT NULL THEN 0.0 END) AS rainy_share,
         avg(wind) * CASE source WHEN 'openweather' THEN 3.6 ELSE 1 END AS mean_wind_kmh
  FROM steps GROUP BY file_name, source
)
SELECT *,
  CASE WHEN mean_temp IS NOT NULL THEN CAST(rank() OVER (PARTITION BY source ORDER BY mean_temp DESC NULLS LAST) AS INTEGER) END AS rank_heat,
  CASE WHEN mean_abs_change IS NOT NULL THEN CAST(rank() OVER (PARTITION BY source ORDER BY mean_abs_change NULLS LAST) AS INTEGER) END AS rank_stable,
  CASE WHEN sd_temp IS NOT NULL THEN CAST(rank() OVER (PARTITION BY source ORDER BY sd_temp DESC NULLS LAST) AS INTEGER) END AS rank_variable
FROM cities"""
