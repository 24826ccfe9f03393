"""Star schema over the history store: cleaning, dimensions, fact table.

The build keeps the values of the original daily job: missing values become 0,
measures are rounded half-to-even to two places, the city name is rebuilt from
the file name, a city with several coordinate pairs multiplies its facts, and
unknown sources drop out of the facts. Ids are 1..N by natural key, assigned by
:mod:`stratus.operators.numbering` without gathering rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import city_from_file, clean_double, round2
from stratus.operators.numbering import number_rows
from stratus.schemas import KNOWN_SOURCES, MEASURES, STORE_TO_MEASURE

FACT_COLUMNS = [
    "date_id",
    "city_id",
    "source_id",
    "temp_min",
    "temp_max",
    "temp_mean",
    "precipitation",
    "humidity",
    "pressure",
    "wind_speed",
    "rainy_day",
    "id",
]

# The source dimension: id, label written by each writer, description.
SOURCE_ROWS = [
    (1, "open-meteo", "API historique"),
    (2, "openweather", "API temps réel"),
]


def clean_observations(store: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """One cleaned row per store row.

    The city comes from the file name; each measure has NULL and NaN replaced
    by ``fill`` (0 by default, as the original build does; ``None`` keeps them
    missing) and is rounded to two places; coordinates get the same fill
    without rounding. No row is dropped. If the store has a column
    ``file_columns``, measures that it doesn't name stay missing: their file
    never had them.
    """
    def filled(c: str) -> F.Column:
        v = clean_double(c)
        return v if fill is None else F.coalesce(v, F.lit(float(fill)))

    def measure(c: str) -> F.Column:
        in_file = F.array_contains("file_columns", c) if "file_columns" in store.columns else F.lit(True)
        return F.when(in_file, round2(filled(c)))

    return store.select(
        city_from_file("file_name").alias("city"),
        F.col("time").alias("obs_date"),
        *[measure(src).alias(dst) for src, dst in STORE_TO_MEASURE.items()],
        "source",
        filled("latitude").alias("latitude"),
        filled("longitude").alias("longitude"),
    )


def dim_date(obs: DataFrame) -> DataFrame:
    """One row per observed date; ``date_id`` is the dense rank in date order."""
    return with_calendar(number_rows(obs.select("obs_date").distinct(), ["obs_date"], "date_id"))


def with_calendar(dates: DataFrame) -> DataFrame:
    """Numbered dates in the columns of the date dimension."""
    return dates.select(
        "obs_date",
        "date_id",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        F.dayofmonth("obs_date").alias("day"),
    )


def dim_city(obs: DataFrame) -> DataFrame:
    """One row per distinct (city, latitude, longitude), numbered in that order."""
    cities = obs.select("city", "latitude", "longitude").distinct()
    return number_rows(cities, ["city", "latitude", "longitude"], "city_id").select(
        "city", "latitude", "longitude", "city_id"
    )


def dim_source(spark: SparkSession) -> DataFrame:
    """The two known sources."""
    return spark.createDataFrame(SOURCE_ROWS, "source_id bigint, source string, description string")


def facts_without_id(obs: DataFrame, dates: DataFrame, cities: DataFrame, sources: DataFrame) -> DataFrame:
    """Facts: each observation joined to its date, every row of its city name and its source.

    ``temp_mean`` is the rounded midpoint of the rounded extremes and
    ``rainy_day`` flags precipitation above 0.
    """
    return (
        obs.join(dates.select("obs_date", "date_id"), "obs_date")
        .join(cities.select("city", "city_id"), "city")
        .join(F.broadcast(sources.select("source", "source_id")), "source")
        .select(
            "date_id",
            "city_id",
            "source_id",
            *MEASURES,
        )
        .withColumn("temp_mean", round2((F.col("temp_min") + F.col("temp_max")) / 2))
        .withColumn("rainy_day", F.when(F.col("precipitation") > 0, 1).otherwise(0).cast("int"))
    )


def numbered_facts(facts: DataFrame) -> DataFrame:
    """The facts with ``id`` 1..N, ordered by the keys and then the measures; this sorts all facts."""
    order = ["city_id", "date_id", "source_id", *MEASURES]
    return number_rows(facts, order, "id").select(*FACT_COLUMNS)


@dataclass
class Star:
    """One consistent build of the star schema; ``facts`` has no ``id``, ``fact`` is the numbered table."""

    observations: DataFrame
    dim_date: DataFrame
    dim_city: DataFrame
    dim_source: DataFrame
    facts: DataFrame

    @cached_property
    def fact(self) -> DataFrame:
        return numbered_facts(self.facts)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_city": self.dim_city,
            "dim_source": self.dim_source,
            "fact_weather": self.fact,
        }


def build_star(store: DataFrame) -> Star:
    """Clean the store once and derive the three dimensions and the fact table from it.

    The cleaned observations are checkpointed so that every table comes from
    the same read of the store.
    """
    spark = store.sparkSession
    from stratus.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    obs = clean_observations(store).checkpoint(eager=True)
    dates = dim_date(obs)
    cities = dim_city(obs)
    sources = dim_source(spark)
    return Star(obs, dates, cities, sources, facts_without_id(obs, dates, cities, sources))


def star_additions(obs: DataFrame, old: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that a written star lacks, by table, for observations that only gained rows since.

    Old rows keep their ids; new ones continue from the largest, in the order
    that a new build would use. New facts are the difference of the fact tables
    with repeats counted. Only days of a city with more facts than before are
    compared.
    """

    def continued(rows: DataFrame, order: list[str], id_col: str, table: str) -> DataFrame:
        last = old[table].agg(F.max(id_col)).first()[0] or 0
        return number_rows(rows, order, id_col).withColumn(id_col, F.col(id_col) + F.lit(last))

    place = ["city", "latitude", "longitude"]
    new_dates = continued(obs.select("obs_date").subtract(old["dim_date"].select("obs_date")), ["obs_date"], "date_id", "dim_date")
    new_cities = continued(obs.select(*place).subtract(old["dim_city"].select(*place)), place, "city_id", "dim_city")
    dates = old["dim_date"].unionByName(with_calendar(new_dates))
    cities = old["dim_city"].unionByName(new_cities)
    facts = facts_without_id(obs, dates, cities, old["dim_source"])

    keys, values = ["city_id", "date_id", "source_id"], [c for c in FACT_COLUMNS if c != "id"]
    before = old["fact_weather"].groupBy(*keys).agg(F.count(F.lit(1)).alias("_before"))
    grown = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_now")).join(before, keys, "left")
    grown = grown.where(F.col("_now") > F.coalesce("_before", F.lit(0))).select(*keys)
    new_facts = facts.join(grown, keys, "left_semi").select(*values).exceptAll(
        old["fact_weather"].join(grown, keys, "left_semi").select(*values))
    new_facts = continued(new_facts, [*keys, *MEASURES], "id", "fact_weather").select(*FACT_COLUMNS)
    return {"dim_date": with_calendar(new_dates), "dim_city": new_cities.select(*place, "city_id"), "fact_weather": new_facts}


def fact_fanout_report(obs: DataFrame) -> DataFrame:
    """Per city: observations, coordinate pairs, unknown sources and the facts they yield."""
    known = F.col("source").isin(*KNOWN_SOURCES)
    per_city = obs.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(~known, 1)).alias("n_unknown_source"),
    )
    pairs = obs.select("city", "latitude", "longitude").distinct().groupBy("city").agg(F.count(F.lit(1)).alias("n_pairs"))
    return (
        per_city.join(pairs, "city")
        .withColumn("n_facts", (F.col("n_obs") - F.col("n_unknown_source")) * F.col("n_pairs"))
        .withColumn("extra_facts", F.col("n_facts") - (F.col("n_obs") - F.col("n_unknown_source")))
        .select("city", "n_obs", "n_pairs", "n_unknown_source", "n_facts", "extra_facts")
    )


# Reference SQL (DuckDB, over the landed ``history_store`` table) stating what
# the star build returns. The prefix defines the cleaned observations, the
# dimensions and the facts as views the per-query statements select from.
STAR_SQL_PREFIX = r"""
WITH clean AS (
  SELECT
    array_to_string(list_transform(
      regexp_extract_all(replace(replace(replace(file_name, 'meteo_', ''), '.csv', ''), '_', ' '), '(\p{L}+|\P{L}+)'),
      lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') AS city,
    time AS obs_date,
    round_even(coalesce(CASE WHEN isnan(temperature_2m_min) THEN NULL ELSE temperature_2m_min END, 0) * 100, 0) / 100 + 0 AS temp_min,
    round_even(coalesce(CASE WHEN isnan(temperature_2m_max) THEN NULL ELSE temperature_2m_max END, 0) * 100, 0) / 100 + 0 AS temp_max,
    round_even(coalesce(CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END, 0) * 100, 0) / 100 + 0 AS precipitation,
    round_even(coalesce(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END, 0) * 100, 0) / 100 + 0 AS humidity,
    round_even(coalesce(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END, 0) * 100, 0) / 100 + 0 AS pressure,
    round_even(coalesce(CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END, 0) * 100, 0) / 100 + 0 AS wind_speed,
    source,
    coalesce(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0) AS latitude,
    coalesce(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0) AS longitude
  FROM history_store
),
dim_date AS (
  SELECT obs_date, CAST(dense_rank() OVER (ORDER BY obs_date) AS BIGINT) AS date_id,
         CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(day(obs_date) AS INTEGER) AS day
  FROM (SELECT DISTINCT obs_date FROM clean)
),
dim_city AS (
  SELECT city, latitude, longitude,
         CAST(row_number() OVER (ORDER BY city COLLATE "C", latitude, longitude) AS BIGINT) AS city_id
  FROM (SELECT DISTINCT city, latitude, longitude FROM clean)
),
dim_source AS (
  SELECT * FROM (VALUES (1::BIGINT, 'open-meteo', 'API historique'), (2::BIGINT, 'openweather', 'API temps réel'))
    AS t(source_id, source, description)
),
joined AS (
  SELECT d.date_id, c.city_id, s.source_id, o.temp_min, o.temp_max,
         round_even((o.temp_min + o.temp_max) / 2 * 100, 0) / 100 + 0 AS temp_mean,
         o.precipitation, o.humidity, o.pressure, o.wind_speed,
         CAST(CASE WHEN o.precipitation > 0 THEN 1 ELSE 0 END AS INTEGER) AS rainy_day
  FROM clean o
  JOIN dim_date d ON o.obs_date = d.obs_date
  JOIN dim_city c ON o.city = c.city
  JOIN dim_source s ON o.source = s.source
),
fact AS (
  SELECT *, CAST(row_number() OVER (ORDER BY city_id, date_id, source_id, temp_min, temp_max, precipitation,
                                    humidity, pressure, wind_speed) AS BIGINT) AS id
  FROM joined
)
"""

CLEAN_OBSERVATIONS_SQL = STAR_SQL_PREFIX + "SELECT * FROM clean"
DIM_DATE_SQL = STAR_SQL_PREFIX + "SELECT * FROM dim_date"
DIM_CITY_SQL = STAR_SQL_PREFIX + "SELECT * FROM dim_city"
FACT_WEATHER_SQL = STAR_SQL_PREFIX + """
SELECT date_id, city_id, source_id, temp_min, temp_max, temp_mean, precipitation, humidity, pressure, wind_speed,
       rainy_day, id
FROM fact"""
FACT_FANOUT_REPORT_SQL = STAR_SQL_PREFIX + """
SELECT o.city, o.n_obs, p.n_pairs, o.n_unknown_source,
       (o.n_obs - o.n_unknown_source) * p.n_pairs AS n_facts,
       (o.n_obs - o.n_unknown_source) * p.n_pairs - (o.n_obs - o.n_unknown_source) AS extra_facts
FROM (SELECT city, count(*) AS n_obs,
             count(*) FILTER (WHERE source NOT IN ('open-meteo', 'openweather')) AS n_unknown_source
      FROM clean GROUP BY city) o
JOIN (SELECT city, count(*) AS n_pairs FROM (SELECT DISTINCT city, latitude, longitude FROM clean) GROUP BY city) p
  USING (city)"""
