"""City comparisons over the star schema: heat, variability, stability and more.

Every statistic is one map-side combined aggregate per city (or per city and
period); per-city windows only ever run over one-row-per-date series, whose
size is bounded by the calendar rather than by the data volume. Means use exact
decimal sums, so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import exact_corr_2dp, exact_mean, exact_stddev_2dp, exact_sum
from stratus.operators.numbering import competition_rank
from stratus.operators.star import Star
from stratus.schemas import FACT_MEASURES, MEASURES

HOT_DAY_C = 30.0


def _facts_with_dates(star: Star) -> DataFrame:
    return star.facts.join(star.dim_date.select("date_id", "obs_date", "year", "month", "day"), "date_id")


def _null_safe_sd(c: str) -> F.Column:
    # Fact measures carry two decimals, so the exact integer form applies.
    return exact_stddev_2dp(c)


def city_heat(star: Star, hot: float = HOT_DAY_C) -> DataFrame:
    """Mean daily temperature, hottest maximum and hot days per city, warmest ranked 1."""
    facts = _facts_with_dates(star)
    stats = facts.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        exact_mean("temp_mean").alias("mean_temp"),
        F.max("temp_max").alias("max_temp"),
        F.count_distinct(F.when(F.col("temp_max") >= hot, F.col("obs_date"))).alias("hot_days"),
    )
    ranked = competition_rank(stats, "mean_temp", "rank_heat", descending=True)
    return ranked.join(star.dim_city, "city_id").select(
        "city_id", "city", "latitude", "longitude", "n_facts", "mean_temp", "max_temp", "hot_days", "rank_heat"
    )


def city_variability(star: Star) -> DataFrame:
    """Spread of daily mean temperature and rain, mean range and rainy share; most variable ranked 1."""
    stats = star.facts.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        _null_safe_sd("temp_mean").alias("sd_temp"),
        _null_safe_sd("precipitation").alias("sd_precip"),
        exact_mean(F.col("temp_max") - F.col("temp_min")).alias("mean_range"),
        exact_mean("rainy_day").alias("rainy_share"),
    )
    ranked = competition_rank(stats, "sd_temp", "rank_variable", descending=True)
    return ranked.join(star.dim_city.select("city_id", "city"), "city_id").select(
        "city_id", "city", "n_facts", "sd_temp", "sd_precip", "mean_range", "rainy_share", "rank_variable"
    )


def daily_mean_temp(star: Star) -> DataFrame:
    """One value per city and date: the mean ``temp_mean`` of that date's facts."""
    return (
        _facts_with_dates(star)
        .groupBy("city_id", "obs_date")
        .agg(exact_mean("temp_mean").alias("v"))
    )


def city_stability(star: Star) -> DataFrame:
    """Mean absolute day-to-day change of daily mean temperature; most stable ranked 1."""
    daily = daily_mean_temp(star)
    by_date = Window.partitionBy("city_id").orderBy("obs_date")
    changes = (
        daily.withColumn("_prev_date", F.lag("obs_date").over(by_date))
        .withColumn("_prev", F.lag("v").over(by_date))
        .withColumn(
            "_change",
            F.when(F.datediff("obs_date", "_prev_date") == 1, F.abs(F.col("v") - F.col("_prev"))),
        )
    )
    stats = changes.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("_change").alias("n_pairs"),
        exact_mean("_change", wide=True).alias("mean_abs_change"),
    )
    ranked = competition_rank(stats, "mean_abs_change", "rank_stable", descending=False)
    return ranked.join(star.dim_city, "city_id").select(
        "city_id", "city", "latitude", "longitude", "n_days", "n_pairs", "mean_abs_change", "rank_stable"
    )


def city_comparison(star: Star, hot: float = HOT_DAY_C) -> DataFrame:
    """Heat, variability and stability side by side, one row per city of the dimension."""
    heat = city_heat(star, hot).select("city_id", "n_facts", "mean_temp", "max_temp", "hot_days", "rank_heat")
    var = city_variability(star).select(
        "city_id", "sd_temp", "sd_precip", "mean_range", "rainy_share", "rank_variable"
    )
    stab = city_stability(star).select("city_id", "mean_abs_change", "rank_stable")
    return (
        star.dim_city.join(heat, "city_id", "left")
        .join(var, "city_id", "left")
        .join(stab, "city_id", "left")
        .select(
            "city_id",
            "city",
            "latitude",
            "longitude",
            F.coalesce(F.col("n_facts"), F.lit(0)).cast("long").alias("n_facts"),
            "mean_temp",
            "max_temp",
            "hot_days",
            "rank_heat",
            "sd_temp",
            "sd_precip",
            "mean_range",
            "rainy_share",
            "rank_variable",
            "mean_abs_change",
            "rank_stable",
        )
    )


def _stack(df: DataFrame, keys: list[str], columns_by_name: dict[str, list[str]], name_col: str, value_names: list[str]) -> DataFrame:
    """Turn per-measure column groups into rows: one row per key and measure."""
    structs = [
        F.struct(F.lit(name).alias(name_col), *[F.col(c).alias(v) for c, v in zip(cols, value_names)])
        for name, cols in columns_by_name.items()
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def measure_summary(star: Star) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of each fact measure per city.

    Quartiles are exact with linear interpolation. Measures are rounded to two
    places, so the percentile buffers hold at most the distinct values of a
    bounded physical range, not one entry per row.
    """
    aggs = []
    for m in FACT_MEASURES:
        aggs += [
            exact_mean(m).alias(f"{m}__mean"),
            exact_stddev_2dp(m).alias(f"{m}__sd"),
            F.min(m).alias(f"{m}__min"),
            F.percentile(m, [0.25, 0.5, 0.75]).alias(f"{m}__q"),
            F.max(m).alias(f"{m}__max"),
        ]
    stats = star.facts.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), *aggs)
    for m in FACT_MEASURES:
        for i, q in enumerate(["q1", "median", "q3"]):
            stats = stats.withColumn(f"{m}__{q}", F.col(f"{m}__q")[i])
    fields = ["mean", "sd", "min", "q1", "median", "q3", "max"]
    stacked = _stack(
        stats,
        ["city_id", "n"],
        {m: [f"{m}__{f}" for f in fields] for m in FACT_MEASURES},
        "measure",
        fields,
    )
    return stacked.select("city_id", "measure", "n", *fields)


def measure_correlations(star: Star) -> DataFrame:
    """Pearson correlation of every pair of fact measures per city (21 pairs).

    NULL, never an error, when fewer than two facts have both values or either
    measure is constant over them. All 21 pairs come from one aggregate pass.
    """
    pairs = [(a, b) for i, a in enumerate(FACT_MEASURES) for b in FACT_MEASURES[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [
            F.count(F.when(both, 1)).alias(f"{a}__{b}__n"),
            exact_corr_2dp(a, b).alias(f"{a}__{b}__r"),
        ]
    stats = star.facts.groupBy("city_id").agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.col(f"{a}__{b}__n").alias("n"),
            F.when(F.col(f"{a}__{b}__n") >= 2, F.col(f"{a}__{b}__r")).alias("r"),
        )
        for a, b in pairs
    ]
    return stats.select("city_id", F.inline(F.array(*structs)))


def _period_climate(star: Star, keys: list[str]) -> DataFrame:
    facts = _facts_with_dates(star)
    stats = facts.groupBy("city_id", *keys).agg(
        F.count(F.lit(1)).alias("n_facts"),
        exact_mean("temp_mean").alias("mean_temp"),
        exact_sum("precipitation").cast("double").alias("total_precip"),
        F.sum("rainy_day").cast("long").alias("rainy_days"),
    )
    prev = stats.select(
        "city_id",
        *[(F.col(k) + 1).alias(k) if k == "year" else F.col(k) for k in keys],
        F.col("mean_temp").alias("prev_year_mean_temp"),
    )
    return stats.join(prev, ["city_id", *keys], "left").withColumn(
        "yoy_change", F.col("mean_temp") - F.col("prev_year_mean_temp")
    )


def monthly_climate(star: Star) -> DataFrame:
    """Mean temperature, total rain and rainy days per city and month, with the change from a year earlier."""
    return _period_climate(star, ["year", "month"]).select(
        "city_id", "year", "month", "n_facts", "mean_temp", "total_precip", "rainy_days", "prev_year_mean_temp", "yoy_change"
    )


def yearly_climate(star: Star) -> DataFrame:
    """Mean temperature, total rain and rainy days per city and year, with the change from the previous year."""
    return _period_climate(star, ["year"]).select(
        "city_id", "year", "n_facts", "mean_temp", "total_precip", "rainy_days", "prev_year_mean_temp", "yoy_change"
    )


def season_of(month: F.Column) -> F.Column:
    """Meteorological season of a month number: DJF, MAM, JJA or SON."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("DJF"))
        .when(month.isin(3, 4, 5), F.lit("MAM"))
        .when(month.isin(6, 7, 8), F.lit("JJA"))
        .otherwise(F.lit("SON"))
    )


def seasonal_climate(star: Star) -> DataFrame:
    """Mean temperature, mean daily rain and rainy share per city and season, all years pooled."""
    return (
        _facts_with_dates(star)
        .withColumn("season", season_of(F.col("month")))
        .groupBy("city_id", "season")
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            exact_mean("temp_mean").alias("mean_temp"),
            exact_mean("precipitation").alias("mean_precip"),
            exact_mean("rainy_day").alias("rainy_share"),
        )
    )


def temperature_histogram(star: Star, width: float = 5.0) -> DataFrame:
    """Facts per city and five-degree band of mean temperature, with their share."""
    banded = star.facts.withColumn("band", (F.floor(F.col("temp_mean") / width) * width).cast("int"))
    counts = banded.groupBy("city_id", "band").agg(F.count(F.lit(1)).alias("n_facts"))
    totals = star.facts.groupBy("city_id").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, "city_id").select(
        "city_id", "band", "n_facts", (F.col("n_facts") / F.col("_total")).alias("share")
    )


def approx_measure_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentiles of each cleaned measure per city (rank error about 1/accuracy)."""
    probs = [0.1, 0.5, 0.9]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.percentile_approx(m, probs, accuracy).alias(f"{m}__q") for m in MEASURES]
    stats = obs.groupBy("city").agg(*aggs)
    structs = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}__q")[0].alias("p10"),
            F.col(f"{m}__q")[1].alias("p50"),
            F.col(f"{m}__q")[2].alias("p90"),
        )
        for m in MEASURES
    ]
    return stats.select("city", "n", F.inline(F.array(*structs))).select("city", "measure", "n", "p10", "p50", "p90")


# Reference SQL (DuckDB) for the comparisons, built on the star definitions.
def _exact_mean_sql(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(18,6))) AS DOUBLE) / nullif(count({x}), 0)"


def _star_sql(body: str) -> str:
    from stratus.operators.star import STAR_SQL_PREFIX

    return STAR_SQL_PREFIX + body


CITY_HEAT_SQL = _star_sql(f"""
, stats AS (
  SELECT f.city_id, count(*) AS n_facts, {_exact_mean_sql('f.temp_mean')} AS mean_temp, max(f.temp_max) AS max_temp,
         count(DISTINCT CASE WHEN f.temp_max >= 30.0 THEN d.obs_date END) AS hot_days
  FROM fact f JOIN dim_date d USING (date_id) GROUP BY f.city_id
)
SELECT s.city_id, c.city, c.latitude, c.longitude, s.n_facts, s.mean_temp, s.max_temp, s.hot_days,
       CAST(rank() OVER (ORDER BY s.mean_temp DESC) AS INTEGER) AS rank_heat
FROM stats s JOIN dim_city c USING (city_id)""")

CITY_VARIABILITY_SQL = _star_sql(f"""
, stats AS (
  SELECT city_id, count(*) AS n_facts, stddev_samp(temp_mean) AS sd_temp, stddev_samp(precipitation) AS sd_precip,
         {_exact_mean_sql('temp_max - temp_min')} AS mean_range, {_exact_mean_sql('rainy_day')} AS rainy_share
  FROM fact GROUP BY city_id
)
SELECT s.city_id, c.city, s.n_facts, s.sd_temp, s.sd_precip, s.mean_range, s.rainy_share,
       CAST(CASE WHEN s.sd_temp IS NOT NULL THEN rank() OVER (ORDER BY s.sd_temp DESC NULLS LAST) END AS INTEGER)
         AS rank_variable
FROM stats s JOIN dim_city c USING (city_id)""")


def _period_sql(keys: list[str], prev_keys: str) -> str:
    cols = ", ".join(f"d.{k}" for k in keys)
    out = ", ".join(keys)
    return _star_sql(f"""
, stats AS (
  SELECT f.city_id, {cols}, count(*) AS n_facts, {_exact_mean_sql('f.temp_mean')} AS mean_temp,
         CAST(sum(CAST(f.precipitation AS DECIMAL(18,6))) AS DOUBLE) AS total_precip,
         CAST(sum(f.rainy_day) AS BIGINT) AS rainy_days
  FROM fact f JOIN dim_date d USING (date_id) GROUP BY f.city_id, {cols}
)
SELECT a.city_id, {", ".join("a." + k for k in keys)}, a.n_facts, a.mean_temp, a.total_precip, a.rainy_days,
       b.mean_temp AS prev_year_mean_temp, a.mean_temp - b.mean_temp AS yoy_change
FROM stats a LEFT JOIN stats b ON a.city_id = b.city_id AND {prev_keys}""")


MONTHLY_CLIMATE_SQL = _period_sql(["year", "month"], "b.year = a.year - 1 AND b.month = a.month")
YEARLY_CLIMATE_SQL = _period_sql(["year"], "b.year = a.year - 1")

SEASONAL_CLIMATE_SQL = _star_sql(f"""
SELECT f.city_id,
       CASE WHEN d.month IN (12, 1, 2) THEN 'DJF' WHEN d.month IN (3, 4, 5) THEN 'MAM'
            WHEN d.month IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
       count(*) AS n_facts, {_exact_mean_sql('f.temp_mean')} AS mean_temp,
       {_exact_mean_sql('f.precipitation')} AS mean_precip, {_exact_mean_sql('f.rainy_day')} AS rainy_share
FROM fact f JOIN dim_date d USING (date_id) GROUP BY ALL""")

TEMPERATURE_HISTOGRAM_SQL = _star_sql("""
SELECT city_id, band, n_facts, n_facts / sum(n_facts) OVER (PARTITION BY city_id) AS share
FROM (SELECT city_id, CAST(floor(temp_mean / 5.0) * 5 AS INTEGER) AS band, count(*) AS n_facts
      FROM fact GROUP BY city_id, band)""")
