"""How each city's climate changes: trends with the seasons removed, and abrupt breaks.

Both work on one value per city file, measure and day, so repeated rows change
nothing, and read archive rows only: live snapshots mean something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import clean_double
from stratus.schemas import ARCHIVE_SOURCE, STORE_MEASURES

#: Anomalies that spread less than this are rounding, not weather.
LEAST_SPREAD = 1e-9
#: Splits whose scores differ by less than this part count as equal.
SAME_SCORE = 1e-9


def daily_values(store: DataFrame, *keys: str) -> DataFrame:
    """Each measure's mean over the rows of one day, NULL and NaN left out, per ``keys`` and ``time``."""
    return store.groupBy(*keys, "time").agg(*[F.avg(clean_double(m)).alias(m) for m in STORE_MEASURES])


def climate_trends(store: DataFrame) -> DataFrame:
    """The change of every measure per decade, with a free level for each calendar day.

    The least-squares slope needs only sums per calendar day: how values and
    years vary together within the days, over how the years vary. NULL when no
    calendar day has values in two years.
    """
    days = daily_values(store.where(F.col("source") == ARCHIVE_SOURCE), "file_name")
    year = (F.year("time") - 2000).cast("long")
    sums = []
    for m in STORE_MEASURES:
        known = F.col(m).isNotNull()
        sums += [
            F.count(m).alias(f"n_{m}"),
            F.sum(F.when(known, year)).alias(f"x_{m}"),
            F.sum(F.when(known, year * year)).alias(f"xx_{m}"),
            F.sum(m).alias(f"y_{m}"),
            F.sum(year * F.col(m)).alias(f"xy_{m}"),
            F.min(F.when(known, F.col("time"))).alias(f"first_{m}"),
            F.max(F.when(known, F.col("time"))).alias(f"last_{m}"),
        ]
    calendar = days.groupBy("file_name", F.month("time").alias("month"), F.dayofmonth("time").alias("day")).agg(*sums)

    def of(m: str) -> F.Column:
        n, x, xx, y, xy = (F.col(f"{s}_{m}") for s in ("n", "x", "xx", "y", "xy"))
        # Whole numbers, so a calendar day of a single year gives exactly 0.
        spread = F.sum(F.try_divide(n * xx - x * x, n))
        return F.struct(
            F.lit(m).alias("measure"),
            F.sum(n).alias("n_days"),
            F.min(f"first_{m}").alias("first_date"),
            F.max(f"last_{m}").alias("last_date"),
            (F.try_divide(F.sum(xy - F.try_divide(x * y, n)), spread) * 10).alias("trend_per_decade"),
        )

    rows = calendar.groupBy("file_name").agg(F.array(*[of(m) for m in STORE_MEASURES]).alias("rows"))
    return rows.select("file_name", F.inline("rows")).where(F.col("n_days") > 0)


def climate_breaks(store: DataFrame) -> DataFrame:
    """The date at which each measure of a city shifted most.

    Values are taken against their calendar month's mean and scaled by their
    spread. Every date cuts the days into two parts; the one whose parts lie
    farthest from the overall mean, weighted by their days, is the break.
    """
    days = daily_values(store.where(F.col("source") == ARCHIVE_SOURCE), "file_name")
    long = days.select("file_name", "time", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in STORE_MEASURES])))
    # A window holds one row per day of one city and measure.
    series = ["file_name", "measure"]
    whole, months = Window.partitionBy(*series), Window.partitionBy(*series, F.month("time"))
    long = long.where("value is not null").withColumn("anomaly", F.col("value") - F.avg("value").over(months))
    long = long.withColumn("spread", F.stddev_samp("anomaly").over(whole)).where(F.col("spread") > LEAST_SPREAD)
    before = whole.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    cuts = long.select(
        *series, "time", "spread", F.count(F.lit(1)).over(before).alias("n1"), F.sum("anomaly").over(before).alias("a1"),
        F.count(F.lit(1)).over(whole).alias("n"), F.sum("anomaly").over(whole).alias("a")).where("n1 > 0")
    n2, a2 = F.col("n") - F.col("n1"), F.col("a") - F.col("a1")
    cuts = cuts.withColumn("score", (F.col("a1") * F.col("a1") / F.col("n1") + a2 * a2 / n2) / (F.col("spread") * F.col("spread")))
    cuts = cuts.withColumn("shift", a2 / n2 - F.col("a1") / F.col("n1")).withColumn("best", F.max("score").over(whole))
    first = F.min(F.when(F.col("score") >= F.col("best") * (1 - SAME_SCORE), F.struct("time", "shift"))).alias("cut")
    found = cuts.groupBy(*series).agg(F.max("n").alias("n_days"), first, F.max("best").alias("score"))
    return found.select(*series, "n_days", F.col("cut.time").alias("break_date"), "score", F.col("cut.shift").alias("shift"))


# Reference SQL (DuckDB, over the landed ``history_store`` table).
_DAYS_SQL = """
WITH long AS (
  UNPIVOT (SELECT file_name, time, temperature_2m_min, temperature_2m_max, precipitation_sum, humidity, pressure, wind_speed
           FROM history_store WHERE source = 'open-meteo')
  ON temperature_2m_min, temperature_2m_max, precipitation_sum, humidity, pressure, wind_speed INTO NAME measure VALUE v
),
days AS (SELECT file_name, measure, time, avg(v) AS y FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL)
"""
CLIMATE_TRENDS_SQL = _DAYS_SQL + """,
centred AS (
  SELECT *, year(time) - avg(year(time)) OVER c AS dx, y - avg(y) OVER c AS dy FROM days
  WINDOW c AS (PARTITION BY file_name, measure, month(time), day(time))
)
SELECT file_name, measure, count(*) AS n_days, min(time) AS first_date, max(time) AS last_date,
       10 * sum(dx * dy) / nullif(sum(dx * dx), 0) AS trend_per_decade
FROM centred GROUP BY file_name, measure"""
CLIMATE_BREAKS_SQL = _DAYS_SQL + """,
anomalies AS (SELECT *, y - avg(y) OVER (PARTITION BY file_name, measure, month(time)) AS a FROM days),
scaled AS (SELECT *, stddev_samp(a) OVER (PARTITION BY file_name, measure) AS s FROM anomalies),
cuts AS (
  SELECT *, avg(a) OVER earlier AS m1, count(*) OVER earlier AS n1, avg(a) OVER later AS m2, count(*) OVER later AS n2
  FROM scaled WHERE s > 1e-9
  WINDOW earlier AS (PARTITION BY file_name, measure ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         later AS (PARTITION BY file_name, measure ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
scored AS (SELECT *, (n1 * m1 * m1 + n2 * m2 * m2) / (s * s) AS score, max((n1 * m1 * m1 + n2 * m2 * m2) / (s * s)) OVER (PARTITION BY file_name, measure) AS best
           FROM cuts WHERE n1 > 0)
SELECT file_name, measure, n1 + n2 AS n_days, time AS break_date, best AS score, m2 - m1 AS shift
FROM scored WHERE score >= best * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY file_name, measure ORDER BY time) = 1"""
