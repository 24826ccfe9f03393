"""Checks and reports over the per-city history store and the city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import city_from_file, clean_double, exact_mean, haversine_km, slug, store_slug
from stratus.schemas import ARCHIVE_SOURCE, KNOWN_SOURCES, LIVE_SOURCE, STORE_COLUMNS, STORE_MEASURES
from stratus.operators.numbering import number_rows

# Physical ranges checked per store row.
TEMP_RANGE = (-90.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)
PRESSURE_RANGE = (870.0, 1085.0)


def city_history_lookup(store: DataFrame, city: str = "Orvalenne") -> DataFrame:
    """All store rows of one city's file, as the live step reads them (case-insensitive name)."""
    file_name = "meteo_" + city.replace(" ", "_").lower() + ".csv"
    return store.where(F.col("file_name") == F.lit(file_name)).select(*STORE_COLUMNS)


def observation_range_checks(store: DataFrame) -> DataFrame:
    """Each store row with the sorted names of the rules it breaks and a quarantine flag.

    NULL breaks no rule; NaN breaks only 'nan_value' (comparisons are guarded,
    since Spark orders NaN above every number).
    """
    def v(c: str) -> F.Column:
        return clean_double(c)

    tmin, tmax = v("temperature_2m_min"), v("temperature_2m_max")

    def outside(x: F.Column, lo: float, hi: float) -> F.Column:
        return (x < lo) | (x > hi)

    # Rule names in sorted order, so the compacted array is sorted.
    rules = [
        ("humidity_range", outside(v("humidity"), *HUMIDITY_RANGE)),
        ("nan_value", F.exists(F.array(*[F.col(m) for m in STORE_MEASURES]), lambda x: F.isnan(x))),
        ("negative_value", (v("precipitation_sum") < 0) | (v("wind_speed") < 0)),
        ("pressure_range", outside(v("pressure"), *PRESSURE_RANGE)),
        ("temp_order", tmin > tmax),
        ("temp_range", outside(tmin, *TEMP_RANGE) | outside(tmax, *TEMP_RANGE)),
        ("unknown_source", ~F.col("source").isin(*KNOWN_SOURCES)),
    ]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return store.select(*STORE_COLUMNS, violations.alias("violations")).withColumn(
        "quarantined", F.size("violations") > 0
    )


def split_by_range_checks(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows in store layout, quarantined rows with their violations) of checked rows."""
    return checked.where(~F.col("quarantined")).select(*STORE_COLUMNS), checked.where(F.col("quarantined"))


def missing_dates_report(store: DataFrame) -> DataFrame:
    """Per file: first and last dates, distinct dates and the sorted dates missing in between.

    The set of dates per file is bounded by the calendar span, not by the
    number of rows, so collecting it per file stays small.
    """
    per_file = store.groupBy("file_name").agg(
        F.min("time").alias("first_date"),
        F.max("time").alias("last_date"),
        F.count_distinct("time").alias("n_dates"),
        F.collect_set("time").alias("_dates"),
    )
    missing = F.array_except(F.sequence("first_date", "last_date"), F.col("_dates"))
    return per_file.select(
        "file_name",
        "first_date",
        "last_date",
        "n_dates",
        F.size(missing).cast("long").alias("n_missing"),
        missing.alias("missing_dates"),
    )


def source_overlap_conflicts(store: DataFrame) -> DataFrame:
    """City days holding both an archive and a live row, with their temperature gap."""
    tmax = clean_double("temperature_2m_max")
    is_arch = F.col("source") == ARCHIVE_SOURCE
    is_live = F.col("source") == LIVE_SOURCE
    return (
        store.groupBy("file_name", "time")
        .agg(
            F.count(F.when(is_arch, 1)).alias("n_archive"),
            F.count(F.when(is_live, 1)).alias("n_live"),
            exact_mean(F.when(is_arch, tmax), wide=True).alias("archive_temp_max"),
            exact_mean(F.when(is_live, tmax), wide=True).alias("live_temp_max"),
        )
        .where((F.col("n_archive") > 0) & (F.col("n_live") > 0))
        .withColumn("diff_temp_max", F.col("live_temp_max") - F.col("archive_temp_max"))
    )


def live_vs_archive_bias(store: DataFrame) -> DataFrame:
    """Mean live-minus-archive difference per file and measure on days with both sources."""
    is_arch = F.col("source") == ARCHIVE_SOURCE
    is_live = F.col("source") == LIVE_SOURCE
    daily_aggs = []
    for m in STORE_MEASURES:
        x = clean_double(m)
        daily_aggs += [
            exact_mean(F.when(is_arch, x), wide=True).alias(f"{m}__a"),
            exact_mean(F.when(is_live, x), wide=True).alias(f"{m}__l"),
        ]
    daily = store.where(is_arch | is_live).groupBy("file_name", "time").agg(*daily_aggs)
    diffs = daily.select(
        "file_name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), (F.col(f"{m}__l") - F.col(f"{m}__a")).alias("d"))
                    for m in STORE_MEASURES
                ]
            )
        ),
    )
    stats = diffs.groupBy("file_name", "measure").agg(
        F.count("d").alias("n_days"),
        exact_mean("d", wide=True).alias("mean_diff"),
        exact_mean(F.abs("d"), wide=True).alias("mean_abs_diff"),
    )
    qualifying = stats.where(F.col("n_days") > 0).select("file_name").distinct()
    return stats.join(qualifying, "file_name", "left_semi").select(
        "file_name", "measure", "n_days", "mean_diff", "mean_abs_diff"
    )


def store_duplicate_rows(store: DataFrame) -> DataFrame:
    """Distinct store rows occurring more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return (
        store.groupBy(*STORE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def unit_harmonized_observations(store: DataFrame) -> DataFrame:
    """Store rows with live wind converted from m/s to km/h; other values as stored."""
    is_live = F.col("source") == LIVE_SOURCE
    known = F.col("source").isin(*KNOWN_SOURCES)
    return store.select(
        *[
            F.when(is_live, F.col("wind_speed") * F.lit(3.6)).otherwise(F.col("wind_speed")).alias("wind_speed")
            if c == "wind_speed"
            else F.col(c)
            for c in STORE_COLUMNS
        ],
        F.when(known, F.lit("km/h")).alias("wind_unit"),
    )


def city_names_from_files(store: DataFrame) -> DataFrame:
    """Display name rebuilt from each file name, against the names the writers stored."""
    return (
        store.groupBy("file_name")
        .agg(F.array_sort(F.collect_set("ville")).alias("stored_names"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("city", city_from_file("file_name"))
        .withColumn("matches", F.col("stored_names") == F.array(F.col("city")))
        .select("file_name", "city", "stored_names", "matches", "n_rows")
    )


def city_coordinate_conflicts(cities: DataFrame) -> DataFrame:
    """City names listed with several coordinate pairs, and how far apart the pairs lie."""
    pairs = cities.select("city", "latitude", "longitude").distinct()
    grouped = (
        pairs.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.array_sort(F.collect_list(F.struct("latitude", "longitude"))).alias("pairs"))
        .where(F.col("n_pairs") > 1)
    )
    # A name has only a handful of coordinate pairs, so comparing them inside
    # the array is cheap.
    farthest = F.aggregate(
        F.col("pairs"),
        F.lit(0.0),
        lambda acc, p: F.greatest(
            acc,
            F.aggregate(
                F.col("pairs"),
                F.lit(0.0),
                lambda acc2, q: F.greatest(acc2, haversine_km(p["latitude"], p["longitude"], q["latitude"], q["longitude"])),
            ),
        ),
    )
    return grouped.select("city", "n_pairs", "pairs", farthest.alias("max_distance_km"))


def slug_collisions(cities: DataFrame, archive: DataFrame, current: DataFrame, store: DataFrame) -> DataFrame:
    """Slugs reached by two or more distinct city spellings, and whether the store has that file."""
    names = (
        cities.select(F.col("city").alias("name"))
        .union(archive.select(F.col("city").alias("name")))
        .union(current.select(F.col("city").alias("name")))
        .union(store.select(F.col("ville").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    grouped = (
        names.groupBy(slug("name").alias("slug"))
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
        .withColumn("n_names", F.size("names").cast("int"))
        .where(F.col("n_names") >= 2)
    )
    files = store.select(store_slug("file_name").alias("slug")).distinct().withColumn("in_store", F.lit(True))
    return grouped.join(files, "slug", "left").select(
        "slug", "names", "n_names", F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store")
    )


def archive_daily_values(store: DataFrame) -> DataFrame:
    """Archive rows reduced to one row per file and date: mean of each measure's clean values."""
    return (
        store.where(F.col("source") == ARCHIVE_SOURCE)
        .groupBy("file_name", "time")
        .agg(*[exact_mean(clean_double(m), wide=True).alias(m) for m in STORE_MEASURES])
    )


def gap_fill_interpolation(store: DataFrame) -> DataFrame:
    """Linear-in-time fill of the missing days inside each file's archive history.

    Windows run per file over one row per date, so their size is bounded by the
    calendar span even for a file that holds a large share of all rows.
    """
    daily = archive_daily_values(store).withColumn("_day", F.unix_date("time"))
    bounds = daily.groupBy("file_name").agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
    all_days = bounds.select("file_name", F.explode(F.sequence("_first", "_last")).alias("time"))
    missing = all_days.join(daily.select("file_name", "time"), ["file_name", "time"], "left_anti").withColumn(
        "_day", F.unix_date("time")
    )
    rows = daily.withColumn("_missing", F.lit(False)).unionByName(
        missing.withColumn("_missing", F.lit(True)), allowMissingColumns=True
    )
    before = Window.partitionBy("file_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # Later days are looked up backwards: a frame up to the end would be computed anew for every row.
    after = Window.partitionBy("file_name").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    out = rows
    for m in STORE_MEASURES:
        have = F.when(F.col(m).isNotNull(), F.struct(F.col("_day").alias("d"), F.col(m).alias("v")))
        out = out.withColumn(f"{m}__p", F.last(have, ignorenulls=True).over(before)).withColumn(
            f"{m}__n", F.last(have, ignorenulls=True).over(after)
        )
    filled = []
    for m in STORE_MEASURES:
        p, n = F.col(f"{m}__p"), F.col(f"{m}__n")
        frac = (F.col("_day") - p["d"]) / (n["d"] - p["d"])
        filled.append((p["v"] + (n["v"] - p["v"]) * frac).alias(m))
    return out.where(F.col("_missing")).select("file_name", "time", *filled)


def exact_group_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per group, the mean of the two middle values when even.

    Rows are numbered globally by (keys, value) with range partitioning, so a
    group holding a third of all rows is spread over many tasks; only the one
    or two middle positions per group are then looked up.
    """
    numbered = number_rows(df.select(*keys, value), [*keys, value], "_rn")
    spans = numbered.groupBy(*keys).agg(F.min("_rn").alias("_start"), F.count(F.lit(1)).alias("_n"))
    lo = F.col("_start") + F.floor((F.col("_n") - 1) / 2)
    hi = F.col("_start") + F.ceil((F.col("_n") - 1) / 2)
    wanted = spans.select(*keys, F.explode(F.array_distinct(F.array(lo.cast("long"), hi.cast("long")))).alias("_rn"))
    picked = numbered.join(wanted, [*keys, "_rn"], "inner")
    return picked.groupBy(*keys).agg(F.avg(value).alias(out))


def reading_outlier_flags(store: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Archive readings whose robust z-score (median and MAD per file and measure) exceeds ``threshold``."""
    scale = 1.4826
    archive = store.where(F.col("source") == ARCHIVE_SOURCE)
    long = archive.select(
        "file_name",
        "time",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), clean_double(m).alias("value")) for m in STORE_MEASURES])),
    ).where(F.col("value").isNotNull())
    keys = ["file_name", "measure"]
    medians = exact_group_median(long, keys, "value", "median")
    dev = long.join(medians, keys).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mads = exact_group_median(dev.select(*keys, "_dev"), keys, "_dev", "mad")
    scored = dev.join(mads, keys).where(
        (F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold * scale) * F.col("mad"))
    )
    return scored.select(
        "file_name",
        "time",
        "measure",
        "value",
        "median",
        "mad",
        ((F.col("value") - F.col("median")) / (F.lit(scale) * F.col("mad"))).alias("robust_z"),
    )


# Reference SQL (DuckDB, over the landed tables) for the store checks.
CITY_HISTORY_LOOKUP_SQL = "SELECT * FROM history_store WHERE file_name = 'meteo_orvalenne.csv'"

STORE_DUPLICATE_ROWS_SQL = """
SELECT file_name, time, temperature_2m_min, temperature_2m_max, precipitation_sum, humidity, pressure, wind_speed,
       ville, source, latitude, longitude, count(*) AS n_copies
FROM history_store GROUP BY ALL HAVING count(*) > 1"""

UNIT_HARMONIZED_OBSERVATIONS_SQL = """
SELECT file_name, time, temperature_2m_min, temperature_2m_max, precipitation_sum, humidity, pressure,
       CASE WHEN source = 'openweather' THEN wind_speed * 3.6 ELSE wind_speed END AS wind_speed,
       ville, source, latitude, longitude,
       CASE WHEN source IN ('open-meteo', 'openweather') THEN 'km/h' END AS wind_unit
FROM history_store"""

OBSERVATION_RANGE_CHECKS_SQL = """
WITH v AS (
  SELECT *,
    CASE WHEN isnan(temperature_2m_min) THEN NULL ELSE temperature_2m_min END AS tmin,
    CASE WHEN isnan(temperature_2m_max) THEN NULL ELSE temperature_2m_max END AS tmax,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS hum,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pres,
    CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS prcp,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind
  FROM history_store
), c AS (
  SELECT *, list_filter([
    CASE WHEN hum < 0 OR hum > 100 THEN 'humidity_range' END,
    CASE WHEN isnan(temperature_2m_min) OR isnan(temperature_2m_max) OR isnan(precipitation_sum) OR isnan(humidity)
              OR isnan(pressure) OR isnan(wind_speed) THEN 'nan_value' END,
    CASE WHEN prcp < 0 OR wind < 0 THEN 'negative_value' END,
    CASE WHEN pres < 870 OR pres > 1085 THEN 'pressure_range' END,
    CASE WHEN tmin > tmax THEN 'temp_order' END,
    CASE WHEN tmin < -90 OR tmin > 60 OR tmax < -90 OR tmax > 60 THEN 'temp_range' END,
    CASE WHEN source NOT IN ('open-meteo', 'openweather') THEN 'unknown_source' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM v
)
SELECT file_name, time, temperature_2m_min, temperature_2m_max, precipitation_sum, humidity, pressure, wind_speed,
       ville, source, latitude, longitude, violations, len(violations) > 0 AS quarantined
FROM c"""

MISSING_DATES_REPORT_SQL = """
WITH f AS (
  SELECT file_name, min(time) AS first_date, max(time) AS last_date, count(DISTINCT time) AS n_dates
  FROM history_store GROUP BY file_name
), m AS (
  SELECT f.file_name, CAST(d.day AS DATE) AS day
  FROM f, LATERAL (SELECT unnest(generate_series(f.first_date::TIMESTAMP, f.last_date::TIMESTAMP, INTERVAL 1 DAY)) AS day) d
  WHERE NOT EXISTS (SELECT 1 FROM history_store h WHERE h.file_name = f.file_name AND h.time = CAST(d.day AS DATE))
)
SELECT f.file_name, f.first_date, f.last_date, f.n_dates, count(m.day) AS n_missing,
       coalesce(list(m.day ORDER BY m.day) FILTER (WHERE m.day IS NOT NULL), []) AS missing_dates
FROM f LEFT JOIN m USING (file_name) GROUP BY f.file_name, f.first_date, f.last_date, f.n_dates"""

CITY_NAMES_FROM_FILES_SQL = r"""
SELECT file_name, city, stored_names, stored_names = [city] AS matches, n_rows
FROM (
  SELECT file_name,
    array_to_string(list_transform(
      regexp_extract_all(replace(replace(replace(file_name, 'meteo_', ''), '.csv', ''), '_', ' '), '(\p{L}+|\P{L}+)'),
      lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') AS city,
    list_sort(list_distinct(list(ville))) AS stored_names, count(*) AS n_rows
  FROM history_store GROUP BY file_name
)"""

CITY_COORDINATE_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT city, latitude, longitude FROM cities),
d AS (
  SELECT a.city, max(2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
         )))) AS max_distance_km
  FROM p a JOIN p b ON a.city = b.city GROUP BY a.city
)
SELECT p.city, count(*) AS n_pairs,
       list({'latitude': latitude, 'longitude': longitude} ORDER BY latitude, longitude) AS pairs, d.max_distance_km
FROM p JOIN d USING (city) GROUP BY p.city, d.max_distance_km HAVING count(*) > 1"""
