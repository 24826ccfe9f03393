"""Entry points of the job: each takes a session and the folder of landed tables.

Every function reads the landed tables it needs (``cities``,
``archive_payloads``, ``current_payloads``, ``history_store``) from
``table_dir`` and returns a DataFrame. Jobs that write (store refresh, live
merge, star build, export, the daily run) write into a fresh folder inside the
shared checkpoint folder of the session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import analysis, archive, comparison, live, models, series, star, store_checks, trends
from stratus.operators.archive import HISTORY_END
from stratus.plans import initial_load as loading
from stratus.plans import correction, star_build, storage
from stratus.session import apply_job_conf, ensure_checkpoint_dir, new_run_dir
from stratus.sources import replay, tables
from stratus.sources.store import read_store, write_store


def _ready(spark: SparkSession) -> SparkSession:
    apply_job_conf(spark)
    return spark


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_quarantine(checked: DataFrame, label: str) -> DataFrame:
    """Write checked responses, and the rejected ones as a table of their own; return all of them."""
    run = new_run_dir(checked.sparkSession, label)
    checked = _written(checked, f"{run}/checked")
    checked.where("not accepted").write.parquet(f"{run}/quarantine")
    return checked


def _star(spark: SparkSession, table_dir: str) -> star.Star:
    return star.build_star(tables.history_store(_ready(spark), table_dir))


# --- archive -----------------------------------------------------------------


def archive_request_plan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the request table that the fetch job reads, and return it."""
    plan = archive.archive_request_plan(tables.cities(_ready(spark), table_dir))
    return _written(plan, new_run_dir(spark, "archive-requests"))


def archive_payload_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check every archive response; rejected ones also go to a quarantine table."""
    return _with_quarantine(archive.archive_payload_validation(tables.archive_payloads(_ready(spark), table_dir)), "archive-checks")


def latest_archive_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.latest_archive_payloads(tables.archive_payloads(_ready(spark), table_dir))


def parse_daily_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.parse_daily_payloads(tables.archive_payloads(_ready(spark), table_dir))


def parse_hourly_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.parse_hourly_payloads(tables.archive_payloads(_ready(spark), table_dir))


def hourly_to_daily_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.hourly_to_daily_means(tables.archive_payloads(_ready(spark), table_dir))


def daily_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.daily_history(tables.archive_payloads(_ready(spark), table_dir))


def history_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """Copy the landed store into a partitioned store, refresh it from the payloads, read it back."""
    spark = _ready(spark)
    run = new_run_dir(spark, "history-refresh")
    store_path = f"{run}/store"
    storage.init_store(tables.history_store(spark, table_dir), store_path)
    storage.refresh_store(spark, store_path, tables.archive_payloads(spark, table_dir), f"{run}/rejects/archive")
    return read_store(spark, store_path)


def initial_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load a new store for the city list from the recorded responses, build its star, and return the store."""
    spark = _ready(spark)
    polls_from = HISTORY_END + dt.timedelta(days=1)
    archive_payloads, current_payloads = tables.archive_payloads(spark, table_dir), tables.current_payloads(spark, table_dir)
    answer = lambda requests: replay.latest_answers(requests, archive_payloads, current_payloads, polls_from)
    return loading.initial_load(spark, tables.cities(spark, table_dir), answer, new_run_dir(spark, "initial-load"), polls_from)


def correct_city_coordinates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Copy the landed store, rebuild in it the cities listed at several places, and return it; other cities keep their files."""
    spark = _ready(spark)
    run = new_run_dir(spark, "correct-coordinates")
    storage.init_store(tables.history_store(spark, table_dir), f"{run}/store")
    correction.correct_store(spark, f"{run}/store", tables.cities(spark, table_dir), tables.archive_payloads(spark, table_dir),
                             tables.current_payloads(spark, table_dir), run)
    return read_store(spark, f"{run}/store")


def missing_archive_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    spark = _ready(spark)
    plan = archive.archive_request_plan(tables.cities(spark, table_dir))
    return archive.missing_archive_windows(plan, tables.archive_payloads(spark, table_dir))


def archive_revision_diff(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.archive_revision_diff(tables.archive_payloads(_ready(spark), table_dir))


def hourly_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.hourly_coverage(tables.archive_payloads(_ready(spark), table_dir))


def diurnal_hourly_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.diurnal_hourly_profile(tables.archive_payloads(_ready(spark), table_dir))


def approx_hourly_wind_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return archive.approx_hourly_wind_quantiles(tables.archive_payloads(_ready(spark), table_dir))


# --- live ----------------------------------------------------------------------


def live_payload_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check every poll; rejected ones also go to a quarantine table."""
    return _with_quarantine(live.live_payload_validation(tables.current_payloads(_ready(spark), table_dir)), "live-checks")


def parse_current_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return live.parse_current_payloads(tables.current_payloads(_ready(spark), table_dir))


def live_new_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    spark = _ready(spark)
    return live.live_new_rows(tables.current_payloads(spark, table_dir), tables.history_store(spark, table_dir))


def merge_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """Copy the landed store into a partitioned store, append the new live rows, read it back."""
    spark = _ready(spark)
    run = new_run_dir(spark, "merge-live")
    store_path = f"{run}/store"
    storage.init_store(tables.history_store(spark, table_dir), store_path)
    storage.append_live(spark, store_path, tables.current_payloads(spark, table_dir), f"{run}/rejects/live")
    return read_store(spark, store_path)


def current_conditions_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return live.current_conditions_latest(tables.current_payloads(_ready(spark), table_dir))


def poll_health_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    return live.poll_health_hourly(tables.current_payloads(_ready(spark), table_dir))


def duplicate_poll_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return live.duplicate_poll_report(tables.current_payloads(_ready(spark), table_dir))


def poll_heavy_hitters(spark: SparkSession, table_dir: str) -> DataFrame:
    return live.poll_heavy_hitters(tables.current_payloads(_ready(spark), table_dir))


# --- store checks -------------------------------------------------------------


def city_history_lookup(spark: SparkSession, table_dir: str, city: str = "Orvalenne") -> DataFrame:
    return store_checks.city_history_lookup(tables.read_store_or_empty(_ready(spark), tables.table_path(table_dir, "history_store")), city)


def observation_range_checks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check every stored row; passing rows go to a store for the star build, the others to a quarantine table."""
    run = new_run_dir(_ready(spark), "range-checks")
    checked = _written(store_checks.observation_range_checks(tables.history_store(spark, table_dir)), f"{run}/checked")
    passing, quarantined = store_checks.split_by_range_checks(checked)
    write_store(passing, f"{run}/store")
    quarantined.write.parquet(f"{run}/quarantine")
    return checked


def missing_dates_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.missing_dates_report(tables.history_store(_ready(spark), table_dir))


def source_overlap_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.source_overlap_conflicts(tables.history_store(_ready(spark), table_dir))


def live_vs_archive_bias(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.live_vs_archive_bias(tables.history_store(_ready(spark), table_dir))


def store_duplicate_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.store_duplicate_rows(tables.history_store(_ready(spark), table_dir))


def unit_harmonized_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.unit_harmonized_observations(tables.history_store(_ready(spark), table_dir))


def city_names_from_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.city_names_from_files(tables.history_store(_ready(spark), table_dir))


def city_coordinate_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.city_coordinate_conflicts(tables.cities(_ready(spark), table_dir))


def slug_collisions(spark: SparkSession, table_dir: str) -> DataFrame:
    spark = _ready(spark)
    return store_checks.slug_collisions(
        tables.cities(spark, table_dir),
        tables.archive_payloads(spark, table_dir),
        tables.current_payloads(spark, table_dir),
        tables.history_store(spark, table_dir),
    )


def gap_fill_interpolation(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.gap_fill_interpolation(tables.history_store(_ready(spark), table_dir))


def reading_outlier_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    return store_checks.reading_outlier_flags(tables.history_store(_ready(spark), table_dir))


# --- star ----------------------------------------------------------------------


def clean_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    return star.clean_observations(tables.history_store(_ready(spark), table_dir))


def dim_date(spark: SparkSession, table_dir: str) -> DataFrame:
    return star.dim_date(star.clean_observations(tables.history_store(_ready(spark), table_dir)))


def dim_city(spark: SparkSession, table_dir: str) -> DataFrame:
    return star.dim_city(star.clean_observations(tables.history_store(_ready(spark), table_dir)))


def fact_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    return _star(spark, table_dir).fact


def fact_fanout_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return star.fact_fanout_report(star.clean_observations(tables.history_store(_ready(spark), table_dir)))


def build_star(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rebuild the star from the landed store, write and commit it, report row counts."""
    spark = _ready(spark)
    return star_build.rebuild_star(spark, tables.history_store(spark, table_dir), new_run_dir(spark, "star"))


def star_incremental_update(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the star of the landed store, merge the live readings, and add what is new under new ids; return the facts."""
    spark = _ready(spark)
    run = new_run_dir(spark, "star-update")
    storage.init_store(tables.history_store(spark, table_dir), f"{run}/store")
    star_build.rebuild_star(spark, read_store(spark, f"{run}/store"), f"{run}/star")
    storage.append_live(spark, f"{run}/store", tables.current_payloads(spark, table_dir), f"{run}/rejects/live")
    star_build.update_star(spark, read_store(spark, f"{run}/store"), f"{run}/star")
    return star_build.read_star_table(spark, f"{run}/star", "fact_weather")


def star_export_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    spark = _ready(spark)
    built = _star(spark, table_dir)
    return star_build.export_star_csv(spark, built.tables(), new_run_dir(spark, "star-csv"))


def approx_measure_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.approx_measure_quantiles(star.clean_observations(tables.history_store(_ready(spark), table_dir)))


# --- comparisons over the star --------------------------------------------------


def city_heat(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.city_heat(_star(spark, table_dir))


def city_variability(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.city_variability(_star(spark, table_dir))


def city_stability(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.city_stability(_star(spark, table_dir))


def city_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.city_comparison(_star(spark, table_dir))


def measure_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.measure_summary(_star(spark, table_dir))


def measure_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.measure_correlations(_star(spark, table_dir))


def monthly_climate(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.monthly_climate(_star(spark, table_dir))


def yearly_climate(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.yearly_climate(_star(spark, table_dir))


def seasonal_climate(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.seasonal_climate(_star(spark, table_dir))


def temperature_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis.temperature_histogram(_star(spark, table_dir))


def daily_climatology(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.daily_climatology(_star(spark, table_dir))


def temperature_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.temperature_anomalies(_star(spark, table_dir))


def heat_wave_spells(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.heat_wave_spells(_star(spark, table_dir))


def frost_day_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.frost_day_counts(_star(spark, table_dir))


def dry_spells(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.dry_spells(_star(spark, table_dir))


def hottest_days_top_k(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.hottest_days_top_k(_star(spark, table_dir))


def record_high_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.record_high_days(_star(spark, table_dir))


def rolling_7day_temperature(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.rolling_7day_temperature(_star(spark, table_dir))


def rolling_30day_precipitation(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.rolling_30day_precipitation(_star(spark, table_dir))


def extreme_precipitation_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return series.extreme_precipitation_days(_star(spark, table_dir))


def next_day_temperature_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.next_day_temperature_forecast(_star(spark, table_dir))


def rain_tomorrow_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.rain_tomorrow_classifier(_star(spark, table_dir))


def city_climate_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.city_climate_clusters(_star(spark, table_dir))


def climate_trends(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.climate_trends(tables.history_store(_ready(spark), table_dir))


def climate_breaks(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.climate_breaks(tables.history_store(_ready(spark), table_dir))


def source_separated_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    ensure_checkpoint_dir(_ready(spark))
    return comparison.source_separated_comparison(tables.history_store(spark, table_dir))


def polls_against_archive_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    spark = _ready(spark)
    return comparison.polls_against_archive_hours(tables.current_payloads(spark, table_dir), tables.archive_payloads(spark, table_dir))


# --- the whole daily job ------------------------------------------------------


def daily_weather_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Refresh archive history, merge live readings, rebuild and export the star; return the facts."""
    from stratus.plans.daily_run import run_daily_job

    spark = _ready(spark)
    run = new_run_dir(spark, "daily-run")
    result = run_daily_job(
        spark,
        store_rows=tables.history_store(spark, table_dir),
        archive_payloads=tables.archive_payloads(spark, table_dir),
        current_payloads=tables.current_payloads(spark, table_dir),
        run_dir=run,
    )
    return result
