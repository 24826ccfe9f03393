"""Each query against its reference SQL (DuckDB) over the landed test tables."""

from __future__ import annotations

import os

import pytest

from stratus.operators import analysis, archive, comparison, live, star, store_checks, trends
from stratus.plans import jobs
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "archive_request_plan": (jobs.archive_request_plan, archive.ARCHIVE_REQUEST_PLAN_SQL),
    "duplicate_poll_report": (jobs.duplicate_poll_report, live.DUPLICATE_POLL_REPORT_SQL),
    "poll_heavy_hitters": (jobs.poll_heavy_hitters, live.POLL_HEAVY_HITTERS_SQL),
    "city_history_lookup": (jobs.city_history_lookup, store_checks.CITY_HISTORY_LOOKUP_SQL),
    "store_duplicate_rows": (jobs.store_duplicate_rows, store_checks.STORE_DUPLICATE_ROWS_SQL),
    "unit_harmonized_observations": (jobs.unit_harmonized_observations, store_checks.UNIT_HARMONIZED_OBSERVATIONS_SQL),
    "observation_range_checks": (jobs.observation_range_checks, store_checks.OBSERVATION_RANGE_CHECKS_SQL),
    "missing_dates_report": (jobs.missing_dates_report, store_checks.MISSING_DATES_REPORT_SQL),
    "city_names_from_files": (jobs.city_names_from_files, store_checks.CITY_NAMES_FROM_FILES_SQL),
    "city_coordinate_conflicts": (jobs.city_coordinate_conflicts, store_checks.CITY_COORDINATE_CONFLICTS_SQL),
    "clean_observations": (jobs.clean_observations, star.CLEAN_OBSERVATIONS_SQL),
    "dim_date": (jobs.dim_date, star.DIM_DATE_SQL),
    "dim_city": (jobs.dim_city, star.DIM_CITY_SQL),
    "fact_weather": (jobs.fact_weather, star.FACT_WEATHER_SQL),
    "fact_fanout_report": (jobs.fact_fanout_report, star.FACT_FANOUT_REPORT_SQL),
    "city_heat": (jobs.city_heat, analysis.CITY_HEAT_SQL),
    "city_variability": (jobs.city_variability, analysis.CITY_VARIABILITY_SQL),
    "monthly_climate": (jobs.monthly_climate, analysis.MONTHLY_CLIMATE_SQL),
    "yearly_climate": (jobs.yearly_climate, analysis.YEARLY_CLIMATE_SQL),
    "seasonal_climate": (jobs.seasonal_climate, analysis.SEASONAL_CLIMATE_SQL),
    "climate_trends": (jobs.climate_trends, trends.CLIMATE_TRENDS_SQL),
    "climate_breaks": (jobs.climate_breaks, trends.CLIMATE_BREAKS_SQL),
    "source_separated_comparison": (jobs.source_separated_comparison, comparison.SOURCE_SEPARATED_COMPARISON_SQL),
    "temperature_histogram": (jobs.temperature_histogram, analysis.TEMPERATURE_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    table_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, table_dir), duckdb_result(table_dir, sql))
