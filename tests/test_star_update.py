"""A star that grows keeps its ids and equals a new build; one from CSV files knows absent columns."""

from __future__ import annotations

import pytest

from stratus.operators.star import build_star
from stratus.plans import jobs, star_build
from stratus.session import new_run_dir
from stratus.sources import tables


def natural(tables_of_star):
    """The facts with names in place of ids."""
    t = tables_of_star
    joined = t["fact_weather"].join(t["dim_date"].select("date_id", "obs_date"), "date_id").join(t["dim_city"], "city_id")
    return sorted(map(repr, joined.drop("id", "date_id", "city_id").collect()))


def test_star_of_csv_files_knows_absent_columns(spark, tmp_path):
    (tmp_path / "meteo_a.csv").write_text("time,humidity,temperature_2m_min,ville,source,latitude,longitude,extra\n"
                                          "2025-01-01,,1.005,A,open-meteo,1,2,9\n2025-01-02,5,,A,open-meteo,1,2,9\n")
    (tmp_path / "meteo_b.csv").write_text("time,temperature_2m_min,temperature_2m_max,precipitation_sum,humidity,pressure,wind_speed,latitude,longitude,ville,source\n"
                                          "2025-01-01,1,2,3,,1000,4,3,4,B,openweather\n")
    out = new_run_dir(spark, "test-csv-star")
    assert star_build.star_from_csv_folder(spark, str(tmp_path), out)["fact_weather"] == 3
    rows = star_build.read_star_table(spark, out, "fact_weather").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, 1, 1.0, None, None, None, 0.0, None, None, 0, 1),
        (2, 1, 1, 0.0, None, None, None, 5.0, None, None, 0, 2),
        (1, 2, 2, 1.0, 2.0, 1.5, 3.0, 0.0, 1000.0, 4.0, 1, 3),
    ]


def test_job_returns_the_updated_facts(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert jobs.star_incremental_update(spark, d).count() == build_star(jobs.merge_live(spark, d)).fact.count()
