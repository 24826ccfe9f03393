"""The whole daily job in one entry point.

Steps, in order: refresh archive history in the store, append new live rows,
rebuild and commit the star schema, export it as CSV. Rejected payloads and
polls are written to reject tables; a city whose responses are all rejected
keeps its stored rows. Running again with no new input leaves the store and
the four star tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from stratus.operators.star import build_star
from stratus.plans import star_build, storage
from stratus.sources.store import read_store


def _store_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).count()
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def run_daily_job(
    spark: SparkSession,
    store_rows: DataFrame | None,
    archive_payloads: DataFrame,
    current_payloads: DataFrame,
    run_dir: str,
) -> DataFrame:
    """Run the daily job against the store under ``run_dir``; return the committed fact table.

    ``store_rows`` seeds the store the first time (when ``run_dir/store`` does
    not exist yet); later runs reuse the store in place.
    """
    store_path = f"{run_dir}/store"
    if store_rows is not None and not _store_exists(spark, store_path):
        storage.init_store(store_rows, store_path)
    storage.refresh_store(spark, store_path, archive_payloads, f"{run_dir}/rejects/archive")
    storage.append_live(spark, store_path, current_payloads, f"{run_dir}/rejects/live")
    star = build_star(read_store(spark, store_path))
    star_build.write_star(spark, star, f"{run_dir}/star")
    committed = {name: star_build.read_star_table(spark, f"{run_dir}/star", name) for name in star_build.TABLE_NAMES}
    star_build.export_star_csv(spark, committed, f"{run_dir}/export")
    return committed["fact_weather"]
