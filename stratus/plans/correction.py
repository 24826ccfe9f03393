"""Correct a written store after cities were fetched at wrong coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import archive, corrections
from stratus.plans import star_build, storage
from stratus.plans.compaction import finish_compaction
from stratus.session import write_once
from stratus.sources.store import PARTITION_COLUMNS, read_store


def correct_store(spark: SparkSession, store_path: str, cities: DataFrame, payloads: DataFrame, polls: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the cities that ``cities`` lists at several places, in the store and in a new star.

    Only the corrected cities' partitions are rewritten. Rejected responses and
    the star go under ``out_dir``. Returns the archive requests that still lack
    an accepted response for the right place. A run that stopped midway is
    finished by running it again.
    """
    finish_compaction(spark, store_path)
    places = write_once(corrections.corrected_places(cities), "corrected-places")
    store = read_store(spark, store_path)
    partitions = write_once(corrections.wrong_places(store, places).select(*PARTITION_COLUMNS).distinct(), "wrong-places")
    touched = store.join(partitions, PARTITION_COLUMNS, "left_semi")
    storage.overwrite_partitions(store_path, touched, corrections.without_wrong_places(touched, places))

    responses = corrections.at_right_place(payloads, places)
    storage.refresh_store(spark, store_path, responses, f"{out_dir}/rejects/archive")
    storage.append_live(spark, store_path, corrections.at_right_place(polls, places), f"{out_dir}/rejects/live")
    star_build.rebuild_star(spark, read_store(spark, store_path), f"{out_dir}/star")
    plan = archive.archive_request_plan(corrections.at_right_place(cities, places))
    return write_once(archive.missing_archive_windows(plan, responses), "requests-after-correction")
