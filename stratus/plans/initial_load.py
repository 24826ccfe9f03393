"""From a city list and no store to a written star, in one run.

The steps leave their tables in the run folder: ``requests``, ``landed`` (raw
answers, before any parsing), ``rejects``, ``store`` and ``star``. A failed
request is a landed row with its status, so it never stops other cities.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import scrub_api_key
from stratus.operators.numbering import number_rows
from stratus.operators.star import build_star
from stratus.plans import star_build, storage
from stratus.schemas import ARCHIVE_PAYLOAD_SCHEMA, CURRENT_PAYLOAD_SCHEMA
from stratus.sources.fetch import fetch_requests
from stratus.sources.store import read_store

#: Turns a request table into landed answers: over the network or from recordings.
Answer = Callable[[DataFrame], DataFrame]


def landed_responses(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed answers as archive responses and polls, with new ids in the order of arrival.

    Recorded answers (``answer_id``) keep the order of their old ids. A missing
    ``landed_at`` is the time of fetching.
    """
    order = [c for c in ("answer_id", "fetched_at", "city", "kind", "start_date", "row") if c in landed.columns]
    ids = number_rows(landed.select(*order), order, "response_id").select("row", "response_id")
    rows = landed.join(ids, "row")
    if "landed_at" not in rows.columns:
        rows = rows.withColumn("landed_at", F.col("fetched_at"))
    archive = rows.where(F.col("kind") != "current").withColumn("payload_id", F.col("response_id"))
    polls = rows.where(F.col("kind") == "current").withColumn("poll_id", F.col("response_id"))
    typed = lambda df, schema: df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return typed(archive, ARCHIVE_PAYLOAD_SCHEMA), typed(polls, CURRENT_PAYLOAD_SCHEMA)


def initial_load(spark: SparkSession, cities: DataFrame, answer: Answer, run_dir: str, poll_date: dt.date | None = None) -> DataFrame:
    """Fetch all planned responses for ``cities``, load the store from them and build the star; return the store."""
    fetch_requests(cities, poll_date=poll_date).write.parquet(f"{run_dir}/requests")
    answers = answer(spark.read.parquet(f"{run_dir}/requests"))
    answers = answers.withColumn("error", scrub_api_key("error")).withColumn("row", F.monotonically_increasing_id())
    answers.write.parquet(f"{run_dir}/landed")
    archive, polls = landed_responses(spark.read.parquet(f"{run_dir}/landed"))
    storage.refresh_store(spark, f"{run_dir}/store", archive, f"{run_dir}/rejects/archive")
    storage.append_live(spark, f"{run_dir}/store", polls, f"{run_dir}/rejects/live")
    store = read_store(spark, f"{run_dir}/store")
    star_build.write_star(spark, build_star(store), f"{run_dir}/star")
    return store
