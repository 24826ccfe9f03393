"""Write plans for the history store: initialise, refresh archive windows, append live rows.

The store is a Parquet table partitioned by source and city file
(:mod:`stratus.sources.store`). An archive refresh rewrites only the archive
partitions of the cities it touches, through a staged copy (a partition is
never read and overwritten by the same job). A live merge only appends. Both
are idempotent: running them again with the same input leaves the store as it
is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import slug
from stratus.operators import archive, live
from stratus.plans.compaction import finish_compaction
from stratus.schemas import ARCHIVE_SOURCE, STORE_COLUMNS, STORE_SCHEMA
from stratus.session import write_once
from stratus.sources.store import PARTITION_COLUMNS, read_store, write_store
from stratus.sources.tables import read_or_empty

#: What the quarantine table keeps of a rejected archive response.
REJECT_COLUMNS = ["payload_id", *archive.WINDOW_KEYS, "fetched_at", "status", "accepted", "reason"]


def init_store(store_rows: DataFrame, path: str) -> None:
    """Create a store at a new ``path`` from rows in store layout."""
    write_store(store_rows, path, mode="append")


def append_rejects(rejects: DataFrame, path: str, id_col: str) -> None:
    """Add rejected rows to the quarantine table, except those that it holds from an earlier run."""
    known = read_or_empty(rejects.sparkSession, path, rejects.schema).select(id_col)
    rejects.join(known, id_col, "left_anti").select(rejects.columns).write.mode("append").parquet(path)


def refresh_store(spark: SparkSession, store_path: str, payloads: DataFrame, rejects_path: str | None = None) -> int:
    """Replace the archive rows of every refreshed window; return the number of rows written.

    Rejected payloads go to ``rejects_path`` (without body or error text).
    Cities without a contributing window are left untouched.
    """
    finish_compaction(spark, store_path)
    parsed = archive.parsed_archive(payloads)
    if rejects_path:
        rejects = parsed.where(~F.col("accepted")).select(*REJECT_COLUMNS)
        append_rejects(rejects, rejects_path, "payload_id")
    winners = write_once(archive.latest_from_checked(parsed), "archive-winners")
    new_rows = archive.history_rows_as_store(archive.daily_history_from(parsed, winners))
    return replace_archive_partitions(spark, store_path, archive.contributing_windows(winners), new_rows)


def replace_archive_partitions(spark: SparkSession, store_path: str, windows: DataFrame, new_rows: DataFrame) -> int:
    """Rewrite the archive partitions of the cities in ``windows`` with ``new_rows`` merged in."""
    store = read_store(spark, store_path)
    touched_files = windows.select(F.concat(F.lit("meteo_"), slug("city"), F.lit(".csv")).alias("file_name")).distinct()
    touched = store.where(F.col("source") == ARCHIVE_SOURCE).join(touched_files, "file_name", "left_semi")
    replaced = archive.replace_windows(touched, windows, _as_history(new_rows))
    return overwrite_partitions(store_path, touched, replaced)


def overwrite_partitions(store_path: str, touched: DataFrame, replaced: DataFrame) -> int:
    """Put ``replaced`` in place of ``touched``, all rows of some partitions; return the number of rows written.

    A partition that is left without rows is overwritten too, by a row without
    values that :func:`stratus.sources.store.read_store` leaves out.
    """
    staged = write_once(replaced.select(*STORE_COLUMNS), "store-staging")
    emptied = touched.select(*PARTITION_COLUMNS).distinct().join(staged, PARTITION_COLUMNS, "left_anti")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORE_SCHEMA.fields if f.name not in PARTITION_COLUMNS]
    blanks = emptied.select(*PARTITION_COLUMNS, *blank).select(*STORE_COLUMNS)
    # Written first: the store cannot be read by the job that overwrites it.
    write_store(staged.unionByName(write_once(blanks, "emptied-partitions")), store_path, mode="overwrite")
    return staged.count()


def _as_history(store_rows: DataFrame) -> DataFrame:
    """Store-layout rows back in daily-history layout, for :func:`archive.replace_windows`."""
    return store_rows.select(
        F.col("ville").alias("city"),
        "latitude",
        "longitude",
        F.col("time").alias("obs_date"),
        F.col("temperature_2m_min").alias("temp_min"),
        F.col("temperature_2m_max").alias("temp_max"),
        F.col("precipitation_sum").alias("precipitation"),
        "humidity",
        "pressure",
        "wind_speed",
        "source",
    )


def append_live(spark: SparkSession, store_path: str, polls: DataFrame, rejects_path: str | None = None) -> int:
    """Append the new live rows of ``polls`` to the store; return how many were added.

    The new rows are materialised before the append, so the anti-join against
    the store is evaluated once, on the store as it was before this write.
    """
    finish_compaction(spark, store_path)
    checked = write_once(live.checked_polls(polls), "checked-polls")
    if rejects_path:
        append_rejects(live.validation_of_checked(checked).where(~F.col("accepted")), rejects_path, "poll_id")
    new_rows = write_once(live.new_rows_from_checked(checked, read_store(spark, store_path)).drop("poll_id"), "new-live-rows")
    n = new_rows.count()
    if n:
        write_store(new_rows, store_path, mode="append")
    return n
