"""Readers for the job's landed input tables.

Each table is one Parquet dataset named after the table inside a folder, so the
scans get Parquet filter pushdown and column pruning for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from stratus.schemas import STORE_COLUMNS, STORE_SCHEMA


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one landed table, ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(table_dir, name))


def cities(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "cities")


def archive_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "archive_payloads")


def current_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "current_payloads")


def history_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed copy of the per-city history files, in store column order."""
    return read_table(spark, table_dir, "history_store").select(*STORE_COLUMNS)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table of a known schema; only a missing path counts as an empty table, other faults are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_store_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by :func:`stratus.sources.store.write_store`; empty if there is none."""
    return read_or_empty(spark, path, STORE_SCHEMA).select(*STORE_COLUMNS)
