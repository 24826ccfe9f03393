"""Reading the text tables and settling intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import apply_job_conf, new_run_dir
from stratus.sources.tables import read_table

#: Spark's setting to delete shuffle files when a query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One landed table, after the session has the settings and the package the operators need."""
    apply_job_conf(spark)
    return read_table(spark, table_dir, name)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    The written table cuts the lineage: later steps reread it instead of
    recomputing it, also after an executor is lost. The shuffle files behind it
    are deleted with the write, so a job of many steps needs the disk of one.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, label), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
