"""Scan a folder of per-city history CSV files written in more than one column order.

Spark applies a CSV schema by position, so reading files with different
headers in one pass would put values in the wrong columns. Instead a first scan
finds the header line of each ``*.csv`` file directly in the folder (the line
whose first field is ``time``), and a second one reads untyped text columns and
picks each value by header name. Sub-folders and other files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import STORE_COLUMNS, STORE_SCHEMA


def read_history_csv_dir(spark: SparkSession, folder: str, with_file_columns: bool = False) -> DataFrame:
    """One typed row per data line of every ``*.csv`` file directly in ``folder``.

    Files may have any number of columns in any order after ``time``. A column
    that a file lacks is NULL in its rows, and unknown columns are ignored.
    ``with_file_columns`` adds the column names of each row's file as
    ``file_columns``, which tells an absent column from an empty field.
    """
    files = f"{folder.rstrip('/')}/*.csv"
    path = F.col("_metadata.file_path").alias("_path")
    lines = spark.read.text(files).select("value", path).where(F.col("value").rlike('^"?time"?(,|$)'))
    names = F.transform(F.split("value", ","), lambda c: F.btrim(c, F.lit('" \r')))
    # One row per file: its column names.
    headers = lines.select("_path", names.alias("_header")).checkpoint(eager=True)
    width = headers.agg(F.max(F.size("_header"))).first()[0] or 1

    raw = (
        spark.read.schema(", ".join(f"c{i} string" for i in range(width)))
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .csv(files)
        .select(F.array(*[f"c{i}" for i in range(width)]).alias("_cells"), path, F.col("_metadata.file_name").alias("_name"))
    )
    joined = raw.where(~F.col("_cells")[0].eqNullSafe("time")).join(headers, "_path")

    def field(name: str) -> F.Column:
        return F.get("_cells", F.array_position("_header", F.lit(name)).cast("int") - 1)

    # A plus sign in a file name is itself, not a space.
    file_name = F.try_url_decode(F.replace("_name", F.lit("+"), F.lit("%2B")))
    typed = [
        file_name.alias("file_name") if f.name == "file_name" else field(f.name).try_cast(f.dataType).alias(f.name)
        for f in STORE_SCHEMA.fields
    ]
    extra = [F.col("_header").alias("file_columns")] if with_file_columns else []
    return joined.select(*typed, *extra).select(*STORE_COLUMNS, *(["file_columns"] if extra else []))
