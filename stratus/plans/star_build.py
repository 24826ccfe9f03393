"""Write plans for the star schema: versioned builds and the CSV export.

A build writes the four tables into a fresh folder and only then records a
commit marker, so readers always see one complete build and a new build
replaces the previous one as a whole without deleting anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratus.operators.star import Star, build_star, clean_observations, star_additions
from stratus.session import write_once
from stratus.sources.csv_history import read_history_csv_dir

TABLE_NAMES = ["dim_date", "dim_city", "dim_source", "fact_weather"]

# Column names and order of the exported CSV files (the original French headers),
# each as (exported name, engine column).
EXPORT_COLUMNS = {
    "dim_date": [("time", "obs_date"), ("date_id", "date_id"), ("année", "year"), ("mois", "month"), ("jour", "day")],
    "dim_ville": [("nom", "city"), ("latitude", "latitude"), ("longitude", "longitude"), ("ville_id", "city_id")],
    "dim_source": [("source_id", "source_id"), ("nom_source", "source"), ("description", "description")],
    "fact_weather": [
        ("date_id", "date_id"),
        ("ville_id", "city_id"),
        ("source_id", "source_id"),
        ("temperature_2m_min", "temp_min"),
        ("temperature_2m_max", "temp_max"),
        ("temp_mean", "temp_mean"),
        ("precipitation_sum", "precipitation"),
        ("humidity", "humidity"),
        ("pressure", "pressure"),
        ("wind_speed", "wind_speed"),
        ("rainy_day", "rainy_day"),
        ("id", "id"),
    ],
}
EXPORT_SOURCE_TABLE = {"dim_date": "dim_date", "dim_ville": "dim_city", "dim_source": "dim_source", "fact_weather": "fact_weather"}


def write_star(spark: SparkSession, star: Star, out_dir: str) -> dict[str, int]:
    """Write one build of the four tables under ``out_dir`` and commit it; return row counts."""
    build_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    build_dir = f"{out_dir.rstrip('/')}/builds/{build_id}"
    counts = {}
    for name, table in star.tables().items():
        table.write.parquet(f"{build_dir}/{name}")
        counts[name] = spark.read.parquet(f"{build_dir}/{name}").count()
    marker = spark.createDataFrame([(build_id, build_dir)], "build_id string, path string")
    marker.write.mode("append").parquet(f"{out_dir.rstrip('/')}/commits")
    return counts


def latest_build_dir(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the most recently committed build, or None when there is none."""
    try:
        commits = spark.read.parquet(f"{out_dir.rstrip('/')}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = commits.agg(F.max(F.struct("build_id", "path")).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]["path"]


def read_star_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    build = latest_build_dir(spark, out_dir)
    if build is None:
        raise FileNotFoundError(f"no committed star build under {out_dir}")
    return spark.read.parquet(f"{build}/{name}")


def rebuild_star(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """Build the star from ``store``, write and commit it; one row per table with its row count."""
    counts = write_star(spark, build_star(store), out_dir)
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def update_star(spark: SparkSession, store: DataFrame, out_dir: str) -> dict[str, int]:
    """Add what the store gained since the last build to the committed tables; return the rows added to each.

    For a store that only grew, as live merges leave it; rebuild the star after
    an archive refresh. Dimensions are written before the facts that name them,
    so an update that stopped midway is finished by the next one.
    """
    build = latest_build_dir(spark, out_dir)
    if build is None:
        return write_star(spark, build_star(store), out_dir)
    obs = write_once(clean_observations(store), "star-observations")
    added = {}
    for name, rows in star_additions(obs, {t: spark.read.parquet(f"{build}/{t}") for t in TABLE_NAMES}).items():
        rows = write_once(rows, f"new-{name}")
        added[name] = rows.count()
        if added[name]:
            rows.write.mode("append").parquet(f"{build}/{name}")
    return added


def star_from_csv_folder(spark: SparkSession, folder: str, out_dir: str) -> dict[str, int]:
    """Build and commit the star of a folder of per-city CSV files; a measure that a file lacks stays NULL in its rows."""
    return write_star(spark, build_star(read_history_csv_dir(spark, folder, with_file_columns=True)), out_dir)


def export_star_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the star tables as CSV with the original column names, replacing earlier exports.

    Each table becomes ``<out_dir>/<name>.csv``, a folder of CSV parts that
    each carry the header line (a single file would force the fact table
    through one task). Returns file name, header line and data line count.
    """
    rows = []
    for export_name, columns in EXPORT_COLUMNS.items():
        source = tables[EXPORT_SOURCE_TABLE[export_name]]
        out = source.select(*[F.col(src).alias(name) for name, src in columns])
        path = f"{out_dir.rstrip('/')}/{export_name}.csv"
        out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option(
            "dateFormat", "yyyy-MM-dd"
        ).csv(path)
        n = spark.read.option("header", True).csv(path).count()
        rows.append((f"{export_name}.csv", ",".join(name for name, _ in columns), n))
    return spark.createDataFrame(rows, "file_name string, header string, n_rows bigint")


def read_export_csv(spark: SparkSession, out_dir: str, export_name: str, schema: str) -> DataFrame:
    """Read one exported table back with its declared schema."""
    return spark.read.option("header", True).schema(schema).csv(f"{out_dir.rstrip('/')}/{export_name}.csv")
