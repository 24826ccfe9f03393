"""Column names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Store measures as the per-city history files name them, and our engine names.
STORE_MEASURES = [
    "temperature_2m_min",
    "temperature_2m_max",
    "precipitation_sum",
    "humidity",
    "pressure",
    "wind_speed",
]
MEASURES = ["temp_min", "temp_max", "precipitation", "humidity", "pressure", "wind_speed"]
STORE_TO_MEASURE = dict(zip(STORE_MEASURES, MEASURES))

# The per-city history store, one row per stored observation.
STORE_COLUMNS = ["file_name", "time", *STORE_MEASURES, "ville", "source", "latitude", "longitude"]
STORE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("time", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in STORE_MEASURES],
        T.StructField("ville", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Source labels written by the two writers.
ARCHIVE_SOURCE = "open-meteo"
LIVE_SOURCE = "openweather"
KNOWN_SOURCES = (ARCHIVE_SOURCE, LIVE_SOURCE)

# Measure arrays of the archive API per request kind, and their engine names.
ARCHIVE_ARRAYS = {
    "daily": ["temperature_2m_min", "temperature_2m_max", "precipitation_sum"],
    "hourly": ["relative_humidity_2m", "pressure_msl", "windspeed_10m"],
}
ARCHIVE_ARRAY_TO_MEASURE = {
    "temperature_2m_min": "temp_min",
    "temperature_2m_max": "temp_max",
    "precipitation_sum": "precipitation",
    "relative_humidity_2m": "humidity",
    "pressure_msl": "pressure",
    "windspeed_10m": "wind_speed",
}

ARCHIVE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CURRENT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Star schema measures, in fact-table order.
FACT_MEASURES = ["temp_min", "temp_max", "temp_mean", "precipitation", "humidity", "pressure", "wind_speed"]
