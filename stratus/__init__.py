"""stratus: a Spark-native city climate data job.

It turns landed archive and current-conditions weather responses into one
per-city daily observation store, builds a star schema (date, city and source
dimensions around a fact table) from that store, and compares cities on heat,
stability and variability. Every operator is a DataFrame-to-DataFrame function;
cities are a column, never a driver-side loop.
"""

__version__ = "0.1.0"
