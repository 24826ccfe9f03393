"""Correcting cities that were requested at wrong coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import slug, store_slug
from stratus.operators import archive, live

PLACE = ["latitude", "longitude"]


def corrected_places(cities: DataFrame) -> DataFrame:
    """(slug, latitude, longitude) of each city listed at several places.

    The smallest pair, by latitude and then longitude, counts as the right one.
    """
    place = F.struct(*PLACE)
    return (
        cities.groupBy(slug("city").alias("slug"))
        .agg(F.min(place).alias("right"), F.max(place).alias("last"))
        .where("right != last")
        .select("slug", "right.*")
    )


def at_right_place(requested: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``requested`` (any table with city and coordinates) that are for a corrected city at its right place."""
    keyed = requested.withColumn("_slug", slug("city"))
    right = places.select(F.col("slug").alias("_slug"), *PLACE)
    return keyed.join(right, ["_slug", *PLACE], "left_semi").select(*requested.columns)


def _by_wrong_place(store: DataFrame, places: DataFrame, how: str) -> DataFrame:
    right = places.select("slug", F.struct(*PLACE).alias("_right"))
    return store.join(right, (store_slug("file_name") == F.col("slug")) & ~F.struct(*PLACE).eqNullSafe(F.col("_right")), how)


def wrong_places(store: DataFrame, places: DataFrame) -> DataFrame:
    """What the store holds, from any source, for corrected cities at other places."""
    return _by_wrong_place(store, places, "left_semi")


def without_wrong_places(store: DataFrame, places: DataFrame) -> DataFrame:
    """The store without its :func:`wrong_places`."""
    return _by_wrong_place(store, places, "left_anti")


def correct_city_coordinates(store: DataFrame, cities: DataFrame, payloads: DataFrame, polls: DataFrame) -> DataFrame:
    """The store with each corrected city rebuilt from the responses for its right place.

    A day that has no response for the right place is absent. Rows of all other
    cities stay as they are, NULL, NaN and repeated rows included.
    """
    places = corrected_places(cities)
    refreshed = archive.history_refresh(without_wrong_places(store, places), at_right_place(payloads, places))
    return live.merge_live(refreshed, at_right_place(polls, places))
