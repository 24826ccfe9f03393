"""Cities that were requested at two places are rebuilt at the right one."""

from __future__ import annotations

import os
from stratus.operators import corrections
from stratus.sources import tables
from tests.compare import rows_of


def landed(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return [t(spark, folder) for t in (tables.history_store, tables.cities, tables.archive_payloads, tables.current_payloads)]


def sorted_rows(df, columns):
    return rows_of(df.select(*columns).toPandas(), 9)


def test_no_city_to_correct_leaves_the_store_as_it_is(spark):
    store, cities, payloads, polls = landed(spark)
    for listed in (cities, cities.limit(0)):
        out = corrections.correct_city_coordinates(store, listed, payloads, polls)
        assert sorted_rows(out, store.columns) == sorted_rows(store, store.columns)
