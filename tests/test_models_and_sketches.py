"""Held-out accuracy of the learned models and rank-error bounds of the approximate quantiles."""

from __future__ import annotations

import os

import numpy as np
import pytest

from stratus.plans import jobs
from stratus.schemas import MEASURES


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_forecast_beats_persistence(spark, sf01):
    pdf = jobs.next_day_temperature_forecast(spark, sf01).toPandas()
    assert len(pdf) > 0
    def rmse(a, b):
        return float(np.sqrt(np.mean((a - b) ** 2)))
    assert rmse(pdf.predicted, pdf.actual) <= rmse(pdf.persistence, pdf.actual)


def test_rain_probability_not_worse_than_baseline(spark, sf01):
    pdf = jobs.rain_tomorrow_classifier(spark, sf01).toPandas()
    assert len(pdf) > 0
    assert pdf.probability.between(0, 1).all()
    brier = float(np.mean((pdf.probability - pdf.actual) ** 2))
    base = float(np.mean((pdf.baseline - pdf.actual) ** 2))
    assert brier <= 1.01 * base


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = jobs.approx_measure_quantiles(spark, sf001).toPandas()
    obs = jobs.clean_observations(spark, sf001).toPandas()
    for rec in approx.itertuples(index=False):
        values = obs.loc[obs.city == rec.city, rec.measure].to_numpy()
        n = len(values)
        assert n == rec.n
        for p, v in ((0.1, rec.p10), (0.5, rec.p50), (0.9, rec.p90)):
            assert v in values
            assert (values < v).sum() <= (p + 0.01) * n
            assert (values <= v).sum() >= (p - 0.01) * n
    assert set(approx.measure) == set(MEASURES)


def test_heavy_hitters_shares(spark, sf001):
    hh = jobs.poll_heavy_hitters(spark, sf001).toPandas()
    assert (hh.share >= 0.04).all()
    assert (hh.est_polls / hh.total - hh.share).abs().max() < 1e-12
