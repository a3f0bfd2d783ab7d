"""Walk-forward forecasts against a ridge regression fitted directly on the training deals."""

from __future__ import annotations

import os

import numpy as np
import pytest

from dealscope.plans import attribution, forecast
from dealscope.plans.mart import cohort, load_mart


def _direct(rows, levels, year):
    train = [r for r in rows if r.unlock_date.year < year and r.nav is not None]
    if len(train) < 10:
        return None
    features = lambda r: [1 / r.price_ratio - 1 if r.price_ratio else 0.0] + [float(r[c] == v) for c, of in levels.items() for v in of]
    x, y = np.array([features(r) for r in train]), np.array([r.nav - 1 for r in train])
    mean, scale = x.mean(axis=0), x.std(axis=0)
    z = lambda v: np.divide(v - mean, scale, out=np.zeros_like(v), where=scale > 1e-12)
    # The penalty as extra rows of a least squares problem.
    penalty = np.sqrt(2 * 0.05 * len(y)) * np.eye(x.shape[1])
    w = np.linalg.lstsq(np.vstack((z(x), penalty)), np.concatenate((y - y.mean(), np.zeros(x.shape[1]))), rcond=None)[0]
    return len(y), y.mean(), lambda r: y.mean() + z(np.array(features(r))) @ w


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_equal_a_direct_fit(spark, data_root, folder):
    mart = cohort(load_mart(spark, os.path.join(data_root, folder)))
    rows, levels = mart.collect(), attribution.category_levels(mart)
    expected = []
    for r in rows:
        model = _direct(rows, levels, r.issue_date.year)
        if model:
            actual = None if r.status == "locked" or r.nav is None else r.nav - 1
            expected.append((r.code, r.amount or 0.0, r.issue_date, model[0], model[2](r), model[1], actual))
    got = [(r.code, r.amount or 0.0, r.issue_date, r.n_train, r.forecast, r.baseline, r.actual) for r in forecast.forecast_deals(mart).collect()]
    assert len(got) == len(expected) > 20
    key = lambda r: (*r[:4], round(r[4], 6))
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert a[:4] == b[:4] and (a[6] is None) == (b[6] is None)
        assert np.allclose(a[4:6], b[4:6], rtol=0, atol=1e-9)


def test_later_unlocks_change_no_earlier_forecast(spark, small_dir):
    mart = cohort(load_mart(spark, small_dir))
    rows = lambda deals: {(r.code, r.amount, r.issue_date): round(r.forecast, 9) for r in forecast.forecast_deals(deals).collect() if r.issue_date.year <= 2014}
    before = rows(mart.where("year(unlock_date) < 2014 or year <= 2014"))
    assert before and before == rows(mart)


def test_no_deals_and_too_few(spark, small_dir):
    mart = cohort(load_mart(spark, small_dir))
    assert forecast.forecast_deals(mart.where("false")).collect() == []
    assert forecast.forecast_deals(mart, least_deals=10_000).collect() == []
