"""Approximate aggregates against exact values computed from the same rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from dealscope.plans import deals, reports
from dealscope.plans.mart import load_mart
from dealscope.plans.shared import forget
from dealscope.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nav_quantiles_are_within_rank_tolerance(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    forget()
    got = {r.year: r for r in reports.nav_quantiles_approx(spark, base).collect()}
    rows = load_mart(spark, base).where("nav IS NOT NULL AND year IS NOT NULL").select("year", "nav").collect()
    by_year: dict[int, list[float]] = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r.nav)
    assert set(got) == set(by_year)
    for year, navs in by_year.items():
        v = np.sort(np.array(navs))
        n = len(v)
        assert got[year].n == n
        for q, value in ((0.5, got[year].p50), (0.9, got[year].p90)):
            lo = np.searchsorted(v, value, side="left")
            hi = np.searchsorted(v, value, side="right")
            # some rank of the returned value lies within 0.01 n of the exact rank
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (year, q, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_issuers_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r.year: r for r in deals.distinct_issuers_approx(spark, base).collect()}
    d = deals.deals_of(Tables(spark, base)).where("year IS NOT NULL")
    want = {r[0]: (r[1], r[2]) for r in d.groupBy("year").agg({"*": "count"}).join(
        d.select("year", "code").distinct().groupBy("year").count().withColumnRenamed("count", "issuers"), "year"
    ).collect()}
    assert want and set(got) == set(want)
    for year, (n, issuers) in want.items():
        assert got[year].n_deals == n
        assert abs(got[year].n_issuers - issuers) <= 0.05 * issuers
