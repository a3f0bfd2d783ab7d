"""Global row numbers and trailing means against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from dealscope.operators.numbering import exact_percentile, number_rows, trailing_mean_complete


def test_number_rows_is_a_dense_global_order(spark):
    rng = random.Random(11)
    rows = [
        (i, None if rng.random() < 0.05 else dt.date(2016, 1, 1) + dt.timedelta(days=rng.randrange(30)), rng.choice(["a", "b", None]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "i int, d date, c string")
    got = number_rows(df, ["d", "c", "i"], start=10, name="seq").collect()
    assert sorted(r.seq for r in got) == list(range(10, 310))
    key = lambda r: (r[1] is None, r[1] or dt.date.min, r[2] is None, r[2] or "", r[0])
    want = {r[0]: 10 + n for n, r in enumerate(sorted(rows, key=key))}
    assert {r.i: r.seq for r in got} == want


def test_number_rows_per_partition(spark):
    rows = [(g, i) for g in ("x", "y") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, i int")
    got = {(r.g, r.i): r.n for r in number_rows(df, ["i"], partition=["g"], name="n").collect()}
    assert got == {(g, i): i for g, i in rows}


def test_trailing_mean_complete_matches_brute_force_across_blocks(spark):
    rng = random.Random(5)
    vals = [None if rng.random() < 0.1 else rng.uniform(0.5, 1.5) for _ in range(100)]
    df = spark.createDataFrame(list(enumerate(vals)), "seq long, v double")
    got = {r.seq: r.m for r in trailing_mean_complete(df, "seq", "v", 10, "m", block=16).collect()}
    for i in range(100):
        window = vals[max(0, i - 9): i + 1]
        if i < 9 or any(v is None for v in window):
            assert got[i] is None
        else:
            assert abs(got[i] - sum(window) / 10) < 1e-12


@pytest.mark.parametrize("gathered", [10_000, 10])
@pytest.mark.parametrize("share", [0.0, 0.5, 0.95, 1.0])
def test_percentile_equals_numpy(spark, gathered, share):
    draw = np.random.default_rng(3)
    for values in ([], [2.0], draw.normal(size=30_000).round(2).tolist()):
        df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
        got = exact_percentile(df, "v", share, gathered if len(values) > 1 else 10_000).first()
        assert (got.n, got.least) == (len(values), min(values, default=None))
        assert got.percentile is None if not values else np.isclose(got.percentile, np.percentile(values, 100 * share), atol=1e-12)
