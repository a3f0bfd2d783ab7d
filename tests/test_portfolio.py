"""The fund index and the lock-up overhang on a few deals made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from dealscope.operators.numbering import running_product
from dealscope.plans import portfolio
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def test_fund_index_equals_a_loop_over_the_days(spark):
    start, as_of = dt.date(2015, 1, 20), dt.date(2015, 3, 10)
    # Navs by deal and day; a day without a nav, and one of 0, break the chain of returns.
    navs = {
        1: [1.2, 1.3, None, 1.1, 1.0, 0.0, 0.5, 0.6],
        2: [None, 2.0, 2.1, 2.2],
        3: [0.9 + i / 100 for i in range(15)],
    }
    issued = {1: start, 2: start + 2 * DAY, 3: start + 30 * DAY}
    paths = [(deal, issued[deal], issued[deal] + i * DAY, nav) for deal, of in navs.items() for i, nav in enumerate(of)]
    levels = [(start + i * DAY, None if i == 3 else 100.0 + i) for i in range(60)]
    got = portfolio.fund_index(
        portfolio.daily_returns(spark.createDataFrame(paths, "__deal long, issue_date date, date date, nav double")),
        spark.createDataFrame(levels, "date date, csi300 double"), as_of,
    )
    expected, level, day = [], 1.0, start
    while day <= as_of:
        gains = []
        for deal, of in navs.items():
            i = (day - issued[deal]).days
            if 0 <= i < len(of) and of[i] is not None:
                before = of[i - 1] if i else 1.0
                gains += [of[i] / before - 1] if before else []
        mean = sum(gains) / len(gains) if gains else 0.0
        level *= 1 + mean
        expected.append((day, len(gains), mean, level, dict(levels)[day] and dict(levels)[day] / 100.0))
        day += DAY
    rows = sorted(map(tuple, got.collect()))
    assert len(rows) == len(expected) == 50
    for row, wanted in zip(rows, expected):
        assert row[:2] == wanted[:2] and (row[4] is None) == (wanted[4] is None)
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(row[2:], wanted[2:]) if b is not None)


def test_running_product_carries_values_between_blocks(spark):
    values = [1.5, None, 2.0, -1.0, 0.5, 3.0, 0.0, 4.0]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    got = [r.p for r in running_product(df, "i", "v", "p", F.floor(F.col("i") / 3)).orderBy("i").collect()]
    assert got == [1.5, 1.5, 3.0, -3.0, -1.5, -4.5, 0.0, 0.0]


def test_overhang_counted_by_hand(spark):
    d = dt.date
    deals = [
        ("A", 10.0, d(2015, 1, 31), d(2015, 4, 30), 0.5, "x"),  # locked from its issue on a month end; free on the last one
        ("A", None, d(2015, 2, 10), d(2016, 2, 10), 0.5, "x"),
        ("B", 4.0, d(2015, 2, 1), d(2015, 2, 20), 0.5, "x"),  # on no month end
        ("B", 4.0, d(2015, 3, 2), d(2015, 7, 1), None, "y"),
    ]
    prices = [("A", d(2015, 1, 31), 2.0), ("A", d(2015, 2, 10), 2.0), ("A", d(2015, 2, 28), 3.0), ("A", d(2015, 3, 31), None), ("B", d(2015, 3, 2), 1.0)]
    table = portfolio.overhang(
        spark.createDataFrame(deals, "code string, amount double, issue_date date, unlock_date date, price_ratio double, board string"),
        spark.createDataFrame(prices, "code string, trade_date date, close_bwd double"), d(2015, 1, 1), d(2015, 4, 15),
    )
    assert sorted(map(tuple, table.collect())) == [
        (d(2015, 1, 31), "x", 1, 10.0, 20.0, 20.0),
        (d(2015, 2, 28), "x", 2, 10.0, 30.0, 30.0),
        (d(2015, 3, 31), "x", 2, 10.0, None, None),
        (d(2015, 3, 31), "y", 1, 4.0, None, None),
    ]
