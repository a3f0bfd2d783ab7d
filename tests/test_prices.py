"""Consolidation of overlapping vendor requests on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

from dealscope.plans.prices import consolidate_daily, history_from_daily
from dealscope.sources.tables import PRICE_FETCHES, read_table
from dealscope.streaming import prices as streaming_prices
from dealscope.streaming.prices import consolidated_prices, streamed_price_history, update_price_table

D = dt.date(2016, 3, 1)
T0 = dt.datetime(2016, 3, 5, 10, 0, 0)
T1 = dt.datetime(2016, 3, 6, 10, 0, 0)
NAN = float("nan")


def test_latest_fetch_wins_ties_by_larger_id_and_nan_is_missing(spark):
    rows = [
        # fetch_id, code, trade_date, close, close_fwd, close_bwd, fetched_at
        (1, "a", D, 10.0, 1.0, 20.0, T0),
        (2, "a", D, 10.0, 2.0, 20.0, T0),      # same time as 1, larger id: wins close_fwd over 1
        (3, "a", D, 10.0, NAN, 20.0, T1),      # latest, but its forward close is NaN
        (0, "a", D + dt.timedelta(days=1), None, None, None, T1),  # suspended day
        (5, "b", D, NAN, NAN, NAN, T0),        # non-trading day only
        (4, "b", D + dt.timedelta(days=2), 7.0, 3.0, 8.0, T0),
        (9, "b", D + dt.timedelta(days=2), 7.0, 3.5, 8.0, T1),  # later fetch, larger id
        (1, "a", D, 10.0, 1.0, 20.0, T0),      # an exact copy
    ]
    df = spark.createDataFrame(
        rows, "fetch_id long, code string, trade_date date, close double, close_fwd double, close_bwd double, fetched_at timestamp"
    )
    got = {(r.code, r.trade_date): (r.close, r.close_fwd, r.close_bwd, r.observed) for r in consolidate_daily(df).collect()}
    assert got == {
        ("a", D): (10.0, 2.0, 20.0, True),
        ("a", D + dt.timedelta(days=1)): (None, None, None, False),
        ("b", D): (None, None, None, False),
        ("b", D + dt.timedelta(days=2)): (7.0, 3.5, 8.0, True),
    }
    hist = {(r.code, r.trade_date): (r.close_fwd, r.observed) for r in history_from_daily(consolidate_daily(df)).collect()}
    assert hist[("a", D + dt.timedelta(days=1))] == (2.0, False)
    assert hist[("b", D + dt.timedelta(days=1))] == (None, False)
    assert len(hist) == 5


def _fetches(spark):
    rows = [(i, code, D + dt.timedelta(days=i), 1.0, 2.0, 3.0, T0) for i in range(5) for code in "ab"]
    return spark.createDataFrame(rows, PRICE_FETCHES)


def test_fetched_rows_are_grouped_only_after_they_are_dealt_out(spark):
    daily = consolidate_daily(_fetches(spark))
    plan = daily._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first, so nothing is grouped below the one exchange.
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[1]


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_price_table_is_right_after_each_batch_and_survives_replays(spark, data_root, tmp_path):
    table = str(tmp_path / "prices")
    fetches = read_table(spark, os.path.join(data_root, "odd"), "price_fetches")
    even, odd = fetches.where("fetch_id % 2 = 0"), fetches.where("fetch_id % 2 = 1")
    update_price_table(even, 0, table, ticker_groups=2)
    assert _sorted_rows(consolidated_prices(spark, table)) == _sorted_rows(consolidate_daily(even))
    # The run stops while it writes the next batch, of which only a part is there; the stream then replays it.
    update_price_table(odd.where("fetch_id % 4 = 1"), 1, table, ticker_groups=2)
    for _ in range(2):
        update_price_table(odd, 1, table, ticker_groups=2)
        assert _sorted_rows(consolidated_prices(spark, table)) == _sorted_rows(consolidate_daily(fetches))
    # A batch without rows changes nothing.
    update_price_table(odd.limit(0), 2, table, ticker_groups=2)
    assert _sorted_rows(streamed_price_history(spark, table)) == _sorted_rows(history_from_daily(consolidate_daily(fetches)))


def test_price_parts_are_merged_with_one_shuffle(spark, tmp_path):
    table = str(tmp_path / "prices")
    update_price_table(_fetches(spark), 0, table)
    stored = streaming_prices._read_parts(spark, table, streaming_prices._parts(spark, table))
    plan = streaming_prices._latest(streaming_prices._with_part(stored, 1))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Exchange hashpartitioning(month" in plan and "Aggregate" not in plan.split("Exchange")[1]


def test_price_batch_that_stops_before_its_end_is_not_seen(spark, data_root, tmp_path):
    table = tmp_path / "prices"
    fetches = read_table(spark, os.path.join(data_root, "odd"), "price_fetches")
    update_price_table(fetches.where("fetch_id % 2 = 0"), 0, str(table))
    before = _sorted_rows(consolidated_prices(spark, str(table)))
    update_price_table(fetches, 1, str(table))
    # The days are written, but not yet the list that names them.
    (table / "parts" / "batch=1").rename(tmp_path / "unwritten")
    assert _sorted_rows(consolidated_prices(spark, str(table))) == before


def test_price_batch_rewrites_only_the_months_it_touches(spark, tmp_path):
    table = tmp_path / "prices"
    schema = "fetch_id long, code string, trade_date date, fetched_at timestamp, close double, close_fwd double, close_bwd double"
    fetch = lambda i, *days: spark.createDataFrame(
        [(i, "a", day, dt.datetime(2020, 1, i), float(i), float(i), float(i)) for day in days], schema
    )
    january, march = dt.date(2015, 1, 5), dt.date(2015, 3, 2)
    update_price_table(fetch(2, january, march), 0, str(table))
    # The second request is older than the first where both have the day.
    update_price_table(fetch(1, march, march + dt.timedelta(days=1)), 1, str(table))
    assert [p.name for p in table.glob("days-1-*/month=*")] == ["month=2015-03"]
    found = {r.trade_date: r.close_fwd for r in consolidated_prices(spark, str(table)).collect()}
    assert found == {january: 2.0, march: 2.0, march + dt.timedelta(days=1): 1.0}
