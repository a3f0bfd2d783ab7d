"""Forward fill, as-of lookup and the date spine against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dealscope.operators.fill import asof_lookup, date_spine, fill_days, fill_forward

D0 = dt.date(2015, 11, 20)


def _random_series(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "c", None])
        day = None if rng.random() < 0.03 else D0 + dt.timedelta(days=rng.randrange(120))
        v = None if rng.random() < 0.5 else round(rng.uniform(1, 50), 3)
        w = None if rng.random() < 0.7 else float(rng.randrange(10))
        rows.append((key, day, i, v, w))
    return rows


def _brute_fill(rows):
    out = {}
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        dated = sorted([r for r in rs if r[1] is not None], key=lambda r: (r[1], r[2]))
        last_v = last_w = None
        for r in dated:
            last_v = r[3] if r[3] is not None else last_v
            last_w = r[4] if r[4] is not None else last_w
            out[r[2]] = (last_v, last_w)
        for r in rs:
            if r[1] is None:
                out[r[2]] = (None, None)
    return out


def test_fill_forward_matches_brute_force(spark):
    rows = _random_series(7)
    df = spark.createDataFrame(rows, "k string, d date, i int, v double, w double")
    got = fill_forward(df, ["k"], "d", ["v", "w"], order_cols=["i"]).collect()
    want = _brute_fill(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["v"], r["w"]) == want[r["i"]], r


def test_fill_forward_carries_across_empty_months(spark):
    rows = [("x", dt.date(2015, 1, 31), 5.0), ("x", dt.date(2015, 4, 2), None), ("x", dt.date(2015, 4, 3), 6.0)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    got = {r["d"]: r["v"] for r in fill_forward(df, ["k"], "d", ["v"]).collect()}
    assert got == {dt.date(2015, 1, 31): 5.0, dt.date(2015, 4, 2): 5.0, dt.date(2015, 4, 3): 6.0}


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    obs = []
    for k in ["a", "b"]:
        for j in range(200):
            if rng.random() < 0.6:
                day = D0 + dt.timedelta(days=j)
                obs.append((k, day, None if rng.random() < 0.3 else float(j), None if rng.random() < 0.5 else -float(j)))
    probes = [(rng.choice(["a", "b", "z"]), D0 + dt.timedelta(days=rng.randrange(-5, 260))) for _ in range(80)]
    probes.append(("a", None))
    o = spark.createDataFrame(obs, "k string, d date, v double, w double")
    p = spark.createDataFrame(probes, "k string, pd date")
    got = {(r["k"], r["pd"]): (r["v"], r["w"]) for r in asof_lookup(o, p, ["k"], "d", "pd", ["v", "w"]).collect()}

    def last(k, day, col):
        vals = [r for r in obs if r[0] == k and r[1] <= day and r[col] is not None]
        return max(vals, key=lambda r: r[1])[col] if vals else None

    want = {(k, d): (last(k, d, 2), last(k, d, 3)) for k, d in probes if d is not None}
    assert got == want


def test_date_spine_inclusive_and_empty(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2016, 2, 27), dt.date(2016, 3, 1)), (2, dt.date(2016, 3, 2), dt.date(2016, 3, 1)), (3, None, None)],
        "id int, a date, b date",
    )
    inner = df.select("id", date_spine(F.col("a"), F.col("b"), "d")).collect()
    assert sorted((r.id, r.d) for r in inner) == [(1, dt.date(2016, 2, 27) + dt.timedelta(days=i)) for i in range(4)]
    outer = df.select("id", date_spine(F.col("a"), F.col("b"), "d", outer=True)).collect()
    assert sorted(r.id for r in outer) == [1, 1, 1, 1, 2, 3]


def test_history_lookup_matches_asof_lookup(spark):
    from dealscope.plans.prices import consolidate_daily, history_from_daily, prices_asof, prices_from_history

    rng = random.Random(9)
    rows = []
    for fid in range(30):
        code = rng.choice(["a", "b", "c"])
        start = rng.randrange(200)
        for j in range(rng.randrange(1, 40)):
            v = None if rng.random() < 0.3 else float(rng.randrange(1, 100))
            rows.append((fid, code, D0 + dt.timedelta(days=start + j), v, v, v, dt.datetime(2016, 1, 1) + dt.timedelta(hours=fid)))
    fetches = spark.createDataFrame(
        rows, "fetch_id long, code string, trade_date date, close double, close_fwd double, close_bwd double, fetched_at timestamp"
    )
    daily = consolidate_daily(fetches)
    last_days = daily.groupBy("code").agg({"trade_date": "max"}).withColumnRenamed("max(trade_date)", "last_day")
    probes = spark.createDataFrame(
        [(rng.choice(["a", "b", "c", "z"]), D0 + dt.timedelta(days=rng.randrange(-10, 300))) for _ in range(150)] + [("a", None)],
        "k string, d date",
    )
    want = sorted(map(tuple, prices_asof(daily, probes, "k", "d").collect()), key=str)
    got = sorted(map(tuple, prices_from_history(history_from_daily(daily), last_days, probes, "k", "d").collect()), key=str)
    assert got == want


def test_missing_days_are_filled_in_order(spark):
    day = lambda i: dt.date(2015, 1, 30) + dt.timedelta(days=i)
    rows = [("a", day(0), None, 1), ("a", day(1), 5.0, 2), ("a", day(4), None, 3), ("a", day(70), 7.0, 4), ("a", day(71), None, 5), ("b", day(3), 1.0, 6)]
    got = sorted(map(tuple, fill_days(spark.createDataFrame(rows, "k string, d date, v double, n int"), ["k"], "d", ["v"]).collect()))
    numbers = {(k, d): n for k, d, _, n in rows}
    value = lambda i: None if i == 0 else 5.0 if i < 70 else 7.0
    assert got == [("a", day(i), value(i), numbers.get(("a", day(i)))) for i in range(72)] + [("b", day(3), 1.0, 6)]


def test_lookup_compares_days_without_a_list_for_each_observation(spark):
    day = lambda i: D0 + dt.timedelta(days=i)
    seen = spark.createDataFrame([("a", day(i), float(i)) for i in (1, 5, 6, 9)] + [(None, day(2), 2.0)], "k string, d date, v double")
    probes = spark.createDataFrame([("a", day(i)) for i in (0, 5, 5, 8, 20)] + [(None, day(3)), ("b", day(3))], "k string, p date")
    found = asof_lookup(seen, probes, ["k"], "d", "p", ["v"])
    assert {(r.k, r.p): r.v for r in found.collect()} == {
        ("a", day(0)): None, ("a", day(5)): 5.0, ("a", day(8)): 6.0, ("a", day(20)): 9.0, (None, day(3)): 2.0, ("b", day(3)): None
    }
    # A list of all probes of a series would go with each of its observations.
    assert "collect_set" not in found._jdf.queryExecution().optimizedPlan().toString()
