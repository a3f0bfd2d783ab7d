"""Column expressions on odd values: boundaries, malformed text and NULLs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dealscope.functions import columns as C


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_size_bucket_upper_bounds_inclusive(spark):
    cases = {0.5: "<5 亿", 5.0: "<5 亿", 5.0078125: "5-10 亿", 10.0: "5-10 亿", 150.0: "100-150 亿",
             150.0078125: ">150 亿", None: None}
    for amount, label in cases.items():
        assert _one(spark, C.size_bucket, amount, "double") == label, amount


def test_board_by_prefix(spark):
    cases = {"600000001.SH": "上证主板", "601000000.SH": "上证主板", "603000001.SH": "上证主板",
             "688000001.SH": "error", "000000001.SZ": "深证主板", "001000001.SZ": "中小板",
             "002000001.SZ": "中小板", "300000435.SZ": "创业板", None: None}
    for code, label in cases.items():
        assert _one(spark, C.board, code, "string") == label, code


def test_investor_class(spark):
    cases = {"机构投资者,大股东": "机构投资者,大股东", "大股东,其他": "大股东", "机构投资者": "机构投资者",
             "自然人": "无机构投资者及大股东", "": "无机构投资者及大股东", None: None}
    for text, label in cases.items():
        assert _one(spark, C.investor_class, text, "string") == label, text


def test_iso_dates_take_the_first_ten_characters(spark):
    cases = {"2015-03-02": dt.date(2015, 3, 2), "2015-03-02 00:00:00": dt.date(2015, 3, 2), "--": None,
             "2015/03/02": None, "": None, None: None}
    for text, day in cases.items():
        assert _one(spark, C.parse_iso_date, text, "string") == day, text


def test_lockup_term_boundaries(spark):
    start = dt.date(2014, 1, 1)
    df = spark.createDataFrame([(start, start + dt.timedelta(days=d), d) for d in (182, 183, 547, 548, 912, 913, 1277)],
                               "a date, b date, d int")
    got = {r.d: r.t for r in df.select("d", C.lockup_term("a", "b").alias("t")).collect()}
    assert got == {182: 0, 183: 1, 547: 1, 548: 2, 912: 2, 913: 3, 1277: 3}


def test_percent_text_and_ratios(spark):
    assert _one(spark, C.format_percent, 0.12346, "double") == "12.35%"
    # 0.12345 * 100 is 12.344999... as a double, so it rounds down
    assert _one(spark, C.format_percent, 0.12345, "double") == "12.34%"
    assert _one(spark, C.format_percent, -0.005, "double") == "-0.50%"
    assert _one(spark, C.format_percent, None, "double") is None
    assert _one(spark, lambda c: C.price_ratio(F.lit(8.0), c), 0.0, "double") is None
    assert _one(spark, C.discount_return, 0.8, "double") == 0.25


def test_category_order_puts_unknown_and_null_last(spark):
    labels = ["<5 亿", "5-10 亿", "10-30 亿"]
    df = spark.createDataFrame([("total",), ("10-30 亿",), (None,), ("<5 亿",)], "v string")
    got = [r.v for r in df.orderBy(C.category_order("v", labels), "v").collect()]
    assert got[:2] == ["<5 亿", "10-30 亿"] and set(got[2:]) == {"total", None}
