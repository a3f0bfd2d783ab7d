"""Cohort reports over the mart: summaries, cross-tabs, calendars, rankings and distributions.

Every report is one or two aggregations over the mart, with partial
aggregation before the shuffle. Where a report pads a grid with every category
value, the category list is a small domain (boards, size buckets, purposes)
collected once and expanded with ``explode``, never by joining two tables
without a key.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import columns as C
from dealscope.operators.numbering import exact_percentile, number_rows, trailing_mean_complete
from dealscope.plans.mart import MART_CTE, cohort, load_mart

rhe = C.round_half_even


def ordered(*keys):
    """Return the report's rows in reading order.

    Keys are column names, or callables building a sort column (columns can
    only be built once a session exists). Report outputs are small, so the
    sort is a cheap range-partitioned step at the end of the plan.
    """
    def wrap(job):
        @functools.wraps(job)
        def run(*args, **kwargs):
            return job(*args, **kwargs).orderBy(*[k() if callable(k) else k for k in keys])
        return run
    return wrap


def board_order():
    return C.category_order("board", C.BOARDS)


def size_order(column: str = "size_bucket"):
    return lambda: C.category_order(column, C.SIZE_BUCKETS)

MEASURES = [
    "n_deals", "avg_amount", "avg_price_ratio", "avg_return", "n_win", "avg_win", "n_loss",
    "avg_loss", "avg_discount_return", "sse_return", "szse_return", "sme_return", "chinext_return",
]
COUNT_MEASURES = ["n_deals", "n_win", "n_loss"]


def return_measures() -> list[Column]:
    """The thirteen return measures of a group of deals, NULLs skipped column by column."""
    nav = F.col("nav")
    return [
        F.count("code").alias("n_deals"),
        rhe(F.avg("amount"), 3).alias("avg_amount"),
        rhe(F.avg("price_ratio"), 3).alias("avg_price_ratio"),
        (F.avg(nav) - 1).alias("avg_return"),
        F.count(F.when(nav > 1, 1)).alias("n_win"),
        (rhe(F.avg(F.when(nav > 1, nav)), 4) - 1).alias("avg_win"),
        F.count(F.when(nav <= 1, 1)).alias("n_loss"),
        (rhe(F.avg(F.when(nav <= 1, nav)), 4) - 1).alias("avg_loss"),
        F.avg(C.discount_return("price_ratio")).alias("avg_discount_return"),
        *[(F.avg(f"{b}_nav") - 1).alias(f"{b}_return") for b in ("sse", "szse", "sme", "chinext")],
    ]


def summarize_returns(deals: DataFrame, keys: list[str]) -> DataFrame:
    """The thirteen measures per group; groups with a NULL key are dropped."""
    d = deals
    for k in keys:
        d = d.where(F.col(k).isNotNull())
    return d.groupBy(*keys).agg(*return_measures())


def _cohort_mart(spark: SparkSession, base_dir: str, term: int, pay_method: str, as_of: dt.date) -> DataFrame:
    return cohort(load_mart(spark, base_dir, as_of), term, pay_method)


def distinct_values(df: DataFrame, column: str) -> list:
    """The sorted distinct non-null values of a category column (a small domain)."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


@ordered("year")
def return_summary(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Yearly return summary of one cohort: size, discount, win rate and benchmark returns."""
    return summarize_returns(_cohort_mart(spark, base_dir, term, pay_method, as_of), ["year"])


@ordered("year", board_order)
def return_summary_by_board(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Return summary of one cohort per issue year and board."""
    return summarize_returns(_cohort_mart(spark, base_dir, term, pay_method, as_of), ["year", "board"])


@ordered("year", "investor_class")
def return_summary_by_investor_class(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Return summary of one cohort per issue year and investor class."""
    return summarize_returns(_cohort_mart(spark, base_dir, term, pay_method, as_of), ["year", "investor_class"])


@ordered("year", size_order())
def return_summary_by_size_bucket(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Return summary of one cohort per issue year and size bucket."""
    return summarize_returns(_cohort_mart(spark, base_dir, term, pay_method, as_of), ["year", "size_bucket"])


def format_summary(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and the mean amount as truncated integers; other measures as percent text."""
    cols = [F.col(k) for k in keys]
    for m in MEASURES:
        if m in COUNT_MEASURES or m == "avg_amount":
            cols.append(C.truncate_to_long(m).alias(m))
        else:
            cols.append(C.format_percent(m).alias(m))
    return summary.select(*cols)


@ordered("year")
def return_summary_text(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """The yearly cohort return summary formatted for a report."""
    return format_summary(return_summary(spark, base_dir, term, pay_method, as_of), ["year"])


@ordered("year")
def issuance_summary(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Yearly issuance of one cohort: deals, mean and total proceeds, mean price ratio, mean nav."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year").isNotNull())
    return d.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_deals"),
        rhe(F.avg("amount"), 3).alias("avg_amount"),
        rhe(F.sum("amount"), 3).alias("total_amount"),
        rhe(F.avg("price_ratio"), 3).alias("avg_price_ratio"),
        rhe(F.avg("nav"), 3).alias("avg_nav"),
    )


def with_weighted_total(groups: DataFrame, key: str, label: str = "total") -> DataFrame:
    """Append a total line: summed counts and amounts, count-weighted mean of the group ratios."""
    has_ratio = F.col("avg_price_ratio").isNotNull()
    total = groups.agg(
        F.sum("n_deals").alias("n_deals"),
        F.sum("total_amount").alias("total_amount"),
        F.try_divide(
            F.sum(F.when(has_ratio, F.col("n_deals") * F.col("avg_price_ratio"))),
            F.sum(F.when(has_ratio, F.col("n_deals"))),
        ).alias("avg_price_ratio"),
    ).select(F.lit(label).alias(key), "n_deals", "total_amount", "avg_price_ratio")
    return groups.unionByName(total)


@ordered(size_order())
def issuance_by_size_with_total(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, year=2015, as_of=config.AS_OF):
    """For one cohort and year: deals, proceeds and mean ratio per size bucket, plus a weighted total."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where((F.col("year") == year) & F.col("size_bucket").isNotNull())
    groups = d.groupBy("size_bucket").agg(
        F.count(F.lit(1)).alias("n_deals"),
        rhe(F.sum("amount"), 3).alias("total_amount"),
        rhe(F.avg("price_ratio"), 3).alias("avg_price_ratio"),
    )
    return with_weighted_total(groups, "size_bucket")


TOTAL_LABEL = "总计"


def labelled_issuance_report(spark, base_dir, as_of=config.AS_OF):
    """Placements by year, month and cohort, to hand out: readable labels, reading order, subtotals of all months and cohorts."""
    m = load_mart(spark, base_dir, as_of).where(F.col("pay_method").isin(config.PAY_CASH, config.PAY_ASSETS) & F.col("year").isNotNull())
    by = ["year", "month", "term", "pay_method"]
    groups = [by, ["year", "month"], ["year", "term", "pay_method"], ["year"]]
    g = m.groupingSets([[F.col(c) for c in group] for group in groups], *by).agg(
        F.count(F.lit(1)).alias("n_deals"),
        rhe(F.sum("amount"), 3).alias("total_amount"),
        rhe(F.avg("price_ratio"), 3).alias("avg_price_ratio"),
        rhe(F.avg("nav"), 3).alias("avg_nav"),
    )
    # One row per year, month and cohort, so that one task can number them.
    assets_last = F.col("pay_method") == config.PAY_ASSETS
    order = Window.orderBy("year", *[c.asc_nulls_last() for c in (F.col("month"), F.col("term"), assets_last)])
    cohort_label = F.concat(F.col("term").cast("string"), F.lit("年期"), "pay_method", F.lit("定增"))
    return g.select(
        F.row_number().over(order).alias("position"),
        C.year_label("year").alias("year_label"),
        F.coalesce(C.month_label("month"), F.lit(TOTAL_LABEL)).alias("month_label"),
        F.coalesce(cohort_label, F.lit(TOTAL_LABEL)).alias("cohort_label"),
        "n_deals", "total_amount", "avg_price_ratio", "avg_nav",
    )


def _cohort_structs() -> Column:
    return F.array(*[F.struct(F.lit(t).alias("term"), F.lit(m).alias("pay_method")) for t, m in config.FOUR_COHORTS])


@ordered("term", "pay_method", lambda: C.category_order("measure", ["count", "amount", "ratio"]), size_order("column"))
def cohort_crosstab(spark, base_dir, year=2015, as_of=config.AS_OF):
    """For one year, four cohorts by size bucket: deal count, total proceeds, mean ratio x 100, as integers."""
    mart = load_mart(spark, base_dir, as_of)
    buckets = distinct_values(mart, "size_bucket")
    d = mart.where((F.col("year") == year) & F.col("size_bucket").isNotNull())
    d = d.where(F.struct("term", "pay_method").isin(*[F.struct(F.lit(t), F.lit(m)) for t, m in config.FOUR_COHORTS]))
    g = d.groupBy("term", "pay_method", F.col("size_bucket").alias("column")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        rhe(F.avg("price_ratio"), 3).alias("ratio"),
    )
    has_ratio = F.col("ratio").isNotNull()
    tot = g.groupBy("term", "pay_method").agg(
        F.sum("n").alias("n"),
        F.sum("amount").alias("amount"),
        F.try_divide(F.sum(F.when(has_ratio, F.col("n") * F.col("ratio"))), F.sum(F.when(has_ratio, F.col("n")))).alias("ratio"),
    ).withColumn("column", F.lit("total"))
    cells = g.unionByName(tot)
    grid = (
        spark.range(1)
        .select(F.explode(_cohort_structs()).alias("c"))
        .select("c.term", "c.pay_method", F.explode(F.array(*[F.lit(b) for b in buckets + ["total"]])).alias("column"))
    )
    j = grid.join(cells, ["term", "pay_method", "column"], "left")
    long = j.select(
        "term", "pay_method", "column",
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("measure"), F.col("n").cast("double").alias("v")),
                F.struct(F.lit("amount").alias("measure"), F.col("amount").alias("v")),
                F.struct(F.lit("ratio").alias("measure"), (F.col("ratio") * F.lit(100.0)).alias("v")),
            )
        ).alias("m"),
    )
    return long.select(
        F.col("term").cast("int").alias("term"), "pay_method", F.col("m.measure").alias("measure"), "column",
        F.coalesce(C.truncate_to_long(F.col("m.v")), F.lit(0).cast("long")).alias("value"),
    )


CATEGORY_COLUMNS = ["purpose", "investor_class", "ownership", "industry_reg", "industry_vendor", "size_bucket", "board"]


@ordered("column_name", "value")
def category_domain(spark, base_dir, as_of=config.AS_OF):
    """The distinct values of each deal category and how many there are."""
    mart = load_mart(spark, base_dir, as_of)
    pairs = mart.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"))
    return pairs.join(counts, "column_name").select("column_name", "value", "n_values")


def nav_bounds(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, start_year=2014, as_of=config.AS_OF):
    """Plot range of nav for a cohort from a start year: least(min, 0.3) and the exact 95th percentile."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year") >= start_year)
    found = exact_percentile(d, "nav", 0.95)
    lower = F.when(F.col("n") > 0, F.least("least", F.lit(0.3)))
    return found.select("n", lower.alias("lower"), F.col("percentile").alias("upper"))


@ordered("status", "year", "month")
def unlock_calendar(spark, base_dir, as_of=config.AS_OF):
    """Per status, unlock year and month: proceeds and mean nav x 100 of one- and three-year deals, and counts."""
    m = load_mart(spark, base_dir, as_of)
    t1, t3 = F.col("term") == 1, F.col("term") == 3
    return m.groupBy("status", F.year("unlock_date").alias("year"), F.month("unlock_date").alias("month")).agg(
        F.sum(F.when(t1, F.col("amount"))).alias("amount_1y"),
        F.sum(F.when(t3, F.col("amount"))).alias("amount_3y"),
        (F.avg(F.when(t1, F.col("nav"))) * 100).alias("nav_1y"),
        (F.avg(F.when(t3, F.col("nav"))) * 100).alias("nav_3y"),
        F.count(F.lit(1)).alias("n_deals"),
        F.sum("term").cast("long").alias("term_sum"),
    )


ISSUE_ORDER = ["issue_date", "code", "amount"]


def with_rolling_ratio(deals: DataFrame, width: int = 10) -> DataFrame:
    """Trailing mean price ratio over this deal and the nine before it in issue order."""
    numbered = number_rows(deals, ISSUE_ORDER, name="__seq")
    return trailing_mean_complete(numbered, "__seq", "price_ratio", width, "rolling_ratio").drop("__seq")


def rolling_ratio(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, start_year=2014, as_of=config.AS_OF):
    """Trailing mean price ratio over the last ten deals of a cohort from a start year, across boards."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year") >= start_year)
    d = d.select("code", "amount", "issue_date", "price_ratio")
    return with_rolling_ratio(d).select("code", "amount", "issue_date", "price_ratio", "rolling_ratio")


@ordered("year", board_order)
def amount_by_year_board(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Total proceeds per issue year and board for one cohort."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year").isNotNull() & F.col("board").isNotNull())
    return d.groupBy("year", "board").agg(F.sum("amount").alias("amount"))


@ordered("year", board_order)
def nav_by_year_board(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Mean nav x 100 per issue year and board for one cohort."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year").isNotNull() & F.col("board").isNotNull())
    return d.groupBy("year", "board").agg((F.avg("nav") * 100).alias("nav_pct"))


@ordered("term", "year", "purpose")
def yearly_overview(spark, base_dir, as_of=config.AS_OF):
    """Per term and issue year: proceeds by purpose, with the year's mean ratio x 100 and deal count."""
    m = load_mart(spark, base_dir, as_of).where(F.col("term").isNotNull() & F.col("year").isNotNull())
    by_purpose = m.where(F.col("purpose").isNotNull()).groupBy("term", "year", "purpose").agg(F.sum("amount").alias("amount"))
    by_year = m.groupBy("term", "year").agg(
        (F.avg("price_ratio") * 100).alias("year_ratio_pct"), F.count(F.lit(1)).alias("year_n_deals")
    )
    return by_purpose.join(by_year, ["term", "year"], "inner").select(
        "term", "year", "purpose", "amount", "year_ratio_pct", "year_n_deals"
    )


@ordered("term", "month")
def year_comparison(spark, base_dir, year_a=2015, year_b=2016, as_of=config.AS_OF):
    """Per term and issue month: proceeds and mean nav x 100 of two years side by side."""
    m = load_mart(spark, base_dir, as_of).where(F.col("year").isin(year_a, year_b) & F.col("term").isNotNull())
    a, b = F.col("year") == year_a, F.col("year") == year_b
    return m.groupBy("term", "month").agg(
        F.sum(F.when(a, F.col("amount"))).alias("amount_a"),
        F.sum(F.when(b, F.col("amount"))).alias("amount_b"),
        (F.avg(F.when(a, F.col("nav"))) * 100).alias("nav_a"),
        (F.avg(F.when(b, F.col("nav"))) * 100).alias("nav_b"),
    )


@ordered("rank")
def industry_ranking(spark, base_dir, year=2015, as_of=config.AS_OF):
    """For one issue year: industries by deal count, rounded mean proceeds and their product, ranked ascending."""
    m = load_mart(spark, base_dir, as_of).where((F.col("year") == year) & F.col("industry_reg").isNotNull())
    g = m.groupBy("industry_reg").agg(
        F.count(F.lit(1)).alias("n_deals"),
        rhe(F.avg("amount"), 3).alias("avg_amount"),
        F.sum("amount").alias("exact_total"),
    ).withColumn("total", F.col("n_deals") * F.col("avg_amount"))
    # One row per industry: the ranking window runs over a small category domain.
    w = Window.orderBy(F.col("total").asc_nulls_last(), F.col("industry_reg").asc())
    return g.select("industry_reg", "n_deals", "avg_amount", "total", "exact_total", F.row_number().over(w).alias("rank"))


@ordered("term", "pay_method", "rank")
def industry_by_cohort(spark, base_dir, year=2015, as_of=config.AS_OF):
    """For one issue year, each of four cohorts' industries by deal count and proceeds, largest first."""
    m = load_mart(spark, base_dir, as_of).where((F.col("year") == year) & F.col("industry_reg").isNotNull())
    m = m.where(F.struct("term", "pay_method").isin(*[F.struct(F.lit(t), F.lit(p)) for t, p in config.FOUR_COHORTS]))
    g = m.groupBy("term", "pay_method", "industry_reg").agg(F.count(F.lit(1)).alias("n_deals"), F.sum("amount").alias("amount"))
    w = Window.partitionBy("term", "pay_method").orderBy(F.col("amount").desc_nulls_last(), F.col("industry_reg").asc())
    return g.withColumn("rank", F.row_number().over(w))


@ordered("term", "pay_method", "month", "purpose")
def monthly_by_purpose(spark, base_dir, year=2015, as_of=config.AS_OF):
    """For one year and four cohorts: monthly proceeds per purpose, padded to every purpose, and the month's mean ratio."""
    mart = load_mart(spark, base_dir, as_of)
    purposes = distinct_values(mart, "purpose")
    d = mart.where((F.col("year") == year))
    d = d.where(F.struct("term", "pay_method").isin(*[F.struct(F.lit(t), F.lit(p)) for t, p in config.FOUR_COHORTS]))
    months = d.groupBy("term", "pay_method", "month").agg(F.avg("price_ratio").alias("month_ratio"))
    amounts = d.where(F.col("purpose").isNotNull()).groupBy("term", "pay_method", "month", "purpose").agg(
        F.sum("amount").alias("amount"), F.lit(True).alias("__has")
    )
    grid = months.select("term", "pay_method", "month", "month_ratio", F.explode(F.array(*[F.lit(p) for p in purposes])).alias("purpose"))
    return grid.join(amounts, ["term", "pay_method", "month", "purpose"], "left").select(
        "term", "pay_method", "month", "purpose", "amount", "month_ratio"
    )


@ordered(lambda: C.category_order("measure", MEASURES))
def board_report_transposed(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, year=2015, as_of=config.AS_OF):
    """One cohort's return measures for one year, with measures as rows and boards as columns."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year") == year)
    g = summarize_returns(d, ["board"])
    long = g.select(
        "board",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in MEASURES])).alias("m"),
    ).select("board", "m.measure", "m.v")
    wide = long.groupBy("measure").pivot("board", C.BOARDS).agg(F.first("v"))
    names = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    out = names.join(wide, "measure", "left")
    return out.select("measure", *[F.col(f"`{b}`").alias(C.BOARD_COLUMNS[b]) for b in C.BOARDS])


@ordered("year", "purpose")
def dense_year_grid(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Every observed year crossed with every purpose of a cohort, gaps filled with zero."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of)
    purposes = distinct_values(d, "purpose")
    years = d.where(F.col("year").isNotNull()).select("year").distinct()
    grid = years.select("year", F.explode(F.array(*[F.lit(p) for p in purposes])).alias("purpose")) if purposes else years.select("year", F.lit(None).cast("string").alias("purpose")).where(F.lit(False))
    cells = d.where(F.col("year").isNotNull() & F.col("purpose").isNotNull()).groupBy("year", "purpose").agg(
        F.count(F.lit(1)).alias("n_deals"),
        rhe(F.avg("amount"), 3).alias("avg_amount"),
        rhe(F.avg("price_ratio"), 3).alias("avg_price_ratio"),
    )
    j = grid.join(cells, ["year", "purpose"], "left")
    return j.select(
        "year", "purpose",
        F.coalesce("n_deals", F.lit(0).cast("long")).alias("n_deals"),
        F.coalesce("avg_amount", F.lit(0.0)).alias("avg_amount"),
        F.coalesce("avg_price_ratio", F.lit(0.0)).alias("avg_price_ratio"),
    )


def matched_benchmark(index: str | None = None) -> Column:
    """Name of the benchmark a deal is compared with: its board's index, or one chosen index."""
    if index is not None:
        return F.lit(index)
    b = F.col("board")
    expr = None
    for board_name, bench in C.BOARD_BENCHMARK.items():
        expr = F.when(b == board_name, F.lit(bench)) if expr is None else expr.when(b == board_name, F.lit(bench))
    return expr


def _pick(bench: Column, suffix: str) -> Column:
    expr = None
    for name in config.BENCHMARK_NAMES:
        expr = F.when(bench == name, F.col(f"{name}{suffix}")) if expr is None else expr.when(bench == name, F.col(f"{name}{suffix}"))
    return expr


def with_benchmark(deals: DataFrame, index: str | None = None) -> DataFrame:
    """Add bench, bench_level (its issue-day level) and bench_nav (its growth over the window)."""
    d = deals.withColumn("bench", matched_benchmark(index))
    return d.withColumn("bench_level", _pick(F.col("bench"), "")).withColumn("bench_nav", _pick(F.col("bench"), "_nav"))


def board_benchmark(spark, base_dir, index=None, as_of=config.AS_OF):
    """Each deal with the level and lock-up growth of its own board's index, or of one chosen index."""
    m = with_benchmark(load_mart(spark, base_dir, as_of), index)
    return m.select("code", "amount", "issue_date", "board", "bench", "bench_level", "bench_nav")


@ordered("year", board_order)
def excess_return_summary(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Per issue year and board: how a cohort's deals did against their own board's index."""
    d = with_benchmark(_cohort_mart(spark, base_dir, term, pay_method, as_of))
    d = d.where(F.col("nav").isNotNull() & F.col("bench_nav").isNotNull() & F.col("year").isNotNull() & F.col("board").isNotNull())
    return d.groupBy("year", "board").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.avg(F.col("nav") - F.col("bench_nav")).alias("avg_excess"),
        F.count(F.when(F.col("nav") > F.col("bench_nav"), 1)).alias("n_beat"),
    )


def issuer_placements(spark, base_dir, as_of=config.AS_OF):
    """Per issuer: placement count, proceeds, first and last issue date, mean nav and valued count."""
    m = load_mart(spark, base_dir, as_of)
    return m.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.sum("amount").alias("total_amount"),
        F.min("issue_date").alias("first_issue"),
        F.max("issue_date").alias("last_issue"),
        F.avg("nav").alias("avg_nav"),
        F.count("nav").alias("n_valued"),
    )


@ordered("year")
def nav_quantiles_approx(spark, base_dir, accuracy=10000, as_of=config.AS_OF):
    """Approximate median and 90th percentile of nav per issue year (rank error about n / accuracy)."""
    m = load_mart(spark, base_dir, as_of).where(F.col("nav").isNotNull() & F.col("year").isNotNull())
    return m.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("nav", 0.5, accuracy).alias("p50"),
        F.percentile_approx("nav", 0.9, accuracy).alias("p90"),
    )


@ordered("bin")
def returns_by_discount_bin(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """One cohort's deals binned by price ratio in steps of 0.1: count, mean nav, winners."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("price_ratio").isNotNull())
    d = d.withColumn("bin", F.floor(F.col("price_ratio") * 10) / F.lit(10.0))
    return d.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n_deals"), F.avg("nav").alias("avg_nav"), F.count(F.when(F.col("nav") > 1, 1)).alias("n_win")
    )


def return_distribution(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, start_year=2014, index=None, as_of=config.AS_OF):
    """Per deal of a cohort from a start year: nav, matched index level and growth, rolling ratio."""
    d = _cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year") >= start_year)
    d = with_rolling_ratio(with_benchmark(d, index))
    return d.select("code", "amount", "issue_date", "board", "purpose", "nav", "bench_level", "bench_nav", "rolling_ratio")


def discount_distribution(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, start_year=2014, index=None, as_of=config.AS_OF):
    """Per deal of a cohort from a start year: price ratio against the matched index level at issue."""
    d = with_benchmark(_cohort_mart(spark, base_dir, term, pay_method, as_of).where(F.col("year") >= start_year), index)
    return d.select("code", "amount", "issue_date", "board", "price_ratio", "bench_level")


# ---------------------------------------------------------------- the results as SQL
#
# DuckDB statements over the input tables, registered as views under their
# names, that state what the default-cohort reports return; tests compare the
# reports with them. Half-to-even rounding is on the double value.

COHORT_CTE = f"""
{MART_CTE},
cohort AS (SELECT * FROM mart WHERE term = 1 AND pay_method = '现金' AND year IS NOT NULL)
"""

RETURN_SUMMARY_SQL = f"""
WITH {COHORT_CTE}
SELECT year, count(code) AS n_deals,
       round_even(avg(amount) * 1000, 0) / 1000 AS avg_amount,
       round_even(avg(price_ratio) * 1000, 0) / 1000 AS avg_price_ratio,
       avg(nav) - 1 AS avg_return,
       count(*) FILTER (WHERE nav > 1) AS n_win,
       round_even(avg(nav) FILTER (WHERE nav > 1) * 10000, 0) / 10000 - 1 AS avg_win,
       count(*) FILTER (WHERE nav <= 1) AS n_loss,
       round_even(avg(nav) FILTER (WHERE nav <= 1) * 10000, 0) / 10000 - 1 AS avg_loss,
       avg(1 / price_ratio - 1) AS avg_discount_return,
       avg(sse_nav) - 1 AS sse_return, avg(szse_nav) - 1 AS szse_return,
       avg(sme_nav) - 1 AS sme_return, avg(chinext_nav) - 1 AS chinext_return
FROM cohort GROUP BY year
"""

ISSUANCE_SUMMARY_SQL = f"""
WITH {COHORT_CTE}
SELECT year, count(*) AS n_deals,
       round_even(avg(amount) * 1000, 0) / 1000 AS avg_amount,
       round_even(sum(amount) * 1000, 0) / 1000 AS total_amount,
       round_even(avg(price_ratio) * 1000, 0) / 1000 AS avg_price_ratio,
       round_even(avg(nav) * 1000, 0) / 1000 AS avg_nav
FROM cohort GROUP BY year
"""

LABELLED_ISSUANCE_SQL = f"""
WITH {MART_CTE}, groups AS (
    SELECT year, month, term, pay_method, count(*) AS n_deals,
           round_even(sum(amount) * 1000, 0) / 1000 AS total_amount,
           round_even(avg(price_ratio) * 1000, 0) / 1000 AS avg_price_ratio,
           round_even(avg(nav) * 1000, 0) / 1000 AS avg_nav
    FROM mart WHERE pay_method IN ('现金', '资产') AND year IS NOT NULL
    GROUP BY GROUPING SETS ((year, month, term, pay_method), (year, month), (year, term, pay_method), (year))
)
SELECT CAST(row_number() OVER (ORDER BY year, month NULLS LAST, term NULLS LAST, pay_method = '资产' NULLS LAST) AS INTEGER) AS position,
       year || '年' AS year_label, coalesce(month || '月', '总计') AS month_label,
       coalesce(term || '年期' || pay_method || '定增', '总计') AS cohort_label,
       n_deals, total_amount, avg_price_ratio, avg_nav
FROM groups
"""

AMOUNT_BY_YEAR_BOARD_SQL = f"""
WITH {COHORT_CTE}
SELECT year, board, sum(amount) AS amount FROM cohort WHERE board IS NOT NULL GROUP BY year, board
"""

NAV_BY_YEAR_BOARD_SQL = f"""
WITH {COHORT_CTE}
SELECT year, board, avg(nav) * 100 AS nav_pct FROM cohort WHERE board IS NOT NULL GROUP BY year, board
"""

RETURN_SUMMARY_BY_BOARD_SQL = f"""
WITH {COHORT_CTE}
SELECT year, board, count(code) AS n_deals,
       round_even(avg(amount) * 1000, 0) / 1000 AS avg_amount,
       round_even(avg(price_ratio) * 1000, 0) / 1000 AS avg_price_ratio,
       avg(nav) - 1 AS avg_return,
       count(*) FILTER (WHERE nav > 1) AS n_win,
       round_even(avg(nav) FILTER (WHERE nav > 1) * 10000, 0) / 10000 - 1 AS avg_win,
       count(*) FILTER (WHERE nav <= 1) AS n_loss,
       round_even(avg(nav) FILTER (WHERE nav <= 1) * 10000, 0) / 10000 - 1 AS avg_loss,
       avg(1 / price_ratio - 1) AS avg_discount_return,
       avg(sse_nav) - 1 AS sse_return, avg(szse_nav) - 1 AS szse_return,
       avg(sme_nav) - 1 AS sme_return, avg(chinext_nav) - 1 AS chinext_return
FROM cohort WHERE board IS NOT NULL GROUP BY year, board
"""

ISSUER_PLACEMENTS_SQL = f"""
WITH {MART_CTE}
SELECT code, count(*) AS n_deals, sum(amount) AS total_amount, min(issue_date) AS first_issue,
       max(issue_date) AS last_issue, avg(nav) AS avg_nav, count(nav) AS n_valued
FROM mart GROUP BY code
"""

EXCESS_RETURN_SUMMARY_SQL = f"""
WITH {COHORT_CTE},
matched AS (
    SELECT year, board, nav,
           CASE board WHEN '上证主板' THEN sse_nav WHEN '中小板' THEN sme_nav
                      WHEN '创业板' THEN chinext_nav WHEN '深证主板' THEN szse_nav END AS bench_nav
    FROM cohort
)
SELECT year, board, count(*) AS n_deals, avg(nav - bench_nav) AS avg_excess,
       count(*) FILTER (WHERE nav > bench_nav) AS n_beat
FROM matched WHERE nav IS NOT NULL AND bench_nav IS NOT NULL AND board IS NOT NULL
GROUP BY year, board
"""

UNLOCK_CALENDAR_SQL = f"""
WITH {MART_CTE}
SELECT status, CAST(year(unlock_date) AS INTEGER) AS year, CAST(month(unlock_date) AS INTEGER) AS month,
       sum(amount) FILTER (WHERE term = 1) AS amount_1y, sum(amount) FILTER (WHERE term = 3) AS amount_3y,
       avg(nav) FILTER (WHERE term = 1) * 100 AS nav_1y, avg(nav) FILTER (WHERE term = 3) * 100 AS nav_3y,
       count(*) AS n_deals, sum(term) AS term_sum
FROM mart GROUP BY status, year(unlock_date), month(unlock_date)
"""

YEARLY_OVERVIEW_SQL = f"""
WITH {MART_CTE},
by_year AS (
    SELECT term, year, avg(price_ratio) * 100 AS year_ratio_pct, count(*) AS year_n_deals
    FROM mart WHERE term IS NOT NULL AND year IS NOT NULL GROUP BY term, year
),
by_purpose AS (
    SELECT term, year, purpose, sum(amount) AS amount
    FROM mart WHERE term IS NOT NULL AND year IS NOT NULL AND purpose IS NOT NULL GROUP BY term, year, purpose
)
SELECT p.term, p.year, p.purpose, p.amount, y.year_ratio_pct, y.year_n_deals
FROM by_purpose p JOIN by_year y USING (term, year)
"""

YEAR_COMPARISON_SQL = f"""
WITH {MART_CTE}
SELECT term, month,
       sum(amount) FILTER (WHERE year = 2015) AS amount_a, sum(amount) FILTER (WHERE year = 2016) AS amount_b,
       avg(nav) FILTER (WHERE year = 2015) * 100 AS nav_a, avg(nav) FILTER (WHERE year = 2016) * 100 AS nav_b
FROM mart WHERE year IN (2015, 2016) AND term IS NOT NULL GROUP BY term, month
"""

DENSE_YEAR_GRID_SQL = f"""
WITH {COHORT_CTE},
years AS (SELECT DISTINCT year FROM cohort),
purposes AS (SELECT DISTINCT purpose FROM cohort WHERE purpose IS NOT NULL),
cells AS (
    SELECT year, purpose, count(*) AS n, avg(amount) AS a, avg(price_ratio) AS r
    FROM cohort WHERE purpose IS NOT NULL GROUP BY year, purpose
)
SELECT y.year, p.purpose, coalesce(c.n, 0) AS n_deals,
       coalesce(round_even(c.a * 1000, 0) / 1000, 0.0) AS avg_amount,
       coalesce(round_even(c.r * 1000, 0) / 1000, 0.0) AS avg_price_ratio
FROM years y CROSS JOIN purposes p LEFT JOIN cells c ON c.year = y.year AND c.purpose = p.purpose
"""

CATEGORY_DOMAIN_SQL = f"""
WITH {MART_CTE},
pairs AS (
    SELECT DISTINCT column_name, value FROM (
        SELECT 'purpose' AS column_name, purpose AS value FROM mart
        UNION ALL SELECT 'investor_class', investor_class FROM mart
        UNION ALL SELECT 'ownership', ownership FROM mart
        UNION ALL SELECT 'industry_reg', industry_reg FROM mart
        UNION ALL SELECT 'industry_vendor', industry_vendor FROM mart
        UNION ALL SELECT 'size_bucket', size_bucket FROM mart
        UNION ALL SELECT 'board', board FROM mart
    ) WHERE value IS NOT NULL
)
SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS n_values FROM pairs
"""

ISSUANCE_BY_SIZE_WITH_TOTAL_SQL = f"""
WITH {COHORT_CTE},
groups AS (
    SELECT size_bucket, count(*) AS n_deals, round_even(sum(amount) * 1000, 0) / 1000 AS total_amount,
           round_even(avg(price_ratio) * 1000, 0) / 1000 AS avg_price_ratio
    FROM cohort WHERE year = 2015 AND size_bucket IS NOT NULL GROUP BY size_bucket
)
SELECT * FROM groups
UNION ALL
SELECT 'total', sum(n_deals), sum(total_amount),
       sum(n_deals * avg_price_ratio) FILTER (WHERE avg_price_ratio IS NOT NULL)
       / sum(n_deals) FILTER (WHERE avg_price_ratio IS NOT NULL)
FROM groups
"""

COHORT_CROSSTAB_SQL = f"""
WITH {MART_CTE},
cohorts AS (
    SELECT * FROM (VALUES (1, '现金'), (1, '资产'), (3, '现金'), (3, '资产')) AS t(term, pay_method)
),
buckets AS (SELECT DISTINCT size_bucket AS col FROM mart WHERE size_bucket IS NOT NULL),
cells AS (
    SELECT term, pay_method, size_bucket AS col, count(*) AS n, sum(amount) AS amount,
           round_even(avg(price_ratio) * 1000, 0) / 1000 AS ratio
    FROM mart WHERE year = 2015 AND size_bucket IS NOT NULL GROUP BY term, pay_method, size_bucket
),
totals AS (
    SELECT term, pay_method, 'total' AS col, sum(n) AS n, sum(amount) AS amount,
           sum(n * ratio) FILTER (WHERE ratio IS NOT NULL) / sum(n) FILTER (WHERE ratio IS NOT NULL) AS ratio
    FROM cells GROUP BY term, pay_method
),
grid AS (
    SELECT k.term, k.pay_method, b.col FROM cohorts k CROSS JOIN (SELECT col FROM buckets UNION ALL SELECT 'total') b
),
filled AS (
    SELECT g.term, g.pay_method, g.col, c.n, c.amount, c.ratio
    FROM grid g LEFT JOIN (SELECT * FROM cells UNION ALL SELECT * FROM totals) c
      ON c.term = g.term AND c.pay_method = g.pay_method AND c.col = g.col
)
SELECT term, pay_method, 'count' AS measure, col AS "column", CAST(coalesce(n, 0) AS BIGINT) AS value FROM filled
UNION ALL
SELECT term, pay_method, 'amount', col, CAST(coalesce(trunc(amount), 0) AS BIGINT) FROM filled
UNION ALL
SELECT term, pay_method, 'ratio', col, CAST(coalesce(trunc(ratio * 100), 0) AS BIGINT) FROM filled
"""

NAV_BOUNDS_SQL = f"""
WITH {COHORT_CTE}
SELECT count(nav) AS n,
       CASE WHEN count(nav) > 0 THEN least(min(nav), 0.3) END AS lower,
       quantile_cont(nav, 0.95) AS upper
FROM cohort WHERE year >= 2014
"""

ROLLING_RATIO_SQL = f"""
WITH {COHORT_CTE}
SELECT code, amount, issue_date, price_ratio,
       CASE WHEN count(*) OVER w = 10 AND count(price_ratio) OVER w = 10 THEN avg(price_ratio) OVER w END
       AS rolling_ratio
FROM cohort WHERE year >= 2014
WINDOW w AS (ORDER BY issue_date NULLS LAST, code NULLS LAST, amount NULLS LAST ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

BOARD_BENCHMARK_SQL = f"""
WITH {MART_CTE},
matched AS (
    SELECT *, CASE board WHEN '上证主板' THEN 'sse' WHEN '中小板' THEN 'sme'
                         WHEN '创业板' THEN 'chinext' WHEN '深证主板' THEN 'szse' END AS bench
    FROM mart
)
SELECT code, amount, issue_date, board, bench,
       CASE bench WHEN 'sse' THEN sse WHEN 'sme' THEN sme WHEN 'chinext' THEN chinext WHEN 'szse' THEN szse END
       AS bench_level,
       CASE bench WHEN 'sse' THEN sse_nav WHEN 'sme' THEN sme_nav WHEN 'chinext' THEN chinext_nav
                  WHEN 'szse' THEN szse_nav END AS bench_nav
FROM matched
"""


def _return_summary_sql(key: str) -> str:
    """The thirteen measures of the default cohort per issue year and one category column."""
    return RETURN_SUMMARY_BY_BOARD_SQL.replace("year, board", f"year, {key}").replace(
        "board IS NOT NULL", f"{key} IS NOT NULL")


RETURN_SUMMARY_BY_INVESTOR_CLASS_SQL = _return_summary_sql("investor_class")

RETURN_SUMMARY_BY_SIZE_BUCKET_SQL = _return_summary_sql("size_bucket")

RETURNS_BY_DISCOUNT_BIN_SQL = f"""
WITH {COHORT_CTE.replace(" AND year IS NOT NULL", "")}
SELECT floor(price_ratio * 10) / 10 AS bin, count(*) AS n_deals, avg(nav) AS avg_nav,
       count(*) FILTER (WHERE nav > 1) AS n_win
FROM cohort WHERE price_ratio IS NOT NULL GROUP BY floor(price_ratio * 10) / 10
"""

_PERCENT_MEASURES = [m for m in MEASURES if m not in COUNT_MEASURES and m != "avg_amount"]

RETURN_SUMMARY_TEXT_SQL = f"""
WITH summary AS ({RETURN_SUMMARY_SQL})
SELECT year, CAST(trunc(n_deals) AS BIGINT) AS n_deals, CAST(trunc(avg_amount) AS BIGINT) AS avg_amount,
       {", ".join(
           f"CASE WHEN {m} IS NOT NULL THEN printf('%.2f%%', round_even({m} * 100 * 100, 0) / 100) END AS {m}"
           if m in _PERCENT_MEASURES else f"CAST(trunc({m}) AS BIGINT) AS {m}"
           for m in MEASURES[2:])}
FROM summary
"""

INDUSTRY_RANKING_SQL = f"""
WITH {MART_CTE},
g AS (
    SELECT industry_reg, count(*) AS n_deals, round_even(avg(amount) * 1000, 0) / 1000 AS avg_amount,
           sum(amount) AS exact_total
    FROM mart WHERE year = 2015 AND industry_reg IS NOT NULL GROUP BY industry_reg
)
SELECT industry_reg, n_deals, avg_amount, n_deals * avg_amount AS total, exact_total,
       CAST(row_number() OVER (ORDER BY n_deals * avg_amount ASC NULLS LAST, industry_reg) AS INTEGER) AS rank
FROM g
"""

INDUSTRY_BY_COHORT_SQL = f"""
WITH {MART_CTE},
g AS (
    SELECT term, pay_method, industry_reg, count(*) AS n_deals, sum(amount) AS amount
    FROM mart
    WHERE year = 2015 AND industry_reg IS NOT NULL AND term IN (1, 3) AND pay_method IN ('现金', '资产')
    GROUP BY term, pay_method, industry_reg
)
SELECT *, CAST(row_number() OVER (
           PARTITION BY term, pay_method ORDER BY amount DESC NULLS LAST, industry_reg) AS INTEGER) AS rank
FROM g
"""

MONTHLY_BY_PURPOSE_SQL = f"""
WITH {MART_CTE},
rows AS (
    SELECT * FROM mart WHERE year = 2015 AND term IN (1, 3) AND pay_method IN ('现金', '资产') AND month IS NOT NULL
),
months AS (
    SELECT term, pay_method, month, avg(price_ratio) AS month_ratio FROM rows GROUP BY term, pay_method, month
),
purposes AS (SELECT DISTINCT purpose FROM mart WHERE purpose IS NOT NULL),
sums AS (
    SELECT term, pay_method, month, purpose, sum(amount) AS amount
    FROM rows WHERE purpose IS NOT NULL GROUP BY term, pay_method, month, purpose
)
SELECT m.term, m.pay_method, m.month, p.purpose, s.amount, m.month_ratio
FROM months m CROSS JOIN purposes p
LEFT JOIN sums s ON s.term = m.term AND s.pay_method = m.pay_method AND s.month = m.month AND s.purpose = p.purpose
"""

_BOARD_COLUMNS_SQL = [("sh_main", "上证主板"), ("sz_main", "深证主板"), ("chinext", "创业板"), ("sme", "中小板"), ("other", "error")]

BOARD_REPORT_TRANSPOSED_SQL = f"""
WITH by_board AS ({RETURN_SUMMARY_BY_BOARD_SQL.replace("FROM cohort WHERE", "FROM cohort WHERE year = 2015 AND")})
{" UNION ALL ".join(
    f"SELECT '{m}' AS measure, "
    + ", ".join(f"(SELECT CAST({m} AS DOUBLE) FROM by_board WHERE board = '{b}') AS {col}" for col, b in _BOARD_COLUMNS_SQL)
    for m in MEASURES)}
"""

_MATCHED_CTE = f"""
{COHORT_CTE},
matched AS (
    SELECT *, CASE board WHEN '上证主板' THEN sse WHEN '中小板' THEN sme WHEN '创业板' THEN chinext
                         WHEN '深证主板' THEN szse END AS bench_level,
              CASE board WHEN '上证主板' THEN sse_nav WHEN '中小板' THEN sme_nav WHEN '创业板' THEN chinext_nav
                         WHEN '深证主板' THEN szse_nav END AS bench_nav
    FROM cohort WHERE year >= 2014
)
"""

DISCOUNT_DISTRIBUTION_SQL = f"""
WITH {_MATCHED_CTE}
SELECT code, amount, issue_date, board, price_ratio, bench_level FROM matched
"""

RETURN_DISTRIBUTION_SQL = f"""
WITH {_MATCHED_CTE}
SELECT code, amount, issue_date, board, purpose, nav, bench_level, bench_nav,
       CASE WHEN count(*) OVER w = 10 AND count(price_ratio) OVER w = 10 THEN avg(price_ratio) OVER w END
       AS rolling_ratio
FROM matched
WINDOW w AS (ORDER BY issue_date NULLS LAST, code NULLS LAST, amount NULLS LAST ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""
