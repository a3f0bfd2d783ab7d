"""Placements seen together, as one portfolio over time.

``placement_fund_index`` is the daily value of a fund that holds every placement of a cohort during its lock-up.
``lockup_overhang`` states at each month end how much placed stock can't be sold yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import columns as C
from dealscope.operators.fill import date_spine
from dealscope.operators.numbering import running_product
from dealscope.plans import market as M
from dealscope.plans import prices as P
from dealscope.plans import valuation as V
from dealscope.plans.mart import MART_CTE, cohort, mart_of
from dealscope.sources.tables import Tables

#: Months after a month's own in which stock unlocks soon.
SOON_MONTHS = 3


def daily_returns(paths: DataFrame) -> DataFrame:
    """Each deal's return on each day of its path, where it has one; the first is the gain of buying below the market.

    Paths are at most a lock-up long (about 1,100 days), so a window per deal is bounded.
    """
    before = F.lag("nav").over(Window.partitionBy("__deal").orderBy("date"))
    gain = F.when(F.col("date") == F.col("issue_date"), F.col("nav")).otherwise(C.safe_ratio("nav", before)) - 1
    return paths.select("date", gain.alias("gain")).where(F.col("gain").isNotNull())


def fund_index(returns: DataFrame, levels: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily level of an equally weighted fund, from its deals' returns, beside the CSI 300 since the same day.

    ``returns`` has ``date`` and ``gain``; ``levels`` has ``date`` and ``csi300``. There is a row for each calendar day
    from the first return to ``as_of``. Days without a return leave the level as it is.
    """
    by_day = returns.groupBy("date").agg(F.count(F.lit(1)).alias("n_deals"), F.avg("gain").alias("fund_return"))
    first = by_day.where(F.col("date") <= F.lit(as_of)).agg(F.min("date").alias("first_day"))
    days = first.select("first_day", date_spine(F.col("first_day"), F.lit(as_of), "date"))
    days = days.join(by_day, "date", "left").join(levels.select("date", "csi300"), "date", "left")
    days = running_product(days.withColumn("growth", 1 + F.col("fund_return")), "date", "growth", "fund_level", F.trunc("date", "month"))
    base = levels.select(F.col("date").alias("first_day"), F.col("csi300").alias("base"))
    return days.join(base, "first_day", "left").select(
        "date",
        F.coalesce("n_deals", F.lit(0)).cast("long").alias("n_deals"),
        F.coalesce("fund_return", F.lit(0.0)).alias("fund_return"),
        "fund_level",
        C.safe_ratio("csi300", "base").alias("csi300_level"),
    )


def placement_fund_index(
    spark: SparkSession, base_dir: str, term: int = config.DEFAULT_TERM, pay_method: str = config.DEFAULT_PAY_METHOD, as_of: dt.date = config.AS_OF
) -> DataFrame:
    """Daily value of a fund that buys every placement of a cohort at issue and sells it at unlock, against the CSI 300."""
    tables = Tables(spark, base_dir)
    deals = cohort(mart_of(tables, as_of), term, pay_method).withColumn("issue_price", F.lit(None).cast("double"))
    paths = V.paths_of(tables, deals.drop(*V.BENCH), as_of).select("__deal", "issue_date", "date", "nav")
    return fund_index(daily_returns(paths), M.panel_of(tables, config.CALENDAR_START, as_of), as_of)


def locked_at_month_ends(deals: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Each deal on every month end of its lock-up, from the first of a calendar to ``as_of``."""
    first, last = F.trunc(F.greatest("issue_date", F.lit(start)), "month"), F.least("unlock_date", F.lit(as_of))
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    rows = deals.select("*", F.explode(months).alias("month")).withColumn("date", F.last_day("month")).drop("month")
    return rows.where((F.col("issue_date") <= F.col("date")) & (F.col("date") < F.col("unlock_date")) & (F.col("date") <= F.lit(as_of)))


def overhang(deals: DataFrame, history: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Locked stock at month ends per board, from deals and the filled daily prices of their tickers.

    Only prices of issue days and month ends are read, and a deal has a row for each month of its lock-up.
    """
    at_issue = P.prices_on(history, deals.select("code", F.col("issue_date").alias("trade_date")))
    at_issue = at_issue.select("code", F.col("trade_date").alias("issue_date"), F.col("close_bwd").alias("issue_close_bwd"))
    at_month_end = history.where(F.col("trade_date") == F.last_day("trade_date")).select("code", F.col("trade_date").alias("date"), "close_bwd")
    held = locked_at_month_ends(deals.join(at_issue, ["code", "issue_date"], "left"), start, as_of).join(at_month_end, ["code", "date"], "left")
    nav = C.safe_ratio(C.safe_ratio("close_bwd", "issue_close_bwd"), "price_ratio")
    held = held.withColumn("value", F.col("amount") * nav)
    soon = F.col("unlock_date") <= F.last_day(F.add_months("date", SOON_MONTHS))
    return held.groupBy("date", "board").agg(
        F.count(F.lit(1)).alias("n_locked"),
        F.sum("amount").alias("locked_amount"),
        F.sum("value").alias("market_value"),
        F.sum(F.when(soon, F.col("value"))).alias("due_value"),
    )


def lockup_overhang(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, start: dt.date = config.CALENDAR_START) -> DataFrame:
    """Placed stock that is still locked at each month end, per board, at market value, and how much of it unlocks soon."""
    tables = Tables(spark, base_dir)
    deals = mart_of(tables, as_of).select("code", "amount", "issue_date", "unlock_date", "price_ratio", "board")
    return overhang(deals, P.price_history(tables), start, as_of)


# ---------------------------------------------------------------- the results as SQL
#
# DuckDB statements over the input tables, registered as views under their
# names, that state what the jobs above return; tests compare the jobs with them.

PLACEMENT_FUND_INDEX_SQL = f"""
WITH {MART_CTE}, {P.HISTORY_EXT_CTE},
held AS (SELECT row_number() OVER () AS deal_id, * FROM mart WHERE term = 1 AND pay_method = '现金'),
held_days AS (
    SELECT *, CAST(unnest(generate_series(issue_date, least(unlock_date, DATE '2016-10-31'), INTERVAL 1 DAY)) AS DATE) AS date FROM held
),
navs AS (
    SELECT d.deal_id, d.issue_date, d.date, h.close_bwd / nullif(h0.close_bwd, 0) / nullif(d.price_ratio, 0) AS nav
    FROM held_days d LEFT JOIN history h ON h.code = d.code AND h.trade_date = d.date
    LEFT JOIN history h0 ON h0.code = d.code AND h0.trade_date = d.issue_date
),
gains AS (
    SELECT date, CASE WHEN date = issue_date THEN nav
                      ELSE nav / nullif(lag(nav) OVER (PARTITION BY deal_id ORDER BY date), 0) END - 1 AS gain
    FROM navs
),
by_day AS (SELECT date, count(*) AS n_deals, avg(gain) AS fund_return FROM gains WHERE gain IS NOT NULL GROUP BY date),
days AS (
    SELECT CAST(unnest(generate_series(min(date), DATE '2016-10-31', INTERVAL 1 DAY)) AS DATE) AS date, min(date) AS first_day FROM by_day
)
SELECT d.date, coalesce(b.n_deals, 0) AS n_deals, coalesce(b.fund_return, 0.0) AS fund_return,
       product(1 + coalesce(b.fund_return, 0.0)) OVER (ORDER BY d.date) AS fund_level,
       p.csi300 / nullif(p0.csi300, 0) AS csi300_level
FROM days d LEFT JOIN by_day b USING (date) LEFT JOIN panel p ON p.date = d.date LEFT JOIN panel p0 ON p0.date = d.first_day
"""

LOCKUP_OVERHANG_SQL = f"""
WITH {MART_CTE}, {P.HISTORY_EXT_CTE},
month_ends AS (
    SELECT last_day(CAST(unnest(generate_series(DATE '2006-01-01', DATE '2016-10-01', INTERVAL 1 MONTH)) AS DATE)) AS date
),
locked_stock AS (
    SELECT m.date, d.board, d.amount, d.amount * h.close_bwd / nullif(h0.close_bwd, 0) / nullif(d.price_ratio, 0) AS value,
           d.unlock_date <= last_day(CAST(m.date + INTERVAL 3 MONTH AS DATE)) AS soon
    FROM mart d JOIN month_ends m ON d.issue_date <= m.date AND m.date < d.unlock_date
    LEFT JOIN history h ON h.code = d.code AND h.trade_date = m.date
    LEFT JOIN history h0 ON h0.code = d.code AND h0.trade_date = d.issue_date
)
SELECT date, board, count(*) AS n_locked, sum(amount) AS locked_amount, sum(value) AS market_value,
       sum(value) FILTER (WHERE soon) AS due_value
FROM locked_stock GROUP BY date, board
"""
