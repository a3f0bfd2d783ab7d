"""The analysis mart: every valued deal with its categories, issue-day levels and returns.

Report jobs read the mart and filter a cohort, a (term, payment method) pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import columns as C
from dealscope.plans import valuation as V
from dealscope.plans.shared import reuse
from dealscope.session import new_store_dir
from dealscope.sources import store
from dealscope.sources.tables import NAV_COLUMNS, Tables

MART_COLUMNS = [
    "code", "amount", "issue_date", "unlock_date", "year", "month", "term", "price_ratio",
    "pay_method", "purpose", "investors", "ownership", "industry_reg", "industry_vendor",
    "status", "board", "size_bucket", "investor_class", *V.BENCH, *NAV_COLUMNS,
]


def build_mart(tables: Tables, valued: DataFrame, released: DataFrame) -> DataFrame:
    """Valued deals with stored results preferred, plus board, size bucket and investor class."""
    m = V.prefer_stored(valued, released)
    return m.select(
        *[c for c in MART_COLUMNS[:15]],
        C.board("code").alias("board"),
        C.size_bucket("amount").alias("size_bucket"),
        C.investor_class("investors").alias("investor_class"),
        *V.BENCH, *NAV_COLUMNS,
    )


def mart_of(tables: Tables, as_of: dt.date = config.AS_OF, start: dt.date = config.CALENDAR_START) -> DataFrame:
    """The mart of a folder's tables, materialized once per session."""
    return reuse(
        tables.spark, ("mart", tables.base_dir, tables.known_by, start, as_of),
        lambda: build_mart(tables, V.valuation(tables, start, as_of), tables.released_returns),
    )


def load_mart(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    return mart_of(Tables(spark, base_dir), as_of)


def deal_mart(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, store_dir: str | None = None) -> DataFrame:
    """Publish the mart: overwrite the stored mart table and return its rows."""
    store_dir = store_dir or new_store_dir(spark, "mart")
    return store.overwrite_table(load_mart(spark, base_dir, as_of), store.join_path(store_dir, "deal_mart"))


def cohort(mart: DataFrame, term: int = config.DEFAULT_TERM, pay_method: str = config.DEFAULT_PAY_METHOD) -> DataFrame:
    """Deals of one cohort: a lock-up term and a payment method."""
    return mart.where((F.col("term") == term) & (F.col("pay_method") == pay_method))


def deal_status_summary(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Deals and proceeds by status and term, how many are valued, and the next unlock after as_of."""
    m = load_mart(spark, base_dir, as_of)
    return m.groupBy("status", "term").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.sum("amount").alias("total_amount"),
        F.count("nav").alias("n_valued"),
        F.min(F.when(F.col("unlock_date") > F.lit(as_of), F.col("unlock_date"))).alias("next_unlock"),
    )


# ---------------------------------------------------------------- the results as SQL
#
# DuckDB statements over the input tables, registered as views under their
# names, that state what the jobs above return; tests compare the jobs with them.

_NAVS = "nav, nav_fwd, sse_nav, szse_nav, chinext_nav, sme_nav, csi300_nav, csi500_nav"

MART_CTE = f"""
{V.VALUED_CTE},
best_stored AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, amount, issue_date ORDER BY seq) AS rn
        FROM released_returns WHERE nav IS NOT NULL
    ) WHERE rn = 1
),
mart AS (
    SELECT v.code, v.amount, v.issue_date, v.unlock_date, v.year, v.month, v.term, v.price_ratio,
           v.pay_method, v.purpose, v.investors, v.ownership, v.industry_reg, v.industry_vendor, v.status,
           {V.D.BOARD_SQL.replace("code", "v.code")} AS board,
           CASE WHEN v.amount IS NULL THEN NULL WHEN v.amount <= 5 THEN '<5 亿' WHEN v.amount <= 10 THEN '5-10 亿'
                WHEN v.amount <= 30 THEN '10-30 亿' WHEN v.amount <= 50 THEN '30-50 亿'
                WHEN v.amount <= 100 THEN '50-100 亿' WHEN v.amount <= 150 THEN '100-150 亿'
                ELSE '>150 亿' END AS size_bucket,
           CASE WHEN v.investors IS NULL THEN NULL
                WHEN contains(v.investors, '机构投资者') AND contains(v.investors, '大股东') THEN '机构投资者,大股东'
                WHEN contains(v.investors, '机构投资者') THEN '机构投资者'
                WHEN contains(v.investors, '大股东') THEN '大股东'
                ELSE '无机构投资者及大股东' END AS investor_class,
           v.sse, v.szse, v.chinext, v.sme, v.csi300, v.csi500,
           {", ".join(f"CASE WHEN s.seq IS NULL THEN v.{c} ELSE s.{c} END AS {c}" for c in _NAVS.split(", "))}
    FROM deal_values v LEFT JOIN best_stored s
      ON v.code IS NOT DISTINCT FROM s.code AND v.amount IS NOT DISTINCT FROM s.amount
     AND v.issue_date IS NOT DISTINCT FROM s.issue_date
)
"""

DEAL_MART_SQL = f"WITH {MART_CTE} SELECT * FROM mart"

DEAL_STATUS_SUMMARY_SQL = f"""
WITH {MART_CTE}
SELECT status, term, count(*) AS n_deals, sum(amount) AS total_amount, count(nav) AS n_valued,
       min(unlock_date) FILTER (WHERE unlock_date > DATE '2016-10-31') AS next_unlock
FROM mart GROUP BY status, term
"""
