"""Vendor prices: one consolidated daily series per ticker from overlapping requests.

A (ticker, day) can be returned by many requests. Raw and backward-adjusted
closes agree across requests; forward-adjusted closes depend on when the request
was made, so the latest-fetched request holding a value wins (ties: larger
fetch id). NaN, which the vendor returns for non-trading days, counts as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.columns import nan_to_null
from dealscope.operators.fill import asof_lookup, fill_days
from dealscope.plans.shared import reuse
from dealscope.sources.tables import Tables

PRICE_COLUMNS = ["close", "close_fwd", "close_bwd"]


def clean_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "fetch_id", "code", "trade_date", "fetched_at", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS]
    )


def request_rank() -> Column:
    """One number that orders requests: microseconds of the fetch time, then the fetch id in 19 digits.

    With it, taking the latest value is a hash aggregate; a struct would force a sort.
    """
    micros = F.unix_micros("fetched_at").cast("decimal(19,0)") * F.lit("10000000000000000000").cast("decimal(20,0)")
    return (micros + F.col("fetch_id")).cast("decimal(38,0)")


def consolidate_daily(fetches: DataFrame) -> DataFrame:
    """One row per (code, trade_date) present in any request.

    Each close comes from the latest-fetched request with a value that day
    (ties: larger fetch id); ``observed`` is true when some request has a
    backward-adjusted close that day. Rows are dealt out by ticker day before
    they are grouped: requests seldom overlap within one task, so groups made
    there would hold nearly every row in memory and save little of the shuffle.
    """
    dealt = clean_fetches(fetches).repartition("code", "trade_date").withColumn("rank", request_rank())
    return dealt.groupBy("code", "trade_date").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("rank"))).alias(c) for c in PRICE_COLUMNS],
        F.max(F.col("close_bwd").isNotNull()).alias("observed"),
    )


def daily_prices(tables: Tables) -> DataFrame:
    """Consolidated (code, trade_date) prices of a folder's tables, materialized once per session."""
    return reuse(tables.spark, ("daily_prices", tables.base_dir, tables.known_by), lambda: consolidate_daily(tables.price_fetches))


def price_history(tables: Tables) -> DataFrame:
    """The filled daily series of a folder's tables, materialized once per session."""
    return reuse(tables.spark, ("price_history", tables.base_dir, tables.known_by), lambda: history_from_daily(daily_prices(tables)))


def history_from_fetches(fetches: DataFrame) -> DataFrame:
    """Filled daily series per code, from its first to its last trade date."""
    return history_from_daily(consolidate_daily(fetches))


def history_from_daily(daily: DataFrame) -> DataFrame:
    """Filled daily series per code from consolidated daily rows."""
    filled = fill_days(daily, ["code"], "trade_date", PRICE_COLUMNS)
    return filled.select(
        "code", "trade_date", *PRICE_COLUMNS, F.coalesce(F.col("observed"), F.lit(False)).alias("observed")
    )


def stock_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One filled daily close series per ticker, consolidated from overlapping vendor requests."""
    return price_history(Tables(spark, base_dir))


def last_trade_days(tables: Tables) -> DataFrame:
    """Each ticker's last trade date in the vendor rows (one small row per ticker), once per session."""
    return reuse(
        tables.spark, ("last_trade_days", tables.base_dir, tables.known_by),
        lambda: daily_prices(tables).groupBy("code").agg(F.max("trade_date").alias("last_day")),
    )


def prices_on(history: DataFrame, days: DataFrame) -> DataFrame:
    """History rows of the given (code, trade_date), without those that it lacks.

    An inner join, unlike a left one, lets Spark send a small table of days to where the prices lie.
    """
    wanted = days.select("code", "trade_date").distinct()
    return history.join(wanted, ["code", "trade_date"])


def prices_from_history(history: DataFrame, last_days: DataFrame, probes: DataFrame, code_col: str, date_col: str) -> DataFrame:
    """Each distinct probe (code, date) with every close as last known on or before that date.

    Read from the filled daily history by an equi-join on (code, date), so no
    window runs over the prices again. A date past the ticker's last trade day
    is clamped to it, where the history holds the final values; a date before
    its first trade day finds no row, so its closes are NULL. Same result as
    ``prices_asof`` over the consolidated rows.
    """
    p = probes.select(F.col(code_col).alias("code"), F.col(date_col).alias("probe_date"))
    p = p.where(F.col("probe_date").isNotNull()).distinct().join(last_days, "code", "left")
    p = p.withColumn("trade_date", F.least(F.col("probe_date"), F.col("last_day")))
    return p.join(prices_on(history, p), ["code", "trade_date"], "left").select("code", "probe_date", *PRICE_COLUMNS)


def prices_asof(daily: DataFrame, probes: DataFrame, code_col: str, date_col: str) -> DataFrame:
    """Each distinct probe (code, date) with every close as last known on or before that date.

    ``daily`` holds consolidated rows (see ``consolidate_daily``). Unlike the
    history, this carries past the code's last trade date.
    """
    daily = daily.select("code", "trade_date", *PRICE_COLUMNS)
    p = probes.select(F.col(code_col).alias("code"), F.col(date_col).alias("probe_date"))
    return asof_lookup(daily, p, ["code"], "trade_date", "probe_date", PRICE_COLUMNS)


def price_overlap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker days returned with a backward-adjusted close by two or more requests, and whether they disagree."""
    f = clean_fetches(Tables(spark, base_dir).price_fetches).where(F.col("close_bwd").isNotNull())
    # Dealt out by ticker day once, for both of the groupings below.
    f = f.repartition("code", "trade_date")
    per_fetch = f.groupBy("code", "trade_date", "fetch_id").agg(
        F.min("close_bwd").alias("bwd_lo"), F.max("close_bwd").alias("bwd_hi"),
        F.min("close").alias("c_lo"), F.max("close").alias("c_hi"),
        F.count(F.lit(1)).alias("n_rows"), F.count("close").alias("n_close"),
        F.min("close_fwd").alias("fwd_lo"), F.max("close_fwd").alias("fwd_hi"),
    )
    g = per_fetch.groupBy("code", "trade_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_requests"),
        F.min("bwd_lo").alias("bwd_lo"), F.max("bwd_hi").alias("bwd_hi"),
        F.min("c_lo").alias("c_lo"), F.max("c_hi").alias("c_hi"),
        F.sum("n_rows").alias("n_rows"), F.sum("n_close").alias("n_close"),
        F.min("fwd_lo").alias("fwd_min"), F.max("fwd_hi").alias("fwd_max"),
    ).where(F.col("n_requests") >= 2)
    close_mixed = (F.col("n_close") > 0) & (F.col("n_close") < F.col("n_rows"))
    conflict = (F.col("bwd_lo") != F.col("bwd_hi")) | (F.col("c_lo") != F.col("c_hi")) | close_mixed
    return g.select("code", "trade_date", "n_requests", F.coalesce(conflict, F.lit(False)).alias("bwd_conflict"), "fwd_min", "fwd_max")


# ---------------------------------------------------------------- the results as SQL
#
# DuckDB statements over the input tables, registered as views under their
# names, that state what the jobs above return; tests compare the jobs with them.

# Per (code, day): each close from the latest-fetched request that has one.
DAILY_PRICES_CTE = """
clean_fetches AS (
    SELECT fetch_id, code, trade_date, fetched_at,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(close_fwd) THEN NULL ELSE close_fwd END AS close_fwd,
           CASE WHEN isnan(close_bwd) THEN NULL ELSE close_bwd END AS close_bwd
    FROM price_fetches
),
daily_prices AS (
    SELECT code, trade_date,
           arg_max(close, (fetched_at, fetch_id)) FILTER (WHERE close IS NOT NULL) AS close,
           arg_max(close_fwd, (fetched_at, fetch_id)) FILTER (WHERE close_fwd IS NOT NULL) AS close_fwd,
           arg_max(close_bwd, (fetched_at, fetch_id)) FILTER (WHERE close_bwd IS NOT NULL) AS close_bwd,
           bool_or(close_bwd IS NOT NULL) AS observed
    FROM clean_fetches GROUP BY code, trade_date
)
"""

# The filled daily series, built on ``daily_prices``.
HISTORY_EXT_CTE = """
spans AS (SELECT code, min(trade_date) AS lo, max(trade_date) AS hi FROM price_fetches GROUP BY code),
spine AS (
    SELECT code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trade_date FROM spans
),
history AS (
    SELECT s.code, s.trade_date,
           last_value(p.close IGNORE NULLS) OVER w AS close,
           last_value(p.close_fwd IGNORE NULLS) OVER w AS close_fwd,
           last_value(p.close_bwd IGNORE NULLS) OVER w AS close_bwd,
           coalesce(p.observed, false) AS observed
    FROM spine s LEFT JOIN daily_prices p USING (code, trade_date)
    WINDOW w AS (PARTITION BY s.code ORDER BY s.trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

STOCK_PRICE_HISTORY_SQL = f"WITH {DAILY_PRICES_CTE}, {HISTORY_EXT_CTE} SELECT * FROM history"

PRICE_OVERLAP_PROFILE_SQL = f"""
WITH {DAILY_PRICES_CTE}
SELECT code, trade_date, CAST(count(DISTINCT fetch_id) AS INTEGER) AS n_requests,
       count(DISTINCT close_bwd) > 1 OR count(DISTINCT close) > 1 OR (count(close) > 0 AND count(close) < count(*))
       AS bwd_conflict,
       min(close_fwd) AS fwd_min, max(close_fwd) AS fwd_max
FROM clean_fetches WHERE close_bwd IS NOT NULL
GROUP BY code, trade_date HAVING count(DISTINCT fetch_id) >= 2
"""
