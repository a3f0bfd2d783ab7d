"""Market data: parsed pages, merged quote and rate tables, daily panels and index reports.

Stored quotes and rates are keyed tables where the first value stored for a key
wins. Page rows only add keys the stored table lacks, taking the earliest
fetched page. The benchmark panel fills each index forward on a daily calendar;
it has one row per calendar day, so its size is fixed by the calendar, not by
the deal or price volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope import config
from dealscope.operators.fill import date_spine, fill_forward
from dealscope.plans.shared import reuse
from dealscope.session import new_store_dir
from dealscope.sources import html_pages, store
from dealscope.sources.tables import QUOTE_VALUES, RATE_VALUES, Tables

QUOTE_KEY = ["index_code", "trade_date"]
QUOTE_COLUMNS = QUOTE_KEY + QUOTE_VALUES
RATE_COLUMNS = ["rate_date"] + RATE_VALUES


# ---------------------------------------------------------------- parsing


def parsed_quote_rows(pages: DataFrame) -> DataFrame:
    """Page quote rows with the page's fetch time and row position kept for ordering."""
    return html_pages.parse_quote_pages(pages)


def parse_quote_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily quote row of every stored index-history page, without de-duplication."""
    rows = parsed_quote_rows(Tables(spark, base_dir).quote_pages)
    return rows.select("page_id", "index_code", "trade_date", *QUOTE_VALUES)


def parse_rate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily rate row of every stored rate page, as read."""
    rows = html_pages.parse_rate_pages(Tables(spark, base_dir).rate_pages)
    return rows.select("page_id", "rate_date", *RATE_VALUES)


# ---------------------------------------------------------------- merging


def stored_quotes(quotes: DataFrame) -> DataFrame:
    """The stored quote table with copies of a key collapsed (they are equal rows)."""
    return quotes.dropDuplicates(QUOTE_KEY).select(*QUOTE_COLUMNS)


def page_quote_winners(page_rows: DataFrame) -> DataFrame:
    """Per (index, day), the page row that is stored first: earliest fetch, then smaller page id."""
    order = [F.col("fetched_at"), F.col("page_id"), F.col("row_pos")]
    return store.first_per_key(page_rows, QUOTE_KEY, order)


def merge_quotes(stored: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Stored quotes plus page rows for keys the stored table lacks."""
    base = stored_quotes(stored)
    new = store.rows_absent_from(page_quote_winners(page_rows), base, QUOTE_KEY)
    return base.unionByName(new.select(*QUOTE_COLUMNS))


def merged_quotes(tables: Tables) -> DataFrame:
    """The merged quote table: stored quotes, then new keys from the earliest-fetched page."""
    return reuse(
        tables.spark, ("merged_quotes", tables.base_dir),
        lambda: merge_quotes(tables.index_quotes, parsed_quote_rows(tables.quote_pages)),
    )


def merge_rates(stored: DataFrame, page_rows: DataFrame) -> DataFrame:
    base = stored.dropDuplicates(["rate_date"]).select(*RATE_COLUMNS)
    winners = store.first_per_key(page_rows, ["rate_date"], [F.col("fetched_at"), F.col("page_id"), F.col("row_pos")])
    new = store.rows_absent_from(winners, base, ["rate_date"])
    return base.unionByName(new.select(*RATE_COLUMNS))


def merged_rates(tables: Tables) -> DataFrame:
    """The merged rate table: stored rates, then new dates from the earliest-fetched page."""
    return reuse(
        tables.spark, ("merged_rates", tables.base_dir),
        lambda: merge_rates(tables.interbank_rates, html_pages.parse_rate_pages(tables.rate_pages)),
    )


def panel_of(tables: Tables, start: dt.date = config.CALENDAR_START, as_of: dt.date = config.AS_OF) -> DataFrame:
    """The benchmark panel of a folder's tables, materialized once per session."""
    return reuse(
        tables.spark, ("panel", tables.base_dir, start, as_of),
        lambda: benchmark_panel_from_quotes(tables.spark, merged_quotes(tables), start, as_of),
    )


def ingest_index_quotes(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge page quotes into the stored quote table; the first value stored for a key wins.

    The stored table lives in ``store_dir`` (a fresh folder under the checkpoint
    root when not given) and is created from the input quote table on first use.
    Only keys it lacks are appended, so a re-run adds nothing.
    """
    tables = Tables(spark, base_dir)
    store_dir = store_dir or new_store_dir(spark, "quotes")
    path = store.join_path(store_dir, "index_quotes")
    store.seed_table(spark, stored_quotes(tables.index_quotes), path)
    rows = parsed_quote_rows(tables.quote_pages)
    store.insert_if_absent(
        spark, rows.select("fetched_at", "page_id", "row_pos", *QUOTE_COLUMNS), path, QUOTE_KEY,
        [F.col("fetched_at"), F.col("page_id"), F.col("row_pos")],
    )
    return spark.read.parquet(path).select(*QUOTE_COLUMNS)


def ingest_interbank_rates(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge page rates into the stored rate table; the first value stored for a date wins."""
    tables = Tables(spark, base_dir)
    store_dir = store_dir or new_store_dir(spark, "rates")
    path = store.join_path(store_dir, "interbank_rates")
    store.seed_table(spark, tables.interbank_rates.dropDuplicates(["rate_date"]).select(*RATE_COLUMNS), path)
    rows = html_pages.parse_rate_pages(tables.rate_pages)
    store.insert_if_absent(
        spark, rows.select("fetched_at", "page_id", "row_pos", *RATE_COLUMNS), path, ["rate_date"],
        [F.col("fetched_at"), F.col("page_id"), F.col("row_pos")],
    )
    return spark.read.parquet(path).select(*RATE_COLUMNS)


def quote_page_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page quote rows whose numbers differ from the row the ingest keeps for that index and day."""
    tables = Tables(spark, base_dir)
    kept = merged_quotes(tables).alias("k")
    rows = parsed_quote_rows(tables.quote_pages).alias("p")
    joined = rows.join(kept, on=QUOTE_KEY, how="inner")
    diffs = [(~F.col(f"p.{c}").eqNullSafe(F.col(f"k.{c}"))).cast("int") for c in QUOTE_VALUES]
    n = diffs[0]
    for d in diffs[1:]:
        n = n + d
    return joined.select(
        "index_code", "trade_date", F.col("p.page_id").alias("page_id"),
        F.col("k.close").alias("kept_close"), F.col("p.close").alias("page_close"),
        n.alias("fields_differing"),
    ).where(F.col("fields_differing") > 0)


# ---------------------------------------------------------------- panels


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day, start to end inclusive."""
    return spark.range(1).select(date_spine(F.lit(start), F.lit(end), "date"))


def calendar_days(start: dt.date, end: dt.date) -> int:
    return max((end - start).days + 1, 0)


def benchmark_panel_from_quotes(
    spark: SparkSession,
    quotes: DataFrame,
    start: dt.date = config.CALENDAR_START,
    as_of: dt.date = config.AS_OF,
    benchmarks: dict[str, str] = config.BENCHMARKS,
) -> DataFrame:
    """Daily levels of each benchmark, carried forward from its last non-null close.

    Quotes before the calendar start still carry into it. The result has one
    row per calendar day and one column per benchmark name.
    """
    codes = list(benchmarks.values())
    q = quotes.where(F.col("index_code").isin(codes) & (F.col("trade_date") <= F.lit(as_of))).select(
        "index_code", F.col("trade_date").alias("date"), "close"
    )
    spine = calendar(spark, start, as_of).select("date", F.explode(F.array(*[F.lit(c) for c in codes])).alias("index_code"))
    # Spine rows carry no value; they sort after a quote of the same day.
    rows = q.withColumn("__spine", F.lit(0)).unionByName(
        spine.select("index_code", "date", F.lit(None).cast("double").alias("close"), F.lit(1).alias("__spine"))
    )
    filled = fill_forward(rows, ["index_code"], "date", ["close"], order_cols=["__spine"])
    filled = filled.where((F.col("__spine") == 1))
    name = F.create_map(*[x for n, c in benchmarks.items() for x in (F.lit(c), F.lit(n))])
    panel = (
        filled.withColumn("bench", name[F.col("index_code")])
        .groupBy("date")
        .pivot("bench", list(benchmarks))
        .agg(F.first("close"))
    )
    return panel.select("date", *list(benchmarks))


def benchmark_panel(spark: SparkSession, base_dir: str, start: dt.date = config.CALENDAR_START, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Daily calendar of the six benchmark levels, each carried forward from its last quote."""
    return panel_of(Tables(spark, base_dir), start, as_of)


def market_panel(spark: SparkSession, base_dir: str, start: dt.date = config.CALENDAR_START, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Daily panel of the seven index closes and the interbank rate on that exact day, unfilled."""
    tables = Tables(spark, base_dir)
    quotes = merged_quotes(tables)
    codes = list(config.ALL_INDICES.values())
    name = F.create_map(*[x for n, c in config.ALL_INDICES.items() for x in (F.lit(c), F.lit(n))])
    wide = (
        quotes.where(F.col("index_code").isin(codes) & F.col("trade_date").between(F.lit(start), F.lit(as_of)))
        .withColumn("bench", name[F.col("index_code")])
        .groupBy(F.col("trade_date").alias("date"))
        .pivot("bench", list(config.ALL_INDICES))
        .agg(F.first("close"))
    )
    rates = merged_rates(tables).select(F.col("rate_date").alias("date"), "rate")
    days = calendar(spark, start, as_of)
    return (
        days.join(wide, "date", "left")
        .join(rates, "date", "left")
        .select("date", *list(config.ALL_INDICES), "rate")
    )


# ---------------------------------------------------------------- index reports


def index_annual_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-year return of each ingested index from its first and last close of the year."""
    q = merged_quotes(Tables(spark, base_dir)).where(
        F.col("index_code").isin(list(config.ALL_INDICES.values())) & F.col("close").isNotNull()
    )
    by_year = q.groupBy("index_code", F.year("trade_date").alias("year")).agg(
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.count("close").alias("n_days"),
    )
    return by_year.select(
        "index_code", "year", "first_close", "last_close",
        (F.try_divide(F.col("last_close"), F.col("first_close")) - 1).alias("annual_return"),
        "n_days",
    )


def rate_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly count, mean, minimum and maximum of the overnight interbank rate."""
    r = merged_rates(Tables(spark, base_dir)).where(F.col("rate").isNotNull())
    return r.groupBy(F.year("rate_date").alias("year"), F.month("rate_date").alias("month")).agg(
        F.count("rate").alias("n_days"),
        F.avg("rate").alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )


def index_quote_gaps(spark: SparkSession, base_dir: str, composite: str = "000001") -> DataFrame:
    """Trading days of the composite index on which another index, inside its quoted span, has no row."""
    q = merged_quotes(Tables(spark, base_dir)).select("index_code", "trade_date")
    trading = q.where(F.col("index_code") == composite).select("trade_date").distinct()
    others = q.where(F.col("index_code") != composite)
    spans = others.groupBy("index_code").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    inside = spans.select("index_code", date_spine(F.date_add("lo", 1), F.date_sub("hi", 1), "trade_date"))
    expected = inside.join(trading, "trade_date", "inner").select("index_code", "trade_date")
    return expected.join(others, QUOTE_KEY, "left_anti")


# ---------------------------------------------------------------- the results as SQL
#
# DuckDB statements over the input tables, registered as views under their
# names, that state what the jobs above return; tests compare the jobs with them.

PAGE_QUOTES_CTE = r"""
page_tables AS (
    SELECT page_id, index_code, fetched_at,
           regexp_extract_all(html, '(?is)<table\b[^>]*>.*?</table\s*>', 0) AS tabs
    FROM quote_pages
),
data_rows AS (
    SELECT page_id, index_code, fetched_at, rws, generate_subscripts(rws, 1) AS row_pos
    FROM (
        SELECT page_id, index_code, fetched_at,
               regexp_extract_all(tabs[4], '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS rws
        FROM page_tables WHERE len(tabs) >= 4
    )
),
data_cells AS (
    SELECT page_id, index_code, fetched_at, row_pos,
           list_transform(regexp_extract_all(rws[row_pos], '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1),
                          lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS cells
    FROM data_rows WHERE row_pos >= 3
),
page_quotes AS (
    SELECT page_id, index_code, fetched_at, row_pos,
           CAST(try_strptime(cells[1], '%Y%m%d') AS DATE) AS trade_date,
           TRY_CAST(replace(cells[2], ',', '') AS DOUBLE) AS open,
           TRY_CAST(replace(cells[3], ',', '') AS DOUBLE) AS high,
           TRY_CAST(replace(cells[4], ',', '') AS DOUBLE) AS low,
           TRY_CAST(replace(cells[5], ',', '') AS DOUBLE) AS close,
           TRY_CAST(replace(cells[6], ',', '') AS DOUBLE) AS change,
           TRY_CAST(replace(cells[7], ',', '') AS DOUBLE) AS change_pct,
           TRY_CAST(replace(cells[8], ',', '') AS DOUBLE) AS volume,
           TRY_CAST(replace(cells[9], ',', '') AS DOUBLE) AS turnover
    FROM data_cells
    WHERE try_strptime(cells[1], '%Y%m%d') IS NOT NULL
)
"""

MERGED_QUOTES_CTE = PAGE_QUOTES_CTE + r""",
stored_quotes AS (
    SELECT index_code, trade_date, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
           any_value(close) AS close, any_value(change) AS change, any_value(change_pct) AS change_pct,
           any_value(volume) AS volume, any_value(turnover) AS turnover
    FROM index_quotes GROUP BY index_code, trade_date
),
first_page_quotes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY index_code, trade_date ORDER BY fetched_at, page_id, row_pos) AS rn
        FROM page_quotes
    ) WHERE rn = 1
),
merged_quotes AS (
    SELECT * FROM stored_quotes
    UNION ALL
    SELECT p.index_code, p.trade_date, p.open, p.high, p.low, p.close, p.change, p.change_pct, p.volume, p.turnover
    FROM first_page_quotes p ANTI JOIN stored_quotes s USING (index_code, trade_date)
)
"""

PARSE_QUOTE_PAGES_SQL = f"""
WITH {PAGE_QUOTES_CTE}
SELECT page_id, index_code, trade_date, open, high, low, close, change, change_pct, volume, turnover
FROM page_quotes
"""

MERGED_QUOTES_SQL = f"WITH {MERGED_QUOTES_CTE} SELECT * FROM merged_quotes"

# Daily levels of the six benchmarks, each the last non-null close on or before the day.
PANEL_CTE = MERGED_QUOTES_CTE + """,
calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2006-01-01', DATE '2016-10-31', INTERVAL 1 DAY)) AS DATE) AS date
),
closes AS (
    SELECT trade_date AS date,
           max(close) FILTER (WHERE index_code = '000001') AS sse,
           max(close) FILTER (WHERE index_code = '399001') AS szse,
           max(close) FILTER (WHERE index_code = '399006') AS chinext,
           max(close) FILTER (WHERE index_code = '399005') AS sme,
           max(close) FILTER (WHERE index_code = '000300') AS csi300,
           max(close) FILTER (WHERE index_code = '399905') AS csi500
    FROM merged_quotes WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY trade_date
),
panel AS (
    SELECT c.date,
           last_value(q.sse IGNORE NULLS) OVER w AS sse,
           last_value(q.szse IGNORE NULLS) OVER w AS szse,
           last_value(q.chinext IGNORE NULLS) OVER w AS chinext,
           last_value(q.sme IGNORE NULLS) OVER w AS sme,
           last_value(q.csi300 IGNORE NULLS) OVER w AS csi300,
           last_value(q.csi500 IGNORE NULLS) OVER w AS csi500
    FROM calendar c LEFT JOIN closes q USING (date)
    WINDOW w AS (ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

BENCHMARK_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

# Rate pages are bytes; a blob cast to text escapes non-ASCII bytes (which lie
# outside the table) and quote characters, which are put back before matching.
PAGE_RATES_CTE = r"""
rate_texts AS (
    SELECT page_id, fetched_at,
           replace(replace(CAST(html AS VARCHAR), '\x22', '"'), '\x27', '''') AS text
    FROM rate_pages
),
rate_rows AS (
    SELECT page_id, fetched_at, rws, generate_subscripts(rws, 1) AS row_pos
    FROM (
        SELECT page_id, fetched_at,
               regexp_extract_all(
                   regexp_extract(text, '(?is)<table\b[^>]*\bclass\s*=\s*["'']?[^"''>]*\bliborTable\b[^>]*>.*?</table\s*>', 0),
                   '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS rws
        FROM rate_texts
    )
),
rate_cells AS (
    SELECT page_id, fetched_at, row_pos,
           list_transform(regexp_extract_all(rws[row_pos], '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1),
                          lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS cells
    FROM rate_rows WHERE row_pos >= 2
),
page_rates AS (
    SELECT page_id, fetched_at, row_pos,
           CAST(try_strptime(substr(cells[1], 1, 10), '%Y-%m-%d') AS DATE) AS rate_date,
           TRY_CAST(replace(cells[2], ',', '') AS DOUBLE) AS rate,
           TRY_CAST(replace(cells[3], ',', '') AS DOUBLE) AS change_bp,
           TRY_CAST(replace(regexp_replace(cells[4], '%\s*$', ''), ',', '') AS DOUBLE) AS change_pct
    FROM rate_cells
    WHERE try_strptime(substr(cells[1], 1, 10), '%Y-%m-%d') IS NOT NULL
)
"""

MERGED_RATES_CTE = PAGE_RATES_CTE + r""",
stored_rates AS (
    SELECT rate_date, any_value(rate) AS rate, any_value(change_bp) AS change_bp, any_value(change_pct) AS change_pct
    FROM interbank_rates GROUP BY rate_date
),
merged_rates AS (
    SELECT * FROM stored_rates
    UNION ALL
    SELECT rate_date, rate, change_bp, change_pct FROM (
        SELECT *, row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at, page_id, row_pos) AS rn
        FROM page_rates
    ) p
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_rates s WHERE s.rate_date = p.rate_date)
)
"""

PARSE_RATE_PAGES_SQL = f"WITH {PAGE_RATES_CTE} SELECT page_id, rate_date, rate, change_bp, change_pct FROM page_rates"

MERGED_RATES_SQL = f"WITH {MERGED_RATES_CTE} SELECT * FROM merged_rates"

RATE_MONTHLY_SUMMARY_SQL = f"""
WITH {MERGED_RATES_CTE}
SELECT CAST(year(rate_date) AS INTEGER) AS year, CAST(month(rate_date) AS INTEGER) AS month,
       count(*) AS n_days, avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM merged_rates WHERE rate IS NOT NULL AND NOT isnan(rate)
GROUP BY year(rate_date), month(rate_date)
"""

INDEX_ANNUAL_RETURNS_SQL = f"""
WITH {MERGED_QUOTES_CTE}
SELECT index_code, CAST(year(trade_date) AS INTEGER) AS year,
       arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close,
       arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS annual_return,
       count(*) AS n_days
FROM merged_quotes
WHERE close IS NOT NULL AND NOT isnan(close)
  AND index_code IN ('000001', '399001', '399006', '399005', '000300', '399905', '000016')
GROUP BY index_code, year(trade_date)
"""

INDEX_QUOTE_GAPS_SQL = f"""
WITH {MERGED_QUOTES_CTE},
trading_days AS (SELECT DISTINCT trade_date FROM merged_quotes WHERE index_code = '000001'),
spans AS (
    SELECT index_code, min(trade_date) AS lo, max(trade_date) AS hi
    FROM merged_quotes WHERE index_code <> '000001' GROUP BY index_code
)
SELECT s.index_code, t.trade_date
FROM spans s JOIN trading_days t ON t.trade_date > s.lo AND t.trade_date < s.hi
WHERE NOT EXISTS (
    SELECT 1 FROM merged_quotes q WHERE q.index_code = s.index_code AND q.trade_date = t.trade_date
)
"""

MARKET_PANEL_SQL = f"""
WITH {MERGED_QUOTES_CTE}, {MERGED_RATES_CTE.strip()},
calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2006-01-01', DATE '2016-10-31', INTERVAL 1 DAY)) AS DATE) AS date
),
closes AS (
    SELECT trade_date AS date,
           max(close) FILTER (WHERE index_code = '000001') AS sse,
           max(close) FILTER (WHERE index_code = '399001') AS szse,
           max(close) FILTER (WHERE index_code = '399006') AS chinext,
           max(close) FILTER (WHERE index_code = '399005') AS sme,
           max(close) FILTER (WHERE index_code = '000300') AS csi300,
           max(close) FILTER (WHERE index_code = '399905') AS csi500,
           max(close) FILTER (WHERE index_code = '000016') AS sse50
    FROM merged_quotes GROUP BY trade_date
)
SELECT c.date, q.sse, q.szse, q.chinext, q.sme, q.csi300, q.csi500, q.sse50, r.rate
FROM calendar c LEFT JOIN closes q ON q.date = c.date LEFT JOIN merged_rates r ON r.rate_date = c.date
"""

QUOTE_PAGE_CONFLICTS_SQL = f"""
WITH {MERGED_QUOTES_CTE},
compared AS (
    SELECT p.index_code, p.trade_date, p.page_id, k.close AS kept_close, p.close AS page_close,
           CAST((p.open IS DISTINCT FROM k.open) AS INTEGER) + CAST((p.high IS DISTINCT FROM k.high) AS INTEGER)
           + CAST((p.low IS DISTINCT FROM k.low) AS INTEGER) + CAST((p.close IS DISTINCT FROM k.close) AS INTEGER)
           + CAST((p.change IS DISTINCT FROM k.change) AS INTEGER)
           + CAST((p.change_pct IS DISTINCT FROM k.change_pct) AS INTEGER)
           + CAST((p.volume IS DISTINCT FROM k.volume) AS INTEGER)
           + CAST((p.turnover IS DISTINCT FROM k.turnover) AS INTEGER) AS fields_differing
    FROM page_quotes p JOIN merged_quotes k USING (index_code, trade_date)
)
SELECT * FROM compared WHERE fields_differing > 0
"""
