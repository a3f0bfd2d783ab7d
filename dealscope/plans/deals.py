"""The deal master: placements from the two offering sheets, joined and typed.

Each sheet row that repeats exactly counts once. Public offerings are dropped
from the execution sheet (a missing offer method is kept). The sheets join on
code, amount and issue date with NULL matching NULL, so a deal whose amount or
date is missing on both sheets still joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import columns as C
from dealscope.plans.shared import reuse
from dealscope.session import new_store_dir
from dealscope.sources import store
from dealscope.sources.tables import Tables

DEAL_KEY = ["code", "amount", "issue_date"]

DEAL_COLUMNS = [
    "code", "amount", "issue_date", "unlock_date", "name", "year", "month", "term",
    "issue_price", "issue_close", "price_ratio", "pay_method", "purpose", "investors",
    "ownership", "industry_reg", "industry_vendor",
]


def _terms(terms: DataFrame) -> DataFrame:
    return terms.distinct().select(
        "code", C.nan_to_null("amount").alias("amount"),
        C.parse_iso_date("issue_date").alias("issue_date"),
        C.parse_iso_date("unlock_date").alias("unlock_date"),
        "name", C.nan_to_null("issue_price").alias("issue_price"),
        "purpose", "investors", "ownership", "industry_reg", "industry_vendor",
    )


def _executions(executions: DataFrame) -> DataFrame:
    placements = executions.distinct().where(~F.col("offer_method").eqNullSafe(F.lit(config.PUBLIC_OFFERING)))
    return placements.select(
        "code", C.nan_to_null("amount").alias("amount"),
        C.parse_iso_date("issue_date").alias("issue_date"),
        C.nan_to_null("issue_close").alias("issue_close"),
        "pay_method",
    )


def build_deals(terms: DataFrame, executions: DataFrame) -> DataFrame:
    """Join the sheets into deals with year, month, term, price ratio and payment method."""
    t = _terms(terms).alias("t")
    e = _executions(executions).alias("e")
    cond = store.null_safe_key(t, e, DEAL_KEY)
    joined = t.join(e, cond, "inner")
    return joined.select(
        F.col("t.code").alias("code"),
        F.col("t.amount").alias("amount"),
        F.col("t.issue_date").alias("issue_date"),
        F.col("t.unlock_date").alias("unlock_date"),
        F.col("t.name").alias("name"),
        F.year("t.issue_date").alias("year"),
        F.month("t.issue_date").alias("month"),
        C.lockup_term("t.issue_date", "t.unlock_date").alias("term"),
        F.col("t.issue_price").alias("issue_price"),
        F.col("e.issue_close").alias("issue_close"),
        C.price_ratio("t.issue_price", "e.issue_close").alias("price_ratio"),
        F.coalesce(F.col("e.pay_method"), F.lit(config.PAY_UNKNOWN)).alias("pay_method"),
        *[F.col(f"t.{c}").alias(c) for c in ("purpose", "investors", "ownership", "industry_reg", "industry_vendor")],
    )


def deals_of(tables: Tables) -> DataFrame:
    return build_deals(tables.offering_terms, tables.offering_executions)


def valued_deals(tables: Tables, terms: tuple[int, ...] = config.VALUED_TERMS) -> DataFrame:
    """Deals with a one- or three-year lock-up, the ones that are valued, materialized once per session.

    Valuation plans use the deals several times (the deal rows and each set of
    price probes); reading the stored rows keeps the sheet join from being
    recomputed for each use.
    """
    return reuse(
        tables.spark, ("valued_deals", tables.base_dir, tuple(terms)),
        lambda: deals_of(tables).where(F.col("term").isin(list(terms))),
    )


def deal_master(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the deal master and overwrite the stored deal table with it; return the stored rows."""
    store_dir = store_dir or new_store_dir(spark, "deals")
    return store.overwrite_table(deals_of(Tables(spark, base_dir)), store.join_path(store_dir, "deals"))


def offering_reconciliation(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct sheet rows that never become deals, each with the reason, written for review.

    reason is 'public' for public offerings, 'bad_date' when the issue date text
    is present but unreadable, else 'unmatched'.
    """
    tables = Tables(spark, base_dir)
    raw_t = tables.offering_terms.distinct()
    raw_e = tables.offering_executions.distinct()
    t = raw_t.select("code", "amount", F.col("issue_date").alias("issue_date_text"),
                     C.nan_to_null("amount").alias("k_amount"), C.parse_iso_date("issue_date").alias("k_date"))
    e = raw_e.select("code", "amount", F.col("issue_date").alias("issue_date_text"), "offer_method",
                     C.nan_to_null("amount").alias("k_amount"), C.parse_iso_date("issue_date").alias("k_date"))
    e_place = e.where(~F.col("offer_method").eqNullSafe(F.lit(config.PUBLIC_OFFERING)))

    def key_cond(a: DataFrame, b: DataFrame):
        return a["code"].eqNullSafe(b["code"]) & a["k_amount"].eqNullSafe(b["k_amount"]) & a["k_date"].eqNullSafe(b["k_date"])

    ek = e_place.select("code", "k_amount", "k_date").distinct()
    tk = t.select("code", "k_amount", "k_date").distinct()
    t_bad = t.join(ek, key_cond(t, ek), "left_anti").withColumn("sheet", F.lit("terms")).withColumn("offer_method", F.lit(None).cast("string"))
    e_bad = e.join(tk, key_cond(e, tk), "left_anti")
    e_bad = e_bad.unionByName(e.where(F.col("offer_method") == F.lit(config.PUBLIC_OFFERING)).join(tk, key_cond(e, tk), "left_semi"))
    e_bad = e_bad.withColumn("sheet", F.lit("executions"))
    rows = t_bad.unionByName(e_bad.select(*t_bad.columns))
    reason = (
        F.when(F.col("offer_method") == F.lit(config.PUBLIC_OFFERING), F.lit("public"))
        .when(F.col("issue_date_text").isNotNull() & F.col("k_date").isNull(), F.lit("bad_date"))
        .otherwise(F.lit("unmatched"))
    )
    out = rows.select("sheet", "code", "amount", "issue_date_text", reason.alias("reason"))
    store_dir = store_dir or new_store_dir(spark, "quarantine")
    return store.overwrite_table(out, store.join_path(store_dir, "offering_quarantine"))


def recover_pairs(terms: DataFrame, executions: DataFrame) -> DataFrame:
    """Deals whose sheet rows don't join because exactly one of them lacks a readable issue date.

    Rows that join in full are left out first. The rest pair up on code and amount. A pair is ``sure`` if neither
    row is in another one, which follows from how many rows of either sheet, with and without a date, share a key.
    """
    t, e = _terms(terms), _executions(executions)
    t_keys, e_keys = (rows.select(*DEAL_KEY).distinct() for rows in (t, e))
    t = t.join(e_keys, store.null_safe_key(t, e_keys, DEAL_KEY), "left_anti")
    e = e.join(t_keys, store.null_safe_key(e, t_keys, DEAL_KEY), "left_anti")

    def in_key(rows: DataFrame, sheet: str) -> DataFrame:
        """Rows of each key with and without a date."""
        return rows.where("amount is not null").groupBy("code", "amount").agg(
            F.count("issue_date").alias(f"{sheet}_dated"), F.count_if(F.col("issue_date").isNull()).alias(f"{sheet}_undated")
        )

    rivals = in_key(t, "terms").join(in_key(e, "executions"), ["code", "amount"])
    e = e.withColumnRenamed("issue_date", "e_issue_date")
    pairs = t.join(e, ["code", "amount"]).where(F.col("issue_date").isNull() != F.col("e_issue_date").isNull()).join(rivals, ["code", "amount"])
    no_terms_date = F.col("issue_date").isNull()
    sure = F.when(no_terms_date, (F.col("terms_undated") == 1) & (F.col("executions_dated") == 1)).otherwise(
        (F.col("terms_dated") == 1) & (F.col("executions_undated") == 1)
    )
    issued = F.coalesce("issue_date", "e_issue_date")
    return pairs.select(
        "code", "amount", issued.alias("issue_date"), "unlock_date",
        C.lockup_term(issued, "unlock_date").alias("term"),
        C.price_ratio("issue_price", "issue_close").alias("price_ratio"),
        F.coalesce("pay_method", F.lit(config.PAY_UNKNOWN)).alias("pay_method"),
        F.when(no_terms_date, "terms").otherwise("executions").alias("missing_in"),
        sure.alias("sure"),
    )


def recover_unmatched_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placements that the join of the two sheets loses because one sheet lacks the issue date."""
    tables = Tables(spark, base_dir)
    return recover_pairs(tables.offering_terms, tables.offering_executions)


def term_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals and proceeds by rounded lock-up term over all terms, NULL term as its own row."""
    d = deals_of(Tables(spark, base_dir))
    days = F.datediff("unlock_date", "issue_date")
    return d.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.sum("amount").alias("total_amount"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def distinct_issuers_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per issue year: exact deal count and approximate distinct issuers (HyperLogLog++)."""
    d = deals_of(Tables(spark, base_dir)).where(F.col("year").isNotNull())
    return d.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.approx_count_distinct("code", rsd=rsd).alias("n_issuers"),
    )


# ---------------------------------------------------------------- the results as SQL
#
# DuckDB statements over the input tables, registered as views under their
# names, that state what the jobs above return. Tests compare the jobs with
# them. ``DEALS_CTE`` is the deal master as a common table expression.

DEALS_CTE = """
terms_rows AS (SELECT DISTINCT * FROM offering_terms),
exec_rows AS (
    SELECT DISTINCT * FROM offering_executions
    WHERE offer_method IS DISTINCT FROM '公开发行'
),
t AS (
    SELECT code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           TRY_CAST(try_strptime(substr(issue_date, 1, 10), '%Y-%m-%d') AS DATE) AS issue_date,
           TRY_CAST(try_strptime(substr(unlock_date, 1, 10), '%Y-%m-%d') AS DATE) AS unlock_date,
           name, CASE WHEN isnan(issue_price) THEN NULL ELSE issue_price END AS issue_price,
           purpose, investors, ownership, industry_reg, industry_vendor
    FROM terms_rows
),
e AS (
    SELECT code, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           TRY_CAST(try_strptime(substr(issue_date, 1, 10), '%Y-%m-%d') AS DATE) AS issue_date,
           CASE WHEN isnan(issue_close) THEN NULL ELSE issue_close END AS issue_close, pay_method
    FROM exec_rows
),
deals AS (
    SELECT t.code, t.amount, t.issue_date, t.unlock_date, t.name,
           CAST(year(t.issue_date) AS INTEGER) AS year, CAST(month(t.issue_date) AS INTEGER) AS month,
           CAST(round((t.unlock_date - t.issue_date) / 365.0) AS INTEGER) AS term,
           t.issue_price, e.issue_close,
           CASE WHEN e.issue_close = 0 THEN NULL ELSE t.issue_price / e.issue_close END AS price_ratio,
           coalesce(e.pay_method, '未知') AS pay_method,
           t.purpose, t.investors, t.ownership, t.industry_reg, t.industry_vendor
    FROM t JOIN e
      ON t.code IS NOT DISTINCT FROM e.code
     AND t.amount IS NOT DISTINCT FROM e.amount
     AND t.issue_date IS NOT DISTINCT FROM e.issue_date
)
"""

DEAL_MASTER_SQL = f"WITH {DEALS_CTE} SELECT * FROM deals"

# Board by ticker prefix, as a SQL expression over a column named code.
BOARD_SQL = """CASE WHEN code LIKE '60%' THEN '上证主板' WHEN code LIKE '000%' THEN '深证主板'
     WHEN code LIKE '300%' THEN '创业板' WHEN code LIKE '001%' OR code LIKE '002%' THEN '中小板'
     ELSE 'error' END"""

TERM_DISTRIBUTION_SQL = f"""
WITH {DEALS_CTE}
SELECT term, count(*) AS n_deals, sum(amount) AS total_amount,
       CAST(min(unlock_date - issue_date) AS INTEGER) AS min_days,
       CAST(max(unlock_date - issue_date) AS INTEGER) AS max_days
FROM deals GROUP BY term
"""

OFFERING_RECONCILIATION_SQL = f"""
WITH {DEALS_CTE},
all_exec AS (SELECT DISTINCT * FROM offering_executions),
placement_keys AS (SELECT DISTINCT code, amount, issue_date FROM e),
terms_keys AS (SELECT DISTINCT code, amount, issue_date FROM t),
sheet_rows AS (
    SELECT 'terms' AS sheet, code, amount, issue_date AS issue_date_text, NULL AS offer_method,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS k_amount,
           TRY_CAST(try_strptime(substr(issue_date, 1, 10), '%Y-%m-%d') AS DATE) AS k_date
    FROM terms_rows
    UNION ALL
    SELECT 'executions', code, amount, issue_date, offer_method,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END,
           TRY_CAST(try_strptime(substr(issue_date, 1, 10), '%Y-%m-%d') AS DATE)
    FROM all_exec
)
SELECT sheet, code, amount, issue_date_text,
       CASE WHEN offer_method = '公开发行' THEN 'public'
            WHEN issue_date_text IS NOT NULL AND k_date IS NULL THEN 'bad_date' ELSE 'unmatched' END AS reason
FROM sheet_rows r
WHERE (sheet = 'terms' AND NOT EXISTS (
          SELECT 1 FROM placement_keys k WHERE k.code IS NOT DISTINCT FROM r.code
             AND k.amount IS NOT DISTINCT FROM r.k_amount AND k.issue_date IS NOT DISTINCT FROM r.k_date))
   OR (sheet = 'executions' AND (offer_method = '公开发行' OR NOT EXISTS (
          SELECT 1 FROM terms_keys k WHERE k.code IS NOT DISTINCT FROM r.code
             AND k.amount IS NOT DISTINCT FROM r.k_amount AND k.issue_date IS NOT DISTINCT FROM r.k_date)))
"""

RECOVER_UNMATCHED_DEALS_SQL = f"""
WITH {DEALS_CTE},
lone_terms AS (
    SELECT row_number() OVER () AS t_id, * FROM t WHERE NOT EXISTS (
        SELECT 1 FROM e WHERE e.code = t.code AND e.amount IS NOT DISTINCT FROM t.amount AND e.issue_date IS NOT DISTINCT FROM t.issue_date)
),
lone_executions AS (
    SELECT row_number() OVER () AS e_id, * FROM e WHERE NOT EXISTS (
        SELECT 1 FROM t WHERE e.code = t.code AND e.amount IS NOT DISTINCT FROM t.amount AND e.issue_date IS NOT DISTINCT FROM t.issue_date)
),
pairs AS (
    SELECT t.code, t.amount, coalesce(t.issue_date, e.issue_date) AS issue_date, t.unlock_date, t.issue_price, e.issue_close,
           e.pay_method, t.issue_date IS NULL AS no_terms_date,
           count(*) OVER (PARTITION BY t_id) = 1 AND count(*) OVER (PARTITION BY e_id) = 1 AS sure
    FROM lone_terms t JOIN lone_executions e
      ON t.code = e.code AND t.amount = e.amount AND (t.issue_date IS NULL) <> (e.issue_date IS NULL)
)
SELECT code, amount, issue_date, unlock_date, CAST(round((unlock_date - issue_date) / 365.0) AS INTEGER) AS term,
       CASE WHEN issue_close = 0 THEN NULL ELSE issue_price / issue_close END AS price_ratio, coalesce(pay_method, '未知') AS pay_method,
       CASE WHEN no_terms_date THEN 'terms' ELSE 'executions' END AS missing_in, sure
FROM pairs
"""
