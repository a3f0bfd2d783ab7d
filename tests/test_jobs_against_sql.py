"""Each job against a DuckDB statement of what it returns, on sf0.01 and on the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from dealscope.plans import attribution, deals, market, mart, portfolio, prices, reports, valuation
from dealscope.plans.shared import forget

INPUTS = [
    "offering_terms", "offering_executions", "price_fetches", "index_quotes",
    "quote_pages", "interbank_rates", "rate_pages", "released_returns",
]

CASES = {
    "deal_master": (deals.deal_master, deals.DEAL_MASTER_SQL),
    "term_distribution": (deals.term_distribution, deals.TERM_DISTRIBUTION_SQL),
    "stock_price_history": (prices.stock_price_history, prices.STOCK_PRICE_HISTORY_SQL),
    "parse_quote_pages": (market.parse_quote_pages, market.PARSE_QUOTE_PAGES_SQL),
    "ingest_index_quotes": (market.ingest_index_quotes, market.MERGED_QUOTES_SQL),
    "benchmark_panel": (market.benchmark_panel, market.BENCHMARK_PANEL_SQL),
    "deal_returns": (valuation.deal_returns, valuation.DEAL_RETURNS_SQL),
    "deal_mart": (mart.deal_mart, mart.DEAL_MART_SQL),
    "deal_status_summary": (mart.deal_status_summary, mart.DEAL_STATUS_SUMMARY_SQL),
    "return_summary": (reports.return_summary, reports.RETURN_SUMMARY_SQL),
    "labelled_issuance_report": (reports.labelled_issuance_report, reports.LABELLED_ISSUANCE_SQL),
    "issuance_summary": (reports.issuance_summary, reports.ISSUANCE_SUMMARY_SQL),
    "amount_by_year_board": (reports.amount_by_year_board, reports.AMOUNT_BY_YEAR_BOARD_SQL),
    "nav_by_year_board": (reports.nav_by_year_board, reports.NAV_BY_YEAR_BOARD_SQL),
    "pending_deals": (valuation.pending_deals, valuation.PENDING_DEALS_SQL),
    "locked_returns": (valuation.locked_returns, valuation.LOCKED_RETURNS_SQL),
    "all_returns": (valuation.all_returns, valuation.ALL_RETURNS_SQL),
    "asof_issue_levels": (valuation.asof_issue_levels, valuation.ASOF_ISSUE_LEVELS_SQL),
    "return_summary_by_board": (reports.return_summary_by_board, reports.RETURN_SUMMARY_BY_BOARD_SQL),
    "issuer_placements": (reports.issuer_placements, reports.ISSUER_PLACEMENTS_SQL),
    "excess_return_summary": (reports.excess_return_summary, reports.EXCESS_RETURN_SUMMARY_SQL),
    "unlock_calendar": (reports.unlock_calendar, reports.UNLOCK_CALENDAR_SQL),
    "parse_rate_pages": (market.parse_rate_pages, market.PARSE_RATE_PAGES_SQL),
    "ingest_interbank_rates": (market.ingest_interbank_rates, market.MERGED_RATES_SQL),
    "rate_monthly_summary": (market.rate_monthly_summary, market.RATE_MONTHLY_SUMMARY_SQL),
    "index_annual_returns": (market.index_annual_returns, market.INDEX_ANNUAL_RETURNS_SQL),
    "index_quote_gaps": (market.index_quote_gaps, market.INDEX_QUOTE_GAPS_SQL),
    "market_panel": (market.market_panel, market.MARKET_PANEL_SQL),
    "quote_page_conflicts": (market.quote_page_conflicts, market.QUOTE_PAGE_CONFLICTS_SQL),
    "yearly_overview": (reports.yearly_overview, reports.YEARLY_OVERVIEW_SQL),
    "year_comparison": (reports.year_comparison, reports.YEAR_COMPARISON_SQL),
    "dense_year_grid": (reports.dense_year_grid, reports.DENSE_YEAR_GRID_SQL),
    "category_domain": (reports.category_domain, reports.CATEGORY_DOMAIN_SQL),
    "issuance_by_size_with_total": (reports.issuance_by_size_with_total, reports.ISSUANCE_BY_SIZE_WITH_TOTAL_SQL),
    "cohort_crosstab": (reports.cohort_crosstab, reports.COHORT_CROSSTAB_SQL),
    "nav_bounds": (reports.nav_bounds, reports.NAV_BOUNDS_SQL),
    "rolling_ratio": (reports.rolling_ratio, reports.ROLLING_RATIO_SQL),
    "board_benchmark": (reports.board_benchmark, reports.BOARD_BENCHMARK_SQL),
    "price_overlap_profile": (prices.price_overlap_profile, prices.PRICE_OVERLAP_PROFILE_SQL),
    "deal_paths": (valuation.deal_paths, valuation.DEAL_PATHS_SQL),
    "deal_drawdown": (valuation.deal_drawdown, valuation.DEAL_DRAWDOWN_SQL),
    "cohort_daily_nav": (valuation.cohort_daily_nav, valuation.COHORT_DAILY_NAV_SQL),
    "holding_window": (valuation.holding_window, valuation.HOLDING_WINDOW_SQL),
    "price_coverage_check": (valuation.price_coverage_check, valuation.PRICE_COVERAGE_CHECK_SQL),
    "unvalued_deals": (valuation.unvalued_deals, valuation.UNVALUED_DEALS_SQL),
    "stored_result_drift": (valuation.stored_result_drift, valuation.STORED_RESULT_DRIFT_SQL),
    "return_summary_by_investor_class": (reports.return_summary_by_investor_class, reports.RETURN_SUMMARY_BY_INVESTOR_CLASS_SQL),
    "return_summary_by_size_bucket": (reports.return_summary_by_size_bucket, reports.RETURN_SUMMARY_BY_SIZE_BUCKET_SQL),
    "returns_by_discount_bin": (reports.returns_by_discount_bin, reports.RETURNS_BY_DISCOUNT_BIN_SQL),
    "return_features": (attribution.return_features, attribution.RETURN_FEATURES_SQL),
    "return_summary_text": (reports.return_summary_text, reports.RETURN_SUMMARY_TEXT_SQL),
    "industry_ranking": (reports.industry_ranking, reports.INDUSTRY_RANKING_SQL),
    "industry_by_cohort": (reports.industry_by_cohort, reports.INDUSTRY_BY_COHORT_SQL),
    "monthly_by_purpose": (reports.monthly_by_purpose, reports.MONTHLY_BY_PURPOSE_SQL),
    "board_report_transposed": (reports.board_report_transposed, reports.BOARD_REPORT_TRANSPOSED_SQL),
    "discount_distribution": (reports.discount_distribution, reports.DISCOUNT_DISTRIBUTION_SQL),
    "return_distribution": (reports.return_distribution, reports.RETURN_DISTRIBUTION_SQL),
    "one_hot_features": (attribution.one_hot_features, attribution.ONE_HOT_FEATURES_SQL),
    "standardize_features": (attribution.standardize_features, attribution.STANDARDIZE_FEATURES_SQL),
    "offering_reconciliation": (deals.offering_reconciliation, deals.OFFERING_RECONCILIATION_SQL),
    "refresh_returns": (valuation.refresh_returns, valuation.REFRESH_RETURNS_SQL),
    "deal_excess_paths": (valuation.deal_excess_paths, valuation.DEAL_EXCESS_PATHS_SQL),
    "recover_unmatched_deals": (deals.recover_unmatched_deals, deals.RECOVER_UNMATCHED_DEALS_SQL),
    "refresh_returns_twice": (valuation.refresh_returns_twice, valuation.REFRESH_RETURNS_TWICE_SQL),
    "deal_paths_csv_layout": (valuation.deal_paths_csv_layout, valuation.DEAL_PATHS_CSV_LAYOUT_SQL),
    "placement_fund_index": (portfolio.placement_fund_index, portfolio.PLACEMENT_FUND_INDEX_SQL),
    "lockup_overhang": (portfolio.lockup_overhang, portfolio.LOCKUP_OVERHANG_SQL),
}


def run_sql(base_dir: str, sql: str):
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(got, want, cols):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)), (c, g, w)
            else:
                assert a == b, (c, g, w)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_its_sql(spark, data_root, folder, name):
    base_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    forget()
    df = job(spark, base_dir)
    cols, want = run_sql(base_dir, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], want, cols)
