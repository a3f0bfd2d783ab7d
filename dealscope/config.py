"""Defaults shared by every job: valuation date, calendar, benchmark names, cohorts.

Every function takes these as keyword parameters; the values here are only
the defaults a user gets when they pass nothing.
"""

from __future__ import annotations

import datetime as _dt

# Valuation date: deals unlocking on or before it are released.
AS_OF = _dt.date(2016, 10, 31)

# First day of the daily benchmark calendar.
CALENDAR_START = _dt.date(2006, 1, 1)

# Benchmark name -> index code, for the six indices used to value deals.
BENCHMARKS = {
    "sse": "000001",
    "szse": "399001",
    "chinext": "399006",
    "sme": "399005",
    "csi300": "000300",
    "csi500": "399905",
}

# The seventh ingested index, used only in the market panel and index reports.
ALL_INDICES = {**BENCHMARKS, "sse50": "000016"}

BENCHMARK_NAMES = list(BENCHMARKS)

# Offer method of public offerings, which are not placements.
PUBLIC_OFFERING = "公开发行"

# Payment method labels: cash, assets, and the label given to a missing one.
PAY_CASH = "现金"
PAY_ASSETS = "资产"
PAY_UNKNOWN = "未知"

# Default cohort: one-year lock-up paid in cash.
DEFAULT_TERM = 1
DEFAULT_PAY_METHOD = PAY_CASH

# The four cohorts reported side by side: term x payment method.
FOUR_COHORTS = [(1, PAY_CASH), (1, PAY_ASSETS), (3, PAY_CASH), (3, PAY_ASSETS)]

# Lock-up terms that are valued.
VALUED_TERMS = (1, 3)

# Deal status labels.
RELEASED = "released"
LOCKED = "locked"
