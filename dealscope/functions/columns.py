"""Column expressions for deal data: date parsing, classification, rounding, formatting.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Board names by ticker prefix: Shanghai main, Shenzhen main, ChiNext, SME, and the
# label for any other prefix.
BOARD_SH_MAIN = "上证主板"
BOARD_SZ_MAIN = "深证主板"
BOARD_CHINEXT = "创业板"
BOARD_SME = "中小板"
BOARD_OTHER = "error"
BOARDS = [BOARD_SH_MAIN, BOARD_SZ_MAIN, BOARD_CHINEXT, BOARD_SME, BOARD_OTHER]

# Short column names for boards in wide reports, in the order of BOARDS.
BOARD_COLUMNS = {
    BOARD_SH_MAIN: "sh_main",
    BOARD_SZ_MAIN: "sz_main",
    BOARD_CHINEXT: "chinext",
    BOARD_SME: "sme",
    BOARD_OTHER: "other",
}

# Benchmark index matched to each board; the other board has none.
BOARD_BENCHMARK = {
    BOARD_SH_MAIN: "sse",
    BOARD_SME: "sme",
    BOARD_CHINEXT: "chinext",
    BOARD_SZ_MAIN: "szse",
}

# Size buckets of proceeds (100 million yuan), upper bounds inclusive, and the label
# above the last bound.
SIZE_EDGES = [
    (5.0, "<5 亿"),
    (10.0, "5-10 亿"),
    (30.0, "10-30 亿"),
    (50.0, "30-50 亿"),
    (100.0, "50-100 亿"),
    (150.0, "100-150 亿"),
]
SIZE_TOP = ">150 亿"
SIZE_BUCKETS = [label for _, label in SIZE_EDGES] + [SIZE_TOP]

# Investor types searched for in the investors text, and the four classes they give.
INSTITUTIONS = "机构投资者"
MAJOR_HOLDER = "大股东"
CLASS_BOTH = "机构投资者,大股东"
CLASS_INSTITUTIONS = "机构投资者"
CLASS_MAJOR = "大股东"
CLASS_NEITHER = "无机构投资者及大股东"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons and means skip it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def parse_iso_date(c: Column | str) -> Column:
    """First ten characters as yyyy-MM-dd; anything unreadable is NULL."""
    return F.try_to_date(F.substring(col_(c), 1, 10), "yyyy-MM-dd")


def parse_compact_date(c: Column | str) -> Column:
    """yyyyMMdd text or integer to a date; NULL when unreadable."""
    return F.try_to_date(F.trim(col_(c).cast("string")), "yyyyMMdd")


def lockup_term(issue: Column | str, unlock: Column | str) -> Column:
    """Lock-up in whole years: days / 365, rounded. 365 is odd, so no ties occur."""
    return F.round(F.datediff(col_(unlock), col_(issue)) / F.lit(365.0)).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.try_divide(col_(num), col_(den))


def price_ratio(issue_price: Column | str, issue_close: Column | str) -> Column:
    """Issue price over the issue-day close; 0.8 means a 20% discount."""
    return safe_ratio(issue_price, issue_close)


def discount_return(ratio: Column | str) -> Column:
    """Return from buying at the discount: 1 / ratio - 1."""
    return safe_ratio(F.lit(1.0), ratio) - F.lit(1.0)


def board(code: Column | str) -> Column:
    """Board from the ticker prefix."""
    c = col_(code)
    return (
        F.when(c.startswith("60"), F.lit(BOARD_SH_MAIN))
        .when(c.startswith("000"), F.lit(BOARD_SZ_MAIN))
        .when(c.startswith("300"), F.lit(BOARD_CHINEXT))
        .when(c.startswith("001") | c.startswith("002"), F.lit(BOARD_SME))
        .when(c.isNotNull(), F.lit(BOARD_OTHER))
    )


def size_bucket(amount: Column | str) -> Column:
    """Size bucket of proceeds, upper bounds inclusive; NULL stays NULL."""
    a = col_(amount)
    expr = None
    for edge, label in SIZE_EDGES:
        expr = F.when(a <= edge, F.lit(label)) if expr is None else expr.when(a <= edge, F.lit(label))
    return expr.when(a.isNotNull(), F.lit(SIZE_TOP))


def investor_class(investors: Column | str) -> Column:
    """Four classes from whether institutions and the major holder take part."""
    s = col_(investors)
    inst = s.contains(INSTITUTIONS)
    major = s.contains(MAJOR_HOLDER)
    return (
        F.when(inst & major, F.lit(CLASS_BOTH))
        .when(inst, F.lit(CLASS_INSTITUTIONS))
        .when(major, F.lit(CLASS_MAJOR))
        .when(s.isNotNull(), F.lit(CLASS_NEITHER))
    )


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even on the double value, as NumPy does for floats.

    ``rint(x * 10**d) / 10**d`` matches NumPy's float rounding, where Spark's
    ``bround`` works on the decimal expansion and sometimes differs.
    """
    scale = float(10**digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def truncate_to_long(c: Column | str) -> Column:
    """Truncate toward zero to an integer."""
    return col_(c).cast("long")


def format_percent(c: Column | str) -> Column:
    """A fraction as text with two decimals and a percent sign; NULL stays NULL."""
    v = round_half_even(col_(c) * F.lit(100.0), 2)
    return F.when(v.isNotNull(), F.format_string("%.2f%%", v))


def year_label(c: Column | str) -> Column:
    """Year label such as 2016年."""
    return F.concat(col_(c).cast("string"), F.lit("年"))


def month_label(c: Column | str) -> Column:
    """Month label such as 3月."""
    return F.concat(col_(c).cast("string"), F.lit("月"))


def category_order(c: Column | str, labels: list[str]) -> Column:
    """Sort key for a fixed label order: the label's position, other labels (such as a total) and NULL last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), col_(c))
    return F.coalesce(F.when(pos > 0, pos), F.lit(len(labels) + 1))
