"""Declared schemas and readers for the stored input tables.

Each table is read with its schema declared, so no job depends on inference and
Parquet readers can prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _DT, _TS, _L, _I, _B = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
    T.LongType(),
    T.IntegerType(),
    T.BinaryType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OFFERING_TERMS = _schema(
    ("code", _S), ("name", _S), ("issue_price", _D), ("change_since_issue", _D),
    ("planned_amount", _D), ("amount", _D), ("purpose", _S), ("investors", _S),
    ("stated_discount_pct", _D), ("major_participates", _S), ("major_share_pct", _D),
    ("major_amount", _D), ("major_pay_method", _S), ("pricing_date_type", _S),
    ("issue_date", _S), ("listing_date", _S), ("unlock_date", _S), ("ownership", _S),
    ("industry_reg", _S), ("industry_vendor", _S),
)

OFFERING_EXECUTIONS = _schema(
    ("code", _S), ("amount", _D), ("issue_date", _S), ("offer_method", _S),
    ("issue_close", _D), ("latest_close", _D), ("pay_method", _S),
)

PRICE_FETCHES = _schema(
    ("fetch_id", _L), ("code", _S), ("trade_date", _DT), ("close", _D),
    ("close_fwd", _D), ("close_bwd", _D), ("fetched_at", _TS),
)

QUOTE_VALUES = ["open", "high", "low", "close", "change", "change_pct", "volume", "turnover"]

INDEX_QUOTES = _schema(("index_code", _S), ("trade_date", _DT), *[(c, _D) for c in QUOTE_VALUES])

QUOTE_PAGES = _schema(
    ("page_id", _L), ("index_code", _S), ("year", _I), ("quarter", _I),
    ("fetched_at", _TS), ("html", _S),
)

RATE_VALUES = ["rate", "change_bp", "change_pct"]

INTERBANK_RATES = _schema(("rate_date", _DT), *[(c, _D) for c in RATE_VALUES])

RATE_PAGES = _schema(("page_id", _L), ("page_no", _I), ("fetched_at", _TS), ("html", _B))

NAV_COLUMNS = ["nav", "nav_fwd"] + [
    f"{b}_nav" for b in ("sse", "szse", "chinext", "sme", "csi300", "csi500")
]

RELEASED_RETURNS = _schema(
    ("code", _S), ("amount", _D), ("issue_date", _DT), ("seq", _L), *[(c, _D) for c in NAV_COLUMNS],
)

SCHEMAS = {
    "offering_terms": OFFERING_TERMS,
    "offering_executions": OFFERING_EXECUTIONS,
    "price_fetches": PRICE_FETCHES,
    "index_quotes": INDEX_QUOTES,
    "quote_pages": QUOTE_PAGES,
    "interbank_rates": INTERBANK_RATES,
    "rate_pages": RATE_PAGES,
    "released_returns": RELEASED_RETURNS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The input tables of one folder, read lazily by name.

    With ``known_by``, vendor prices are those that had been fetched before that time, so a job can
    be run on the tables as they were then.
    """

    def __init__(self, spark: SparkSession, base_dir: str, known_by: dt.datetime | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.known_by = known_by

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            table = read_table(self.spark, self.base_dir, name)
            if name == "price_fetches" and self.known_by:
                return table.where(F.col("fetched_at") < F.lit(str(self.known_by)).cast("timestamp"))
            return table
        raise AttributeError(name)
