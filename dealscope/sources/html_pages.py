"""Extract quote and rate rows from stored raw web pages, as Spark expressions.

Pages are rows of a table, so extraction runs on executors with built-in
regular-expression functions: a page's tables, a table's rows and a row's
cells come out as arrays, and ``posexplode`` turns rows into records. Flat
tables are covered; nested tables and spanning data cells are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.columns import nan_to_null, parse_compact_date, parse_iso_date
from dealscope.sources.tables import QUOTE_VALUES, RATE_VALUES

_TABLE = r"(?is)<table\b[^>]*>.*?</table\s*>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"
_LIBOR_TABLE = r"""(?is)<table\b[^>]*\bclass\s*=\s*["']?[^"'>]*\bliborTable\b[^>]*>.*?</table\s*>"""


def page_tables(html: Column) -> Column:
    """All <table> elements of a page, in document order."""
    return F.regexp_extract_all(html, F.lit(_TABLE), 0)


def table_rows(table: Column) -> Column:
    """Inner HTML of each <tr> of a table."""
    return F.regexp_extract_all(table, F.lit(_ROW), 1)


def row_cells(row: Column) -> Column:
    """Text of each <td> or <th> cell, tags stripped and trimmed."""
    cells = F.regexp_extract_all(row, F.lit(_CELL), 1)
    return F.transform(cells, lambda c: F.trim(F.regexp_replace(c, r"<[^>]*>", "")))


def cell_number(cells: Column, pos: int, strip_percent: bool = False) -> Column:
    """A cell as a double; '--', empty or unreadable text is NULL."""
    text = F.try_element_at(cells, F.lit(pos))
    if strip_percent:
        text = F.regexp_replace(text, r"%\s*$", "")
    text = F.regexp_replace(text, ",", "")
    return nan_to_null(text.try_cast("double"))


def decode_utf8_dropping_bad_bytes(data: Column) -> Column:
    """Binary to text as UTF-8, dropping bytes that are not valid UTF-8."""
    return F.regexp_replace(F.make_valid_utf8(data.cast("string")), "\ufffd", "")


def parse_quote_pages(pages: DataFrame) -> DataFrame:
    """Every daily quote row of each index-history page, as read.

    The data is the page's fourth table: a caption row, a header row, then one
    row per trading day with date as yyyyMMdd and eight numbers. Pages with
    fewer than four tables give no rows.
    """
    data_table = F.try_element_at(page_tables(F.col("html")), F.lit(4))
    rows = pages.select(
        "page_id", "index_code", "fetched_at",
        F.posexplode(table_rows(data_table)).alias("row_pos", "row_html"),
    ).where(F.col("row_pos") >= 2)
    cells = rows.select("page_id", "index_code", "fetched_at", "row_pos", row_cells(F.col("row_html")).alias("cells"))
    out = cells.select(
        "page_id", "index_code", "fetched_at", "row_pos",
        parse_compact_date(F.try_element_at(F.col("cells"), F.lit(1))).alias("trade_date"),
        *[cell_number(F.col("cells"), i + 2).alias(c) for i, c in enumerate(QUOTE_VALUES)],
    )
    return out.where(F.col("trade_date").isNotNull())


def parse_rate_pages(pages: DataFrame) -> DataFrame:
    """Every daily rate row of each rate page, as read.

    The page is decoded as UTF-8 with bad bytes dropped. The data is the first
    table of class liborTable; its first row is a header, then rows of date,
    rate, change in basis points and change in percent.
    """
    text = decode_utf8_dropping_bad_bytes(F.col("html"))
    table = F.regexp_extract(text, _LIBOR_TABLE, 0)
    rows = pages.select(
        "page_id", "fetched_at",
        F.posexplode(table_rows(F.when(table != "", table))).alias("row_pos", "row_html"),
    ).where(F.col("row_pos") >= 1)
    cells = rows.select("page_id", "fetched_at", "row_pos", row_cells(F.col("row_html")).alias("cells"))
    out = cells.select(
        "page_id", "fetched_at", "row_pos",
        parse_iso_date(F.try_element_at(F.col("cells"), F.lit(1))).alias("rate_date"),
        *[cell_number(F.col("cells"), i + 2, strip_percent=(c == "change_pct")).alias(c) for i, c in enumerate(RATE_VALUES)],
    )
    return out.where(F.col("rate_date").isNotNull())
