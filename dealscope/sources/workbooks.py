"""Read spreadsheet workbooks (.xlsx) into DataFrames with a declared schema.

Deal sheets arrive as workbooks. Spark lists the files with the ``binaryFile``
source, so each task opens its own workbooks; nothing passes through the
driver. A workbook is a zip of XML parts: the first sheet named in
``xl/workbook.xml``, its shared strings, and the cells of each row. The header
is the first or second row (sheets often carry a title row above it); columns
are matched to the schema by header text, and each value is converted to the
schema's type. Cells a row lacks are NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import batched, chain, islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
#: Rows of a sheet that are turned into columns at a time.
ROWS_AT_ONCE = 10_000
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = next(book.iter(f"{_MAIN}sheet"))
        rid = first.get(f"{_REL}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    except (KeyError, StopIteration):
        pass
    return "xl/worksheets/sheet1.xml"


def iter_rows(data: bytes) -> Iterator[list[str | float | bool | None]]:
    """The cell values of a workbook's first sheet, row by row, gaps as None. Only the row at hand is held as XML."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        with z.open(_first_sheet_path(z)) as sheet:
            table, n = None, 0
            for event, row in ElementTree.iterparse(sheet, events=("start", "end")):
                if event == "start" and row.tag == f"{_MAIN}sheetData":
                    table = row
                if event == "start" or row.tag != f"{_MAIN}row":
                    continue
                values = _row_values(row, shared)
                for _ in range(n, int(row.get("r")) - 1 if row.get("r") else n):
                    n += 1
                    yield []
                n += 1
                yield [values.get(i) for i in range(max(values) + 1 if values else 0)]
                table.clear()


def _row_values(row: ElementTree.Element, shared: list[str]) -> dict[int, str | float | bool]:
    """The values of a row's cells by column."""
    values: dict[int, str | float | bool] = {}
    for pos, cell in enumerate(row.iter(f"{_MAIN}c")):
        ref = cell.get("r")
        col = _column_index(ref) if ref else pos
        kind = cell.get("t", "n")
        v = cell.find(f"{_MAIN}v")
        if kind == "inlineStr":
            values[col] = _text(cell)
        elif v is None or v.text is None:
            continue
        elif kind == "s":
            values[col] = shared[int(v.text)]
        elif kind == "b":
            values[col] = v.text == "1"
        elif kind in ("str", "e"):
            values[col] = v.text
        else:
            values[col] = float(v.text)
    return values


def sheet_rows(data: bytes) -> list[list[str | float | bool | None]]:
    """All rows of ``iter_rows``, for sheets that fit in memory."""
    return list(iter_rows(data))


def _convert(value, dtype: T.DataType):
    if value is None or value == "":
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        return str(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        try:
            return int(float(value))
        except (TypeError, ValueError):
            return None
    return value


def find_header_row(rows: list[list], names: list[str]) -> int:
    """0 or 1: whichever of the first two rows names more schema columns (the first on a tie)."""
    def hits(i: int) -> int:
        return sum(1 for h in rows[i] if h is not None and str(h).strip() in names) if i < len(rows) else -1
    return 1 if hits(1) > hits(0) else 0


def iter_records(data: bytes, schema: T.StructType, header_row: int | None = None) -> Iterator[pd.DataFrame]:
    """A workbook's first sheet as frames of the schema's columns, of at most ``ROWS_AT_ONCE`` rows each.

    The header is row ``header_row`` (0-based), or found among the first two
    rows when it is None.
    """
    rows = iter_rows(data)
    names = [f.name for f in schema.fields]
    top = list(islice(rows, 2))
    if header_row is None:
        header_row = find_header_row(top, names)
    if len(top) <= header_row:
        return
    header = [None if h is None else str(h).strip() for h in top[header_row]]
    where = {n: header.index(n) for n in names if n in header}
    body = (r for r in chain(top[header_row + 1:], rows) if any(v is not None and v != "" for v in r))
    for some in batched(body, ROWS_AT_ONCE):
        out = {}
        for f in schema.fields:
            i = where.get(f.name)
            values = [_convert(r[i] if i is not None and i < len(r) else None, f.dataType) for r in some]
            # Object columns keep None, which Arrow writes as NULL; a float column would turn it into NaN.
            out[f.name] = pd.Series(values, dtype=object)
        yield pd.DataFrame(out, columns=names)


def sheet_records(data: bytes, schema: T.StructType, header_row: int | None = None) -> pd.DataFrame:
    """All frames of ``iter_records`` in one, for sheets that fit in memory."""
    empty = pd.DataFrame({f.name: pd.Series([], dtype=object) for f in schema.fields})
    return pd.concat([*iter_records(data, schema, header_row)] or [empty], ignore_index=True)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, header_row: int | None = None) -> DataFrame:
    """Read every workbook under ``path`` (a file, folder or glob) into one DataFrame of ``schema``.

    ``header_row`` is 0 when the header is the first row, 1 when a title row
    sits above it, and None to find it per workbook. A ``source_file`` column
    names each row's workbook.
    """
    out_schema = T.StructType([*schema.fields, T.StructField("source_file", T.StringType())])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for frame in iter_records(bytes(content), schema, header_row):
                    frame["source_file"] = file_path
                    yield frame

    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    # A task holds at most one file partition's workbooks (spark.sql.files.maxPartitionBytes).
    return files.mapInPandas(parse, out_schema).select(*[F.col(f.name) for f in out_schema.fields])
