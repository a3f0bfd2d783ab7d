"""The workbook reader on small hand-built .xlsx files."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import types as T

from dealscope.sources import workbooks
from dealscope.sources.workbooks import read_workbooks, sheet_records, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("issue_date", T.StringType()),
])


def build_xlsx(rows_xml: str, shared: list[str]) -> bytes:
    """A one-sheet workbook whose sheet is named second in the package, with shared strings."""
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="a" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


# A title row, a header row with an extra column, then data rows: a numeric code
# cell, a gap (row 5 missing), a row with a missing amount, and a text amount.
ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" t="s"><v>3</v></c><c r="D2" t="s"><v>4</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>600001.SH</t></is></c><c r="C3"><v>12.5</v></c><c r="D3" t="s"><v>5</v></c></row>'
    '<row r="4"><c r="A4"><v>2</v></c><c r="C4"><v>3.25</v></c></row>'
    '<row r="6"><c r="A6" t="inlineStr"><is><t>000002.SZ</t></is></c><c r="B6" t="inlineStr"><is><t>x</t></is></c><c r="D6" t="inlineStr"><is><t>--</t></is></c></row>'
    '<row r="7"><c r="C7" t="inlineStr"><is><t>7.5</t></is></c></row>'
)
SHARED = ["增发实施", "code", "extra", "amount", "issue_date", "2015-03-02"]


def test_sheet_rows_places_cells_by_reference():
    rows = sheet_rows(build_xlsx(ROWS, SHARED))
    assert len(rows) == 7
    assert rows[4] == []
    assert rows[2] == ["600001.SH", None, 12.5, "2015-03-02"]


def test_header_on_second_row_is_found():
    frame = sheet_records(build_xlsx(ROWS, SHARED), SCHEMA)
    assert frame.to_dict("records") == [
        {"code": "600001.SH", "amount": 12.5, "issue_date": "2015-03-02"},
        {"code": "2", "amount": 3.25, "issue_date": None},
        {"code": "000002.SZ", "amount": None, "issue_date": "--"},
        {"code": None, "amount": 7.5, "issue_date": None},
    ]


def test_long_sheets_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_AT_ONCE", 3)
    many = "".join(f'<row r="{i}"><c r="C{i}"><v>{i}</v></c></row>' for i in range(8, 5000))
    data = build_xlsx(ROWS + many, SHARED)
    parts = [len(frame) for frame in workbooks.iter_records(data, SCHEMA)]
    assert max(parts) == 3 and sum(parts) == 4 + 4992
    assert sheet_records(data, SCHEMA)["amount"].tolist()[-1] == 4999.0


def test_read_workbooks_on_spark(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"book{i}.xlsx").write_bytes(build_xlsx(ROWS, SHARED))
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(tmp_path), SCHEMA, header_row=1)
    assert df.columns == ["code", "amount", "issue_date", "source_file"]
    assert df.count() == 12
    assert df.where("amount = 12.5").select("source_file").distinct().count() == 3
