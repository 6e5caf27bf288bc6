"""Workbook decoding against hand-built archives whose cells are known exactly.

The archives below are made up for the test: a tiny export workbook with text, numeric identifiers, a date serial,
absent cells and a sheet that must be ignored, packed with the decoy members a real export carries.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from ledgerlens.sources import workbooks

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value!r}</v></c>'


def _sheet(rows: list[list]) -> str:
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            f'spreadsheetml/2006/main"><sheetData>{"".join(body)}</sheetData></worksheet>')


def _workbook(sheets: dict[str, list[list]]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   '</Relationships>')
        for i, rows in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet(rows))
    return buf.getvalue()


def _archive(book: bytes | None, decoy: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("summary/overview.XLSX", decoy)
        z.writestr("README.txt", "made-up export for a test")
        if book is not None:
            z.writestr("export/data.xlsx", book)
            z.writestr("previous/old.xlsx", decoy)
    return buf.getvalue()


SERIAL = 40157.58611111111  # 2009-12-10 14:04:00 as a day serial
SHEET_A = [HEADER,
           [500001, "85123A", "WHITE HEART ", 6, SERIAL, 2.55, 13085, "United Kingdom"],
           ["C500002", 22423, None, -2, SERIAL, 12.75, None, "\tFrance"],
           [None, "SHIP", "postage", None, None, None, 123456.5, None]]
SHEET_B = [HEADER, ["a500003", "ADJUST", "Adjust bad debt", 1, 40500.0, -11062.06, None, "EIRE"]]


@pytest.fixture(scope="module")
def archives(spark):
    decoy = _workbook({"Overview": [["x"]]})
    good = _archive(_workbook({"Notes": [["ignored"]], "Year 2009-2010": SHEET_A, "Year 2010-2011": SHEET_B}), decoy)
    rows = [("s3://bucket/a.zip", dt.datetime(2011, 12, 10), len(good), bytearray(good))]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_extract_takes_first_lowercase_member(archives):
    row = workbooks.extract_members(archives).collect()[0]
    assert row["member"] == "export/data.xlsx"
    assert zipfile.ZipFile(io.BytesIO(row["content"])).namelist()[0] == "xl/workbook.xml"


def test_archive_without_workbook_fails(spark):
    bad = _archive(None, _workbook({"Overview": [["x"]]}))
    df = spark.createDataFrame([("b.zip", bytearray(bad))], "path string, content binary")
    with pytest.raises(Exception, match="no member ending in"):
        workbooks.extract_members(df).collect()
    with pytest.raises(Exception, match="no member ending in"):
        workbooks.read_workbooks(df).collect()


def test_cells_decode_as_written(archives):
    rows = {(r["source_sheet"], r["row_number"]): r for r in workbooks.read_workbooks(archives).collect()}
    assert sorted(rows) == [("Year 2009-2010", 2), ("Year 2009-2010", 3), ("Year 2009-2010", 4),
                            ("Year 2010-2011", 2)]
    a = rows[("Year 2009-2010", 2)]
    assert (a["invoice"], a["stock_code"], a["description"], a["quantity"]) == ("500001", "85123A", "WHITE HEART ", 6)
    assert a["invoice_date"] == dt.datetime(2009, 12, 10, 14, 4)
    assert (a["price"], a["customer_id"], a["country"], a["source_file"]) == (2.55, "13085", "United Kingdom",
                                                                              "s3://bucket/a.zip")
    b = rows[("Year 2009-2010", 3)]
    assert (b["invoice"], b["stock_code"], b["description"], b["customer_id"], b["country"]) == (
        "C500002", "22423", None, None, "\tFrance")
    c = rows[("Year 2009-2010", 4)]
    assert (c["invoice"], c["quantity"], c["invoice_date"], c["price"], c["country"]) == (None, None, None, None, None)
    assert c["customer_id"] == "123456.5"
    d = rows[("Year 2010-2011", 2)]
    assert (d["invoice"], d["price"], d["invoice_date"]) == ("a500003", -11062.06, dt.datetime(2010, 11, 18))


def test_real_archive_rows_have_positions(spark, data_root):
    from ledgerlens.plans import ingest

    folder = f"{data_root}/sf0.001"
    rows = ingest.workbook_scan(spark, folder)
    assert rows.count() > 0
    assert rows.groupBy("source_file", "source_sheet", "row_number").count().where("count > 1").count() == 0
    assert {r[0] for r in rows.select("source_sheet").distinct().collect()} <= set(workbooks.YEAR_SHEETS)
    union = ingest.union_with_source(spark, folder)
    landed = spark.read.parquet(f"{folder}/invoice_lines.parquet").count()
    assert union.count() == landed + rows.count()


def test_first_of_equal_member_names_and_strict_cells():
    import io
    import warnings
    import zipfile

    import pytest

    from ledgerlens.sources import workbooks

    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.simplefilter("ignore")
        archive.writestr("a.xlsx", b"first")
        archive.writestr("a.xlsx", b"second")
    with zipfile.ZipFile(buffer) as archive:
        assert archive.read(workbooks.first_member(buffer.getvalue(), ".xlsx")) == b"first"
    for name, value in (("quantity", 1.5), ("quantity", "many"), ("price", "free"), ("invoice_date", "soon")):
        with pytest.raises(ValueError):
            workbooks._convert(name, value)


def test_sheets_are_read_without_a_tree(monkeypatch):
    """Cells of every kind, in pieces of a few bytes; the texts are made up for the test."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="str"><v>Description</v></c>'
            '<c r="AA1" t="inlineStr"><is><t>Price</t></is></c><c r="C1"><v>5</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="inlineStr"><is><r><t>red &amp; </t></r><r><t>blüe</t></r></is></c>'
            '<c r="AA2"><f>1+1</f><v>2.5</v></c><c r="C2" t="inlineStr"><is><t>not wanted</t></is></c></row>'
            '<row r="3"/>'
            '<row r="5"><c r="A5" t="b"><v>1</v></c><c r="B5" t="inlineStr"><is/></c><c r="AA5"><v/></c></row>'
            '<row r="6"><c r="A6" t="e"><v>#N/A</v></c><c r="B6" t="inlineStr"/><c r="AA6" s="1"/></row>'
            '<row r="5"><c r="A5" t="str"><v> </v></c></row>')
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("sheet.xml", f'<worksheet xmlns="{main}">\n<sheetData>{rows}</sheetData></worksheet>')
    monkeypatch.setattr(workbooks, "iterparse", None)
    for size in (3, 1000):
        monkeypatch.setattr(workbooks, "XML_BYTES", size)
        with zipfile.ZipFile(buffer) as book:
            found = list(workbooks.sheet_rows(book, "sheet.xml", ["Invoice", "C7"]))
        assert found == [
            (2, {"invoice": "C7", "description": "red & blüe", "price": 2.5}), (3, {}),
            (5, {"invoice": True, "description": "", "price": None}),
            (6, {"invoice": "#N/A", "description": None, "price": None}), (5, {"invoice": " "})]
