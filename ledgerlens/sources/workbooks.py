"""Zip archives of exported workbooks, decoded on the executors.

Spark has no spreadsheet source, so the two steps that touch file formats run as Arrow-batched Python on the
executors; everything before and after them is plain DataFrame work:

* :func:`extract_members` takes, from every archive row, the first member whose name ends in a suffix (case
  sensitive) and returns its bytes. An archive without one fails the job.
* :func:`read_workbooks` pairs every archive with every wanted sheet, spreads the (archive, sheet) pairs over tasks
  by a repartition, and streams each sheet's XML without building its tree, emitting Arrow batches of bounded size. A sheet
  is one compressed stream and cannot be split, so parallelism comes from files and sheets, and memory per task is
  one archive plus one batch of rows, however long the sheet is.

Cells are read as the export writes them: inline or shared strings, numbers, and day serials of the 1900 date system
(days since 1899-12-30) for dates. Absent cells are null.
"""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import XMLParser, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The export's header row, in order, and the column each header becomes.
HEADERS = [("Invoice", "invoice"), ("StockCode", "stock_code"), ("Description", "description"),
           ("Quantity", "quantity"), ("InvoiceDate", "invoice_date"), ("Price", "price"),
           ("Customer ID", "customer_id"), ("Country", "country")]
TEXT_COLUMNS = {"invoice", "stock_code", "description", "customer_id", "country"}
YEAR_SHEETS = ("Year 2009-2010", "Year 2010-2011")

MEMBER_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
                              T.StructField("content", T.BinaryType())])
ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_sheet", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])
_ARROW_ROWS = pa.schema([
    ("source_file", pa.string()), ("source_sheet", pa.string()), ("row_number", pa.int64()),
    ("invoice", pa.string()), ("stock_code", pa.string()), ("description", pa.string()),
    ("quantity", pa.int64()), ("invoice_date", pa.timestamp("us")), ("price", pa.float64()),
    ("customer_id", pa.string()), ("country", pa.string()),
])
BATCH_ROWS = 8192
XML_BYTES = 65536  # read at once from a sheet

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{_MAIN}{name}" for name in ("row", "c", "v", "is", "t"))
_DAY_ZERO_SECONDS = -2209161600  # 1899-12-30T00:00:00 as Unix seconds


class MissingWorkbook(ValueError):
    """An archive holds no member with the wanted suffix, or its workbook lacks a wanted sheet."""


def first_member(archive: bytes, suffix: str) -> zipfile.ZipInfo:
    """The first entry, in the archive's directory order, whose name ends in ``suffix``; a later entry may repeat its name."""
    with zipfile.ZipFile(io.BytesIO(archive)) as z:
        for info in z.infolist():
            if info.filename.endswith(suffix):
                return info
    raise MissingWorkbook(f"no member ending in {suffix!r}")


def _extract(batches: Iterator[pa.RecordBatch], suffix: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, members, contents = [], [], []
        for path, archive in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                member = first_member(archive, suffix)
            except MissingWorkbook as e:
                raise MissingWorkbook(f"{path}: {e}") from None
            with zipfile.ZipFile(io.BytesIO(archive)) as z:
                contents.append(z.read(member))
            paths.append(path)
            members.append(member.filename)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(members, pa.string()),
                                          pa.array(contents, pa.binary())], names=["path", "member", "content"])


def extract_members(archives: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """One row per archive: its path, the first member ending in ``suffix`` and that member's bytes."""
    return archives.select("path", "content").mapInArrow(lambda it: _extract(it, suffix), MEMBER_SCHEMA)


# ---------------------------------------------------------------------------------------------------------------
# Sheets


def _sheet_targets(book: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> member path of its XML."""
    rels = {}
    for _, el in iterparse(book.open("xl/_rels/workbook.xml.rels")):
        if el.tag == f"{_PKG}Relationship":
            target = el.get("Target")
            rels[el.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    names = {}
    for _, el in iterparse(book.open("xl/workbook.xml")):
        if el.tag == f"{_MAIN}sheet":
            names[el.get("name")] = rels.get(el.get(f"{_REL}id"))
    return names


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    for _, el in iterparse(book.open("xl/sharedStrings.xml")):
        if el.tag == f"{_MAIN}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t")))
            el.clear()
    return out


def _cell_value(kind: str | None, text: str | None, shared: list[str]):
    """A cell's value: str for text cells, float for numbers, bool for booleans, None when empty."""
    if kind == "inlineStr" or text is None:
        return text
    if kind == "s":
        return shared[int(text)]
    if kind in ("str", "e"):
        return text
    if kind == "b":
        return text == "1"
    return float(text)


class _SheetReader:
    """Target of an XML parser that keeps each row's cells, as (column letters, value), until they are taken from `rows`."""

    def __init__(self, shared: list[str]):
        self.shared, self.rows = shared, []
        self.number, self.cells = 0, []
        self.column, self.kind, self.text = "", None, None
        self.reading = False  # whether text belongs to the cell's value

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == _CELL:
            self.column, self.kind, self.text = attributes["r"].rstrip("0123456789"), attributes.get("t"), None
        elif tag == _VALUE:
            self.reading = self.kind != "inlineStr"
        elif tag == _TEXT:
            self.reading = self.kind == "inlineStr"
        elif tag == _INLINE:
            if self.kind == "inlineStr":
                self.text = ""
        elif tag == _ROW:
            self.number, self.cells = int(attributes["r"]), []

    def data(self, text: str) -> None:
        if self.reading:
            self.text = text if self.text is None else self.text + text

    def end(self, tag: str) -> None:
        self.reading = False
        if tag == _CELL:
            self.cells.append((self.column, _cell_value(self.kind, self.text, self.shared)))
        elif tag == _ROW:
            self.rows.append((self.number, self.cells))


def _as_text(value) -> str | None:
    """Text of an identifier cell: strings as stored, whole numbers as their digits without '.0'."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if math.isfinite(value) and value == int(value):
        return str(int(value))
    return repr(value)


def _as_int(value) -> int | None:
    number = _as_float(value)
    if number is None or math.isnan(number):
        return None
    if not number.is_integer():
        raise ValueError(f"{value!r} is not a whole number")
    return int(number)


def _as_float(value) -> float | None:
    return None if value is None else float(value)


def _as_micros(value) -> int | None:
    """A day serial rounded to the nearest second, as microseconds since the Unix epoch (zone-less)."""
    serial = _as_float(value)
    if serial is None or not math.isfinite(serial):
        return None
    return (_DAY_ZERO_SECONDS + math.floor(serial * 86400.0 + 0.5)) * 1_000_000


def _convert(name: str, value):
    if name in TEXT_COLUMNS:
        return _as_text(value)
    if name == "quantity":
        return _as_int(value)
    if name == "price":
        return _as_float(value)
    return _as_micros(value)


def sheet_rows(book: zipfile.ZipFile, member: str, shared: list[str]) -> Iterator[tuple[int, dict]]:
    """(row number, {column: value}) for every row after the header, streamed from the sheet's XML."""
    columns: dict[str, str] = {}
    headers = dict(HEADERS)
    reader = _SheetReader(shared)
    parser = XMLParser(target=reader)
    with book.open(member) as xml:
        while part := xml.read(XML_BYTES):
            parser.feed(part)
            for number, cells in reader.rows:
                if number == 1:
                    columns = {letters: headers[v] for letters, v in cells if isinstance(v, str) and v in headers}
                else:
                    yield number, {columns[letters]: v for letters, v in cells if letters in columns}
            reader.rows.clear()
    parser.close()


def _decode_archive(path: str, archive: bytes, sheets: Sequence[str], suffix: str) -> Iterator[pa.RecordBatch]:
    """Typed rows of the named sheets of one archive's workbook."""
    try:
        member = first_member(archive, suffix)
    except MissingWorkbook as e:
        raise MissingWorkbook(f"{path}: {e}") from None
    with zipfile.ZipFile(io.BytesIO(archive)) as outer:
        book = zipfile.ZipFile(io.BytesIO(outer.read(member)))
    targets, shared = _sheet_targets(book), _shared_strings(book)
    for sheet in sheets:
        if targets.get(sheet) is None:
            raise MissingWorkbook(f"{path}: {member.filename} has no sheet {sheet!r}")
        cols = {f.name: [] for f in _ARROW_ROWS}
        for number, values in sheet_rows(book, targets[sheet], shared):
            cols["source_file"].append(path)
            cols["source_sheet"].append(sheet)
            cols["row_number"].append(number)
            for _, name in HEADERS:
                try:
                    cols[name].append(_convert(name, values.get(name)))
                except ValueError as e:
                    raise ValueError(f"{path}, sheet {sheet!r}, row {number}, {name}: {e}") from None
            if len(cols["row_number"]) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_ROWS)
                cols = {name: [] for name in cols}
        if cols["row_number"]:
            yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_ROWS)


def _decode(batches: Iterator[pa.RecordBatch], sheets: Sequence[str], suffix: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One archive at a time becomes a Python object.
        for path, archive in zip(batch.column("path"), batch.column("content")):
            yield from _decode_archive(path.as_py(), archive.as_py(), sheets, suffix)


def read_workbooks(archives: DataFrame, sheets: Sequence[str] = YEAR_SHEETS, suffix: str = ".xlsx") -> DataFrame:
    """Typed rows of the named sheets of every archive's workbook, with file, sheet and spreadsheet row number.

    Archives are dealt to tasks by path, each once; a task decodes the sheets of one archive after the other.
    """
    spread = archives.select("path", "content").repartition("path")
    return spread.mapInArrow(lambda it: _decode(it, sheets, suffix), ROW_SCHEMA)


def _ship_with_tasks() -> None:
    """Pickle this module's functions by value, so executors decode without the package being installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
