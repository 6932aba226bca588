"""Workbook ingestion: the two sheets of exported XLSX files as raw Spark tables.

A workbook is a zip of XML parts and cannot be split, so the parallelism is
across files: each Spark task parses the workbooks of its partition with the
standard library (``zipfile`` and ``xml.etree``) inside ``mapInArrow`` and
emits Arrow batches of typed rows. Every file is read once per job; both
sheets come out of the same pass, tagged with the sheet name, the source file
and the sheet row number. Only cell values are read: shared and inline
strings, numbers, booleans and missing (sparse) cells.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import config as cfg

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{_MAIN}{tag}" for tag in ("row", "c", "v", "is", "t"))

# Per sheet: (header name, Spark type) of every column, in sheet order.
SHEET_COLUMNS = {
    cfg.CUSTOMER_SHEET: (("CustomerId", "bigint"), ("Surname", "string"),
                         ("CreditScore", "int"), ("Geography", "string"),
                         ("Gender", "string"), ("Age", "int"), ("Tenure", "int"),
                         ("EstimatedSalary", "string")),
    cfg.ACCOUNT_SHEET: (("CustomerId", "bigint"), ("Balance", "string"),
                        ("NumOfProducts", "int"), ("HasCrCard", "string"),
                        ("Tenure", "int"), ("IsActiveMember", "string"),
                        ("Exited", "int")),
}


# Ship this module's code with the task instead of importing it on executors,
# so workers need no copy of the package; it uses only the standard library
# and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WorkbookError(ValueError):
    """A workbook could not be read as the export layout requires."""


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``, or of its letters alone."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _text_of(el: ET.Element) -> str:
    """Concatenated text of all ``<t>`` runs below an inline or shared string."""
    if len(el) == 1 and el[0].tag == _TEXT and not len(el[0]):
        return el[0].text or ""
    return "".join(t.text or "" for t in el.iter(_TEXT))


def _sheet_parts(z: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name to the zip path of its worksheet part."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
    out = {}
    for s in wb.iter(f"{_MAIN}sheet"):
        target = targets.get(s.get(f"{_REL}id"), "")
        target = target.lstrip("/")
        out[s.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def sheet_cells(z: zipfile.ZipFile, part: str, shared: Sequence[str]
                ) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Rows of a worksheet part: (row number, {column index: (kind, text)}).

    kind is ``n`` for a number (text is the stored literal), ``s`` for text,
    ``b`` for a boolean and ``e`` for an error value. Missing cells are absent.
    """
    number = 0  # a row without one follows the row before it
    columns: dict[str, int] = {}
    with z.open(part) as fh:
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag != _ROW:
                continue
            cells: dict[int, tuple[str, str]] = {}
            for i, c in enumerate(el.iter(_CELL)):
                ref = c.get("r")
                col = i
                if ref:
                    letters = ref.rstrip("0123456789")
                    if letters not in columns:
                        columns[letters] = _column_index(letters)
                    col = columns[letters]
                t = c.get("t", "n")
                if t == "inlineStr":
                    is_ = c.find(_INLINE)
                    if is_ is not None:
                        cells[col] = ("s", _text_of(is_))
                    continue
                v = c.find(_VALUE)
                if v is None or v.text is None:
                    continue
                if t == "s":
                    cells[col] = ("s", shared[int(v.text)])
                elif t == "str":
                    cells[col] = ("s", v.text)
                elif t == "b":
                    cells[col] = ("b", v.text)
                elif t == "e":
                    cells[col] = ("e", v.text)
                else:
                    cells[col] = ("n", v.text)
            number = int(el.get("r") or number + 1)
            yield number, cells
            el.clear()


def _as_integer(kind: str, text: str, where: str) -> int:
    if text.isascii() and text.isdigit() and len(text) < 16:  # most cells; a double holds them exactly
        return int(text)
    try:
        x = float(text.strip())
    except ValueError:
        raise WorkbookError(f"{where}: '{text}' is not a number") from None
    if x != x or x in (float("inf"), float("-inf")) or x != int(x):
        raise WorkbookError(f"{where}: {text} is not a whole number")
    return int(x)


def _as_text(kind: str, text: str) -> str:
    if kind == "b":
        return "True" if text.strip() in ("1", "true") else "False"
    return text


def parse_workbook(content: bytes, path: str, sheets: Sequence[str],
                   tokens: frozenset[str]) -> dict[str, list[tuple]]:
    """Typed data rows of the named sheets of one workbook.

    Returns sheet name -> list of (row_number, value, ...) in ``SHEET_COLUMNS``
    order. Raises ``WorkbookError`` for an unreadable file, a missing sheet or
    header column, or a fractional number in an integer column.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        parts = _sheet_parts(z)
        shared = _shared_strings(z)
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
        raise WorkbookError(f"{path}: unreadable workbook ({exc})") from None
    out: dict[str, list[tuple]] = {}
    for sheet in sheets:
        if sheet not in parts:
            raise WorkbookError(f"{path}: no sheet named {sheet}")
        columns = SHEET_COLUMNS[sheet]
        rows: list[tuple] = []
        header: dict[str, int] | None = None
        try:
            for rnum, cells in sheet_cells(z, parts[sheet], shared):
                if header is None:
                    header = {_as_text(k, t): i for i, (k, t) in cells.items()}
                    missing = [n for n, _ in columns if n not in header]
                    if missing:
                        raise WorkbookError(f"{path}/{sheet}: missing columns {missing}")
                    idx = [header[n] for n, _ in columns]
                    continue
                values: list = [rnum]
                for (name, typ), i in zip(columns, idx):
                    cell = cells.get(i)
                    if cell is None:
                        values.append(None)
                        continue
                    kind, text = cell
                    if kind in ("s", "e") and text in tokens:
                        values.append(None)
                    elif typ == "string":
                        values.append(_as_text(kind, text))
                    else:
                        values.append(_as_integer(kind, text, f"{path}/{sheet} row {rnum} {name}"))
                rows.append(tuple(values))
        except (KeyError, ET.ParseError, IndexError) as exc:
            raise WorkbookError(f"{path}/{sheet}: unreadable sheet ({exc})") from None
        out[sheet] = rows
    return out


def _arrow_type(t: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[t]


def _union_columns() -> list[tuple[str, str]]:
    """Columns of both sheets, each name once (shared names have one type)."""
    seen: dict[str, str] = {}
    for sheet in (cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET):
        for name, typ in SHEET_COLUMNS[sheet]:
            seen.setdefault(name, typ)
    return list(seen.items())


def _rows_schema() -> tuple[str, pa.Schema]:
    cols = [("sheet", "string"), ("source_file", "string"), ("row_number", "bigint")]
    cols += _union_columns()
    ddl = ", ".join(f"{n} {t}" for n, t in cols)
    return ddl, pa.schema([(n, _arrow_type(t)) for n, t in cols])


def workbook_rows(files: DataFrame, sheets: Sequence[str] = (cfg.CUSTOMER_SHEET,
                                                          cfg.ACCOUNT_SHEET),
                  path_column: str = "path", content_column: str = "content",
                  tokens: Sequence[str] = cfg.MISSING_TOKENS) -> DataFrame:
    """Data rows of the named sheets of every workbook, from one pass over the files.

    ``files`` holds one row per workbook with its path and binary content (the
    shape of Spark's ``binaryFile`` source). Output columns: sheet,
    source_file, row_number, then the columns of both sheet layouts (a
    column the row's sheet lacks is null).
    """
    ddl, schema = _rows_schema()
    names = schema.names
    token_set = frozenset(tokens)
    wanted = tuple(sheets)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(path_column).to_pylist()
            contents = batch.column(content_column).to_pylist()
            for path, content in zip(paths, contents):
                cols: dict[str, list] = {n: [] for n in names}
                parsed = parse_workbook(content, path, wanted, token_set)
                for sheet, rows in parsed.items():
                    layout = [n for n, _ in SHEET_COLUMNS[sheet]]
                    if not rows:
                        continue
                    values = dict(zip(("row_number", *layout), zip(*rows)))
                    values |= {"sheet": [sheet] * len(rows), "source_file": [path] * len(rows)}
                    for n in names:
                        cols[n].extend(values.get(n) or [None] * len(rows))
                yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return files.select(path_column, content_column).mapInArrow(parse, ddl)


def sheet_table(rows: DataFrame, sheet: str) -> DataFrame:
    """One sheet's rows out of ``workbook_rows``: source_file, row_number, its columns."""
    cols = [n for n, _ in SHEET_COLUMNS[sheet]]
    return rows.where(F.col("sheet") == sheet).select("source_file", "row_number", *cols)


def as_raw_sheet(sheet_rows: DataFrame, sheet: str) -> DataFrame:
    """A workbook sheet renamed to the raw sheet layout (data columns, then source_file)."""
    layout = cfg.CUSTOMER_LAYOUT if sheet == cfg.CUSTOMER_SHEET else cfg.ACCOUNT_LAYOUT
    mapping = layout.header_to_column()
    return sheet_rows.select(*[F.col(h).alias(c) for h, c in mapping.items()], "source_file")
