"""Spreadsheet workbooks (.xlsx) written and read inside tasks.

A workbook is a zip of SpreadsheetML parts; the writer emits one sheet
with a header row and inline-string cells (numbers as numeric cells), and
the reader parses the sheet XML back into text cells, which the caller
casts to a declared schema. One workbook is one task's group, refused when
it exceeds the sheet row limit. Rows pass through in small batches both ways,
so a task's memory doesn't grow with the sheet.
"""

from __future__ import annotations

import re
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pyarrow as pa

from tessera.sources.task_files import atomic_file, local_path, opened

SHEET_ROW_LIMIT = 1_048_576
ROWS_PER_BATCH = 5_000
NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')


def _cell(v) -> str:
    if v is None or (isinstance(v, float) and v != v):
        return "<c/>"
    if isinstance(v, bool):
        return f'<c t="b"><v>{int(v)}</v></c>'
    if isinstance(v, int):
        return f"<c><v>{v}</v></c>"
    text = _ILLEGAL.sub("", str(v))
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def write_workbook(file: BinaryIO, header: list[str], rows: Iterable[tuple], sheet: str = "data") -> int:
    """Write a workbook of one sheet to ``file`` and return the number of ``rows``.

    The sheet is first laid out in a temporary file, so that the zip has its size from the start.
    """
    n = 0
    with tempfile.NamedTemporaryFile("w", encoding="utf-8", newline="") as body:
        body.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   "<row>" + "".join(map(_cell, header)) + "</row>")
        for n, row in enumerate(rows, 1):
            if n + 1 > SHEET_ROW_LIMIT:
                raise ValueError("the rows exceed the sheet row limit")
            body.write("<row>" + "".join(map(_cell, row)) + "</row>")
        body.write("</sheetData></worksheet>")
        body.flush()
        with zipfile.ZipFile(file, "w", compression=zipfile.ZIP_DEFLATED) as z:
            z.writestr("[Content_Types].xml", _CONTENT_TYPES)
            z.writestr("_rels/.rels", _ROOT_RELS)
            z.writestr("xl/workbook.xml", _WORKBOOK.format(name=escape(sheet)))
            z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
            z.write(body.name, "xl/worksheets/sheet1.xml")
    return n


def write_group(folder: str, value_cols: list[str]):
    """``applyInArrow`` body: one workbook per group, named by its key; yields (workbook, rows).

    Whole numbers become numeric cells, texts text cells.
    """

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"report-{'-'.join(str(k.as_py()) for k in key)}.xlsx"
        rows = (row for b in batches for part in range(0, b.num_rows, ROWS_PER_BATCH)
                for row in zip(*(b.column(c).slice(part, ROWS_PER_BATCH).to_pylist() for c in value_cols)))
        with atomic_file(folder, name) as file:
            n = write_workbook(file, value_cols, rows)
        yield pa.RecordBatch.from_pydict({"workbook": [f"{local_path(folder)}/{name}"], "rows": [n]})

    return run


def sheet_rows(workbook: BinaryIO) -> Iterator[list[str | None]]:
    """The text cells of each row of a workbook's first sheet, the header first."""
    with zipfile.ZipFile(workbook) as z, z.open("xl/worksheets/sheet1.xml") as sheet:
        data = None
        for event, node in ET.iterparse(sheet, ("start", "end")):
            if node.tag == f"{NS}sheetData":
                data = node
            elif event == "end" and node.tag == f"{NS}row":
                yield [_text(c) for c in node.findall(f"{NS}c")]
                data.clear()


def _text(cell: ET.Element) -> str | None:
    if cell.get("t") == "inlineStr":
        node = cell.find(f"{NS}is/{NS}t")
        return node.text or "" if node is not None else ""
    v = cell.find(f"{NS}v")
    return None if v is None else v.text


def read_workbooks(columns: list[str]):
    """``mapInArrow`` body over ``binaryFile`` rows: text cells of every sheet row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("workbook", pa.string())] + [(c, pa.string()) for c in columns])
        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content")):
                found = sheet_rows(opened(content))
                idx = {h or "": i for i, h in enumerate(next(found, []))}
                for rows in batched(found, ROWS_PER_BATCH):
                    data = {"workbook": [path] * len(rows)}
                    for c in columns:
                        i = idx.get(c)
                        data[c] = [(r[i] if i is not None and i < len(r) else None) for r in rows]
                    yield pa.RecordBatch.from_pydict(data, schema=schema)
    return run
