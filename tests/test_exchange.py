"""Round trips through task-written formats: xz JSON lines, archives and workbooks."""

from __future__ import annotations

import datetime as dt
import io
import lzma
import tracemalloc

import pyarrow as pa
from tessera.sources import task_files, workbooks


def most_memory(work) -> int:
    """Bytes that Python held at once during ``work``."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_xz_files_pass_through_in_parts():
    line, n = b"x" * 999 + b"\n", 60_000
    files = pa.RecordBatch.from_pydict({"content": [lzma.compress(line * n, preset=0)]})
    rows = []
    peak = most_memory(lambda: rows.extend(b.num_rows for b in task_files.xz_lines(iter([files]))))
    assert sum(rows) == n
    assert peak < len(line) * n / 3


def test_sheets_pass_through_in_parts():
    n = 60_000
    book = io.BytesIO()
    assert workbooks.write_workbook(book, ["a", "b"], ((i, f"text {i}") for i in range(n))) == n
    files = pa.RecordBatch.from_pydict({"path": ["p"], "content": [book.getvalue()]})
    rows = []
    read = workbooks.read_workbooks(["b", "a"])
    assert most_memory(lambda: rows.extend(b.num_rows for b in read(iter([files])))) < 12_000_000
    assert sum(rows) == n
    write = most_memory(lambda: workbooks.write_workbook(io.BytesIO(), ["a", "b"], ((i, f"text {i}") for i in range(n))))
    assert write < 3_000_000
