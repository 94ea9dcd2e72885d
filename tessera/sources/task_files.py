"""Whole files written and read inside tasks, for formats Spark has no codec
or writer for (xz, zip, tar, xlsx).

Each task writes its own file under a shared folder, first to a name that
carries the task attempt and then renamed to its final name, so a retried
or speculative attempt replaces, never duplicates, a file. Paths must be
on a file system mounted on every executor (a local path in local mode, a
shared mount on a cluster); object-store URLs are refused.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO

import pyarrow as pa

#: Bytes of text that are decompressed before they are passed on.
TEXT_PER_BATCH = 4_000_000


def local_path(path: str) -> str:
    """A POSIX path from ``path`` or ``file:`` URL; other schemes are refused."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"task-side files need a mounted path, not {path!r}")
    return path


def task_tag() -> tuple[int, int]:
    from pyspark import TaskContext
    ctx = TaskContext.get()
    if ctx is None:
        return 0, 0
    return ctx.partitionId(), ctx.attemptNumber()


@contextmanager
def atomic_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """A new file that gets its name ``folder/name`` once all is written; until then an attempt-named temporary file."""
    folder = local_path(folder)
    os.makedirs(folder, exist_ok=True)
    pid, attempt = task_tag()
    tmp = os.path.join(folder, f".{name}.attempt-{pid}-{attempt}")
    with open(tmp, "wb") as fh:
        yield fh
    os.replace(tmp, os.path.join(folder, name))


def write_atomically(folder: str, name: str, data: bytes) -> str:
    """Write ``data`` to ``folder/name`` through an attempt-named temporary file."""
    with atomic_file(folder, name) as fh:
        fh.write(data)
    return os.path.join(local_path(folder), name)


def opened(content: pa.BinaryScalar) -> pa.BufferReader:
    """A file's bytes, as read by ``binaryFile``, as a readable file without a copy."""
    return pa.BufferReader(content.as_buffer())


def lines_to_xz(folder: str, prefix: str = "part", preset: int = 3):
    """``mapInArrow`` body: one xz-compressed text file of the task's ``line`` values.

    Yields one manifest row per task: file, rows, raw_bytes, packed_bytes.
    """
    import lzma

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for b in batches for line in b.column("line").to_pylist())
        first = next(lines, None)
        file, rows, raw, packed = "", 0, 0, 0
        if first is not None:
            pid, _ = task_tag()
            name = f"{prefix}-{pid:05d}.jsonl.xz"
            file = os.path.join(local_path(folder), name)
            with atomic_file(folder, name) as fh:
                with lzma.open(fh, "wb", preset=preset) as out:
                    for line in chain([first], lines):
                        raw += out.write((line + "\n").encode("utf-8"))
                        rows += 1
                packed = fh.tell()
        yield pa.RecordBatch.from_pydict({"file": [file], "rows": [rows], "raw_bytes": [raw], "packed_bytes": [packed]})
    return run


MANIFEST_SCHEMA = "file string, rows long, raw_bytes long, packed_bytes long"


def xz_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body over ``binaryFile`` rows: the text lines of each xz file, decompressed bit by bit."""
    import lzma
    for b in batches:
        for content in b.column("content"):
            with io.BufferedReader(lzma.open(opened(content)), 1 << 20) as text:
                while lines := text.readlines(TEXT_PER_BATCH):
                    yield pa.RecordBatch.from_pydict({"line": [line.removesuffix(b"\n").decode("utf-8") for line in lines]},
                                                     schema=pa.schema([("line", pa.string())]))
