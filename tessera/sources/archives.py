"""Zip and tar archives as rows: packing groups of rows into archive shards,
listing members, and per-archive size statistics.

Packing runs per (group, shard) with ``applyInPandas``; the caller sizes
shards so no group holds more than a bounded number of rows. Listing reads
each archive as one ``binaryFile`` row and never extracts a member to a
path taken from its name.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

from tessera.sources.task_files import write_atomically

PACK_SCHEMA = "archive string, format string, members long, raw_bytes long, packed_bytes long"
MEMBER_SCHEMA = "archive string, name string, size long, packed long"


def archive_format(path: str) -> str | None:
    """Format by the longest matching suffix."""
    low = path.lower()
    for suffix, fmt in ((".tar.gz", "tar.gz"), (".tgz", "tar.gz"), (".tar.bz2", "tar.bz2"), (".tar.xz", "tar.xz"),
                        (".tar", "tar"), (".zip", "zip")):
        if low.endswith(suffix):
            return fmt
    return None


def pack_group(folder: str, name_cols: list[str], rows_per_member: int):
    """``applyInPandas`` body: one zip and one tar.gz of a group's ``line`` values,
    split into members of at most ``rows_per_member`` lines."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = "-".join(str(pdf[c].iloc[0]) for c in name_cols)
        lines = pdf["line"].tolist()
        members = []
        for i in range(0, len(lines), rows_per_member):
            members.append((f"{key}-{i // rows_per_member:04d}.jsonl",
                            ("\n".join(lines[i:i + rows_per_member]) + "\n").encode("utf-8")))
        raw = sum(len(d) for _, d in members)
        zbuf = io.BytesIO()
        with zipfile.ZipFile(zbuf, "w", compression=zipfile.ZIP_DEFLATED) as z:
            for n, d in members:
                z.writestr(n, d)
        tbuf = io.BytesIO()
        with tarfile.open(fileobj=tbuf, mode="w:gz") as t:
            for n, d in members:
                info = tarfile.TarInfo(n)
                info.size = len(d)
                t.addfile(info, io.BytesIO(d))
        out = []
        for fmt, buf in (("zip", zbuf), ("tar.gz", tbuf)):
            data = buf.getvalue()
            path = write_atomically(folder, f"logs-{key}.{fmt}", data)
            out.append((path, fmt, len(members), raw, len(data)))
        return pd.DataFrame(out, columns=["archive", "format", "members", "raw_bytes", "packed_bytes"])

    return run


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body over ``binaryFile`` rows (path, content): one row per member."""
    for b in batches:
        out = {"archive": [], "name": [], "size": [], "packed": []}
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            fmt = archive_format(path)
            if fmt == "zip":
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if not info.is_dir():
                            out["archive"].append(path)
                            out["name"].append(info.filename)
                            out["size"].append(info.file_size)
                            out["packed"].append(info.compress_size)
            elif fmt is not None:
                with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as t:
                    for m in t.getmembers():
                        if m.isfile():
                            out["archive"].append(path)
                            out["name"].append(m.name)
                            out["size"].append(m.size)
                            out["packed"].append(None)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("archive", pa.string()), ("name", pa.string()),
                                                                ("size", pa.int64()), ("packed", pa.int64())]))


def member_lines(pattern: str | None = None):
    """``mapInArrow`` body: the text lines of every member (optionally only
    members whose name matches ``pattern``; no match gives no rows)."""
    import re
    rx = re.compile(pattern) if pattern else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("name", pa.string()), ("line", pa.string())])
        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                fmt = archive_format(path)
                items = []
                if fmt == "zip":
                    with zipfile.ZipFile(io.BytesIO(content)) as z:
                        items = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
                elif fmt is not None:
                    with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as t:
                        items = [(m.name, t.extractfile(m).read()) for m in t.getmembers() if m.isfile()]
                for name, data in items:
                    if rx is not None and not rx.search(name):
                        continue
                    lines = data.decode("utf-8").split("\n")
                    if lines and lines[-1] == "":
                        lines.pop()
                    yield pa.RecordBatch.from_pydict({"archive": [path] * len(lines), "name": [name] * len(lines),
                                                      "line": lines}, schema=schema)
    return run
