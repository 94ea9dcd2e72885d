"""Running user code per row with failures recorded instead of stopping the job.

``map_rows`` applies a Python function to every row inside tasks on Arrow
batches; a row whose call raises keeps its input values, null outputs and
the error text, so one bad row never fails a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable[[dict], dict], out_schema: T.StructType,
             error_col: str = "error") -> DataFrame:
    """Input columns, the fields ``fn(row)`` returns (``out_schema``), and an error column."""
    in_fields = list(df.schema.fields)
    full = T.StructType(in_fields + list(out_schema.fields) + [T.StructField(error_col, T.StringType())])
    out_names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.to_pylist()
            extra = {n: [] for n in out_names}
            errors = []
            for r in rows:
                try:
                    res = fn(r) or {}
                    for n in out_names:
                        extra[n].append(res.get(n))
                    errors.append(None)
                except Exception as exc:
                    for n in out_names:
                        extra[n].append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            cols = {f.name: b.column(f.name) for f in in_fields}
            data = {**{k: v.to_pylist() for k, v in cols.items()}, **extra, error_col: errors}
            yield pa.RecordBatch.from_pydict(data, schema=_arrow_schema(full))

    return df.mapInArrow(run, full)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)
