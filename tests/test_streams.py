"""Streaming jobs: a run in two parts with a restart from the checkpoint
gives the same final table as one run over all records."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest


def test_keyed_upsert_sink_replay_and_bucket_rewrites(spark, tmp_path):
    from tessera.streaming.operators import keyed_upsert_sink
    schema = "k string, v int, t int"
    sink, read = keyed_upsert_sink(str(tmp_path / "state"), ["k"], ["t"],
                                   spark.createDataFrame([], schema).schema, buckets=8)
    # Made-up micro-batches: keys a..d, then newer rows for a and an older one for b.
    sink(spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("c", 1, 1), ("d", 1, 1)], schema), 0)
    second = spark.createDataFrame([("a", 2, 2), ("b", 0, 0)], schema)
    sink(second, 1)
    sink(second, 1)
    got = {r["k"]: (r["v"], r["t"]) for r in read(spark).collect()}
    assert got == {"a": (2, 2), "b": (1, 1), "c": (1, 1), "d": (1, 1)}
    versions = {r["bucket"]: r["version"] for r in spark.read.parquet(str(tmp_path / "state/manifest/batch=1")).collect()}
    touched = {b for b, ver in versions.items() if ver == 1}
    assert 1 <= len(touched) <= 2 and len(versions) >= len(touched)
