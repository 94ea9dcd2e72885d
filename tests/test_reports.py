"""What jobs report beside their results, and text that looks like a null marker."""

from __future__ import annotations

import pytest

from tessera.plans import changes, web


@pytest.mark.parametrize("job,table,total", [
    (web.web_event_ingest, "web_events", lambda c: c["kept"] + c["duplicate"] + c["quarantined"] - c["read"]),
])
def test_load_counts_are_stored(spark, sf_dir, tmp_path, job, table, total):
    job(spark, sf_dir, str(tmp_path / "report"))
    counts = {r.kind: r.rows for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    rows = spark.read.parquet(f"{sf_dir}/{table}.parquet").count()
    assert total(counts) == 0 and counts["read"] == rows if total else counts["indexed"] + counts["rejected"] == rows


def test_change_counts_are_stored(spark, sf_dir, tmp_path):
    changes.account_change_apply(spark, sf_dir, str(tmp_path / "report"))
    counts = {r.kind: r.changes for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert counts.keys() == {"insert", "update", "replace", "delete", "noop"}
    assert sum(counts.values()) == changes.change_feed(spark, sf_dir).count()
