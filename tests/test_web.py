"""Checks for web-event jobs whose results are approximate or come with counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import web
from tessera.sources.tables import table_path


def _within(approx: int, exact: int) -> bool:
    if exact < 40:
        return abs(approx - exact) <= 2
    return abs(approx - exact) <= 0.15 * exact


def test_approx_daily_users_error_bound(spark, sf_dir, duck):
    got = {(r["event_date"], r["country"]): r["approx_users"]
           for r in web.approx_daily_users(spark, sf_dir).collect()}
    exact = {(d, c): n for d, c, n in duck.sql(
        "SELECT event_date, upper(trim(country)), count(DISTINCT user_id) FROM web_events GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_sketch_merge_exact_columns_and_error(spark, sf_dir, duck):
    rows = web.event_rollup_sketch_merge(spark, sf_dir).collect()
    exact = {(c, t): (e, d, u) for c, t, e, d, u in duck.sql("""
        SELECT upper(trim(country)), lower(trim(event_type)), count(*), sum(duration_sec), count(DISTINCT user_id)
        FROM (SELECT DISTINCT event_id, country, event_type, duration_sec, user_id FROM web_events)
        GROUP BY 1, 2""").fetchall()}
    assert len(rows) == len(exact)
    for r in rows:
        e, d, u = exact[(r["country"], r["event_type"])]
        assert r["events"] == e and r["total_duration"] == d
        assert _within(r["approx_users"], u)


def test_ingest_counts_and_idempotence(spark, sf_dir, tmp_path):
    clean, counts = web.ingest_web_events(spark, table_path(sf_dir, "web_events"), str(tmp_path / "a"))
    assert counts["read"] == counts["kept"] + counts["duplicate"] + counts["quarantined"]
    assert clean.count() == counts["kept"] == clean.select("event_id").distinct().count()
    quarantine = spark.read.parquet(str(tmp_path / "a" / "quarantine"))
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    doubled = str(tmp_path / "doubled")
    raw = spark.read.parquet(table_path(sf_dir, "web_events"))
    raw.unionByName(raw).write.parquet(doubled)
    again, _ = web.ingest_web_events(spark, doubled, str(tmp_path / "b"))
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_hourly_rollup_merge_equals_single_batch(spark, sf_dir, tmp_path):
    clean = web.clean_events(spark, sf_dir)
    one = web.finish_hourly(spark, web.merge_hourly_batch(spark, None, clean, str(tmp_path / "one")))
    parts = clean.randomSplit([0.3, 0.3, 0.4], seed=7)
    state = None
    for i, p in enumerate(parts):
        state = web.merge_hourly_batch(spark, state, p, str(tmp_path / f"v{i}"))
    merged = web.finish_hourly(spark, state)
    assert one.exceptAll(merged).count() == 0 and merged.exceptAll(one).count() == 0


def test_hourly_rollup_counts_redeliveries_in_later_batches_once(spark, sf_dir, tmp_path):
    events = web.valid_events(spark, sf_dir)
    one = web.hourly_event_rollup(spark, sf_dir)
    parts = events.randomSplit([0.4, 0.3, 0.3], seed=5)
    state = None
    for i, part in enumerate([parts[0], parts[1].union(parts[0].limit(500)), parts[0], parts[2].union(parts[1])]):
        state = web.merge_hourly_batch(spark, state, part, str(tmp_path / f"v{i}"))
    merged = web.finish_hourly(spark, state)
    assert one.exceptAll(merged).count() == 0 and merged.exceptAll(one).count() == 0


def test_sketch_merge_day_by_day_equals_one_shot(spark, sf_dir):
    from tessera.operators import rollups
    daily = web.daily_sketch_batches(spark, sf_dir).persist()
    days = sorted(r[0] for r in daily.select("event_date").distinct().collect())
    stored = None
    for day in reversed(days):
        batch = daily.filter(F.col("event_date") == F.lit(day)).drop("event_date")
        stored = rollups.merge_sketches(stored, batch, web.SKETCH_KEYS, ["events", "total_duration"],
                                        ["users_sketch"]).checkpoint()
    folded = web.read_sketch_summary(stored)
    one = web.event_rollup_sketch_merge(spark, sf_dir)
    assert folded.exceptAll(one).count() == 0 and one.exceptAll(folded).count() == 0
