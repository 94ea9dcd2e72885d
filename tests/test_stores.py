"""Stored event tables: sizes and ranges of their files, statistics without reading columns, and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import stores
from tessera.session import work_path
from tessera.sources.stores import KeyedStore, write_in_ranges

UTC = dt.timezone.utc


def uneven_events(spark):
    """One large day with a crowded instant, some small days, and repeated rows."""
    large = spark.range(20_000).selectExpr("id % 7000 AS event_id", "date'2026-02-01' AS event_date",
                                           "timestamp'2026-02-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id div 3 % 5000) AS event_time")
    instant = spark.range(3000).selectExpr("id", "date'2026-02-01'", "timestamp'2026-02-01 00:10:00'")
    small = spark.range(600).selectExpr("id", "date_add(date'2026-02-02', cast(id % 20 AS int))",
                                        "timestamp(date_add(date'2026-02-02', cast(id % 20 AS int))) + make_interval(0, 0, 0, 0, 0, 0, id)")
    return large.union(instant).union(small)


def test_files_are_limited_and_cover_separate_ranges(spark):
    events, path, limit = uneven_events(spark), work_path(spark, "test-store"), 500
    stores.store_events(events, path, limit)
    back = spark.read.parquet(path)
    kept = back.select(events.columns)
    assert kept.exceptAll(events).count() == events.exceptAll(kept).count() == 0
    files = (back.groupBy("event_date", "_metadata.file_path")
             .agg(F.count("*").alias("rows"), F.min("event_time").alias("low"), F.max("event_time").alias("high")).collect())
    by_day = {}
    for f in files:
        assert f.rows <= limit
        by_day.setdefault(f.event_date, []).append((f.low, f.high, f.rows))
    for ranges in by_day.values():
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
        assert len(ranges) <= 2 * -(-sum(r[2] for r in ranges) // limit)
    # Several tasks wrote the large day.
    assert back.where("event_date = '2026-02-01'").select(
        F.regexp_extract("_metadata.file_path", r"part-(\d+)", 1)).distinct().count() > 3


def test_large_files_are_written_by_several_tasks(spark):
    path = work_path(spark, "test-store")
    write_in_ranges(spark.range(1_600_000).selectExpr("id", "1 AS day"), path, ["day"], ["id"], 1_000_000)
    back = spark.read.parquet(path)
    assert back.count() == 1_600_000
    tasks = back.groupBy("_metadata.file_path").count()
    assert tasks.count() >= 3 and tasks.agg(F.max("count")).first()[0] < 800_000


def test_report_comes_from_file_statistics(spark):
    events, path = uneven_events(spark), work_path(spark, "test-store")
    stores.store_events(events, path, 500)
    report = stores.store_report(spark, path)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [COUNT(*), MIN(event_micros), MAX(event_micros)]" in plan
    expected = (spark.read.parquet(path).groupBy("event_date")
                .agg(F.count("*"), F.min("event_time"), F.max("event_time"), F.count_distinct("_metadata.file_path")))
    assert sorted(map(tuple, report.drop("bytes").collect())) == sorted(map(tuple, expected.collect()))
    assert report.where("bytes <= 0").count() == 0


def test_layout_of_the_web_events(spark, sf_dir):
    report = stores.event_store_layout(spark, sf_dir)
    events = spark.read.parquet(f"{sf_dir}/web_events.parquet")
    expected = events.groupBy("event_date").agg(F.count("*"), F.min("event_time"), F.max("event_time"))
    assert sorted(map(tuple, report.select("event_date", "rows", "first_time", "last_time").collect())) == sorted(
        map(tuple, expected.collect()))


def test_lookup_opens_few_files_and_equals_a_filter(spark):
    events = spark.range(40_000).selectExpr(
        "if(id % 4 = 0, 1, if(id % 50 = 1, null, id % 997)) AS user_id", "id AS event_id",
        "timestamp'2026-02-01 00:00:00' + make_interval(0, 0, 0, 0, id % 240) AS event_time")
    store = KeyedStore.write(events, work_path(spark, "test-keyed"), "user_id", "event_time", rows_per_file=500)
    keys = spark.createDataFrame([(1,), (6,), (5000,), (None,)], "user_id long")
    start, end = dt.datetime(2026, 2, 3, 5, tzinfo=UTC), dt.datetime(2026, 2, 5, tzinfo=UTC)
    found = store.lookup(keys, start, end)
    expected = events.where(F.col("user_id").isin(1, 6) & (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    assert found.count() == expected.count() > 0
    assert found.select(events.columns).exceptAll(expected).count() == 0

    rows = store.candidates(keys.where("user_id = 6"), start, end)
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    opened = scan.metrics().get("numFiles").get().value()
    assert 0 < opened < 0.1 * len(spark.read.parquet(store.path).inputFiles())


def test_lookup_in_an_empty_store(spark):
    events = spark.createDataFrame([], "user_id long, event_time timestamp")
    store = KeyedStore.write(events, work_path(spark, "test-keyed"), "user_id", "event_time")
    found = store.lookup(spark.range(3).withColumnRenamed("id", "user_id"), dt.datetime(2026, 2, 3, tzinfo=UTC), dt.datetime(2026, 2, 5, tzinfo=UTC))
    assert found.columns == events.columns and found.count() == 0
