"""Physical-plan properties the jobs rely on at scale: filters and column
pruning reach the Parquet scan, and top-k windows are limited per key
before the shuffle."""

from __future__ import annotations

import pytest

from tessera.plans import commerce, sensors, web


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()


@pytest.mark.parametrize("job,needle", [
    (web.session_ttl_expire, "LessThanOrEqual(event_time"),
    (sensors.sensor_gapfill, "GreaterThanOrEqual(time"),
    (commerce.revenue_leaderboard, "IsNotNull(revenue)"),
])
def test_filters_reach_the_scan(spark, sf_dir, job, needle):
    assert needle in plan_of(job(spark, sf_dir))


@pytest.mark.parametrize("job", [web.keep_last_events, commerce.revenue_leaderboard])
def test_top_k_windows_are_limited_before_the_shuffle(spark, sf_dir, job):
    assert "WindowGroupLimit" in plan_of(job(spark, sf_dir))


def test_scan_reads_only_needed_columns(spark, sf_dir):
    p = plan_of(web.session_ttl_expire(spark, sf_dir))
    assert "ReadSchema: struct<event_time:timestamp,session_id:string>" in p or \
        "struct<event_time:timestamp,session_id:string>" in p


def test_no_job_plans_a_cross_or_nested_loop_join(spark, sf_dir):
    import importlib
    import os
    import pkgutil

    import tessera.plans
    small = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    offenders = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for name in getattr(mod, "QUERIES", ()):
            plan = getattr(mod, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
            if "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan:
                offenders.append(name)
    assert offenders == []
