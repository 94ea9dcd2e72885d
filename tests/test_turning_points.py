"""Turning points of price series against a plain loop."""

from __future__ import annotations

import math
import tempfile

from tessera.operators.turning_points import turning_points
from tessera.plans import markets


def by_hand(bars):
    """For every possible next point, look for the first bar that confirms it."""
    bars = sorted((t, c) for t, c in bars if c is not None and math.isfinite(c) and c > 0)
    found, begin, after, want = [], 0, -1, ("low", "high")
    while True:
        for j in range(after + 1, len(bars)):
            hit = None
            for kind in want:
                pick = min if kind == "low" else max
                if j > begin:
                    extreme = pick(c for _, c in bars[begin:j])
                    i = next(i for i in range(begin, j) if bars[i][1] == extreme)
                    if bars[j][1] >= 1.01 * extreme if kind == "low" else bars[j][1] <= 0.99 * extreme:
                        hit = i, kind
            if hit:
                break
        else:
            return found
        i, kind = hit
        found.append((bars[i][0], kind, bars[i][1], bars[j][0]))
        begin, after, want = i + 1, j, ("high",) if kind == "low" else ("low",)


def test_points_equal_a_plain_loop(spark, sf_dir):
    report = tempfile.mkdtemp(prefix="turning-") + "/aside"
    found = {}
    for r in markets.price_turning_points(spark, sf_dir, report).collect():
        found.setdefault(r.symbol, []).append((r.time, r.kind, r.close, r.confirmed_at))
    series = {}
    for r in spark.read.parquet(f"{sf_dir}/stock_bars.parquet").select("symbol", "time", "close").distinct().collect():
        series.setdefault(r.symbol, []).append((r.time, r.close))
    expected = {s: points for s, bars in series.items() if (points := by_hand(bars))}
    assert {s: sorted(points) for s, points in found.items()} == expected
    assert all(a[1] != b[1] for points in expected.values() for a, b in zip(points, points[1:]))
    assert spark.read.parquet(report).count() == 0


def test_bad_values_are_set_aside(spark):
    values = [100.0, None, float("nan"), 100.0, -1.0, 102.0, float("inf"), 103.0, 0.0, 101.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [(None, 1, 5.0)], "s string, t int, v double")
    rows = turning_points(df.selectExpr("s", "timestamp_seconds(t) AS t", "v"), "s", "t", "v").selectExpr(
        "unix_seconds(time) AS t", "kind", "unix_seconds(confirmed_at) AS c", "problem").collect()
    assert sorted((r.t, r.kind, r.c) for r in rows if r.kind) == [(0, "low", 5), (7, "high", 9)]
    assert sorted(r.t for r in rows if r.problem) == [1, 2, 4, 6, 8]
