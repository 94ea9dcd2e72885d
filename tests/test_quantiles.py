"""Exact percentiles and summaries against sorted values."""

from __future__ import annotations

import math
import random
import statistics

from tessera.operators import quantiles as q


def by_hand(values, p):
    ordered = sorted(values)
    at = p * (len(ordered) - 1)
    low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
    return low if low == high else low + (at - math.floor(at)) * (high - low)


def test_percentiles_equal_sorted_values(spark, monkeypatch):
    rng = random.Random(6)
    groups = {"hot": [rng.gauss(0, 1e6) for _ in range(3000)], None: [rng.randrange(5) for _ in range(40)],
              "wide": [10.0 ** rng.uniform(-300, 300) for _ in range(101)], "one": [7.5], "two": [1.0, 2.0],
              "equal": [3.0] * 50, "endless": [1.0, 2.0, 3.0, float("inf")]}
    rows = [(k, float(v), 1) for k, values in groups.items() for v in values] + [("none", None, 1), ("one", None, 1)]
    df = spark.createDataFrame(rows, "k string, v double, n int").repartition(5)
    ps = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    for cells in (4096, 3):  # few cells take many rounds
        if cells == 3:
            df = df.where("k in ('two', 'equal') or k is null")
            groups = {k: v for k, v in groups.items() if k in ("two", "equal", None)}
        monkeypatch.setattr(q, "CELLS", cells)
        found = {r.k: r for r in q.percentiles(df, ["k"], "v", ps).collect()}
        assert found.keys() == groups.keys()
        for k, values in groups.items():
            assert found[k].n == len(values)
            assert all(math.isclose(found[k][name], by_hand(values, p)) for name, p in ps.items()), k


def test_summary_of_few_values(spark):
    df = spark.createDataFrame([(1, 4.0), (1, 1.0), (2, 9.0), (2, 2.0), (3, None)], "k int, v double")
    values = [4.0, 1.0, 9.0, 2.0]
    all_rows = q.summarize(df, "v").first()
    assert (all_rows["count"], all_rows["sum"], all_rows["median"]) == (4, 16.0, 3.0)
    assert math.isclose(all_rows.stddev, statistics.stdev(values))
    one = q.summarize(df.where("v = 9"), "v").first()
    assert (one["count"], one.median, one.stddev) == (1, 9.0, None)
    none = q.summarize(df.where("k > 2"), "v").first()
    assert (none["count"], none["sum"], none.median, none["min"]) == (0, None, None, None)
