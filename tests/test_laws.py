"""Laws checked on random small inputs (made up by Hypothesis for the test)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import metrics as m
from tessera.operators import timeseries as ts
from tessera.plans import changes

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 1, tzinfo=UTC)
LAW_SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

readings = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 24 * 60 - 1),
                              st.one_of(st.none(), st.floats(-40, 60, allow_nan=False))), min_size=1, max_size=60)


@LAW_SETTINGS
@given(readings)
def test_downsample_equals_direct_hourly(spark, rows):
    data = [(s, T0 + dt.timedelta(minutes=mi), t) for s, mi, t in rows]
    df = spark.createDataFrame(data, "sensor_id int, time timestamp, temperature double")
    t = F.col("temperature")
    fine = ts.bucket_aggregate(df, "time", dt.timedelta(minutes=5), ["sensor_id"],
                               [F.sum(t).alias("s"), F.count(t).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi")])
    coarse = ts.downsample(fine, ["sensor_id"], ts.time_bucket("bucket", dt.timedelta(hours=1)), ["s"], ["n"], ["lo"], ["hi"])
    direct = ts.bucket_aggregate(df, "time", dt.timedelta(hours=1), ["sensor_id"],
                                 [F.sum(t).alias("s"), F.count(t).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi")])
    a = {(r["sensor_id"], r["bucket"]): (r["n"], r["lo"], r["hi"], r["s"]) for r in coarse.collect()}
    b = {(r["sensor_id"], r["bucket"]): (r["n"], r["lo"], r["hi"], r["s"]) for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][:3] == b[k][:3]
        assert (a[k][3] is None and b[k][3] is None) or math.isclose(a[k][3], b[k][3], abs_tol=1e-9)


ops = st.sampled_from(["insert", "update", "replace", "delete", " Update", "DELETE "])
feed = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 30), ops, st.integers(0, 5),
                          st.lists(st.sampled_from(changes.VALUE_COLS), unique=True)), max_size=25)


counter = st.lists(st.tuples(st.integers(1, 299), st.floats(0, 1000, allow_nan=False)), min_size=1, max_size=12)


@LAW_SETTINGS
@given(counter)
def test_rate_is_reset_aware(spark, points):
    pts = sorted({s: v for s, v in points}.items())
    data = [(T0 + dt.timedelta(seconds=s), "c_total", v, {"instance": "a"}) for s, v in pts]
    df = spark.createDataFrame(data, "ts timestamp, metric_name string, value double, tags map<string,string>")
    out = m.rate_in_window(m.distinct_samples(df), [], dt.timedelta(minutes=5), dt.timedelta(minutes=5),
                           T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=5)).collect()
    if len(pts) < 2:
        assert out == []
        return
    inc = sum(b if b < a else b - a for (_, a), (_, b) in zip(pts, pts[1:]))
    assert len(out) == 1
    assert math.isclose(out[0]["rate"], inc / (pts[-1][0] - pts[0][0]), rel_tol=1e-9, abs_tol=1e-12)


series = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6 * 24 * 60),
                            st.one_of(st.none(), st.floats(-10, 10, allow_nan=False))), min_size=1, max_size=40)


@LAW_SETTINGS
@given(series, st.integers(2, 4))
def test_sliced_moving_average_equals_plain(spark, rows, n):
    from tessera.operators.windows import moving_average
    uniq = {(k, mi): v for k, mi, v in rows}
    data = [(k, T0 + dt.timedelta(minutes=mi), v) for (k, mi), v in uniq.items()]
    df = spark.createDataFrame(data, "k int, t timestamp, v double")
    plain = {(r["k"], r["t"]): r["m"] for r in moving_average(df, ["k"], ["t"], F.col("v"), n, "m").collect()}
    sliced = {(r["k"], r["t"]): r["m"] for r in moving_average(df, ["k"], ["t"], F.col("v"), n, "m",
                                                                slice_col=F.to_date("t")).collect()}
    assert plain.keys() == sliced.keys()
    for key, a in plain.items():
        b = sliced[key]
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


marks = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.sampled_from("abc"))),
                 min_size=1, max_size=40)


@LAW_SETTINGS
@given(marks, st.integers(1, 7))
def test_last_before_with_slices_equals_one_slice(spark, rows, width):
    from tessera.operators.windows import last_before
    uniq = {(k, o): v for k, o, v in rows}
    df = spark.createDataFrame([(k, o, v) for (k, o), v in uniq.items()], "k int, o int, v string")
    one = {(r["k"], r["o"]): r["p"] for r in last_before(df, ["k"], "o", F.col("v"), F.lit(0), "p").collect()}
    many = {(r["k"], r["o"]): r["p"] for r in last_before(df, ["k"], "o", F.col("v"), F.floor(F.col("o") / width),
                                                          "p").collect()}
    want = {}
    for (k, o) in uniq:
        prior = [(o2, v) for (k2, o2), v in uniq.items() if k2 == k and o2 < o and v is not None]
        want[(k, o)] = max(prior)[1] if prior else None
    assert one == want and many == want


gauge_ops = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 5 * 24 * 60),
                               st.sampled_from(["set", "inc", "dec"]), st.integers(0, 9)), min_size=1, max_size=30)


@LAW_SETTINGS
@given(gauge_ops)
def test_sliced_gauge_equals_plain(spark, rows):
    uniq = {(g, mi): (op, v) for g, mi, op, v in rows}
    data = [(g, T0 + dt.timedelta(minutes=mi), op, float(v)) for (g, mi), (op, v) in uniq.items()]
    df = spark.createDataFrame(data, "g int, ts timestamp, op string, v double")
    plain = {(r["g"], r["ts"]): r["x"] for r in m.gauge_series(df, ["g"], "ts", "op", "v", "x").collect()}
    sliced = {(r["g"], r["ts"]): r["x"] for r in m.gauge_series(df, ["g"], "ts", "op", "v", "x",
                                                                slice_col=F.to_date("ts")).collect()}
    assert plain == sliced
