"""Operators over scraped metric samples ``(ts, metric_name, value, tags)``.

A series is a metric name plus its label map. Label maps cannot be grouped
on directly, so each sample gets ``series``: the sorted label entries as
JSON text, a stable and hashable key.

Range queries evaluate at steps ``t`` of a grid over samples in the
trailing window ``(t - window, t]``. Rather than joining samples to steps,
each sample is exploded to the (at most ``window / step``) steps it serves,
so the work is proportional to the samples, never to samples x steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_series(df: DataFrame) -> DataFrame:
    """Add ``series`` (metric name and sorted labels as JSON) to samples."""
    return df.withColumn("series", F.to_json(F.struct(
        F.col("metric_name").alias("m"), F.array_sort(F.map_entries("tags")).alias("l"))))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with identical rows kept once (labels compared as sorted entries)."""
    s = with_series(samples)
    return s.dropDuplicates(["series", "ts", "value"])


def _us(t: dt.datetime) -> int:
    return int(t.timestamp() * 1_000_000)


def serving_steps(ts: Column, window: dt.timedelta, step: dt.timedelta, start: dt.datetime,
                  end: dt.datetime) -> Column:
    """Array of grid steps ``t`` (``start + k * step <= end``) with ``t - window < ts <= t``."""
    s0, w, st, e = _us(start), int(window.total_seconds() * 1e6), int(step.total_seconds() * 1e6), _us(end)
    us = F.unix_micros(ts)
    first_k = F.greatest(F.ceil((us - F.lit(s0)) / F.lit(st)), F.lit(0)).cast("bigint")
    last_k = F.least(F.ceil((us + F.lit(w) - F.lit(s0)) / F.lit(st)) - 1, F.lit((e - s0) // st)).cast("bigint")
    return F.when(first_k <= last_k, F.transform(F.sequence(first_k, last_k),
                                                lambda k: F.timestamp_micros(F.lit(s0) + k * F.lit(st))))


def explode_steps(samples: DataFrame, window: dt.timedelta, step: dt.timedelta, start: dt.datetime,
                  end: dt.datetime) -> DataFrame:
    return samples.withColumn("t", F.explode(serving_steps(F.col("ts"), window, step, start, end)))


def latest_in_window(samples: DataFrame, keys: Sequence[str], window: dt.timedelta, step: dt.timedelta,
                     start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per series and step, the latest sample in ``(t - window, t]`` (instant selector).

    Of samples with the same time the largest value counts.
    """
    e = explode_steps(samples, window, step, start, end)
    return (e.groupBy("t", "series", *keys)
             .agg(F.max(F.struct("ts", "value")).alias("s"))
             .select("t", "series", *keys, F.col("s.ts").alias("ts"), F.col("s.value").alias("value")))


def rate_in_window(samples: DataFrame, keys: Sequence[str], window: dt.timedelta, step: dt.timedelta,
                   start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per-second, reset-aware counter rate per series and step.

    Within each ``(series, t)`` window, the delta between consecutive
    samples is their difference, or the later value when the counter fell
    (a restart); samples sharing a timestamp are taken in value order. Rate = sum of deltas / seconds between the first and last
    sample; windows with fewer than two samples give no rate.
    """
    e = explode_steps(samples, window, step, start, end)
    w = Window.partitionBy("series", "t").orderBy("ts", "value")
    prev = F.lag("value").over(w)
    deltas = e.withColumn("delta", F.when(prev.isNull(), F.lit(None).cast("double"))
                                     .when(F.col("value") < prev, F.col("value"))
                                     .otherwise(F.col("value") - prev))
    per = (deltas.groupBy("t", "series", *keys)
                 .agg(F.sum("delta").alias("increase"), F.count(F.lit(1)).alias("n"),
                      F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    secs = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1e6
    return (per.filter((F.col("n") >= 2) & (secs > 0))
               .select("t", "series", *keys, (F.col("increase") / secs).alias("rate")))


def aggregate_over_time(samples: DataFrame, keys: Sequence[str], window: dt.timedelta, step: dt.timedelta,
                        start: dt.datetime, end: dt.datetime, agg: Column, name: str) -> DataFrame:
    """``agg`` of each series' samples in ``(t - window, t]`` at every step."""
    e = explode_steps(samples, window, step, start, end)
    return e.groupBy("t", "series", *keys).agg(agg.alias(name))


def histogram_quantile(bucket_rates: DataFrame, keys: Sequence[str], q: float, le_col: str = "le",
                       rate_col: str = "rate", name: str = "quantile") -> DataFrame:
    """Quantile ``q`` from cumulative bucket rates per group.

    The rank is ``q`` times the ``+Inf`` bucket's rate; the answer is
    interpolated linearly inside the first bucket (by ascending bound) whose
    rate reaches the rank, from the previous bound (0 for the first). If
    that bucket is ``+Inf`` the answer is the largest finite bound; a zero
    ``+Inf`` rate gives null. Groups without a ``+Inf`` rate give no row.
    Each group holds one small array of its bounds (one per bucket).
    """
    b = bucket_rates.withColumn("__le", F.when(F.col(le_col) == "+Inf", F.lit(float("inf")))
                                          .otherwise(F.col(le_col).try_cast("double")))
    g = (b.groupBy(*keys, "__le").agg(F.sum(rate_col).alias("__r"))
          .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("__le").alias("le"),
                                                                    F.col("__r").alias("r")))).alias("bk")))
    inf_rate = F.try_element_at(F.filter("bk", lambda x: x["le"] == float("inf")), F.lit(1))["r"]
    g = g.withColumn("__inf", inf_rate).filter(F.col("__inf").isNotNull())
    rank = F.lit(q) * F.col("__inf")
    idx = F.array_position(F.transform("bk", lambda x: x["r"] >= rank), True)
    hit = F.try_element_at("bk", idx.cast("int"))
    prev = F.when(idx > 1, F.try_element_at("bk", (idx - 1).cast("int")))
    lower = F.coalesce(prev["le"], F.lit(0.0))
    below = F.coalesce(prev["r"], F.lit(0.0))
    finite = F.filter("bk", lambda x: x["le"] != float("inf"))
    largest_finite = F.array_max(F.transform(finite, lambda x: x["le"]))
    value = (F.when(F.col("__inf") == 0, F.lit(None).cast("double"))
              .when(hit["le"] == float("inf"), largest_finite)
              .otherwise(lower + (hit["le"] - lower) * (rank - below) / (hit["r"] - below)))
    return g.select(*keys, value.alias(name))


def counter_series(events: DataFrame, labels: Sequence[str], ts: str, inc: Column | None = None,
                   name: str = "counter") -> DataFrame:
    """A counter that only grows: the running sum of increments per label set."""
    from tessera.operators.windows import running_count
    key = F.to_json(F.struct(*labels)) if labels else F.lit("")
    return running_count(events, key, [ts], F.date_trunc("hour", ts), name=name, weight=inc)


def gauge_series(events: DataFrame, labels: Sequence[str], ts: str, op: str, value: str,
                 name: str = "gauge", slice_col: Column | None = None) -> DataFrame:
    """A gauge: 'set' replaces the value, 'inc'/'dec' change it, in ``ts`` order.

    A running count of sets splits each series into segments; within a
    segment the value is the set value plus the running sum of later
    changes (0 before any set). With ``slice_col`` (monotone in ``ts``) the
    windows run per (series, slice), starting from the value the series had
    at the end of its earlier slices (one summary row per series and slice).
    """
    is_set = F.col(op) == "set"
    signed = F.when(F.col(op) == "inc", F.col(value)).when(F.col(op) == "dec", -F.col(value)).otherwise(F.lit(0.0))
    part = list(labels) if slice_col is None else [*labels, "__slice"]
    ev = events if slice_col is None else events.withColumn("__slice", slice_col)
    w = Window.partitionBy(*part).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    seg = ev.withColumn("__seg", F.sum(is_set.cast("int")).over(w))
    w2 = Window.partitionBy(*part, "__seg").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    base = F.first(F.when(is_set, F.col(value)), ignorenulls=True).over(w2)
    if slice_col is None:
        return seg.withColumn(name, F.coalesce(base, F.lit(0.0)) + F.sum(signed).over(w2)).drop("__seg")
    # One row per (series, slice): its net change and, if it sets, its end value.
    last_set = F.max_by(F.struct(F.col(value).alias("v"), F.col(ts).alias("t")), F.when(is_set, F.col(ts)))
    summary = ev.groupBy(*labels, "__slice").agg(F.sum(signed).alias("__net"), last_set.alias("__ls"))
    after_set = (ev.join(summary.select(*labels, "__slice", F.col("__ls.t").alias("__lt")), [*labels, "__slice"])
                   .filter(F.col("__lt").isNotNull() & (F.col(ts) > F.col("__lt")))
                   .groupBy(*labels, "__slice").agg(F.sum(signed).alias("__after")))
    summary = (summary.join(after_set, [*labels, "__slice"], "left")
                      .withColumn("__end_if_set", F.when(F.col("__ls").isNotNull(),
                                                         F.col("__ls.v") + F.coalesce("__after", F.lit(0.0)))))
    ws = Window.partitionBy(*labels).orderBy("__slice")
    grp = F.sum(F.col("__ls").isNotNull().cast("int")).over(ws.rowsBetween(Window.unboundedPreceding, 0))
    summary = summary.withColumn("__grp", grp)
    wg = Window.partitionBy(*labels, "__grp").orderBy("__slice").rowsBetween(Window.unboundedPreceding, 0)
    end_state = (F.coalesce(F.first("__end_if_set", ignorenulls=True).over(wg), F.lit(0.0))
                 + F.sum(F.when(F.col("__ls").isNull(), F.col("__net")).otherwise(F.lit(0.0))).over(wg))
    carry = (summary.withColumn("__end", end_state)
                    .withColumn("__start", F.coalesce(F.lag("__end").over(ws), F.lit(0.0)))
                    .select(*labels, "__slice", "__start"))
    out = seg.join(carry, [*labels, "__slice"], "left")
    value_col = F.when(F.col("__seg") > 0, base + F.sum(signed).over(w2)).otherwise(
        F.col("__start") + F.sum(signed).over(w2))
    return out.withColumn(name, value_col).drop("__seg", "__slice", "__start")


def metric_summary(observations: DataFrame, labels: Sequence[str], value: str,
                   quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Count, sum and exact quantiles of observations per label set."""
    v = F.col(value)
    per_label = observations.groupBy(*labels).agg(
        F.count(v).alias("count"), F.sum(v).alias("sum"), F.percentile(v, list(quantiles)).alias("__q"))
    return per_label.select(*labels, "count", "sum",
                            *[F.col("__q")[i].alias(f"q{int(q * 1000):03d}") for i, q in enumerate(quantiles)])
