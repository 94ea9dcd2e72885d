"""Window operators: moving averages, period changes, latest rows, running counts.

Every window here is partitioned by a key. Where a single key may carry a
large share of the rows (a running counter per country), the running value
is computed in two levels so no task sorts a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moving_average(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: Column,
                   n: int, name: str = "moving_avg", slice_col: Column | None = None) -> DataFrame:
    """Mean of this row and the ``n - 1`` rows before it (nulls still take a row).

    With ``slice_col`` (monotone in ``order``, e.g. the day) the window runs
    per (key, slice): each slice's first rows borrow the last ``n - 1``
    values carried from the key's earlier slices (one small array per key
    and slice), so a key with a huge share of the rows is spread over one
    task per slice.
    """
    if slice_col is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, 0)
        return df.withColumn(name, F.avg(col).over(w))
    keep = n - 1
    base = df.withColumn("__slice", slice_col).withColumn("__v", F.struct(col.cast("double").alias("v")))
    w_in = Window.partitionBy(*keys, "__slice").orderBy(*order)
    last_first = Window.partitionBy(*keys, "__slice").orderBy(*[F.desc(o) for o in order])
    tails = (base.withColumn("__r", F.row_number().over(last_first)).filter(F.col("__r") <= keep)
                 .groupBy(*keys, "__slice")
                 .agg(F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col("__v")))).alias("__t")))
    w_prev = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.flatten(F.collect_list(F.transform("__t", lambda x: x["__v"])).over(w_prev))
    carry = tails.withColumn("__carry", F.slice(seen, F.greatest(F.size(seen) - (keep - 1), F.lit(1)), keep))
    own = F.collect_list("__v").over(w_in.rowsBetween(-keep, 0))
    joined = base.join(carry.select(*keys, "__slice", "__carry"), [*keys, "__slice"], "left")
    both = F.concat(F.coalesce(F.col("__carry"), F.array().cast("array<struct<v:double>>")), own)
    window_vals = F.slice(both, F.greatest(F.size(both) - keep, F.lit(1)), n)
    present = F.filter(F.transform(window_vals, lambda x: x["v"]), lambda v: v.isNotNull())
    avg = F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, v: a + v) / F.size(present))
    return joined.withColumn(name, avg).drop("__slice", "__v", "__carry")


def period_change(df: DataFrame, keys: Sequence[str], order: str, col: str,
                  name: str = "change") -> DataFrame:
    """Difference from the previous row of the key; null for the first."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, F.col(col) - F.lag(col).over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key by ``order`` (``DISTINCT ON``).

    ``row_number() = 1`` is planned with a window group limit, so each task
    keeps one candidate per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
              position_col: str = "position") -> DataFrame:
    """The newest ``n`` rows per key, with 1-based positions."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w).cast("int"))
              .filter(F.col(position_col) <= n))


def running_count(df: DataFrame, key: Column, order: Sequence[str], slice_col: Column,
                  name: str = "counter", weight: Column | None = None) -> DataFrame:
    """Running total per ``key`` in ``order`` (counts, or sums of ``weight``).

    Two levels keep hot keys distributed: totals per (key, slice) are
    aggregated and prefix-summed per key (one row per slice, small), then
    each (key, slice) is windowed on its own and offset by the earlier
    slices. ``slice_col`` must be monotone in ``order`` (e.g. the day of the
    event time when ordering by event time).
    """
    w_val = weight if weight is not None else F.lit(1)
    base = df.withColumn("__key", key).withColumn("__slice", slice_col).withColumn("__w", w_val)
    per_slice = base.groupBy("__key", "__slice").agg(F.sum("__w").alias("__slice_total"))
    w_prefix = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("__offset", F.coalesce(F.sum("__slice_total").over(w_prefix), F.lit(0)))
    w_in = Window.partitionBy("__key", "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = base.withColumn("__in", F.sum("__w").over(w_in))
    return (inner.join(offsets.select("__key", "__slice", "__offset"),
                       inner["__key"].eqNullSafe(offsets["__key"]) & (inner["__slice"] == offsets["__slice"]))
                 .select(*[inner[c] for c in df.columns],
                         (F.col("__offset") + F.col("__in")).alias(name)))


def sessionize(df: DataFrame, key: str, ts: str, tie: str, gap_seconds: int,
               slice_col: Column, session_col: str = "session_seq") -> DataFrame:
    """Number the sessions of each key: a new session starts at the key's
    first event and after every gap longer than ``gap_seconds``.

    Both steps are two-level so a key with a huge share of the rows never
    sorts in one task: the previous event time comes from a ``lag`` inside
    each (key, slice) plus the previous slice's last time (one row per key
    and slice), and the session number is a running count of starts per
    (key, slice) offset by the starts of earlier slices. ``slice_col`` must
    be monotone in ``ts`` (e.g. the event date).
    """
    base = df.withColumn("__slice", slice_col)
    last = base.groupBy(key, "__slice").agg(F.max(ts).alias("__slice_last"))
    w_slices = Window.partitionBy(key).orderBy("__slice")
    carry = last.withColumn("__carry", F.lag("__slice_last").over(w_slices)).select(key, "__slice", "__carry")
    w_in = Window.partitionBy(key, "__slice").orderBy(ts, tie)
    prev = F.coalesce(F.lag(ts).over(w_in), F.col("__carry"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    marked = (base.join(carry, [key, "__slice"], "left")
                  .withColumn("__start", F.when(prev.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
                  .drop("__carry"))
    numbered = running_count(marked, F.col(key), [ts, tie], F.col("__slice"), name=session_col,
                             weight=F.col("__start"))
    return numbered.drop("__slice", "__start")


def last_before(df: DataFrame, keys: Sequence[str], order: str, value: Column, slice_col: Column,
                name: str) -> DataFrame:
    """The last non-null ``value`` strictly before each row, per key, by ``order``.

    Two-level: a running ``last`` inside each (key, slice), falling back to
    the last value of the key's earlier slices (one row per key and slice),
    so a key with a huge share of the rows is spread over its slices.
    ``slice_col`` must be monotone in ``order``.
    """
    base = df.withColumn("__slice", slice_col).withColumn("__val", value)
    per_slice = (base.groupBy(*keys, "__slice")
                     .agg(F.max_by("__val", F.when(F.col("__val").isNotNull(), F.col(order))).alias("__last")))
    w_prev = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.withColumn("__carry", F.last("__last", ignorenulls=True).over(w_prev)).drop("__last")
    w_in = Window.partitionBy(*keys, "__slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.withColumn("__in", F.last("__val", ignorenulls=True).over(w_in))
    return (inner.join(carry, [*keys, "__slice"], "left")
                 .withColumn(name, F.coalesce("__in", "__carry"))
                 .drop("__slice", "__val", "__in", "__carry"))


def latest_within(rows: DataFrame, events: DataFrame, key: str, time: str, values: Sequence[str], days: int) -> DataFrame:
    """``rows`` with ``event``: the latest event of the same ``key`` in the ``days`` days up to ``time``, or null.

    Both tables have ``key`` and ``time``, never null. ``event`` is a struct of
    ``at`` and ``values``; of events at one time the one with the least values
    counts. Rows are compared only with events of their own day. Of each earlier
    day one event is enough, so a very active key forms no pairs.
    """
    moments = (events.groupBy(key, time).agg(F.min(F.struct(*values)).alias("v"))
               .select(key, time, F.struct(F.col(time).alias("at"), "v.*").alias("event")))
    both = (rows.withColumn("is_row", F.lit(True))
            .unionByName(moments.withColumn("is_row", F.lit(False)), allowMissingColumns=True)
            .withColumn("day", F.to_date(time)))
    so_far = Window.partitionBy(key, "day").orderBy(time, "is_row").rowsBetween(Window.unboundedPreceding, 0)
    same_day = both.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).filter("is_row")
    later_days = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add("day", n))
    earlier = (moments.groupBy(key, F.to_date(time).alias("day")).agg(F.max("event").alias("event"))
               .select(key, "event", F.explode(later_days).alias("day"))
               .groupBy(key, "day").agg(F.max("event").alias("earlier")))
    found = F.coalesce("event", "earlier")
    return (same_day.join(earlier, [key, "day"], "left")
            .withColumn("event", F.when(found["at"] > F.col(time) - F.make_dt_interval(F.lit(days)), found))
            .select(*rows.columns, "event"))
