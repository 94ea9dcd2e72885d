"""Time-series operators: fixed buckets, gap filling, OHLCV, refreshable
rollups, downsampling and retention.

Buckets are floors of microseconds since an origin (2000-01-03, a Monday),
so week buckets start on Mondays; calendar months use ``date_trunc``.
Every window here is partitioned by the series key; gap filling builds the
grid per key from that key's own first and last bucket, or from a given
range, so its size is keys x buckets and nothing more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_ORIGIN = dt.datetime(2000, 1, 3, tzinfo=dt.timezone.utc)
_ORIGIN_US = int((BUCKET_ORIGIN - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000


def width_us(width: dt.timedelta) -> int:
    return int(width.total_seconds() * 1_000_000)


def time_bucket(ts: Column | str, width: dt.timedelta, origin_us: int = _ORIGIN_US) -> Column:
    """Start of the fixed-width bucket holding ``ts`` (a TIMESTAMP column)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    w = width_us(width)
    return F.timestamp_micros(F.lit(origin_us) + F.floor((F.unix_micros(c) - F.lit(origin_us)) / F.lit(w)).cast("bigint") * F.lit(w))


def bucket_aggregate(df: DataFrame, ts: str, width: dt.timedelta, keys: Sequence, aggs: Sequence[Column],
                     start: dt.datetime | None = None, end: dt.datetime | None = None,
                     bucket_col: str = "bucket") -> DataFrame:
    """Aggregates per fixed bucket over ``[start, end)`` (filters pushed to the scan)."""
    src = df
    if start is not None:
        src = src.filter(F.col(ts) >= F.lit(start))
    if end is not None:
        src = src.filter(F.col(ts) < F.lit(end))
    return src.groupBy(time_bucket(ts, width).alias(bucket_col), *keys).agg(*aggs)


def bucket_grid(keys_df: DataFrame, start: dt.datetime, end: dt.datetime, width: dt.timedelta,
                bucket_col: str = "bucket") -> DataFrame:
    """Every bucket of ``[start, end)`` for every row of ``keys_df``."""
    step = F.expr(f"INTERVAL {int(width.total_seconds())} SECONDS")
    last = end - width
    return keys_df.withColumn(bucket_col, F.explode(F.sequence(F.lit(start), F.lit(last), step)))


def gapfill(buckets: DataFrame, keys: Sequence[str], start: dt.datetime, end: dt.datetime,
            width: dt.timedelta, bucket_col: str = "bucket") -> DataFrame:
    """Left-join aggregated buckets onto the full keys x buckets grid (gaps null)."""
    grid = bucket_grid(buckets.select(*keys).distinct(), start, end, width, bucket_col)
    return grid.join(buckets, list(keys) + [bucket_col], "left")


def locf(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str | None = None,
         filled_col: str | None = None) -> DataFrame:
    """Carry the last non-null value of ``col`` forward within each key."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    res = df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))
    if filled_col:
        res = res.withColumn(filled_col, df[col].isNull() & F.col(out or col).isNotNull())
    return res


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: str, col: str,
                       out: str | None = None) -> DataFrame:
    """Linear interpolation in time between the nearest known neighbours.

    The previous known point comes from a running ``last`` in ascending
    order and the next from a running ``last`` in descending order, so both
    frames end at the current row (no frame to ``unboundedFollowing``).
    Leading and trailing gaps stay null.
    """
    t = F.unix_micros(F.col(order)).cast("double")
    known_t = F.when(F.col(col).isNotNull(), t)
    asc = Window.partitionBy(*keys).orderBy(F.asc(order)).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    staged = (df.withColumn("__t", t)
                .withColumn("__v0", F.last(col, ignorenulls=True).over(asc))
                .withColumn("__t0", F.last(known_t, ignorenulls=True).over(asc))
                .withColumn("__v1", F.last(col, ignorenulls=True).over(desc))
                .withColumn("__t1", F.last(known_t, ignorenulls=True).over(desc)))
    value = (F.when(F.col(col).isNotNull(), F.col(col))
              .when(F.col("__t1") == F.col("__t0"), F.col("__v0"))
              .otherwise(F.col("__v0") + (F.col("__v1") - F.col("__v0"))
                         * (F.col("__t") - F.col("__t0")) / (F.col("__t1") - F.col("__t0"))))
    return staged.withColumn(out or col, value).drop("__t", "__v0", "__t0", "__v1", "__t1")


def ohlcv(df: DataFrame, ts: str, bucket: Column, keys: Sequence[str], price_open: str, high: str,
          low: str, close: str, volume: str) -> DataFrame:
    """First open, max high, min low, last close and summed volume per bucket.

    ``min_by``/``max_by`` on the bar time are partial aggregates, so a busy
    symbol is combined map-side like any sum.
    """
    return (df.groupBy(*keys, bucket.alias("bucket"))
              .agg(F.min_by(price_open, ts).alias("open"), F.max(high).alias("high"), F.min(low).alias("low"),
                   F.max_by(close, ts).alias("close"), F.sum(volume).alias("total_volume"),
                   F.count(F.lit(1)).alias("bars")))


def refresh_days(spark: SparkSession, recomputed: DataFrame, path: str, day_col: str,
                 window_days: Sequence[dt.date]) -> None:
    """Rewrite the day partitions in ``window_days`` of the table at ``path``.

    Days with recomputed rows are replaced through dynamic partition
    overwrite; a window day that has no rows any more is overwritten with
    an empty partition, so vanished rows do not survive. Other days are not
    touched.
    """
    present = {r[0] for r in recomputed.select(day_col).distinct().collect()}
    (recomputed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(day_col).parquet(path))
    empty = recomputed.drop(day_col).limit(0)
    for day in window_days:
        if day not in present:
            empty.write.mode("overwrite").parquet(f"{path}/{day_col}={day.isoformat()}")


def days_between(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """UTC days touched by ``[start, end)``."""
    first = start.astimezone(dt.timezone.utc).date()
    last = (end - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc).date()
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def downsample(fine: DataFrame, keys: Sequence[str], bucket: Column, sums: Sequence[str],
               counts: Sequence[str], mins: Sequence[str], maxs: Sequence[str]) -> DataFrame:
    """Coarse buckets from a stored fine rollup: merge sums, counts, min and max."""
    return (fine.groupBy(*keys, bucket.alias("bucket"))
                .agg(*[F.sum(c).alias(c) for c in list(sums) + list(counts)],
                     *[F.min(c).alias(c) for c in mins], *[F.max(c).alias(c) for c in maxs]))


def apply_retention(df: DataFrame, ts: str, keep: dt.timedelta, now: dt.datetime) -> DataFrame:
    """Rows younger than ``keep`` at ``now`` (``ts >= now - keep``)."""
    return df.filter(F.col(ts) >= F.lit(now - keep))


def typed_aggs(spec: Mapping[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in spec.items()]
