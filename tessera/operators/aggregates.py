"""Grouped and whole-table aggregations.

All of these run as Spark's partial (map-side) plus final aggregation, so a
hot group is pre-combined inside every task before the shuffle and never
lands on one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_aggregate(df: DataFrame, keys: Sequence, aggs: Sequence[Column],
                    having: Column | None = None) -> DataFrame:
    out = df.groupBy(*keys).agg(*aggs)
    return out.filter(having) if having is not None else out


def describe_columns(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact median and max of ``col`` per key."""
    c = F.col(col)
    return (df.filter(c.isNotNull()).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"), F.avg(c).cast("double").alias("mean"),
                   F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"),
                   F.percentile(c, 0.5).alias("median"), F.max(c).alias("max")))


def count_distinct(df: DataFrame, keys: Sequence, cols: Mapping[str, Column]) -> DataFrame:
    """Exact distinct counts per key, e.g. daily users and sessions."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(name) for name, c in cols.items()])


def approx_distinct(df: DataFrame, keys: Sequence, col: Column, name: str,
                    rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(name))


def conditional_aggregate(df: DataFrame, keys: Sequence, aggs: Mapping[str, Column]) -> DataFrame:
    """Aggregates each with its own filter, e.g. ``{"errors": F.count_if(...)}``."""
    return df.groupBy(*keys).agg(*[c.alias(name) for name, c in aggs.items()])


def approx_quantiles(df: DataFrame, keys: Sequence, col: str, ps: Mapping[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles: each result is an actual value of the group
    whose rank is within ``n / accuracy`` of the exact rank."""
    c = F.col(col)
    return (df.filter(c.isNotNull()).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.percentile_approx(c, p, accuracy).alias(name) for name, p in ps.items()]))


def pivot(df: DataFrame, index: Sequence[str], column: Column, values: Sequence[str],
          agg: Column | None = None, fill=0) -> DataFrame:
    """Long to wide with a fixed value list (no extra pass to find the values)."""
    out = (df.withColumn("__pivot", column).groupBy(*index).pivot("__pivot", list(values))
             .agg(agg if agg is not None else F.count(F.lit(1))))
    return out.fillna(fill, subset=list(values)) if fill is not None else out


def histogram(df: DataFrame, col: str, width: float, aggs: Sequence[Column],
              zero: Mapping[str, object]) -> DataFrame:
    """Fixed-width buckets ``floor(x / width) * width`` from the lowest to the
    highest non-empty bucket, empty inner buckets filled with ``zero``.

    The two bounds come back as numbers; the grid between them is a
    distributed ``range``, so a wide value range is spread over tasks.
    """
    idx = F.floor(F.col(col) / width).cast("bigint")
    agg = df.filter(F.col(col).isNotNull()).groupBy(idx.alias("__i")).agg(*aggs)
    lo, hi = agg.agg(F.min("__i"), F.max("__i")).first()
    spark = df.sparkSession
    if lo is None:
        return agg.withColumn("bucket", F.lit(None).cast("double")).drop("__i").limit(0)
    grid = spark.range(lo, hi + 1).withColumnRenamed("id", "__i")
    return (grid.join(agg, "__i", "left")
                .withColumn("bucket", (F.col("__i") * F.lit(width)).cast("double"))
                .drop("__i").fillna(dict(zero)))


def range_buckets(df: DataFrame, col: str, ranges: Sequence[tuple[str, float | None, float | None]],
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows per named half-open range ``[from, to)``; ranges may overlap.

    One scan: each row is tagged with every range containing it (a small
    fixed array), exploded and grouped; a range list of literals has a
    proven size bound. Ranges with no row appear with a zero count.
    """
    c = F.col(col)
    tags = []
    for name, lo, hi in ranges:
        cond = c.isNotNull()
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        tags.append(F.when(cond, F.lit(name)))
    tagged = df.withColumn("range", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    aggs = [F.count(F.lit(1)).alias("products")] + [v.alias(k) for k, v in (extra or {}).items()]
    counted = tagged.groupBy("range").agg(*aggs)
    spark = df.sparkSession
    names = spark.createDataFrame([(n,) for n, _, _ in ranges], "range string")
    return names.join(counted, "range", "left").fillna({"products": 0})


def facets(df: DataFrame, facet_cols: Mapping[str, Column]) -> DataFrame:
    """Value counts for several facets in one pass: ``(facet, value, products)``.

    Each facet expression yields an array of values per row (distinct within
    the row); rows are exploded once per facet and grouped together.
    """
    def tag(name):
        return lambda v: F.struct(F.lit(name).alias("facet"), v.cast("string").alias("value"))

    parts = [F.transform(F.array_distinct(expr), tag(name)) for name, expr in facet_cols.items()]
    exploded = df.select(F.explode(F.flatten(F.array(*parts))).alias("fv"))
    return (exploded.groupBy(F.col("fv.facet").alias("facet"), F.col("fv.value").alias("value"))
                    .agg(F.count(F.lit(1)).alias("products")))


def top_terms(df: DataFrame, field: Column, k: int, aggs: Sequence[Column],
              order: Sequence[Column]) -> DataFrame:
    """The ``k`` most frequent values of ``field`` with sub-aggregates."""
    return df.groupBy(field.alias("value")).agg(*aggs).orderBy(*order).limit(k)


def date_histogram(df: DataFrame, ts: str, unit: str, keys: Sequence, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per calendar ``unit`` ('hour', 'day', 'month', ...)."""
    return df.groupBy(F.date_trunc(unit, F.col(ts)).alias("bucket"), *keys).agg(*aggs)


def aggregate_buckets(df: DataFrame, inner_keys: Sequence, inner_aggs: Sequence[Column],
                      outer_keys: Sequence, outer_aggs: Sequence[Column]) -> DataFrame:
    """Aggregate the result of an aggregation (two shuffle stages)."""
    return df.groupBy(*inner_keys).agg(*inner_aggs).groupBy(*outer_keys).agg(*outer_aggs)
