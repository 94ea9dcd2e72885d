"""Exact percentiles by counting in ever narrower ranges.

A percentile needs the values at one or two ranks of a group. The range that
holds such a rank is cut into cells, the values in each cell are counted, and
the cell with the rank is the next range, until all values in it are equal.
Every pass moves one row per cell and task, however many values a group has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialized

#: Cells into which a range is cut; ranges of fewer whole numbers take one pass.
CELLS = 4096


def cell_of(value: Column, low: Column, high: Column) -> Column:
    """The cell of a value within a range. The highest value has the last cell for itself, so every pass gets further."""
    width = high - low
    place = F.when(width < float("inf"), F.floor((value - low) / width * (CELLS - 1))).otherwise(F.lit(0))
    return F.when(value == high, CELLS - 1).otherwise(F.least(place, F.lit(CELLS - 2))).cast("int")


def percentiles(df: DataFrame, keys: Sequence[str], col: str, ps: Mapping[str, float]) -> DataFrame:
    """``keys``, the number ``n`` of values, and one column per entry of ``ps``.

    A percentile ``p`` lies at position ``p * (n - 1)`` of the sorted values,
    between two of them in proportion. Values count as doubles; null ones are
    left out, and a group without any has no row. Null keys form a group.
    Without ``keys`` the whole table is one group. ``df`` is read in every pass.
    """
    group = F.struct(*keys) if keys else F.struct(F.lit(0).alias("all"))
    values = df.select(group.alias("group"), F.col(col).cast("double").alias("value")).where("value is not null")
    wanted = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in ps.items()))
    # Each percentile has two targets: the rank below its position and the one above.
    targets = materialized(
        values.groupBy("group").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        .select("*", F.explode(wanted).alias("w")).select("*", (F.col("w.p") * (F.col("n") - 1)).alias("position"))
        .select("group", "n", "low", "high", F.col("w.name").alias("name"), "position",
                F.explode(F.array(F.floor("position"), F.ceil("position"))).alias("rank"))
        .distinct().withColumn("skip", F.col("rank")), "percentile-ranges")

    while targets.where("low < high").limit(1).count():
        ranges = targets.where("low < high").select("group", "low", "high").distinct()
        cell = cell_of(F.col("value"), F.col("low"), F.col("high"))
        cells = (values.join(ranges, "group").where("value between low and high")
                 .groupBy("group", "low", "high", cell.alias("cell"))
                 .agg(F.count("*").alias("size"), F.min("value").alias("least"), F.max("value").alias("most")))
        before = Window.partitionBy("group", "low", "high").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        cells = cells.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        found = (targets.where("low < high").join(cells, ["group", "low", "high"])
                 .where("skip >= before and skip < before + size")
                 .select("group", "n", F.col("least").alias("low"), F.col("most").alias("high"), "name", "position", "rank",
                         (F.col("skip") - F.col("before")).alias("skip")))
        targets = materialized(targets.where("low >= high").unionByName(found), "percentile-ranges")

    # With the rank below first and the one above last, the position says how far to go from one to the other.
    below, above = F.min_by("low", "rank"), F.max_by("low", "rank")
    share = F.max(F.col("position") - F.floor("position"))
    value = F.when(below == above, below).otherwise(below + share * (above - below))
    each = targets.groupBy("group", "n", "name").agg(value.alias("value"))
    return (each.groupBy("group", "n").agg(*(F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in ps))
            .select(*(F.col("group")[k].alias(k) for k in keys), "n", *ps))


def summarize(df: DataFrame, col: str, *more: Column) -> DataFrame:
    """One row: ``count``, ``sum``, ``mean``, exact ``median``, sample ``stddev``, ``min`` and ``max`` of a column, and ``more`` aggregates.

    Without values the count is 0 and the rest null; with one value the deviation is null.
    """
    value = F.col(col)
    median = percentiles(df, [], col, {"median": 0.5}).select("median").scalar()
    return (df.agg(F.count(value).alias("count"), F.sum(value).alias("sum"), F.avg(value).alias("mean"),
                   F.stddev_samp(value).alias("stddev"), F.min(value).alias("min"), F.max(value).alias("max"), *more)
            .withColumn("median", median))
