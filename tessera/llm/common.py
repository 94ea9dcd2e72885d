"""Pieces that several corpus operators share: stored intermediates, group
numbering that never sorts a group in one task, and connected components."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job, work_path
from tessera.sources.tables import read_table

#: Rows handed to a Python worker at once. Texts can be long, so batches are
#: kept well under Spark's default of 10,000 rows.
ROWS_PER_BATCH = 500


def corpus_job(fn):
    """A named job whose Python workers get small batches of long texts."""
    @job
    @functools.wraps(fn)
    def run(spark: SparkSession, base_dir: str, *args, **kwargs):
        small_batches(spark)
        return fn(spark, base_dir, *args, **kwargs)

    return run


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps reuse the files instead of computing ``df`` again, lost
    executors do not lose them, and joins know their real size.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name based on ``base`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def number_within(df: DataFrame, keys: list[str], name: str, spread: int = 256) -> DataFrame:
    """Number the rows of each group of ``keys`` from 0 without gaps.

    A group is spread over ``spread`` slices by a hash of the whole row. Rows
    are numbered inside their slice, and each slice starts where the one
    before it ends, so a group of any size is numbered by many tasks. Equal
    rows are interchangeable, and keys must not be null. ``df`` is read twice:
    pass a stored table.
    """
    ordered = [F.col(c) for c in df.columns]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*ordered), F.lit(spread)).cast("int"))
    by = [*keys, "_slice"]
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*by).count()
              .select(*by, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*ordered))
    return (sliced.withColumn("_rank", rank)
            .join(starts, by)
            .withColumn(name, F.col("_start") + F.col("_rank") - 1)
            .drop("_slice", "_start", "_rank"))


def checksum_bucket(column: str, modulus: int) -> Column:
    """``crc32`` of the column's text form, modulo ``modulus``; null counts as empty."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def connected_components(edges: DataFrame, low: str, high: str) -> DataFrame:
    """``node``, ``component``: the smallest node each node can reach.

    ``edges`` has one row per link between two long ids. Each round replaces
    links by shorter ones to the smallest neighbour: first every node links
    its larger neighbours to its smallest one, then every node links its
    smaller neighbours to the smallest one. The rounds end when no link
    changes; their number grows with the logarithm of the longest chain.
    Every round is checkpointed, so a lost executor costs one round at most.
    """
    def neighbours(links: DataFrame) -> DataFrame:
        return links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))

    links = (edges.select(F.greatest(low, high).alias("a"), F.least(low, high).alias("b"))
             .where("a > b").distinct().checkpoint())
    before = None
    while True:
        both = neighbours(links)
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = (small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b")))
                 .distinct().checkpoint())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
