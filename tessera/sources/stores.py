"""Stored event tables: files of limited size, each with a narrow range of keys and times.

Rows are dealt to writing tasks by sampled ranges, so a large day or a busy key
is written by several tasks, while small days get one file each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows for each writing task, in files. A task holds much more than a file, so few files are cut short where one task ends.
FILES_PER_TASK = 4
#: Rows for each writing task at most, so that large files don't make large tasks.
ROWS_PER_TASK = 500_000


def write_in_ranges(df: DataFrame, path: str, folders: Sequence[str], order: Sequence[str], rows_per_file: int) -> None:
    """Write ``df`` to the new folder ``path``, sorted by ``order`` within each of ``folders``.

    No file holds more than ``rows_per_file`` rows. The files of one folder
    cover ranges of ``order`` that meet in their end points at most. Rows with
    equal values may be split between files, by a hash of the whole row.
    """
    tasks = df.count() // min(rows_per_file * FILES_PER_TASK, ROWS_PER_TASK) + 1
    plain = [f.name for f in df.schema if f.dataType.typeName() not in ("map", "variant")]
    dealt = df.repartitionByRange(tasks, *folders, *order, F.xxhash64(*plain))
    (dealt.sortWithinPartitions(*folders, *order).write.mode("errorifexists").option("compression", "zstd")
     .option("maxRecordsPerFile", rows_per_file).partitionBy(*folders).parquet(path))


def footer_statistics(spark: SparkSession, path: str, folders: Sequence[str], ranges: Sequence[str]) -> DataFrame:
    """Per folder: ``rows``, the least and greatest value of each of ``ranges``, ``files`` and ``bytes``.

    Counts and ranges come from the footers of the Parquet files: the
    aggregation is pushed into the reader, which reads no column. It keeps
    ranges of numbers and dates only. Sizes come from the file listing.
    """
    reader = spark.newSession()
    for name, value in {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true",
                        "spark.sql.session.timeZone": "UTC"}.items():
        reader.conf.set(name, value)
    rows = reader.read.parquet(path).groupBy(*folders).agg(
        F.count("*").alias("rows"), *(f(c).alias(f"{which}_{c}") for c in ranges for which, f in (("min", F.min), ("max", F.max))))
    files = (reader.read.format("binaryFile").load(path).groupBy(*folders)
             .agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))
    return rows.join(files, list(folders))


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class KeyedStore:
    """An event table in folders by day and by a hash of its key, for lookups of some keys within some time."""

    path: str
    key: str
    time: str
    buckets: int
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame, path: str, key: str, time: str, rows_per_file: int = 1_000_000) -> KeyedStore:
        """Store ``df`` once; there are as many buckets as an average day needs files."""
        day = F.to_date(time)
        size = df.agg(F.count("*").alias("rows"), F.count_distinct(day).alias("days")).first()
        buckets = size["rows"] // (rows_per_file * max(size["days"], 1)) + 1
        placed = df.withColumn("_day", day).withColumn("_bucket", bucket_of(F.col(key), buckets))
        store = cls(path, key, time, buckets, placed.schema)
        write_in_ranges(placed, path, ["_day", "_bucket"], [key, time], rows_per_file)
        return store

    def candidates(self, keys: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """The rows from ``start`` to before ``end`` in all buckets that can hold one of ``keys``; no other folder is opened."""
        wanted = [r[0] for r in keys.select(bucket_of(F.col(self.key), self.buckets)).distinct().collect()]
        last = (end - dt.timedelta(microseconds=1)).date()
        return (keys.sparkSession.read.schema(self.schema).parquet(self.path)
                .where(F.col("_day").between(F.lit(start.date()), F.lit(last)) & F.col("_bucket").isin(wanted))
                .where((F.col(self.time) >= F.lit(start)) & (F.col(self.time) < F.lit(end))).drop("_day", "_bucket"))

    def lookup(self, keys: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """The rows of ``keys``, a table with the key's column, from ``start`` to before ``end``."""
        return self.candidates(keys, start, end).join(keys.select(self.key), self.key, "left_semi")
