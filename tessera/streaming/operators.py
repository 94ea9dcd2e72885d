"""Stream operators: windowed rollups, running aggregates, deduplication,
latest value per key, dead-lettering, and a replay-safe keyed sink.

A watermark is used only where Spark needs one to bound state; records
behind it are repaired from landed data by the jobs that need exact
results (see the message jobs).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.timeseries import _ORIGIN_US
from tessera.streaming.messages import previous_version, write_batch, written_batches


def window_start_offset(width: dt.timedelta) -> str:
    """``startTime`` aligning Spark windows to the bucket origin (a Monday)."""
    w = int(width.total_seconds() * 1_000_000)
    return f"{(_ORIGIN_US % w) // 1_000_000} seconds"


def windowed_stream(stream: DataFrame, ts: str, width: dt.timedelta, keys: Sequence[str],
                    aggs: Sequence[Column], lateness: str) -> DataFrame:
    """Tumbling-window aggregates kept current, state bounded by a watermark."""
    secs = int(width.total_seconds())
    w = F.window(ts, f"{secs} seconds", startTime=window_start_offset(width))
    out = stream.withWatermark(ts, lateness).groupBy(w.alias("window"), *keys).agg(*aggs)
    return out.withColumn("window_start", F.col("window.start")).drop("window")


def running_aggregate(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per key over the whole stream (one state row per key); run in update mode."""
    return stream.groupBy(*keys).agg(*aggs)


def first_deliveries(batch: DataFrame, batch_id: int, root: str, ids: Sequence[str], ts: str) -> DataFrame:
    """The records of a micro-batch that no earlier batch delivered, one per id.

    Copies of a record are identical, ``ts`` included, so delivered ids are
    kept by the day of ``ts`` under ``root`` and a batch is compared with its
    own days only, however late it comes. A replayed batch sees the same
    earlier batches and gives the same records.
    """
    spark = batch.sparkSession
    dated = batch.dropDuplicates(list(ids)).withColumn("delivered_day", F.coalesce(F.to_date(ts), F.lit("1970-01-01").cast("date")))
    days = [r[0] for r in dated.select("delivered_day").distinct().collect()]
    schema = T.StructType([*dated.select(*ids, "delivered_day").schema.fields, T.StructField("batch", T.LongType())])
    write_batch(dated.select(*ids, "delivered_day").limit(0), root, -1, ["delivered_day"])  # so that the first batch finds a table
    delivered = (spark.read.schema(schema).parquet(root)
                 .where((F.col("batch") < batch_id) & F.col("delivered_day").isin(days)).select(*ids))
    fresh = dated.join(delivered, list(ids), "left_anti")
    write_batch(fresh.select(*ids, "delivered_day"), root, batch_id, ["delivered_day"])
    return fresh.drop("delivered_day")


def last_value_stream(stream: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Latest values per key by ``order`` (one state row per key)."""
    return stream.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("latest")).select(
        key, *[F.col(f"latest.{v}").alias(v) for v in values])


def dead_letter(batch: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(rows with a null ``reason``, rows with their reason): split for two sinks."""
    tagged = batch.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def keyed_upsert_sink(root: str, keys: Sequence[str], order: Sequence[str], schema,
                      buckets: int = 64, choose: Callable = F.max_by) -> tuple[Callable[[DataFrame, int], None], Callable]:
    """A replay-safe ``foreachBatch`` sink keeping the latest row per key.

    The table is split into ``buckets`` hash buckets of the key. Batch ``n``
    rewrites only the buckets its rows touch (merging them with their
    previous versions, latest by ``order`` wins) under ``data/batch=n`` and
    writes a manifest naming the current version of every bucket; a
    replayed batch starts from the manifest of the batch before it, so it
    writes the same files again. With ``choose=F.min_by`` the first row by
    ``order`` wins instead. Returns the sink and a reader of the current table.
    """
    cols = [f.name for f in schema.fields]
    rest = [c for c in cols if c not in keys]

    def bucket_of(df: DataFrame) -> DataFrame:
        return df.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))

    def manifest(spark, before: int | None) -> dict[int, int]:
        ids = [b for b in written_batches(spark, f"{root}/manifest") if before is None or b < before]
        if not ids:
            return {}
        rows = spark.read.parquet(f"{root}/manifest/batch={max(ids)}").collect()
        return {r["bucket"]: r["version"] for r in rows}

    def paths(current: dict[int, int], wanted) -> list[str]:
        return [f"{root}/data/batch={current[b]}/__bucket={b}" for b in wanted if b in current]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = manifest(spark, batch_id)
        fresh = bucket_of(batch.select(*cols)).persist()
        touched = sorted(r[0] for r in fresh.select("__bucket").distinct().collect())
        old = paths(current, touched)
        both = fresh
        if old:
            both = bucket_of(spark.read.schema(schema).parquet(*old)).unionByName(fresh)
        latest = (both.groupBy("__bucket", *keys).agg(choose(F.struct(*rest), F.struct(*order)).alias("m"))
                      .select("__bucket", *keys, "m.*"))
        latest.write.mode("overwrite").partitionBy("__bucket").parquet(f"{root}/data/batch={batch_id}")
        current.update({b: batch_id for b in touched})
        spark.createDataFrame(sorted(current.items()), "bucket int, version bigint") \
             .write.mode("overwrite").parquet(f"{root}/manifest/batch={batch_id}")
        fresh.unpersist()

    def read(spark) -> DataFrame:
        current = manifest(spark, None)
        if not current:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths(current, sorted(current)))

    return sink, read
