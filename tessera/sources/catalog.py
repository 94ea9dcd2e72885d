"""Tables by name and SQL, published versions, relational databases, and compaction."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small lookup table from literal rows (its size is the literal's)."""
    return spark.createDataFrame(list(rows), schema)


def sql(spark: SparkSession, query: str, params: Mapping[str, object] | None = None,
        views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Spark SQL with named parameters bound as values (never pasted as text),
    over the given DataFrames registered as temporary views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(params or {}))


def publish(df: DataFrame, name: str, version: int, path: str, key: str) -> str | None:
    """Store ``df`` in the new folder ``path`` and let the view ``name`` show it from now on; return why not if it is refused.

    A version is refused if it has a ``key`` twice or none at all. Readers see
    the old version until the new one is complete: replacing the view is one
    step, and a query keeps the files that it began with.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    twice = stored.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).orderBy(key).first()
    if twice:
        return f"{key} {twice[key]} occurs {twice['count']} times" if twice[key] is not None else f"{key} is null"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT *, {int(version)} AS version FROM parquet.`{path}`")
    return None


def compact(spark: SparkSession, src: str, dst: str, time_col: str | None = None,
            older_than: dt.datetime | None = None, files: int | None = None,
            codec: str = "zstd") -> DataFrame:
    """Rewrite a table (optionally only rows older than a time) into ``files``
    compressed files at a new path; ``dst`` must not be the path read."""
    if dst.rstrip("/") == src.rstrip("/"):
        raise ValueError("compaction writes a new path; it never overwrites the path it reads")
    t = spark.read.parquet(src)
    if older_than is not None and time_col:
        t = t.filter(F.col(time_col) < F.lit(older_than))
    t = t.repartition(files) if files else t
    t.write.mode("errorifexists").option("compression", codec).parquet(dst)
    return spark.read.parquet(dst)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_by: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """A table or ``(SELECT ...) alias`` read over JDBC, split into ranges of a numeric column."""
    props = dict(properties or {})
    if partition_by is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_by, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, mode: str = "append",
               properties: Mapping[str, str] | None = None) -> None:
    """Write over JDBC in batches of ``batch_size`` rows, one connection per task."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode=mode, properties=props)


def bulk_load_json(spark: SparkSession, path: str, schema, corrupt_col: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """JSON lines read permissively: (good rows, rows that failed to parse with their text)."""
    from pyspark.sql import types as T
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])
    raw = spark.read.schema(with_corrupt).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", corrupt_col).json(path)
    raw = raw.persist()
    good = raw.filter(F.col(corrupt_col).isNull()).drop(corrupt_col)
    bad = raw.filter(F.col(corrupt_col).isNotNull()).select(corrupt_col)
    return good, bad
