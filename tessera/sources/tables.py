"""Loading the named Parquet tables a job works on.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reading through here keeps every scan lazy so Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_path


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", compression: str = "zstd") -> str:
    """Write ``df`` as Parquet and return the path."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later steps don't compute it again."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    """Write counts as rows ``kind``, ``rows`` to the new folder ``path``."""
    spark.createDataFrame([*counts.items()], "kind string, rows long").coalesce(1).write.parquet(path)
