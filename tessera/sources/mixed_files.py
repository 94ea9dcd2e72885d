"""Files with different columns and types, read as one table without losing rows or values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISFIT = "array<struct<column: string, raw: string>>"


def fitted(raw: Column, have: T.DataType, want: T.DataType) -> Column:
    """``raw`` as type ``want``; null if that would change the value."""
    value = raw.try_cast(want)
    if have == want:
        return raw
    if isinstance(want, T.NumericType):
        # Exact to 19 places after the point: rounded and cut values differ from what they were.
        exact = "decimal(38,19)" if isinstance(want, (T.DecimalType, T.IntegralType)) else "double"
        value = F.when(value.try_cast(exact) == raw.try_cast(exact), value)
    return value


def conform_schema(df: DataFrame, schema: T.StructType, misfits: str = "misfits") -> DataFrame:
    """``df`` with the columns of ``schema``, and the values that don't fit in the array ``misfits``.

    Missing columns are null and others are dropped. A value that can't become
    its column's type unchanged is null, and ``misfits`` holds the column's
    name and the raw text.
    """
    have = {f.name: f.dataType for f in df.schema}
    values = {f.name: fitted(F.col(f.name), have[f.name], f.dataType) for f in schema if f.name in have}
    bad = [F.when(F.col(name).isNotNull() & value.isNull(),
                  F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("raw")))
           for name, value in values.items() if have[name] != schema[name].dataType]
    columns = (values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schema)
    return df.select(*columns, F.array_compact(F.array(*bad)).cast(MISFIT).alias(misfits))


def read_mixed(spark: SparkSession, paths: Sequence[str], schema: T.StructType, misfits: str = "misfits") -> DataFrame:
    """The Parquet files or folders ``paths``, each with its own columns and types, as one table."""
    parts = [conform_schema(spark.read.parquet(path), schema, misfits) for path in paths]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole
