"""Price-bar jobs: daily OHLCV from one-minute bars, stored and refreshable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import timeseries as ts
from tessera.operators.turning_points import turning_points
from tessera.session import job, work_path
from tessera.sources.tables import materialized, read_table, write_parquet

UTC = dt.timezone.utc


def daily_bars(bars: DataFrame) -> DataFrame:
    day = F.date_trunc("day", "time")
    out = ts.ohlcv(bars, "time", day, ["symbol"], "open", "high", "low", "close", "volume")
    return out.withColumn("day", F.to_date("bucket"))


def refresh_daily_bars(spark: SparkSession, bars: DataFrame, path: str, start: dt.datetime, end: dt.datetime) -> None:
    """Recompute the stored daily bars of the days in ``[start, end)`` only."""
    days = ts.days_between(start, end)
    lo = dt.datetime.combine(days[0], dt.time(), UTC)
    hi = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time(), UTC)
    window = bars.filter((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
    ts.refresh_days(spark, daily_bars(window), path, "day", days)


REFRESH_FROM = dt.datetime(2026, 2, 20, tzinfo=UTC)
REFRESH_TO = dt.datetime(2026, 3, 2, tzinfo=UTC)


@job
def stock_daily_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open, high, low, close, volume and bar count per symbol.

    Stored partitioned by day: built from all bars, then the refresh window's
    days are recomputed. Days outside the window are not rewritten.
    """
    bars = (read_table(spark, base_dir, "stock_bars").dropDuplicates(["symbol", "time"]))
    path = work_path(spark, "stock_daily")
    write_parquet(daily_bars(bars), path, partition_by=["day"])
    refresh_daily_bars(spark, bars, path, REFRESH_FROM, REFRESH_TO)
    return spark.read.schema(daily_bars(bars).schema).parquet(path).select("symbol", "bucket", "open", "high", "low", "close",
                                           "total_volume", "bars")


STOCK_DAILY_OHLCV_SQL = """
SELECT symbol, date_trunc('day', time) AS bucket, arg_min(open, time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, time) AS close, sum(volume) AS total_volume, count(*) AS bars
FROM (SELECT DISTINCT * FROM stock_bars) GROUP BY 1, 2
"""


@job
def price_turning_points(spark: SparkSession, base_dir: str, report: str | None = None) -> DataFrame:
    """Highs and lows at which each symbol's closing price turned by one percent.

    Bars without a usable price are set aside and written to ``report``, a new
    folder, with the reason.
    """
    bars = read_table(spark, base_dir, "stock_bars").dropDuplicates(["symbol", "time"])
    found = materialized(turning_points(bars, "symbol", "time", "close"), "turning-points")
    (found.where("problem is not null").select(F.col("series").alias("symbol"), "time", F.col("value").alias("close"), "problem")
     .write.parquet(report or work_path(spark, "bars-set-aside")))
    return found.where("problem is null").select(
        F.col("series").alias("symbol"), "time", "kind", F.col("value").alias("close"), "confirmed_at")


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "stock_daily_ohlcv",
    "price_turning_points",
)
