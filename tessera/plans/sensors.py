"""Jobs over building sensor readings: moving averages, bucket changes, the
latest reading, gap-filled hourly grids, downsampling and a refreshable
hourly aggregate.

Repeated (sensor_id, time) rows are copies and count once; the error code
-999.0 in ``temperature`` counts as a missing value.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import timeseries as ts
from tessera.operators.windows import latest_per_key, moving_average, period_change
from tessera.session import job, work_path
from tessera.sources.tables import read_table, write_parquet

UTC = dt.timezone.utc
MONTH_START = dt.datetime(2026, 2, 1, tzinfo=UTC)
MONTH_END = dt.datetime(2026, 3, 1, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)
TEMP_ERROR_CODE = -999.0


def clean_temperature(c: str = "temperature") -> F.Column:
    return F.when(F.col(c) == TEMP_ERROR_CODE, F.lit(None).cast("double")).otherwise(F.col(c))


def readings(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    """Distinct (sensor_id, time) readings with the error code nulled."""
    r = read_table(spark, base_dir, "sensor_readings").select("sensor_id", "time", *cols)
    r = r.dropDuplicates(["sensor_id", "time"])
    return r.withColumn("temperature", clean_temperature()) if "temperature" in cols else r


@job
def sensor_moving_average(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Mean temperature of each reading and the two readings before it,
    windowed per sensor and day with the previous day's last readings carried in."""
    r = readings(spark, base_dir, ["temperature"])
    return moving_average(r, ["sensor_id"], ["time"], F.col("temperature"), n,
                          slice_col=F.to_date("time")).select("sensor_id", "time", "temperature", "moving_avg")


SENSOR_MOVING_AVERAGE_SQL = """
SELECT sensor_id, time, t AS temperature,
       avg(t) OVER (PARTITION BY sensor_id ORDER BY time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT DISTINCT sensor_id, time, CASE WHEN temperature = -999.0 THEN NULL ELSE temperature END AS t
      FROM sensor_readings)
"""


@job
def sensor_period_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per 15-minute bucket and its change from the previous bucket."""
    r = readings(spark, base_dir, ["temperature"])
    b = ts.bucket_aggregate(r, "time", dt.timedelta(minutes=15), ["sensor_id"],
                            [F.avg("temperature").alias("avg_temp")])
    return period_change(b, ["sensor_id"], "bucket", "avg_temp", "temp_change").select(
        "sensor_id", "bucket", "avg_temp", "temp_change")


SENSOR_PERIOD_CHANGE_SQL = """
WITH b AS (
  SELECT sensor_id, time_bucket(INTERVAL '15 minutes', time) AS bucket, avg(t) AS avg_temp
  FROM (SELECT DISTINCT sensor_id, time, CASE WHEN temperature = -999.0 THEN NULL ELSE temperature END AS t
        FROM sensor_readings)
  GROUP BY 1, 2
)
SELECT sensor_id, bucket, avg_temp,
       avg_temp - lag(avg_temp) OVER (PARTITION BY sensor_id ORDER BY bucket) AS temp_change
FROM b
"""


@job
def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest reading of each sensor, values as stored."""
    r = read_table(spark, base_dir, "sensor_readings")
    return latest_per_key(r, ["sensor_id"], [F.desc("time")]).select(
        "sensor_id", "time", "temperature", "humidity", "pressure", "location")


LATEST_READING_PER_SENSOR_SQL = """
SELECT DISTINCT ON (sensor_id) sensor_id, time, temperature, humidity, pressure, location
FROM sensor_readings ORDER BY sensor_id, time DESC
"""


def hourly_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means of temperature and humidity for every sensor and every hour
    of February 2026, empty hours null."""
    r = readings(spark, base_dir, ["temperature", "humidity"])
    sensors = r.select("sensor_id").distinct()
    b = ts.bucket_aggregate(r, "time", HOUR, ["sensor_id"],
                            [F.avg("temperature").alias("avg_temp"), F.avg("humidity").alias("avg_humidity")],
                            start=MONTH_START, end=MONTH_END)
    grid = ts.bucket_grid(sensors, MONTH_START, MONTH_END, HOUR)
    return grid.join(b, ["sensor_id", "bucket"], "left")


@job
def sensor_gapfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 672 hourly buckets per sensor with mean temperature and humidity."""
    return hourly_grid(spark, base_dir).select("sensor_id", "bucket", "avg_temp", "avg_humidity")


_GRID_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, time, CASE WHEN temperature = -999.0 THEN NULL ELSE temperature END AS t, humidity
  FROM sensor_readings
), b AS (
  SELECT sensor_id, date_trunc('hour', time) AS bucket, avg(t) AS avg_temp, avg(humidity) AS avg_humidity
  FROM r WHERE time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY 1, 2
), g AS (
  SELECT s.sensor_id, h.bucket
  FROM (SELECT DISTINCT sensor_id FROM r) s,
       (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-02-28 23:00:00+00',
                                      INTERVAL 1 HOUR)) AS bucket) h
), grid AS (
  SELECT g.sensor_id, g.bucket, b.avg_temp, b.avg_humidity FROM g LEFT JOIN b USING (sensor_id, bucket)
)
"""

SENSOR_GAPFILL_SQL = _GRID_SQL + "SELECT sensor_id, bucket, avg_temp, avg_humidity FROM grid"


@job
def sensor_gapfill_locf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly grid with empty hours carrying the last known mean forward."""
    g = hourly_grid(spark, base_dir).select("sensor_id", "bucket", "avg_temp")
    out = ts.locf(g, ["sensor_id"], "bucket", "avg_temp", out="filled_temp", filled_col="filled")
    return out.select("sensor_id", "bucket", F.col("filled_temp").alias("avg_temp"), "filled")


SENSOR_GAPFILL_LOCF_SQL = _GRID_SQL + """
SELECT sensor_id, bucket,
       last_value(avg_temp IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY bucket
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_temp,
       avg_temp IS NULL AND last_value(avg_temp IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY bucket
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NOT NULL AS filled
FROM grid
"""


@job
def sensor_gapfill_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly grid with inner gaps linearly interpolated between known hours."""
    g = hourly_grid(spark, base_dir).select("sensor_id", "bucket", "avg_temp")
    return ts.interpolate_linear(g, ["sensor_id"], "bucket", "avg_temp").select("sensor_id", "bucket", "avg_temp")


SENSOR_GAPFILL_LINEAR_SQL = _GRID_SQL + """
, k AS (
  SELECT sensor_id, bucket, avg_temp,
    last_value(CASE WHEN avg_temp IS NOT NULL THEN bucket END IGNORE NULLS) OVER w_prev AS b0,
    last_value(avg_temp IGNORE NULLS) OVER w_prev AS v0,
    first_value(CASE WHEN avg_temp IS NOT NULL THEN bucket END IGNORE NULLS) OVER w_next AS b1,
    first_value(avg_temp IGNORE NULLS) OVER w_next AS v1
  FROM grid
  WINDOW w_prev AS (PARTITION BY sensor_id ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY sensor_id ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT sensor_id, bucket,
  CASE WHEN avg_temp IS NOT NULL THEN avg_temp
       WHEN b0 IS NULL OR b1 IS NULL THEN NULL
       ELSE v0 + (v1 - v0) * (epoch_us(bucket) - epoch_us(b0)) / (epoch_us(b1) - epoch_us(b0)) END AS avg_temp
FROM k
"""


FIVE_MIN = dt.timedelta(minutes=5)


def five_minute_rollup(r: DataFrame) -> DataFrame:
    """Per sensor and 5-minute bucket: sum, count, min and max of temperature."""
    t = F.col("temperature")
    return ts.bucket_aggregate(r, "time", FIVE_MIN, ["sensor_id"],
                               [F.sum(t).alias("temp_sum"), F.count(t).alias("temp_n"),
                                F.min(t).alias("temp_min"), F.max(t).alias("temp_max")])


@job
def sensor_downsample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly sensor buckets built from a stored 5-minute rollup."""
    fine = five_minute_rollup(readings(spark, base_dir, ["temperature"]))
    stored = spark.read.parquet(write_parquet(fine, work_path(spark, "sensor_rollup_5min")))
    coarse = ts.downsample(stored, ["sensor_id"], ts.time_bucket("bucket", HOUR),
                           sums=["temp_sum"], counts=["temp_n"], mins=["temp_min"], maxs=["temp_max"])
    return coarse.select("sensor_id", "bucket", F.col("temp_n").cast("bigint").alias("readings"),
                         F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n")).alias("avg_temp"),
                         F.col("temp_min").alias("min_temp"), F.col("temp_max").alias("max_temp"))


SENSOR_DOWNSAMPLE_SQL = """
SELECT sensor_id, date_trunc('hour', time) AS bucket, count(t) AS readings, avg(t) AS avg_temp,
       min(t) AS min_temp, max(t) AS max_temp
FROM (SELECT DISTINCT sensor_id, time, CASE WHEN temperature = -999.0 THEN NULL ELSE temperature END AS t
      FROM sensor_readings)
GROUP BY 1, 2
"""


REFRESH_AS_OF = dt.datetime(2026, 3, 1, tzinfo=UTC)


def hourly_sensor_stats(r: DataFrame, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    t = F.col("temperature")
    out = ts.bucket_aggregate(r, "time", HOUR, ["sensor_id"],
                              [F.avg(t).alias("avg_temp"), F.min(t).alias("min_temp"), F.max(t).alias("max_temp"),
                               F.avg("humidity").alias("avg_humidity"), F.avg("pressure").alias("avg_pressure"),
                               F.count(F.lit(1)).alias("readings")], start=start, end=end)
    return out.withColumn("day", F.to_date("bucket"))


@job
def sensor_hourly_refresh(spark: SparkSession, base_dir: str, as_of: dt.datetime = REFRESH_AS_OF) -> DataFrame:
    """Hourly sensor statistics kept as a stored aggregate partitioned by day.

    The aggregate is first built from readings older than the refresh
    window, then refreshed for ``[as_of - 3 days, as_of - 1 hour)``: only the
    days of that window are recomputed and rewritten, and a window day whose
    rows all vanished is cleared.
    """
    r = readings(spark, base_dir, ["temperature", "humidity", "pressure"])
    win_start, win_end = as_of - dt.timedelta(days=3), as_of - HOUR
    path = work_path(spark, "sensor_hourly")
    initial = hourly_sensor_stats(r, None, win_start)
    write_parquet(initial, path, partition_by=["day"])
    days = ts.days_between(win_start, win_end)
    day_start = dt.datetime.combine(days[0], dt.time(), UTC)
    ts.refresh_days(spark, hourly_sensor_stats(r, day_start, win_end), path, "day", days)
    return spark.read.parquet(path).select("bucket", "sensor_id", "avg_temp", "min_temp", "max_temp",
                                           "avg_humidity", "avg_pressure", "readings")


SENSOR_HOURLY_REFRESH_SQL = """
SELECT date_trunc('hour', time) AS bucket, sensor_id, avg(t) AS avg_temp, min(t) AS min_temp, max(t) AS max_temp,
       avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure, count(*) AS readings
FROM (SELECT DISTINCT sensor_id, time, CASE WHEN temperature = -999.0 THEN NULL ELSE temperature END AS t,
             humidity, pressure FROM sensor_readings)
WHERE time < TIMESTAMPTZ '2026-02-28 23:00:00+00'
GROUP BY 1, 2
"""


OUTAGE_MINUTES = 30


@job
def sensor_outage_report(spark: SparkSession, base_dir: str, minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Gaps longer than ``minutes`` between consecutive distinct readings of
    each sensor: the last reading before the gap, the first after it, and
    the gap length in minutes."""
    from pyspark.sql import Window
    r = read_table(spark, base_dir, "sensor_readings").select("sensor_id", "time").distinct()
    w = Window.partitionBy("sensor_id").orderBy("time")
    gaps = r.withColumn("gap_end", F.lead("time").over(w))
    length = (F.unix_micros("gap_end") - F.unix_micros("time")) / 60e6
    return (gaps.filter(F.col("gap_end").isNotNull() & (length > minutes))
                .select("sensor_id", F.col("time").alias("gap_start"), "gap_end", length.alias("minutes")))


SENSOR_OUTAGE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, time FROM sensor_readings),
g AS (SELECT sensor_id, time AS gap_start, lead(time) OVER (PARTITION BY sensor_id ORDER BY time) AS gap_end FROM r)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS minutes
FROM g WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 30
"""


DAY_SECONDS = 86_400
#: Weight of the common daily curve in a sensor's own fit, in readings.
COMMON_WEIGHT = 0.1


def daily_terms(time: F.Column) -> list[F.Column]:
    """A constant and the sine and cosine of the time of day."""
    angle = F.pmod(F.unix_micros(time), F.lit(DAY_SECONDS * 1_000_000)) * (2 * math.pi / DAY_SECONDS / 1e6)
    return [F.lit(1.0), F.sin(angle), F.cos(angle)]


def estimate_temperatures(readings: DataFrame, training: F.Column) -> DataFrame:
    """``(sensor_id, time, estimate)`` of the readings outside ``training``, by least squares.

    Each sensor gets a daily curve from sums over its training readings. It is
    pulled lightly towards the curve of all sensors, so that a sensor with few
    or no training readings has a sound estimate too. One row of sums per
    sensor leaves the map side, and the driver sees only the sums over all.
    """
    terms = daily_terms(F.col("time"))
    products = [F.sum(a * b) for a in terms for b in terms]
    targets = [F.sum(a * F.col("temperature")) for a in terms]
    sums = (readings.filter(training).groupBy("sensor_id")
            .agg(F.array(*products).alias("products"), F.array(*targets).alias("targets")))

    totals = sums.agg(*[F.sum(F.col("products")[i]) for i in range(9)], *[F.sum(F.col("targets")[i]) for i in range(3)])
    total = np.array([v or 0.0 for v in totals.first()])
    common = np.linalg.lstsq(total[:9].reshape(3, 3), total[9:], rcond=None)[0]

    @F.pandas_udf("array<double>")
    def curve(products: pd.Series, targets: pd.Series) -> pd.Series:
        left = np.stack(products).reshape(-1, 3, 3) + COMMON_WEIGHT * np.eye(3)
        right = np.stack(targets) + COMMON_WEIGHT * common
        return pd.Series(list(np.linalg.solve(left, right[..., None])[..., 0]))

    curves = sums.select("sensor_id", curve("products", "targets").alias("own"))
    weights = F.coalesce("own", F.array(*[F.lit(float(c)) for c in common]))
    estimate = sum(weights[i] * term for i, term in enumerate(terms))
    return (readings.filter(~training).join(curves, "sensor_id", "left")
            .select("sensor_id", "time", estimate.alias("estimate")))


@job
def sensor_temperature_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates of missing temperatures, and of every fifth second's readings, which are held out to judge the fit."""
    readings = (read_table(spark, base_dir, "sensor_readings").select("sensor_id", "time", "temperature")
                .dropDuplicates(["sensor_id", "time"]))
    measured = F.col("temperature")
    known = F.coalesce((F.abs(measured) < float("inf")) & (measured != -999.0), F.lit(False))
    return estimate_temperatures(readings, known & (F.unix_seconds("time") % 5 != 0))


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "sensor_moving_average",
    "sensor_period_change",
    "latest_reading_per_sensor",
    "sensor_gapfill",
    "sensor_gapfill_locf",
    "sensor_gapfill_linear",
    "sensor_downsample",
    "sensor_hourly_refresh",
    "sensor_outage_report",
    "sensor_temperature_estimate",
)
