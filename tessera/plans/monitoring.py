"""Monitoring jobs over scraped metric samples: counter rates, histogram
quantiles, instant and range selectors, over-time averages and alerts.

Identical sample rows are kept once. Steps are 5-minute (or 1-minute)
grids in UTC; windows are ``(t - window, t]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as m
from tessera.session import job
from tessera.sources.tables import read_table

UTC = dt.timezone.utc
GRID_START = dt.datetime(2026, 2, 1, 0, 5, tzinfo=UTC)
GRID_END = dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)
FIVE = dt.timedelta(minutes=5)
FIFTEEN = dt.timedelta(minutes=15)
ONE = dt.timedelta(minutes=1)


def samples_of(spark: SparkSession, base_dir: str, metric: str) -> DataFrame:
    s = (read_table(spark, base_dir, "metric_samples").select("ts", "metric_name", "value", "tags")
         .filter(F.col("metric_name") == metric))
    return m.distinct_samples(s)


@job
def http_request_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset-aware per-second request rate per endpoint at five-minute steps."""
    s = samples_of(spark, base_dir, "http_requests_total").withColumn("endpoint", F.col("tags")["endpoint"])
    rates = m.rate_in_window(s, ["endpoint"], FIVE, FIVE, GRID_START, GRID_END)
    return rates.groupBy("t", "endpoint").agg(F.sum("rate").alias("rate"), F.count(F.lit(1)).alias("series"))


_RATE_CTE = """
s AS (
  SELECT DISTINCT ts, value, tags, CAST(list_sort(map_entries(tags)) AS VARCHAR) AS series
  FROM metric_samples WHERE metric_name = '{metric}'
), st AS (
  SELECT *, to_timestamp(ceil(epoch_us(ts) / 300000000.0) * 300) AS t FROM s
), d AS (
  SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN NULL
                 WHEN value < lag(value) OVER w THEN value
                 ELSE value - lag(value) OVER w END AS delta
  FROM st WHERE t >= TIMESTAMPTZ '2026-02-01 00:05:00+00' AND t <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  WINDOW w AS (PARTITION BY series, t ORDER BY ts, value)
), r AS (
  SELECT t, series, any_value(tags) AS tags,
         sum(delta) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
  FROM d GROUP BY t, series
  HAVING count(*) >= 2 AND max(ts) > min(ts)
)"""

HTTP_REQUEST_RATE_SQL = "WITH " + _RATE_CTE.format(metric="http_requests_total") + """
SELECT t, tags['endpoint'] AS endpoint, sum(rate) AS rate, count(*) AS series FROM r GROUP BY 1, 2
"""


@job
def latency_histogram_quantile(spark: SparkSession, base_dir: str, q: float = 0.95) -> DataFrame:
    """95th percentile latency per instance from bucket rates at five-minute steps."""
    s = samples_of(spark, base_dir, "http_request_duration_seconds_bucket").select(
        "ts", "value", "series", F.col("tags")["service"].alias("service"),
        F.col("tags")["instance"].alias("instance"), F.col("tags")["le"].alias("le"))
    rates = m.rate_in_window(s, ["service", "instance", "le"], FIVE, FIVE, GRID_START, GRID_END)
    return m.histogram_quantile(rates, ["t", "service", "instance"], q, name="p95_seconds")


LATENCY_HISTOGRAM_QUANTILE_SQL = "WITH " + _RATE_CTE.format(metric="http_request_duration_seconds_bucket") + """
, b AS (
  SELECT t, tags['service'] AS service, tags['instance'] AS instance,
         CASE WHEN tags['le'] = '+Inf' THEN 'infinity'::DOUBLE ELSE TRY_CAST(tags['le'] AS DOUBLE) END AS le,
         sum(rate) AS r
  FROM r GROUP BY 1, 2, 3, 4
), o AS (
  SELECT *, lag(le) OVER w AS prev_le, lag(r) OVER w AS prev_r,
         max(CASE WHEN le = 'infinity'::DOUBLE THEN r END) OVER (PARTITION BY t, service, instance) AS inf_r,
         max(CASE WHEN le <> 'infinity'::DOUBLE THEN le END) OVER (PARTITION BY t, service, instance) AS max_finite
  FROM b WINDOW w AS (PARTITION BY t, service, instance ORDER BY le)
), hit AS (
  SELECT *, row_number() OVER (PARTITION BY t, service, instance ORDER BY le) AS rn
  FROM o WHERE inf_r IS NOT NULL AND r >= 0.95 * inf_r
), g AS (SELECT DISTINCT t, service, instance, inf_r FROM o WHERE inf_r IS NOT NULL)
SELECT g.t, g.service, g.instance,
  CASE WHEN g.inf_r = 0 THEN NULL
       WHEN h.le = 'infinity'::DOUBLE THEN h.max_finite
       ELSE coalesce(h.prev_le, 0.0) + (h.le - coalesce(h.prev_le, 0.0))
            * (0.95 * g.inf_r - coalesce(h.prev_r, 0.0)) / (h.r - coalesce(h.prev_r, 0.0)) END AS p95_seconds
FROM g LEFT JOIN (SELECT * FROM hit WHERE rn = 1) h USING (t, service, instance)
"""


INSTANT_AT = dt.datetime(2026, 2, 15, 12, 0, tzinfo=UTC)
SERVICE_SELECTOR = "api.*|checkout.*"


def memory_selector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory samples of series whose service label fully matches the selector."""
    s = samples_of(spark, base_dir, "process_resident_memory_bytes")
    return (s.withColumn("service", F.col("tags")["service"]).withColumn("instance", F.col("tags")["instance"])
             .filter(F.col("service").rlike(f"^(?:{SERVICE_SELECTOR})$")))


@job
def instant_metric_values(spark: SparkSession, base_dir: str, at: dt.datetime = INSTANT_AT) -> DataFrame:
    """Latest memory sample per matching series at ``at`` with a 5-minute lookback."""
    s = memory_selector(spark, base_dir).filter((F.col("ts") > F.lit(at - FIVE)) & (F.col("ts") <= F.lit(at)))
    out = m.latest_in_window(s, ["service", "instance"], FIVE, FIVE, at, at)
    return out.select("service", "instance", "ts", "value")


_SELECTOR_CTE = """
s AS (
  SELECT DISTINCT ts, value, tags, CAST(list_sort(map_entries(tags)) AS VARCHAR) AS series,
         tags['service'] AS service, tags['instance'] AS instance
  FROM metric_samples
  WHERE metric_name = 'process_resident_memory_bytes' AND regexp_full_match(tags['service'], 'api.*|checkout.*')
)"""

INSTANT_METRIC_VALUES_SQL = "WITH " + _SELECTOR_CTE + """
SELECT DISTINCT ON (series) service, instance, ts, value FROM s
WHERE ts > TIMESTAMPTZ '2026-02-15 11:55:00+00' AND ts <= TIMESTAMPTZ '2026-02-15 12:00:00+00'
ORDER BY series, ts DESC
"""

RANGE_START = dt.datetime(2026, 2, 14, tzinfo=UTC)
RANGE_END = dt.datetime(2026, 2, 16, tzinfo=UTC)


@job
def range_metric_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The instant selector at every minute of a two-day range."""
    s = memory_selector(spark, base_dir).filter(
        (F.col("ts") > F.lit(RANGE_START - FIVE)) & (F.col("ts") <= F.lit(RANGE_END)))
    out = m.latest_in_window(s, ["service", "instance"], FIVE, ONE, RANGE_START, RANGE_END)
    return out.select("t", "service", "instance", "value")


RANGE_METRIC_VALUES_SQL = "WITH " + _SELECTOR_CTE + """
, e AS (
  SELECT *, unnest(generate_series(to_timestamp(ceil(epoch_us(ts) / 60000000.0) * 60),
                                   to_timestamp(ceil(epoch_us(ts) / 60000000.0) * 60) + INTERVAL 4 MINUTE,
                                   INTERVAL 1 MINUTE)) AS t
  FROM s
)
SELECT DISTINCT ON (t, series) t, service, instance, value FROM e
WHERE t > ts - INTERVAL 1 SECOND AND t < ts + INTERVAL 5 MINUTE
  AND t >= TIMESTAMPTZ '2026-02-14 00:00:00+00' AND t <= TIMESTAMPTZ '2026-02-16 00:00:00+00'
ORDER BY t, series, ts DESC
"""


@job
def memory_avg_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 15-minute mean memory per series at 5-minute steps, then the
    largest series mean and the number of series per service."""
    s = (samples_of(spark, base_dir, "process_resident_memory_bytes")
         .filter(~F.isnan("value")).withColumn("service", F.col("tags")["service"]))
    per = m.aggregate_over_time(s, ["service"], FIFTEEN, FIVE, GRID_START, GRID_END, F.avg("value"), "avg")
    return per.groupBy("t", "service").agg(F.max("avg").alias("avg_max"), F.count(F.lit(1)).alias("series"))


MEMORY_AVG_OVER_TIME_SQL = """
WITH s AS (
  SELECT DISTINCT ts, value, tags, CAST(list_sort(map_entries(tags)) AS VARCHAR) AS series
  FROM metric_samples WHERE metric_name = 'process_resident_memory_bytes' AND NOT isnan(value)
), e AS (
  SELECT *, unnest([0, 1, 2]) AS k, to_timestamp(ceil(epoch_us(ts) / 300000000.0) * 300) AS t0 FROM s
), p AS (
  SELECT t0 + k * INTERVAL 5 MINUTE AS t, series, any_value(tags['service']) AS service, avg(value) AS a
  FROM e GROUP BY 1, 2
)
SELECT t, service, max(a) AS avg_max, count(*) AS series FROM p
WHERE t >= TIMESTAMPTZ '2026-02-01 00:05:00+00' AND t <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY 1, 2
"""


# Alert rules: name, metric, kind ('latest' or 'rate'), threshold.
ALERT_RULES = [
    ("high_memory", "process_resident_memory_bytes", "latest", 300_000_000.0),
    ("cpu_burn", "process_cpu_seconds_total", "rate", 0.3),
]


def threshold_alerts(spark: SparkSession, samples: DataFrame, rules: list[tuple], window: dt.timedelta,
                     step: dt.timedelta, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per (rule, instance, step) where a series breaches its rule.

    Values are computed per metric kind (latest sample or rate) and joined
    to the rules table, which has a fixed, literal size and is broadcast.
    """
    rules_df = spark.createDataFrame(rules, "rule string, metric_name string, kind string, threshold double")
    metrics_by_kind = {k: [r[1] for r in rules if r[2] == k] for k in {r[2] for r in rules}}
    s = m.distinct_samples(samples).withColumn("instance", F.col("tags")["instance"])
    parts = []
    if metrics_by_kind.get("latest"):
        latest = m.latest_in_window(s.filter(F.col("metric_name").isin(metrics_by_kind["latest"])),
                                    ["metric_name", "instance"], window, step, start, end)
        parts.append(latest.select("t", "metric_name", "instance", "value", F.lit("latest").alias("kind")))
    if metrics_by_kind.get("rate"):
        rate = m.rate_in_window(s.filter(F.col("metric_name").isin(metrics_by_kind["rate"])),
                                ["metric_name", "instance"], window, step, start, end)
        parts.append(rate.select("t", "metric_name", "instance", F.col("rate").alias("value"),
                                 F.lit("rate").alias("kind")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return (values.join(F.broadcast(rules_df), ["metric_name", "kind"])
                  .filter(~F.isnan("value") & (F.col("value") > F.col("threshold")))
                  .select("rule", "instance", "t", "value"))


@job
def metric_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory and CPU-rate alerts at five-minute steps over February."""
    s = read_table(spark, base_dir, "metric_samples").select("ts", "metric_name", "value", "tags")
    return threshold_alerts(spark, s, ALERT_RULES, FIVE, FIVE, GRID_START, GRID_END)


METRIC_THRESHOLD_ALERTS_SQL = "WITH " + _RATE_CTE.format(metric="process_cpu_seconds_total") + """
, mem AS (
  SELECT DISTINCT ts, value, tags, CAST(list_sort(map_entries(tags)) AS VARCHAR) AS series,
         to_timestamp(ceil(epoch_us(ts) / 300000000.0) * 300) AS t
  FROM metric_samples WHERE metric_name = 'process_resident_memory_bytes'
), latest AS (
  SELECT DISTINCT ON (t, series) t, tags['instance'] AS instance, value FROM mem
  WHERE t >= TIMESTAMPTZ '2026-02-01 00:05:00+00' AND t <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  ORDER BY t, series, ts DESC
)
SELECT 'high_memory' AS rule, instance, t, value FROM latest WHERE NOT isnan(value) AND value > 300000000
UNION ALL
SELECT 'cpu_burn', tags['instance'], t, rate FROM r WHERE rate > 0.3
"""


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "http_request_rate",
    "latency_histogram_quantile",
    "instant_metric_values",
    "range_metric_values",
    "memory_avg_over_time",
    "metric_threshold_alerts",
)
