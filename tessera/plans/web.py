"""Jobs over web tracking events (page views, clicks, purchases).

Redelivered copies share an ``event_id`` and are identical rows, so
"distinct events" is a ``dropDuplicates(["event_id"])`` (one hash shuffle on
the id). Event types and countries arrive with stray case and spaces and
are normalised before grouping.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.common import norm_lower, norm_upper
from tessera.operators import aggregates as agg
from tessera.operators import relational as rel
from tessera.operators import changes as ch
from tessera.operators import rollups
from tessera.operators.metrics import metric_summary
from tessera.operators.windows import keep_last, running_count, sessionize
from tessera.session import job, work_path
from tessera.sources.tables import materialized, read_table, table_path, write_counts, write_parquet

EVENT_TYPES = ["page_view", "click", "add_to_cart", "purchase", "signup", "search", "error"]

WEB_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("duration_sec", T.LongType()),
])


def distinct_events(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    """One row per ``event_id`` with the requested columns."""
    cols = cols if "event_id" in cols else ["event_id"] + cols
    return read_table(spark, base_dir, "web_events").select(*cols).dropDuplicates(["event_id"])


@job
def event_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of distinct events, one column per listed event type."""
    ev = distinct_events(spark, base_dir, ["event_date", "event_type"])
    out = agg.pivot(ev, ["event_date"], norm_lower("event_type"), EVENT_TYPES)
    return out.select("event_date", *[F.col(t).cast("bigint").alias(t) for t in EVENT_TYPES])


EVENT_TYPE_PIVOT_SQL = """
SELECT event_date,
""" + ",\n".join(f"  count(*) FILTER (WHERE t = '{t}') AS {t}" for t in EVENT_TYPES) + """
FROM (SELECT DISTINCT event_id, event_date, lower(trim(event_type)) AS t FROM web_events)
GROUP BY event_date
"""


def referrer_host(c) -> F.Column:
    """Host of a URL: the text between '://' and the next '/', lower-cased."""
    return F.lower(F.regexp_extract(c, r"://([^/]*)", 1))


@job
def top_referrers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` referrer hosts with most distinct events, with users and mean duration."""
    ev = distinct_events(spark, base_dir, ["referrer", "user_id", "duration_sec"]).filter(F.col("referrer").isNotNull())
    hosts = (ev.groupBy(referrer_host(F.col("referrer")).alias("host"))
               .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                    F.avg("duration_sec").alias("avg_duration")))
    top = hosts.orderBy(F.desc("events"), F.asc("host")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("host"))).cast("int"))
    return ranked.select("rank", "host", "events", "users", "avg_duration")


TOP_REFERRERS_SQL = """
WITH e AS (SELECT DISTINCT event_id, referrer, user_id, duration_sec FROM web_events WHERE referrer IS NOT NULL),
h AS (
  SELECT lower(regexp_extract(referrer, '://([^/]*)', 1)) AS host, count(*) AS events,
         count(DISTINCT user_id) AS users, avg(duration_sec) AS avg_duration
  FROM e GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY events DESC, host) AS INTEGER) AS rank, host, events, users, avg_duration
  FROM h) WHERE rank <= 10
"""


@job
def session_stats_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-session events and length, then averages and maxima per country.

    A session's country is its most frequent normalised country (ties: the
    smallest), computed with a deterministic ``mode`` in the same
    aggregation as the session's counts.
    """
    ev = distinct_events(spark, base_dir, ["session_id", "event_time", "country"])
    sessions = (ev.groupBy("session_id")
                  .agg(F.count(F.lit(1)).alias("events"),
                       ((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / 1e6).alias("seconds"),
                       F.mode(norm_upper("country"), True).alias("country")))
    return (sessions.groupBy("country")
                    .agg(F.count(F.lit(1)).alias("sessions"), F.avg("events").alias("avg_events"),
                         F.max("events").alias("max_events"), F.avg("seconds").alias("avg_seconds")))


SESSION_STATS_BY_COUNTRY_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, event_time, upper(trim(country)) AS c FROM web_events),
s AS (
  SELECT session_id, count(*) AS events,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
  FROM e GROUP BY session_id
),
cc AS (
  SELECT session_id, c, row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, c) AS rn
  FROM e WHERE c IS NOT NULL GROUP BY session_id, c
)
SELECT cc.c AS country, count(*) AS sessions, avg(s.events) AS avg_events, max(s.events) AS max_events,
       avg(s.seconds) AS avg_seconds
FROM s LEFT JOIN (SELECT session_id, c FROM cc WHERE rn = 1) cc USING (session_id)
GROUP BY cc.c
"""


@job
def event_user_sample(spark: SparkSession, base_dir: str, one_in: int = 10) -> DataFrame:
    """All events of a repeatable one-in-ten sample of users (by MD5 of the id)."""
    ev = read_table(spark, base_dir, "web_events").select("event_id", "user_id", "event_type", "event_time")
    return rel.sample_rows(ev, "user_id", one_in)


EVENT_USER_SAMPLE_SQL = """
SELECT event_id, user_id, event_type, event_time FROM web_events
WHERE user_id IS NOT NULL
  AND CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 = 0
"""


@job
def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users, sessions and events per day and country."""
    ev = read_table(spark, base_dir, "web_events").select("event_date", "country", "user_id", "session_id", "event_id")
    return agg.count_distinct(ev, ["event_date", norm_upper("country").alias("country")],
                              {"users": F.col("user_id"), "sessions": F.col("session_id"),
                               "events": F.col("event_id")})


DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, upper(trim(country)) AS country, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions, count(DISTINCT event_id) AS events
FROM web_events GROUP BY 1, 2
"""


@job
def approx_daily_users(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day and country.

    Copies of a row hash to the same register, so repeats never raise the
    estimate; the sketch is merged map-side, so each task ships one small
    register array per group.
    """
    ev = read_table(spark, base_dir, "web_events").select("event_date", "country", "user_id")
    return agg.approx_distinct(ev, ["event_date", norm_upper("country").alias("country")],
                               F.col("user_id"), "approx_users", rsd)


@job
def keep_last_events(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The newest ``n`` distinct events of every known user (a capped collection)."""
    ev = distinct_events(spark, base_dir, ["user_id", "event_time", "event_type"]).filter(F.col("user_id").isNotNull())
    out = keep_last(ev, ["user_id"], [F.desc("event_time"), F.desc("event_id")], n)
    return out.select("user_id", "position", "event_id", "event_time", "event_type")


KEEP_LAST_EVENTS_SQL = """
SELECT * FROM (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) AS INTEGER) AS position,
         event_id, event_time, event_type
  FROM (SELECT DISTINCT event_id, user_id, event_time, event_type FROM web_events WHERE user_id IS NOT NULL))
WHERE position <= 5
"""

SESSION_AS_OF = dt.datetime(2026, 2, 20, 0, 0, tzinfo=dt.timezone.utc)


@job
def session_ttl_expire(spark: SparkSession, base_dir: str, as_of: dt.datetime = SESSION_AS_OF,
                       ttl_minutes: int = 30) -> DataFrame:
    """Sessions alive at ``as_of`` under an idle expiry, with whole seconds left.

    Only events in ``(as_of - ttl, as_of]`` can keep a session alive, so
    that range is the only one read (pushed into the Parquet scan).
    """
    lo = as_of - dt.timedelta(minutes=ttl_minutes)
    ev = (read_table(spark, base_dir, "web_events").select("session_id", "event_time")
          .filter((F.col("event_time") > F.lit(lo)) & (F.col("event_time") <= F.lit(as_of))))
    last = ev.groupBy("session_id").agg(F.max("event_time").alias("last_event"))
    return ch.expire_rows(last, "last_event", ttl_minutes * 60, as_of).select("session_id", "last_event", "seconds_left")


SESSION_TTL_EXPIRE_SQL = """
WITH l AS (
  SELECT session_id, max(event_time) AS last_event FROM web_events
  WHERE event_time <= TIMESTAMPTZ '2026-02-20 00:00:00+00' GROUP BY session_id
)
SELECT session_id, last_event,
       CAST(floor((epoch_us(last_event) + 1800000000 - epoch_us(TIMESTAMPTZ '2026-02-20 00:00:00+00')) / 1e6) AS BIGINT) AS seconds_left
FROM l WHERE epoch_us(last_event) + 1800000000 > epoch_us(TIMESTAMPTZ '2026-02-20 00:00:00+00')
"""


@job
def purchase_counter_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """A running purchase counter per country, one value per purchase.

    Counted per (country, hour) first, so a country with most purchases is
    still spread over one task per hour of events.
    """
    ev = (distinct_events(spark, base_dir, ["event_type", "country", "event_time"])
          .filter(norm_lower("event_type") == "purchase")
          .select("event_id", norm_upper("country").alias("country"), "event_time"))
    out = running_count(ev, F.col("country"), ["event_time", "event_id"], F.date_trunc("hour", "event_time"))
    return out.select("event_id", "country", "event_time", "counter")


PURCHASE_COUNTER_SERIES_SQL = """
SELECT event_id, country, event_time,
       count(*) OVER (PARTITION BY country ORDER BY event_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS counter
FROM (SELECT DISTINCT event_id, upper(trim(country)) AS country, event_time FROM web_events
      WHERE lower(trim(event_type)) = 'purchase')
"""


# ------------------------------------------------------------------ ingest

def normalize_events(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"event_type": norm_lower("event_type"), "country": norm_upper("country")})


def quarantine_reason() -> F.Column:
    return (F.when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), F.lit("bad_event_type"))
             .when(F.col("duration_sec") < 0, F.lit("negative_duration")))


def ingest_web_events(spark: SparkSession, raw_path: str, out_path: str) -> tuple[DataFrame, dict]:
    """Read raw events with the declared schema, normalise codes, quarantine
    invalid rows with a reason, drop redeliveries, and write the clean table
    partitioned by ``event_date``.

    Returns the clean table and counts of read, kept, duplicate and
    quarantined rows. The counts come from ``observe`` on the same pass
    that writes the data, so no extra scan is made.
    """
    from pyspark.sql import Observation
    raw = spark.read.schema(WEB_EVENT_SCHEMA).parquet(raw_path)
    obs_in = Observation("ingest_in")
    tagged = normalize_events(raw).withColumn("reason", quarantine_reason())
    tagged = tagged.observe(obs_in, F.count(F.lit(1)).alias("read"),
                            F.count("reason").alias("quarantined"))
    tagged = tagged.persist()
    bad = tagged.filter(F.col("reason").isNotNull())
    write_parquet(bad, f"{out_path}/quarantine")
    clean = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["event_id"])
    obs_out = Observation("ingest_out")
    clean = clean.observe(obs_out, F.count(F.lit(1)).alias("kept"))
    write_parquet(clean.sortWithinPartitions("event_date"), f"{out_path}/clean", partition_by=["event_date"])
    tagged.unpersist()
    counts = dict(obs_in.get)
    counts.update(obs_out.get)
    counts["duplicate"] = counts["read"] - counts["quarantined"] - counts["kept"]
    result = spark.read.schema(WEB_EVENT_SCHEMA).parquet(f"{out_path}/clean")
    return result.select(*[f.name for f in WEB_EVENT_SCHEMA.fields]), counts


@job
def web_event_ingest(spark: SparkSession, base_dir: str, report: str | None = None) -> DataFrame:
    """The clean, deduplicated event table written by :func:`ingest_web_events`; its counts go to the new folder ``report``."""
    clean, counts = ingest_web_events(spark, table_path(base_dir, "web_events"), work_path(spark, "web_event_ingest"))
    write_counts(spark, counts, report or work_path(spark, "web_event_ingest_counts"))
    return clean


WEB_EVENT_INGEST_SQL = """
SELECT DISTINCT event_id, event_date, event_time, ingest_time, user_id, session_id,
       lower(trim(event_type)) AS event_type, page_url, referrer, upper(trim(country)) AS country, city,
       device_type, browser, duration_sec
FROM web_events
WHERE lower(trim(event_type)) IN ('page_view', 'click', 'add_to_cart', 'purchase', 'signup', 'search', 'error')
  AND (duration_sec IS NULL OR duration_sec >= 0)
"""


def valid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised events without invalid rows, redeliveries included."""
    raw = spark.read.schema(WEB_EVENT_SCHEMA).parquet(table_path(base_dir, "web_events"))
    return normalize_events(raw).filter(quarantine_reason().isNull())


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaning of :func:`ingest_web_events` as a lazy plan (no write)."""
    return valid_events(spark, base_dir).dropDuplicates(["event_id"])


# --------------------------------------------------------------- rollups

HOURLY_KEYS = ["event_date", "event_hour", "country", "event_type"]


def hourly_partials(batch: DataFrame):
    b = batch.withColumn("event_hour", F.hour("event_time"))
    return rollups.exact_partials(
        b, HOURLY_KEYS,
        sums={"event_count": F.lit(1).cast("bigint"), "duration_sum": F.col("duration_sec")},
        counts={"duration_n": F.col("duration_sec")},
        members={"users": F.col("user_id"), "sessions": F.col("session_id")})


def merge_hourly_batch(spark: SparkSession, stored: dict | None, batch: DataFrame, path: str) -> dict:
    """Merge one batch of valid events into the stored hourly rollup.

    The stored rollup maps each month to the folder of its current partial sums
    and distinct members, and to all folders with ids of its events. Events
    that an earlier batch had are left out, so batches may overlap. Only months
    with new events are read and rewritten (to ``path``), and only the ids of
    the batch's months are compared.
    """
    month = F.date_format("event_date", "yyyy-MM")
    handle = dict(stored or {})
    batch = materialized(batch.dropDuplicates(["event_id"]).withColumn("month", month), "hourly_batch")
    months = [r[0] for r in batch.select("month").distinct().collect()]
    known = [f"{folder}/ids/month={m}" for m in months if m in handle for folder in handle[m][1]]
    if known:
        batch = materialized(batch.join(spark.read.schema("event_id string").parquet(*known), "event_id", "left_anti"),
                             "hourly_batch")
        months = [r[0] for r in batch.select("month").distinct().collect()]
    if not months:
        return handle
    write_parquet(batch.select("event_id", "month"), f"{path}/ids", partition_by=["month"])
    touched = {m: handle[m][0] for m in months if m in handle}
    previous = None
    if touched:
        previous = (spark.read.parquet(*[f"{p}/partials/month={m}" for m, p in touched.items()]),
                    spark.read.parquet(*[f"{p}/members/month={m}" for m, p in touched.items()]))
    state = rollups.merge_exact(previous, hourly_partials(batch.drop("month")), HOURLY_KEYS,
                                ["event_count", "duration_sum", "duration_n"])
    state = (state[0].withColumn("month", month), state[1].withColumn("month", month))
    rollups.write_state(spark, state, path, partition_by=["month"])
    return handle | {m: (path, [*handle.get(m, (None, []))[1], path]) for m in months}


def finish_hourly(spark: SparkSession, handle: dict) -> DataFrame:
    """Final hourly rows from the stored partial sums and distinct members."""
    partials = spark.read.parquet(*[f"{p}/partials/month={m}" for m, (p, _) in handle.items()])
    members = spark.read.parquet(*[f"{p}/members/month={m}" for m, (p, _) in handle.items()])
    out = rollups.finish_exact((partials, members), HOURLY_KEYS,
                               {"users": "unique_users", "sessions": "unique_sessions"})
    return out.select(
        "event_date", F.col("event_hour").cast("int").alias("event_hour"), "country", "event_type",
        F.col("event_count").cast("bigint").alias("event_count"), "unique_users", "unique_sessions",
        F.when(F.col("duration_n") > 0, F.col("duration_sum") / F.col("duration_n")).alias("avg_duration"))


@job
def hourly_event_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event statistics per country and type as a stored, mergeable rollup.

    Events arrive in two batches by ingest time (before and after the median
    ingest day), each with its redeliveries; the second is merged into the
    rollup stored by the first, distinct users and sessions included.
    """
    events = valid_events(spark, base_dir).select("event_id", "event_date", "event_time", "ingest_time",
                                                  "country", "event_type", "user_id", "session_id", "duration_sec")
    cut = F.lit(dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc))
    root = work_path(spark, "hourly_event_rollup")
    state = merge_hourly_batch(spark, None, events.filter(F.col("ingest_time") < cut), f"{root}/v1")
    state = merge_hourly_batch(spark, state, events.filter(~(F.col("ingest_time") < cut)), f"{root}/v2")
    return finish_hourly(spark, state)


HOURLY_EVENT_ROLLUP_SQL = """
WITH c AS (
  SELECT DISTINCT event_id, event_date, event_time, user_id, session_id, duration_sec,
         lower(trim(event_type)) AS event_type, upper(trim(country)) AS country
  FROM web_events
  WHERE lower(trim(event_type)) IN ('page_view', 'click', 'add_to_cart', 'purchase', 'signup', 'search', 'error')
    AND (duration_sec IS NULL OR duration_sec >= 0)
)
SELECT event_date, CAST(hour(event_time) AS INTEGER) AS event_hour, country, event_type,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, avg(duration_sec) AS avg_duration
FROM c GROUP BY 1, 2, 3, 4
"""


SKETCH_KEYS = ["country", "event_type"]


def daily_sketch_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One batch of partial state per event date: exact sums per
    (country, event type) plus a user sketch, over distinct events."""
    ev = (read_table(spark, base_dir, "web_events")
          .select("event_id", "event_date", "country", "event_type", "duration_sec", "user_id")
          .dropDuplicates(["event_id"])
          .select("event_date", norm_upper("country").alias("country"),
                  norm_lower("event_type").alias("event_type"), "duration_sec", "user_id"))
    return rollups.sketch_partials(ev, ["event_date"] + SKETCH_KEYS,
                                   {"events": F.lit(1).cast("bigint"), "total_duration": F.col("duration_sec")},
                                   {"users_sketch": F.col("user_id")})


def read_sketch_summary(summary: DataFrame) -> DataFrame:
    return summary.select("country", "event_type", F.col("events").cast("bigint").alias("events"),
                          F.col("total_duration").cast("bigint").alias("total_duration"),
                          F.hll_sketch_estimate("users_sketch").alias("approx_users"))


@job
def event_rollup_sketch_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily batches of events merged into a stored summary of exact sums and
    counts plus user sketches; approximate users are read from the sketches.

    Each day's batch is reduced once to partial state and stored by date;
    the pending batches are then merged into the summary (sums add,
    sketches union) without rereading any raw event. Merging one day at a
    time in date order gives the same summary, since the merge is
    associative and commutative.
    """
    root = work_path(spark, "event_rollup_sketch")
    daily_path = write_parquet(daily_sketch_batches(spark, base_dir), f"{root}/daily", partition_by=["event_date"])
    pending = spark.read.parquet(daily_path).drop("event_date")
    summary = rollups.merge_sketches(None, pending, SKETCH_KEYS, ["events", "total_duration"], ["users_sketch"])
    stored = spark.read.parquet(write_parquet(summary, f"{root}/summary"))
    return read_sketch_summary(stored)


@job
def web_conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day and country reaching each funnel step in order:
    a page view, then an add-to-cart after it, then a purchase after that.

    Each session is reduced to its step times by aggregation (first page
    view; first add-to-cart after it; first purchase after that), so a very
    long session is combined map-side like any other group. A session's day
    and country are those of its first page view (ties: smallest event id).
    """
    ev = (distinct_events(spark, base_dir, ["session_id", "event_time", "event_type", "event_date", "country"])
          .withColumn("t", norm_lower("event_type")))
    first_view = (ev.filter(F.col("t") == "page_view").groupBy("session_id")
                    .agg(F.min_by(F.struct("event_time", "event_date", norm_upper("country").alias("country")),
                                  F.struct("event_time", "event_id")).alias("v")))
    with_view = ev.join(first_view, "session_id")
    cart = (with_view.filter((F.col("t") == "add_to_cart") & (F.col("event_time") > F.col("v.event_time")))
                     .groupBy("session_id").agg(F.min("event_time").alias("cart_time")))
    buy = (with_view.join(cart, "session_id")
                    .filter((F.col("t") == "purchase") & (F.col("event_time") > F.col("cart_time")))
                    .select("session_id").distinct().withColumn("bought", F.lit(True)))
    per = (first_view.join(cart, "session_id", "left").join(buy, "session_id", "left")
                     .select(F.col("v.event_date").alias("event_date"), F.col("v.country").alias("country"),
                             F.col("cart_time").isNotNull().alias("carted"), F.coalesce("bought", F.lit(False)).alias("bought")))
    out = per.groupBy("event_date", "country").agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("purchased"))
    return out.select("event_date", "country", "viewed", "carted", "purchased",
                      (F.col("carted") / F.col("viewed")).alias("view_to_cart"),
                      F.when(F.col("carted") > 0, F.col("purchased") / F.col("carted")).alias("cart_to_purchase"))


WEB_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, event_time, event_date, upper(trim(country)) AS country,
                  lower(trim(event_type)) AS t FROM web_events),
v AS (SELECT DISTINCT ON (session_id) session_id, event_time AS vt, event_date, country FROM e
      WHERE t = 'page_view' ORDER BY session_id, event_time, event_id),
c AS (SELECT e.session_id, min(e.event_time) AS ct FROM e JOIN v USING (session_id)
      WHERE e.t = 'add_to_cart' AND e.event_time > v.vt GROUP BY e.session_id),
b AS (SELECT DISTINCT e.session_id FROM e JOIN c USING (session_id) WHERE e.t = 'purchase' AND e.event_time > c.ct),
per AS (SELECT v.event_date, v.country, c.ct IS NOT NULL AS carted, b.session_id IS NOT NULL AS bought
        FROM v LEFT JOIN c USING (session_id) LEFT JOIN b USING (session_id))
SELECT event_date, country, count(*) AS viewed, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE bought) AS purchased,
       (count(*) FILTER (WHERE carted)) / count(*) AS view_to_cart,
       CASE WHEN count(*) FILTER (WHERE carted) > 0
            THEN (count(*) FILTER (WHERE bought)) / (count(*) FILTER (WHERE carted)) END AS cart_to_purchase
FROM per GROUP BY 1, 2
"""


SESSION_GAP_SECONDS = 30 * 60


@job
def web_sessionize(spark: SparkSession, base_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions rebuilt from each known user's distinct events by an
    inactivity gap: start and end, events, distinct pages, the exit page
    (last event, ties by larger event id) and whether the session's events
    all carry one tracked session id.

    The gap and the session numbers are computed per (user, day) with small
    per-user carries between days, so a crawler with a large share of all
    events is spread over one task per active day.
    """
    ev = (distinct_events(spark, base_dir, ["user_id", "event_time", "page_url", "session_id"])
          .filter(F.col("user_id").isNotNull()))
    numbered = sessionize(ev.select("user_id", "event_id", "event_time", "page_url", "session_id"),
                          "user_id", "event_time", "event_id", gap_seconds, F.to_date("event_time"))
    return (numbered.groupBy("user_id", "session_seq")
                    .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                         F.count(F.lit(1)).alias("events"), F.count_distinct("page_url").alias("pages"),
                         F.max_by("page_url", F.struct("event_time", "event_id")).alias("exit_page"),
                         (F.count_distinct("session_id") == 1).alias("matches_tracked"))
                    .select("user_id", F.col("session_seq").cast("bigint"), "session_start", "session_end",
                            "events", "pages", "exit_page", "matches_tracked"))


WEB_SESSIONIZE_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_time, page_url, session_id FROM web_events WHERE user_id IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_seq FROM g)
SELECT user_id, CAST(session_seq AS BIGINT) AS session_seq, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events, count(DISTINCT page_url) AS pages,
       arg_max(page_url, (event_time, event_id)) AS exit_page, count(DISTINCT session_id) = 1 AS matches_tracked
FROM s GROUP BY 1, 2
"""


@job
def page_time_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time spent per page and device type: observations, total seconds and exact quantiles.

    A page is its URL without query and fragment. Missing and negative
    durations are no observations.
    """
    ev = (distinct_events(spark, base_dir, ["page_url", "device_type", "duration_sec"])
          .filter("duration_sec >= 0")
          .withColumn("page", F.regexp_extract("page_url", "^[^?#]*", 0)))
    return metric_summary(ev, ["page", "device_type"], "duration_sec").select(
        "page", "device_type", F.col("count").alias("observations"), F.col("sum").alias("total_sec"),
        F.col("q500").alias("p50"), F.col("q900").alias("p90"), F.col("q990").alias("p99"))


PAGE_TIME_SUMMARY_SQL = """
SELECT regexp_extract(page_url, '^[^?#]*') AS page, device_type, count(*) AS observations,
       CAST(sum(duration_sec) AS BIGINT) AS total_sec, quantile_cont(duration_sec, 0.5) AS p50,
       quantile_cont(duration_sec, 0.9) AS p90, quantile_cont(duration_sec, 0.99) AS p99
FROM (SELECT DISTINCT event_id, page_url, device_type, duration_sec FROM web_events WHERE duration_sec >= 0)
GROUP BY 1, 2
"""


@job
def user_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users by the week of their first signup, and the share active in each week since.

    Weeks start on Monday. Every cohort has a row for each week up to the
    latest event of the table, also where nobody was active. A user is reduced
    to a set of active weeks in one aggregation, so repeated events and very
    active users cost nothing after the map side.
    """
    events = read_table(spark, base_dir, "web_events")
    week = F.to_date(F.date_trunc("week", "event_time"))
    latest = events.agg(F.max(week)).scalar()
    users = (events.filter("user_id IS NOT NULL").groupBy("user_id")
             .agg(F.min(F.when(norm_lower("event_type") == "signup", week)).alias("cohort_week"),
                  F.collect_set(week).alias("weeks"))
             .filter("cohort_week IS NOT NULL"))
    number = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", number.alias("week_number")).agg(F.count("*").alias("active_users")))
    grid = (users.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
            .withColumn("latest", latest)
            .select("cohort_week", "cohort_size",
                    F.explode(F.sequence(F.lit(0), (F.date_diff("latest", "cohort_week") / 7).cast("int")))
                    .alias("week_number")))
    users_active = F.coalesce("active_users", F.lit(0))
    return (grid.join(active, ["cohort_week", "week_number"], "left")
            .select("cohort_week", "week_number", "cohort_size", users_active.alias("active_users"),
                    (users_active / F.col("cohort_size")).alias("retention")))


USER_RETENTION_COHORTS_SQL = """
WITH e AS (SELECT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week, lower(trim(event_type)) AS t FROM web_events),
c AS (SELECT user_id, min(week) AS cohort_week FROM e WHERE t = 'signup' AND user_id IS NOT NULL GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_week, cohort_size,
             unnest(range(0, (SELECT max(week) FROM e) - cohort_week + 1, 7)) AS days FROM s),
a AS (SELECT c.cohort_week, e.week, count(DISTINCT user_id) AS n FROM c JOIN e USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(days / 7 AS INT) AS week_number, cohort_size, coalesce(n, 0) AS active_users,
       coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a ON a.cohort_week = g.cohort_week AND a.week = g.cohort_week + CAST(days AS INT)
"""


@F.udf(T.DoubleType())
def two_sided_p(z):
    """Chance of a standard normal value at least as far from zero; Spark has no such function."""
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def compare_variants(users: DataFrame) -> DataFrame:
    """Conversion of variants A and B per action, with a two-proportion z-test.

    ``users`` has one row per user with ``in_b`` and the set of ``actions``
    taken. Each user also counts once under a null action, which gives the
    size of both variants in the same pass.
    """
    counts = (users.select("in_b", F.explode(F.array_append("actions", F.lit(None))).alias("action"))
              .groupBy("action").agg(F.count_if(~F.col("in_b")).alias("a"), F.count_if("in_b").alias("b")))
    everyone = Window.partitionBy(F.lit(0))  # one row per action
    sizes = {f"users_{v}": F.max(F.when(F.col("action").isNull(), F.col(v))).over(everyone) for v in "ab"}
    rates = counts.withColumns(sizes).filter("action IS NOT NULL").withColumns(
        {f"rate_{v}": F.try_divide(v, f"users_{v}") for v in "ab"})
    pooled = (F.col("a") + F.col("b")) / (F.col("users_a") + F.col("users_b"))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "users_a") + F.try_divide(F.lit(1), "users_b")))
    return (rates.withColumn("z", F.try_divide(F.col("rate_b") - F.col("rate_a"), spread))
            .select("action", "users_a", "users_b", F.col("a").alias("converted_a"), F.col("b").alias("converted_b"),
                    "rate_a", "rate_b", "z", two_sided_p("z").alias("p_value")))


@job
def ab_test_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per action, the share of users who took it in each variant. Odd user ids saw variant B."""
    users = (read_table(spark, base_dir, "web_events").filter("user_id IS NOT NULL")
             .groupBy("user_id").agg(F.collect_set(norm_lower("event_type")).alias("actions")))
    return compare_variants(users.withColumn("in_b", F.col("user_id") % 2 != 0))


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "event_type_pivot",
    "top_referrers",
    "session_stats_by_country",
    "event_user_sample",
    "daily_active_users",
    "approx_daily_users",
    "keep_last_events",
    "session_ttl_expire",
    "purchase_counter_series",
    "web_event_ingest",
    "hourly_event_rollup",
    "event_rollup_sketch_merge",
    "web_conversion_funnel",
    "web_sessionize",
    "page_time_summary",
    "user_retention_cohorts",
    "ab_test_result",
)
