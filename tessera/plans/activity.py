"""Jobs that bring site events, service logs, messages, orders and accounts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.common import norm_lower, norm_upper
from tessera.operators.relational import enrich
from tessera.plans.web import distinct_events
from tessera.session import job, work_path
from tessera.sources.tables import read_table, write_parquet
from tessera.streaming import messages as msg


@job
def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per account: its orders, web activity and failed requests.

    Every source is reduced to a row per user before it is joined.
    """
    orders = (read_table(spark, base_dir, "order_docs").groupBy(F.col("customer_id").alias("user_id"))
              .agg(F.count("*").alias("orders"), F.sum("total").alias("order_total"),
                   F.max("order_date").alias("last_order_at")))
    purchase = F.when(norm_lower("event_type") == "purchase", F.col("event_id"))
    visits = (read_table(spark, base_dir, "web_events").groupBy("user_id")
              .agg(F.count_distinct("session_id").alias("sessions"), F.count_distinct(purchase).alias("purchases"),
                   F.max("event_time").alias("last_seen_at")))
    failures = (read_table(spark, base_dir, "app_logs").filter("status_code >= 500 AND user_id IS NOT NULL").distinct()
                .groupBy("user_id").agg(F.count("*").alias("failed_requests")))
    profiles = enrich(read_table(spark, base_dir, "user_accounts").select("user_id"),
                      [(orders, "user_id"), (visits, "user_id"), (failures, "user_id")], how="left")
    return (profiles.fillna(0, ["orders", "order_total", "sessions", "purchases", "failed_requests"])
            .select("user_id", "orders", "order_total", "last_order_at", "sessions", "purchases", "last_seen_at",
                    "failed_requests"))


CUSTOMER_PROFILE_SQL = """
WITH o AS (SELECT customer_id AS user_id, count(*) AS orders, sum(total) AS order_total, max(order_date) AS last_order_at
           FROM order_docs GROUP BY 1),
w AS (SELECT user_id, count(DISTINCT session_id) AS sessions,
             count(DISTINCT event_id) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases,
             max(event_time) AS last_seen_at FROM web_events GROUP BY 1),
f AS (SELECT user_id, count(*) AS failed_requests FROM (SELECT DISTINCT * FROM app_logs WHERE status_code >= 500) GROUP BY 1)
SELECT user_id, coalesce(orders, 0) AS orders, coalesce(order_total, 0) AS order_total, last_order_at,
       coalesce(sessions, 0) AS sessions, coalesce(purchases, 0) AS purchases, last_seen_at,
       coalesce(failed_requests, 0) AS failed_requests
FROM (SELECT user_id FROM user_accounts) LEFT JOIN o USING (user_id) LEFT JOIN w USING (user_id) LEFT JOIN f USING (user_id)
"""


TRAIL_SECONDS = 30 * 60


@job
def failed_request_trail(spark: SparkSession, base_dir: str, seconds: int = TRAIL_SECONDS) -> DataFrame:
    """What a known user did on the site in the half hour before each failed request.

    Both sides are joined on the user and a time slot as long as the trail. A
    failure looks in its own slot and the one before, so even a very active
    user's events are compared only with failures close in time.
    """
    def slot(time: str) -> F.Column:
        return F.floor(F.unix_micros(time) / (seconds * 1_000_000))

    failures = (read_table(spark, base_dir, "app_logs").filter("status_code >= 500 AND user_id IS NOT NULL")
                .select("user_id", F.col("ts").alias("failed_at")).distinct()
                .withColumn("slot", F.explode(F.array(slot("failed_at") - 1, slot("failed_at")))))
    events = (distinct_events(spark, base_dir, ["user_id", "event_time", "event_type", "page_url"])
              .withColumn("slot", slot("event_time")))
    age = F.unix_micros("failed_at") - F.unix_micros("event_time")
    return (failures.join(events, ["user_id", "slot"])
            .filter((age >= 0) & (age < seconds * 1_000_000))
            .select("user_id", "failed_at", "event_id", "event_time", norm_lower("event_type").alias("event_type"),
                    "page_url"))


FAILED_REQUEST_TRAIL_SQL = """
WITH f AS (SELECT DISTINCT user_id, ts AS failed_at FROM app_logs WHERE status_code >= 500),
e AS (SELECT DISTINCT ON (event_id) * FROM web_events)
SELECT f.user_id, failed_at, event_id, event_time, lower(trim(event_type)) AS event_type, page_url
FROM f JOIN e ON e.user_id = f.user_id AND event_time > failed_at - INTERVAL 30 MINUTE AND event_time <= failed_at
"""


ACTIVITY_SCHEMA = ("source STRING, source_id STRING, user_id BIGINT, event_time TIMESTAMP, event_type STRING, "
                   "country STRING, amount DOUBLE")
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d"


def app_activity(messages: DataFrame) -> DataFrame:
    """Application messages as activity, with the ``reason`` why one does not fit (null if it does)."""
    body = msg.payload(F.col("value"))
    user = F.try_variant_get(body, "$.user_id", "variant")
    text = msg.field(body, "timestamp", "string")
    parsed = (messages.filter(F.startswith("topic", F.lit("app."))).dropDuplicates(msg.RECORD_ID)
              .select(F.lit("app").alias("source"), F.concat_ws(":", *msg.RECORD_ID).alias("source_id"), "value",
                      body.isNotNull().alias("is_object"),
                      F.when(F.schema_of_variant(user) == "BIGINT", msg.field(body, "user_id", "bigint")).alias("user_id"),
                      F.when(text.rlike(ISO_TIME), msg.utc_time(text)).alias("event_time"),
                      msg.field(body, "event", "string").alias("event_type")))
    reason = (F.when(~F.col("is_object"), "not a JSON object")
              .when(F.col("user_id").isNull(), "user_id is no integer")
              .when(F.col("event_time").isNull(), "timestamp is no time"))
    return parsed.withColumn("reason", reason)


@job
def unified_activity_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web events, application messages and orders in one table with one schema.

    Messages that do not fit are written to a table of their own, with the reason.
    """
    app = app_activity(read_table(spark, base_dir, "messages"))
    web = (distinct_events(spark, base_dir, ["user_id", "event_time", "event_type", "country"])
           .select(F.lit("web").alias("source"), F.col("event_id").alias("source_id"), "user_id", "event_time",
                   norm_lower("event_type").alias("event_type"), norm_upper("country").alias("country")))
    orders = read_table(spark, base_dir, "order_docs").select(
        F.lit("order").alias("source"), F.col("order_id").alias("source_id"), F.col("customer_id").alias("user_id"),
        F.col("order_date").alias("event_time"), F.lit("order").alias("event_type"),
        norm_upper("shipping_address.country").alias("country"), F.col("total").alias("amount"))
    fits = app.filter("reason IS NULL").drop("value", "is_object", "reason")
    activity = (orders.unionByName(web, allowMissingColumns=True).unionByName(fits, allowMissingColumns=True)
                .select("source", "source_id", "user_id", "event_time", "event_type", "country", "amount"))

    folder = work_path(spark, "activity")
    write_parquet(app.filter("reason IS NOT NULL").select("source_id", "value", "reason"), f"{folder}/set_aside")
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(write_parquet(activity, f"{folder}/log"))


UNIFIED_ACTIVITY_LOG_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") topic || ':' || partition || ':' || "offset" AS source_id,
                  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
           FROM messages WHERE starts_with(topic, 'app.')),
a AS (SELECT source_id, CASE WHEN json_type(v, '$.user_id') IN ('BIGINT', 'UBIGINT')
                             THEN TRY_CAST(json_extract(v, '$.user_id') AS BIGINT) END AS user_id,
             TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) AS event_time,
             json_extract_string(v, '$.event') AS event_type FROM m)
SELECT 'web' AS source, event_id AS source_id, user_id, event_time, lower(trim(event_type)) AS event_type,
       upper(trim(country)) AS country, CAST(NULL AS DOUBLE) AS amount FROM (SELECT DISTINCT ON (event_id) * FROM web_events)
UNION ALL SELECT 'app', source_id, user_id, event_time, event_type, NULL, NULL FROM a
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
UNION ALL SELECT 'order', order_id, customer_id, order_date, 'order', upper(trim(shipping_address.country)), total FROM order_docs
"""


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "customer_profile",
    "failed_request_trail",
    "unified_activity_log",
)
