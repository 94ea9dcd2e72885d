"""Jobs over stored event tables: their layout, and lookups that open few files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.common import norm_lower
from tessera.session import job, work_path
from tessera.sources.stores import KeyedStore, footer_statistics, write_in_ranges
from tessera.sources.tables import read_table

UTC = dt.timezone.utc
ROWS_PER_FILE = 100_000


def store_events(events: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store ``events`` by ``event_date``, sorted by time.

    ``event_micros`` repeats the time as a number, because file statistics
    cover numbers but not times.
    """
    timed = events.withColumn("event_micros", F.unix_micros("event_time"))
    write_in_ranges(timed, path, ["event_date"], ["event_time"], rows_per_file)


def store_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows, time range, files and bytes of each day, from the stored files' statistics."""
    found = footer_statistics(spark, path, ["event_date"], ["event_micros"])
    return found.select("event_date", "rows", F.timestamp_micros("min_event_micros").alias("first_time"),
                        F.timestamp_micros("max_event_micros").alias("last_time"), "files", "bytes")


@job
def event_store_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all web events by day in files of limited size, and report each day."""
    path = work_path(spark, "event-store")
    store_events(read_table(spark, base_dir, "web_events"), path)
    return store_report(spark, path)


@job
def suspended_account_activity(spark: SparkSession, base_dir: str,
                               start: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=UTC),
                               end: dt.datetime = dt.datetime(2026, 2, 22, tzinfo=UTC)) -> DataFrame:
    """What suspended accounts did on the site from ``start`` to before ``end``, looked up in the stored events."""
    columns = ["user_id", "event_time", "event_id", "session_id", "event_type", "page_url", "country"]
    store = KeyedStore.write(read_table(spark, base_dir, "web_events").select(columns),
                             work_path(spark, "events-by-user"), "user_id", "event_time")
    suspended = read_table(spark, base_dir, "user_accounts").where(norm_lower("status") == "suspended").select("user_id")
    return store.lookup(suspended, start, end).dropDuplicates(["event_id"]).select(columns)


SUSPENDED_ACCOUNT_ACTIVITY_SQL = """
SELECT DISTINCT ON (event_id) user_id, event_time, event_id, session_id, event_type, page_url, country
FROM web_events
WHERE user_id IN (SELECT user_id FROM user_accounts WHERE lower(trim(status)) = 'suspended')
  AND event_time >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-02-22 00:00:00+00'
"""


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "event_store_layout",
    "suspended_account_activity",
)
