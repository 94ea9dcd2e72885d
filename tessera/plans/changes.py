"""Account snapshot jobs driven by the account change feed and by orders:
applying an ordered change feed, upserts, patches, conditional inserts,
erasure, revenue counters and a signed change log.

Change rows that share (user_id, seq) are redeliveries and count once; the
``op`` column is trimmed and case-folded before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.common import norm_lower
from tessera.operators import changes as ch
from tessera.session import job, work_path
from tessera.sources.tables import read_table, write_parquet

VALUE_COLS = ["username", "email", "age", "status", "country", "revenue"]
ACCOUNT_COLS = ["user_id", *VALUE_COLS, "created_at", "updated_at"]


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_accounts").select(*ACCOUNT_COLS)


def change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    c = read_table(spark, base_dir, "account_changes").dropDuplicates(["user_id", "seq"])
    return c.withColumn("op", norm_lower("op"))


def apply_account_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot after applying every change in ``seq`` order per user.

    Equivalent to replaying the changes one by one, computed with grouped
    aggregations instead: the last insert/replace/delete ("reset") of each
    user decides whether the row exists and its base values; updates after
    that reset (or, without a reset, updates to a row of the snapshot) patch
    single columns; ``created_at`` is the snapshot's when the row lived
    through every change, else the time of the insert or replace that
    started its current life (the first one after the last delete).
    """
    resets = changes.filter(F.col("op").isin("insert", "replace", "delete"))
    per_user = resets.groupBy("user_id").agg(
        F.max_by(F.struct("seq", "op", "changed_at", *VALUE_COLS), "seq").alias("last"),
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("last_delete"))
    life = (resets.filter(F.col("op") != "delete").join(per_user.select("user_id", "last_delete"), "user_id")
                  .filter(F.col("last_delete").isNull() | (F.col("seq") > F.col("last_delete")))
                  .groupBy("user_id").agg(F.min_by("changed_at", "seq").alias("life_start")))
    snap = snapshot.withColumn("__in_snapshot", F.lit(True))
    users = (snap.select("user_id").unionByName(changes.select("user_id")).distinct())
    state = (users.join(snap, "user_id", "left").join(per_user, "user_id", "left").join(life, "user_id", "left"))
    reset_op = F.col("last.op")
    exists = F.when(reset_op.isNull(), F.col("__in_snapshot").isNotNull()).otherwise(reset_op != "delete")
    base = {c: F.when(reset_op.isNull(), F.col(c)).otherwise(F.col(f"last.{c}")) for c in VALUE_COLS}
    base["created_at"] = (F.when(reset_op.isNull(), F.col("created_at"))
                           .when(F.col("last_delete").isNull() & F.col("__in_snapshot").isNotNull(), F.col("created_at"))
                           .otherwise(F.col("life_start")))
    base["updated_at"] = F.when(reset_op.isNull(), F.col("updated_at")).otherwise(F.col("last.changed_at"))
    base["__reset_seq"] = F.col("last.seq")
    based = state.filter(exists).withColumns(base).select(*ACCOUNT_COLS, "__reset_seq")
    updates = (changes.filter(F.col("op") == "update")
                      .join(based.select("user_id", "__reset_seq"), "user_id")
                      .filter(F.col("__reset_seq").isNull() | (F.col("seq") > F.col("__reset_seq"))))
    patched = ch.patch_columns(based, updates.drop("__reset_seq"), ["user_id"], "seq", "changed_cols", VALUE_COLS,
                               touched_at=None)
    touched = updates.groupBy("user_id").agg(F.max_by("changed_at", "seq").alias("__touched"))
    return (patched.join(touched, "user_id", "left")
                   .withColumn("updated_at", F.coalesce("__touched", "updated_at"))
                   .select(*ACCOUNT_COLS))


SEQ_SLICE = 1024


def change_counts(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Applied inserts, updates, replaces and deletes, and no-ops, of a feed.

    A change is a no-op when it is an update or delete of a row that is
    absent at that point: the last reset before it is a delete, or there is
    none and the snapshot lacks the key. The last reset before each change
    is found per user and range of ``seq`` with a carry between ranges.
    """
    from tessera.operators.windows import last_before
    reset_op = F.when(F.col("op").isin("insert", "replace", "delete"), F.col("op"))
    prior = last_before(changes.select("user_id", "seq", "op"), ["user_id"], "seq", reset_op,
                        F.floor(F.col("seq") / SEQ_SLICE), "prev_reset")
    prior = prior.join(snapshot.select("user_id").withColumn("__in", F.lit(True)), "user_id", "left")
    present = F.when(F.col("prev_reset").isNull(), F.col("__in").isNotNull()).otherwise(F.col("prev_reset") != "delete")
    kind = F.when(F.col("op").isin("update", "delete") & ~present, F.lit("noop")).otherwise(F.col("op"))
    return prior.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("changes"))


@job
def account_change_apply(spark: SparkSession, base_dir: str, report: str | None = None) -> DataFrame:
    """The next account snapshot after the change feed, written as a new table version.

    How many changes of each kind applied goes to the new folder ``report``.
    """
    snap, feed = accounts(spark, base_dir), change_feed(spark, base_dir)
    path = write_parquet(apply_account_changes(snap, feed), work_path(spark, "accounts_next"))
    change_counts(snap, feed).write.parquet(report or work_path(spark, "accounts_next_counts"))
    return spark.read.parquet(path).select(*ACCOUNT_COLS)


@job
def account_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row upserts from each user's latest insert or replace change."""
    snap = accounts(spark, base_dir)
    ups = ch.latest_by(change_feed(spark, base_dir).filter(F.col("op").isin("insert", "replace")),
                       ["user_id"], "seq", [*VALUE_COLS, "changed_at"])
    rows = (ups.join(snap.select("user_id", "created_at"), "user_id", "left")
               .select("user_id", *VALUE_COLS, F.coalesce("created_at", "changed_at").alias("created_at"),
                       F.col("changed_at").alias("updated_at")))
    return ch.upsert(snap, rows, ["user_id"])


ACCOUNT_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT ON (user_id, seq) * FROM account_changes),
u AS (SELECT DISTINCT ON (user_id) * FROM c WHERE lower(trim(op)) IN ('insert', 'replace') ORDER BY user_id, seq DESC)
SELECT a.* FROM user_accounts a WHERE a.user_id NOT IN (SELECT user_id FROM u)
UNION ALL
SELECT u.user_id, u.username, u.email, u.age, u.status, u.country, u.revenue,
       coalesce(a.created_at, u.changed_at) AS created_at, u.changed_at AS updated_at
FROM u LEFT JOIN user_accounts a USING (user_id)
"""


@job
def account_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column patches from update changes to existing accounts (listed null sets null)."""
    snap = accounts(spark, base_dir)
    patches = change_feed(spark, base_dir).filter(F.col("op") == "update").join(snap.select("user_id"), "user_id", "left_semi")
    return ch.patch_columns(snap, patches, ["user_id"], "seq", "changed_cols", VALUE_COLS, touched_at=None).join(
        patches.groupBy("user_id").agg(F.max_by("changed_at", "seq").alias("__t")), "user_id", "left").select(
        "user_id", *VALUE_COLS, "created_at", F.coalesce("__t", "updated_at").alias("updated_at"))


def _patch_sql() -> str:
    cols = []
    for c in VALUE_COLS:
        cols.append(f"""CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.user_id = a.user_id AND list_contains(p.changed_cols, '{c}'))
       THEN (SELECT p.{c} FROM p WHERE p.user_id = a.user_id AND list_contains(p.changed_cols, '{c}') ORDER BY p.seq DESC LIMIT 1)
       ELSE a.{c} END AS {c}""")
    return """
WITH p AS (SELECT DISTINCT ON (user_id, seq) * FROM account_changes WHERE lower(trim(op)) = 'update')
SELECT a.user_id,
  """ + ",\n  ".join(cols) + """,
  a.created_at,
  coalesce((SELECT p.changed_at FROM p WHERE p.user_id = a.user_id ORDER BY p.seq DESC LIMIT 1), a.updated_at) AS updated_at
FROM user_accounts a
"""


ACCOUNT_PATCH_SQL = _patch_sql()


@job
def conditional_account_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-if-absent per insert change, with whether each was applied."""
    cands = change_feed(spark, base_dir).filter(F.col("op") == "insert")
    return ch.conditional_insert(accounts(spark, base_dir), cands, ["user_id"], "seq")


CONDITIONAL_ACCOUNT_WRITE_SQL = """
WITH c AS (SELECT DISTINCT user_id, seq FROM account_changes WHERE lower(trim(op)) = 'insert')
SELECT user_id, seq,
       seq = min(seq) OVER (PARTITION BY user_id) AND user_id NOT IN (SELECT user_id FROM user_accounts) AS applied
FROM c
"""


@job
def account_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete suspended accounts and their orders; blank the e-mail of inactive ones."""
    snap = accounts(spark, base_dir).withColumn("st", norm_lower("status"))
    suspended = F.col("st") == "suspended"
    kept = ch.delete_where(ch.delete_where(snap, cond=suspended), cond=F.col("st") == "inactive", cols=["email"])
    acc = kept.select(F.lit("account").alias("kind"), F.col("user_id").cast("string").alias("id"), "email")
    orders = read_table(spark, base_dir, "order_docs").select("order_id", "customer_id")
    gone = snap.filter(suspended).select(F.col("user_id").alias("customer_id"))
    left = ch.delete_where(orders, keys=gone, key_cols=["customer_id"])
    return acc.unionByName(left.select(F.lit("order").alias("kind"), F.col("order_id").alias("id"),
                                       F.lit(None).cast("string").alias("email")))


ACCOUNT_ERASURE_SQL = """
SELECT 'account' AS kind, CAST(user_id AS VARCHAR) AS id,
       CASE WHEN lower(trim(status)) = 'inactive' THEN NULL ELSE email END AS email
FROM user_accounts WHERE lower(trim(status)) IS DISTINCT FROM 'suspended'
UNION ALL
SELECT 'order', order_id, NULL FROM order_docs
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT user_id FROM user_accounts WHERE lower(trim(status)) = 'suspended')
"""


@job
def revenue_counter_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account revenue plus delivered order totals (new keys start at 0), in cents exactly."""
    snap = accounts(spark, base_dir).select("user_id", F.col("revenue").cast("decimal(20,2)").alias("revenue"))
    orders = read_table(spark, base_dir, "order_docs")
    deltas = (orders.filter((norm_lower("status") == "delivered") & F.col("customer_id").isNotNull())
                    .select(F.col("customer_id").alias("user_id"),
                            F.round(F.col("total").cast("decimal(38,10)"), 2).cast("decimal(20,2)").alias("revenue")))
    out = ch.apply_counters(snap, deltas, ["user_id"], "revenue")
    return out.select("user_id", F.col("revenue").cast("decimal(20,2)"))


REVENUE_COUNTER_APPLY_SQL = """
WITH d AS (
  SELECT customer_id AS user_id, CAST(round(CAST(total AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS v
  FROM order_docs WHERE lower(trim(status)) = 'delivered' AND customer_id IS NOT NULL
), u AS (
  SELECT user_id, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS v FROM user_accounts
  UNION ALL SELECT user_id, v FROM d
)
SELECT user_id, CAST(sum(v) AS DECIMAL(20,2)) AS revenue FROM u GROUP BY user_id
"""


def signed_log(changes: DataFrame) -> DataFrame:
    """A collapsing log from a change feed: each insert or replace adds its state
    (+1) and retracts the key's previous state (-1); a delete retracts it.

    The previous reset of each reset comes from a per-user, per-range-of-seq
    ``last`` with a carry between ranges.
    """
    from tessera.operators.windows import last_before
    resets = changes.filter(F.col("op").isin("insert", "replace", "delete"))
    state = F.struct((F.col("op") == "delete").alias("gone"), *VALUE_COLS)
    r = last_before(resets, ["user_id"], "seq", state, F.floor(F.col("seq") / SEQ_SLICE), "prev")
    plus = r.filter(F.col("op") != "delete").select("user_id", "seq", F.lit(1).alias("sign"), *VALUE_COLS)
    minus = (r.filter(F.col("prev").isNotNull() & ~F.col("prev.gone"))
              .select("user_id", "seq", F.lit(-1).alias("sign"), *[F.col(f"prev.{c}").alias(c) for c in VALUE_COLS]))
    return plus.unionByName(minus)


@job
def signed_row_collapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surviving state per user after cancelling a signed change log."""
    log = signed_log(change_feed(spark, base_dir))
    return ch.collapse_signed(log, ["user_id"], "sign", "seq", VALUE_COLS)


SIGNED_ROW_COLLAPSE_SQL = """
WITH c AS (SELECT DISTINCT ON (user_id, seq) * FROM account_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn
      FROM c WHERE lower(trim(op)) IN ('insert', 'replace', 'delete'))
SELECT user_id, username, email, age, status, country, revenue, seq FROM r
WHERE rn = 1 AND lower(trim(op)) <> 'delete'
"""


@job
def account_email_compare_and_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every e-mail change that applies only where the account still has the e-mail the writer expected.

    Writers expect the e-mail of the snapshot. The accounts are written with their new e-mails.
    """
    snapshot = accounts(spark, base_dir)
    candidates = change_feed(spark, base_dir).filter((F.col("op") == "update") & F.array_contains("changed_cols", "email"))
    outcomes, changed = ch.compare_and_set(snapshot, candidates, "user_id", "seq", "email")
    write_parquet(changed, work_path(spark, "accounts_with_new_emails"))
    return outcomes


ACCOUNT_EMAIL_COMPARE_AND_SET_SQL = """
WITH c AS (SELECT DISTINCT ON (user_id, seq) user_id, seq, email FROM account_changes
           WHERE lower(trim(op)) = 'update' AND list_contains(changed_cols, 'email')),
j AS (SELECT c.*, a.user_id IS NOT NULL AS known, a.email AS expected,
             count(*) FILTER (WHERE c.email IS DISTINCT FROM a.email) OVER earlier AS others
      FROM c LEFT JOIN user_accounts a USING (user_id)
      WINDOW earlier AS (PARTITION BY c.user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
o AS (SELECT *, CASE WHEN NOT known THEN 'no_account' WHEN others = 0 THEN 'applied' ELSE 'value_changed' END AS outcome FROM j)
SELECT user_id, seq, outcome,
       CASE outcome WHEN 'applied' THEN email WHEN 'value_changed' THEN
         (SELECT arg_min(struct_pack(e := p.email), p.seq).e FROM o p
          WHERE p.user_id = o.user_id AND p.email IS DISTINCT FROM p.expected) END AS email_after
FROM o
"""


def account_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every account, with the time span in which it held.

    The snapshot row comes before all changes. A version's columns are each the
    last value set up to it: the snapshot, an insert and a replace set all of
    them, an update those it lists. Updates and deletes of an absent account do
    nothing. The history of one account is sorted in one task, which spills to
    disk if it is long.
    """
    columns = ["user_id", "seq", "op", "changed_cols", "changed_at", *VALUE_COLS]
    steps = changes.select(*columns).unionByName(
        snapshot.select("user_id", F.lit("insert").alias("op"), F.col("updated_at").alias("changed_at"), *VALUE_COLS),
        allowMissingColumns=True)
    by_seq = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("seq"))
    so_far = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_seq.rowsBetween(Window.unboundedPreceding, -1)

    sets_all = F.col("op").isin("insert", "replace")
    reset = F.when(sets_all | (F.col("op") == "delete"), F.col("op"))
    present = F.coalesce(F.last(reset, ignorenulls=True).over(earlier) != "delete", F.lit(False))
    values = {c: F.last(F.when(sets_all | F.array_contains("changed_cols", c), F.struct(c)), ignorenulls=True)
              .over(so_far)[c] for c in VALUE_COLS}
    applied = steps.withColumns({"applied": sets_all | present} | values).filter("applied")
    return (applied.withColumn("valid_to", F.lead("changed_at").over(by_seq))
            .filter("op != 'delete'")
            .select("user_id", F.row_number().over(by_seq).alias("version"), *VALUE_COLS,
                    F.col("changed_at").alias("valid_from"), "valid_to"))


@job
def account_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full history of every account from the snapshot and its change feed."""
    return account_versions(accounts(spark, base_dir), change_feed(spark, base_dir))


def accounts_as_of(orders: DataFrame, versions: DataFrame, slot_days: int = 30) -> DataFrame:
    """Each order with the version of its customer's account that held at ``order_date``.

    Versions and orders meet on the user and a slot of ``slot_days`` days, so
    that neither a long history nor a customer with very many orders is
    compared as a whole. If several versions held, the greatest counts.
    """
    def slot(time: str) -> Column:
        return F.floor(F.unix_date(F.to_date(time)) / slot_days).cast("int")

    first, last = (orders.agg(f(slot("order_date"))).scalar() for f in (F.min, F.max))
    spans = (versions.select("user_id", "version", "status", "country", "revenue", "valid_from", "valid_to",
                             F.greatest(slot("valid_from"), first).alias("from_slot"),
                             F.least(slot("valid_to"), last).alias("to_slot"))
             .filter("from_slot <= to_slot")
             .withColumn("slot", F.explode(F.sequence("from_slot", "to_slot"))))
    placed = orders.withColumn("slot", slot("order_date"))
    held = ((placed.customer_id == spans.user_id) & (placed.slot == spans.slot)
            & (placed.order_date >= spans.valid_from)
            & (spans.valid_to.isNull() | (placed.order_date < spans.valid_to)))
    account = F.when(F.col("version").isNotNull(), F.struct("version", "status", "country", "revenue"))
    return (placed.join(spans, held, "left").groupBy("order_id", "customer_id", "order_date", "total")
            .agg(F.max(account).alias("account"))
            .select("order_id", "customer_id", "order_date", "total", "account.version",
                    *[F.col(f"account.{c}").alias(f"account_{c}") for c in ("status", "country", "revenue")]))


@job
def order_account_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its customer's account as it stood when the order was placed."""
    orders = read_table(spark, base_dir, "order_docs").select("order_id", "customer_id", "order_date", "total")
    return accounts_as_of(orders, account_versions(accounts(spark, base_dir), change_feed(spark, base_dir)))


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "account_change_apply",
    "account_upsert",
    "account_patch",
    "conditional_account_write",
    "account_erasure",
    "revenue_counter_apply",
    "signed_row_collapse",
    "account_email_compare_and_set",
    "account_version_history",
    "order_account_as_of",
)
