"""Bulk keyed changes: a table plus a batch of changes gives the next table.

Nothing is updated in place; every function returns a new DataFrame that
the caller writes as a new table version. Change batches are reduced with
grouped aggregations (``max_by``/``min_by`` over the sequence number), so a
key with very many changes is combined map-side rather than sorted in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(table: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` without an update, plus every update row (whole-row replace)."""
    return table.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)


def latest_by(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Per key, ``cols`` of the row with the greatest ``order`` (one aggregation)."""
    m = F.max_by(F.struct(*cols), F.col(order)).alias("__m")
    return df.groupBy(*keys).agg(m).select(*keys, *[F.col(f"__m.{c}").alias(c) for c in cols])


def patch_columns(table: DataFrame, patches: DataFrame, keys: Sequence[str], seq: str,
                  listed: str, value_cols: Sequence[str], touched_at: str | None = None,
                  after: Column | None = None) -> DataFrame:
    """Apply column patches: per key and column, the value of the patch with the
    greatest ``seq`` that lists the column in ``listed``; a listed null sets
    null, an unlisted column is left alone. ``after`` optionally restricts the
    patches (e.g. to those after a reset)."""
    p = patches if after is None else patches.filter(after)
    aggs = []
    for c in value_cols:
        hit = F.array_contains(F.col(listed), F.lit(c))
        aggs.append(F.max_by(F.when(hit, F.struct(F.col(c).alias("v"))), F.when(hit, F.col(seq))).alias(f"__p_{c}"))
    if touched_at:
        aggs.append(F.max_by(F.col(touched_at), F.col(seq)).alias("__touched"))
    red = p.groupBy(*keys).agg(*aggs)
    j = table.join(red, list(keys), "left")
    out = {c: F.when(F.col(f"__p_{c}").isNotNull(), F.col(f"__p_{c}.v")).otherwise(F.col(c)) for c in value_cols}
    if touched_at:
        out[touched_at] = F.coalesce(F.col("__touched"), F.col(touched_at))
    return j.withColumns(out).select(*table.columns)


def conditional_insert(table: DataFrame, candidates: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """``(keys, seq, applied)``: the first candidate per key is applied when the
    key is absent from ``table``; every other candidate is not."""
    first = candidates.groupBy(*keys).agg(F.min(seq).alias("__first"))
    present = table.select(*keys).distinct().withColumn("__present", F.lit(True))
    return (candidates.select(*keys, seq).join(first, list(keys)).join(present, list(keys), "left")
                      .select(*keys, seq, ((F.col(seq) == F.col("__first")) & F.col("__present").isNull()).alias("applied")))


def compare_and_set(table: DataFrame, candidates: DataFrame, key: str, seq: str,
                    column: str) -> tuple[DataFrame, DataFrame]:
    """Set ``column`` only where it still has its value in ``table``.

    Candidates are tried in order of ``seq``. They apply up to the first one
    that brings another value; after it no expectation holds. So that first
    one, found by an aggregation, decides all outcomes of a key. Returns
    ``(key, seq, outcome, <column>_after)`` per candidate and the changed table.
    """
    current = table.select(key, F.col(column).alias("__expected"), F.lit(True).alias("__known"))
    tried = candidates.select(key, seq, column).join(current, key, "left")
    differs = ~F.col(column).eqNullSafe(F.col("__expected"))
    changed = (tried.filter(F.col("__known") & differs).groupBy(key)
               .agg(F.min(F.struct(seq, column)).alias("__first")))
    applies = F.col("__first").isNull() | (F.col(seq) <= F.col("__first")[seq])
    outcome = (F.when(F.col("__known").isNull(), "no_account").when(applies, "applied").otherwise("value_changed"))
    after = F.when(F.col("__known"), F.when(applies, F.col(column)).otherwise(F.col("__first")[column]))
    outcomes = (tried.join(changed, key, "left")
                .select(key, seq, outcome.alias("outcome"), after.alias(f"{column}_after")))
    new_value = F.when(F.col("__first").isNull(), F.col(column)).otherwise(F.col("__first")[column])
    return outcomes, table.join(changed, key, "left").withColumn(column, new_value).select(*table.columns)


def apply_counters(table: DataFrame, deltas: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add signed deltas to counters; a new key starts at 0 (union, then one sum)."""
    base = table.select(*keys, F.coalesce(F.col(value), F.lit(0)).alias(value))
    return base.unionByName(deltas.select(*keys, value)).groupBy(*keys).agg(F.sum(value).alias(value))


def collapse_signed(log: DataFrame, keys: Sequence[str], sign: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """Cancel rows against their retractions: keys whose signs sum above 0
    keep the latest positive row."""
    agg = log.groupBy(*keys).agg(
        F.sum(sign).alias("__net"),
        F.max_by(F.when(F.col(sign) > 0, F.struct(*cols, F.col(seq).alias(seq))),
                 F.when(F.col(sign) > 0, F.col(seq))).alias("__last"))
    return agg.filter(F.col("__net") > 0).select(*keys, *[F.col(f"__last.{c}").alias(c) for c in list(cols) + [seq]])


def delete_where(table: DataFrame, cond: Column | None = None, keys: DataFrame | None = None,
                 key_cols: Sequence[str] = (), cols: Sequence[str] = ()) -> DataFrame:
    """Delete rows matching ``cond`` or listed in ``keys``; with ``cols``,
    blank only those columns of the matching rows instead."""
    hit = F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)
    t = table
    if keys is not None:
        t = t.join(keys.select(*key_cols).distinct().withColumn("__k", F.lit(True)), list(key_cols), "left")
        hit = hit | F.col("__k").isNotNull()
    if cols:
        out = t.withColumns({c: F.when(hit, F.lit(None).cast(table.schema[c].dataType)).otherwise(F.col(c))
                             for c in cols})
        return out.select(*table.columns)
    return t.filter(~hit).select(*table.columns)


def expire_rows(table: DataFrame, written_at: str, ttl_seconds: Column | int | None, as_of) -> DataFrame:
    """Rows still alive at ``as_of`` with ``seconds_left``; no TTL never expires."""
    ttl = ttl_seconds if isinstance(ttl_seconds, Column) else F.lit(ttl_seconds)
    left = F.unix_micros(F.col(written_at)) + ttl.cast("bigint") * 1_000_000 - F.unix_micros(F.lit(as_of))
    return (table.withColumn("seconds_left", F.floor(left / 1_000_000).cast("bigint"))
                 .filter(ttl.isNull() | (left > 0)))


def check_constraints(table: DataFrame, name: str, id_col: str, unique: Sequence[str] = (),
                      not_null: Sequence[str] = (),
                      references: Sequence[tuple[str, DataFrame, str]] = ()) -> DataFrame:
    """Violations as ``(rule, id, detail)``: duplicate keys, nulls in required
    columns, and values missing from a referenced table (anti joins)."""
    out = []
    for c in unique:
        dup = table.groupBy(c).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(c)
        out.append(table.join(dup, c).select(F.lit(f"{name}.unique.{c}").alias("rule"),
                                             F.col(id_col).cast("string").alias("id"),
                                             F.col(c).cast("string").alias("detail")))
    for c in not_null:
        out.append(table.filter(F.col(c).isNull()).select(F.lit(f"{name}.not_null.{c}").alias("rule"),
                                                          F.col(id_col).cast("string").alias("id"),
                                                          F.lit(None).cast("string").alias("detail")))
    for c, ref, ref_col in references:
        out.append(table.filter(F.col(c).isNotNull())
                        .join(ref.select(F.col(ref_col).alias(c)).distinct(), c, "left_anti")
                        .select(F.lit(f"{name}.references.{c}").alias("rule"),
                                F.col(id_col).cast("string").alias("id"), F.col(c).cast("string").alias("detail")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.distinct()
