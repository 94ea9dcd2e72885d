"""The change-feed job equals replaying the changes one by one."""

from __future__ import annotations

import pyarrow.parquet as pq

from tessera.plans import changes
from tessera.sources.tables import table_path

VALUES = changes.VALUE_COLS


def replay(snapshot_rows, change_rows):
    table = {r["user_id"]: dict(r) for r in snapshot_rows}
    counts = {"insert": 0, "update": 0, "replace": 0, "delete": 0, "noop": 0}
    seen = set()
    feed = []
    for c in change_rows:
        if (c["user_id"], c["seq"]) in seen:
            continue
        seen.add((c["user_id"], c["seq"]))
        feed.append(c)
    for c in sorted(feed, key=lambda c: (c["user_id"], c["seq"])):
        op = c["op"].strip().lower()
        uid = c["user_id"]
        if op in ("insert", "replace"):
            row = table.get(uid)
            new = {k: c[k] for k in VALUES}
            new["user_id"] = uid
            new["created_at"] = row["created_at"] if row else c["changed_at"]
            new["updated_at"] = c["changed_at"]
            table[uid] = new
            counts[op] += 1
        elif op == "update":
            if uid not in table:
                counts["noop"] += 1
                continue
            for k in c["changed_cols"]:
                if k in VALUES:
                    table[uid][k] = c[k]
            table[uid]["updated_at"] = c["changed_at"]
            counts["update"] += 1
        elif op == "delete":
            if uid in table:
                del table[uid]
                counts["delete"] += 1
            else:
                counts["noop"] += 1
    return table, counts


def _check(spark, base):
    snap = pq.read_table(table_path(base, "user_accounts")).to_pylist()
    feed = pq.read_table(table_path(base, "account_changes")).to_pylist()
    want, want_counts = replay(snap, feed)
    got = {r["user_id"]: r.asDict() for r in changes.account_change_apply(spark, base).collect()}
    assert set(got) == set(want)
    for uid, row in want.items():
        for k in [*VALUES, "created_at", "updated_at"]:
            a, b = got[uid][k], row[k]
            if hasattr(b, "tzinfo") and b is not None and b.tzinfo is not None:
                b = b.replace(tzinfo=None)
            if hasattr(a, "tzinfo") and a is not None and a.tzinfo is not None:
                a = a.replace(tzinfo=None)
            assert a == b, (uid, k, a, b)
    counts = {r["kind"]: r["changes"] for r in changes.change_counts(
        changes.accounts(spark, base), changes.change_feed(spark, base)).collect()}
    assert {k: v for k, v in want_counts.items() if v} == counts


def test_change_apply_equals_replay(spark, sf_dir):
    _check(spark, sf_dir)


def test_change_apply_equals_replay_on_odd_rows(spark, odd_dir):
    _check(spark, odd_dir)
