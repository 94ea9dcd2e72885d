"""Account histories against a one-by-one replay, temperature estimates against
a direct fit per sensor, and outcomes of conditional e-mail changes."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tessera.plans import changes, sensors


def replayed_versions(snapshot, feed):
    """Versions by replaying the changes of each account in order."""
    history, current = {}, {}
    for row in snapshot:
        current[row.user_id] = {c: row[c] for c in changes.VALUE_COLS}
        history[row.user_id] = [[*current[row.user_id].values(), row.updated_at, None]]
    for row in sorted(feed, key=lambda r: (r.user_id, r.seq)):
        user, values = row.user_id, current.get(row.user_id)
        if values is None and row.op in ("update", "delete"):
            continue
        versions = history.setdefault(user, [])
        if values is not None:
            versions[-1][-1] = row.changed_at
        if row.op == "delete":
            del current[user]
            continue
        listed = row.changed_cols if row.op == "update" else changes.VALUE_COLS
        current[user] = {**(values or {}), **{c: row[c] for c in listed}}
        versions.append([*(current[user][c] for c in changes.VALUE_COLS), row.changed_at, None])
    return {(user, i + 1, *v) for user, versions in history.items() for i, v in enumerate(versions)}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_version_history_equals_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = changes.account_version_history(spark, base).collect()
    expected = replayed_versions(changes.accounts(spark, base).collect(), changes.change_feed(spark, base).collect())
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_open_versions_are_the_next_snapshot(spark, sf_dir):
    columns = ["user_id", *changes.VALUE_COLS]
    open_versions = changes.account_version_history(spark, sf_dir).filter("valid_to IS NULL").select(columns)
    following = changes.account_change_apply(spark, sf_dir).select(columns)
    assert open_versions.exceptAll(following).isEmpty()
    assert following.exceptAll(open_versions).isEmpty()


def day_terms(times):
    angle = np.array([(t.hour * 3600 + t.minute * 60 + t.second + t.microsecond / 1e6) for t in times]) * 2 * math.pi / 86400
    return np.stack([np.ones(len(times)), np.sin(angle), np.cos(angle)], axis=1)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_estimates_are_as_good_as_a_fit_per_sensor(spark, request, folder):
    base = request.getfixturevalue(folder)
    estimates = {(r.sensor_id, r.time): r.estimate for r in sensors.sensor_temperature_estimate(spark, base).collect()}
    assert all(e is not None and math.isfinite(e) for e in estimates.values())

    readings = {(r.sensor_id, r.time): r.temperature for r in spark.read.parquet(f"{base}/sensor_readings.parquet").collect()}
    known = {k: t for k, t in readings.items() if t is not None and math.isfinite(t) and t != -999.0}
    epoch = {k: int(k[1].replace(tzinfo=dt.timezone.utc).timestamp() // 1) for k in readings}
    assert estimates.keys() == {k for k in readings if k not in known or epoch[k] % 5 == 0}

    own, direct = [], []
    for sensor in {k[0] for k in known}:
        train = [k for k in known if k[0] == sensor and epoch[k] % 5]
        judged = [k for k in known if k[0] == sensor and epoch[k] % 5 == 0]
        if len(train) < 100 or not judged:
            continue
        fit = np.linalg.lstsq(day_terms([k[1] for k in train]), [known[k] for k in train], rcond=None)[0]
        actual = np.array([known[k] for k in judged])
        direct.extend((day_terms([k[1] for k in judged]) @ fit - actual) ** 2)
        own.extend((np.array([estimates[k] for k in judged]) - actual) ** 2)
    assert not direct or np.mean(own) ** 0.5 <= 1.01 * np.mean(direct) ** 0.5


def test_compare_and_set_writes_only_applied_values(spark):
    from tessera.operators.changes import compare_and_set
    table = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, mail string")
    tried = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (2, 1, None), (2, 2, "x"), (4, 1, "y")], "id long, seq long, mail string")
    outcomes, changed = compare_and_set(table, tried, "id", "seq", "mail")
    assert {tuple(r) for r in outcomes.collect()} == {
        (1, 1, "applied", "a"), (1, 2, "applied", "b"), (1, 3, "value_changed", "b"),
        (2, 1, "applied", None), (2, 2, "applied", "x"), (4, 1, "no_account", None)}
    assert {tuple(r) for r in changed.collect()} == {(1, "b"), (2, "x"), (3, "c")}
