"""Account versions at order time, variant comparison, basket rules and churn, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from tessera.plans import changes, commerce, web
from tessera.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_meet_the_account_of_their_time(spark, scale):
    folder = data_dir(scale)
    versions = defaultdict(list)
    for v in changes.account_version_history(spark, folder).collect():
        versions[v.user_id].append(v)
    found = {r.order_id: r for r in changes.order_account_as_of(spark, folder).collect()}
    orders = read_table(spark, folder, "order_docs").select("order_id", "customer_id", "order_date", "total").collect()
    assert len(found) == len(orders)
    for o in orders:
        held = [v for v in versions.get(o.customer_id, ())
                if v.valid_from <= o.order_date and (v.valid_to is None or o.order_date < v.valid_to)]
        best = max(held, key=lambda v: v.version, default=None)
        expected = (best.version, best.status, best.country, best.revenue) if best else (None,) * 4
        assert tuple(found[o.order_id]) == (*o, *expected)


def test_versions_over_several_slots(spark):
    # Made-up versions: times that run backwards, so that two of them hold at once.
    day = [dt.datetime(2026, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    versions = spark.createDataFrame(
        [(1, 1, "a", None, None, day[0], day[150]), (1, 2, "b", None, None, day[90], day[100]),
         (1, 3, "c", None, None, day[180], None)],
        "user_id long, version int, status string, country string, revenue decimal(10,2), valid_from timestamp, valid_to timestamp")
    orders = spark.createDataFrame([(str(i), 1, day[i], 1.0) for i in (0, 95, 100, 149, 150, 199)],
                                   "order_id string, customer_id long, order_date timestamp, total double")
    found = {int(r.order_id): r.version for r in changes.accounts_as_of(orders, versions).collect()}
    assert found == {0: 1, 95: 2, 100: 1, 149: 1, 150: None, 199: 3}
    assert changes.accounts_as_of(orders.limit(0), versions).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_variants_equal_plain_counts(spark, scale):
    takers, everyone = defaultdict(set), set()
    for r in read_table(spark, data_dir(scale), "web_events").select("user_id", "event_type").collect():
        if r.user_id is not None:
            everyone.add(r.user_id)
            takers[r.event_type.strip(" ").lower()].add(r.user_id)
    n = [sum(u % 2 == v for u in everyone) for v in (0, 1)]
    found = {r.action: r for r in web.ab_test_result(spark, data_dir(scale)).collect()}
    assert set(found) == set(takers)
    for action, users in takers.items():
        c = [sum(u % 2 == v for u in users) for v in (0, 1)]
        r = found[action]
        assert (r.users_a, r.users_b, r.converted_a, r.converted_b) == (*n, *c)
        p = sum(c) / sum(n)
        if p < 1:
            z = (c[1] / n[1] - c[0] / n[0]) / math.sqrt(p * (1 - p) * (1 / n[0] + 1 / n[1]))
            assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
        else:
            assert r.z is None and r.p_value is None


def test_variant_without_users(spark):
    users = spark.createDataFrame([(False, ["click"]), (False, ["view"])], "in_b boolean, actions array<string>")
    found = {tuple(r) for r in web.compare_variants(users).collect()}
    assert found == {(a, 2, 0, 1, 0, 0.5, None, None, None) for a in ("click", "view")}


def auc(score, truth):
    order = np.unique(score, return_inverse=True)[1]
    above = sum((order[truth][:, None] > order[~truth]).sum(axis=1)) + sum((order[truth][:, None] == order[~truth]).sum(axis=1)) / 2
    return above / truth.sum() / (~truth).sum()


def test_basket_rules_broadcast_no_products(spark):
    baskets = spark.createDataFrame([([1, 2, 3],), ([1, 2],), ([3],)], "products array<long>")
    rules = commerce.basket_rules(baskets)
    assert {(r.product_a, r.product_b, r.baskets, r.baskets_a, r.baskets_b) for r in rules.collect()} == {
        (1, 2, 2, 2, 2), (1, 3, 1, 2, 2), (2, 3, 1, 2, 2)}
    assert "Broadcast" not in rules._jdf.queryExecution().executedPlan().toString()
