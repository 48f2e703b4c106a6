"""Estimators, baskets, clusters and anomalies checked against exact brute force."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillflow.plans import analytics
from tillflow.plans.sales import current_lines, daily_revenue_series

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def cur(request, spark):
    return current_lines(spark, data_dir(request.param)).cache()


def test_approx_distinct_orders(cur):
    exact = {r[0]: r[1] for r in cur.groupBy("Ship_State").agg(F.count_distinct("Order_ID")).collect()}
    got = {r[0]: r[1] for r in analytics.approx_distinct_orders_by_state(cur).collect()}
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        if n <= 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_bound(cur):
    sold = cur.where((F.col("Quantity") > 0) & F.col("Amount").isNotNull())
    values = defaultdict(list)
    for cat, amt in sold.select("Category", "Amount").collect():
        values[cat].append(amt)
    for row in analytics.approx_amount_quantiles_by_category(cur).collect():
        xs = sorted(values[row["Category"]])
        n = len(xs)
        assert row["lines"] == n
        for q, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert v in xs
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(cur):
    sold = cur.where(F.col("Quantity") > 0)
    n = sold.count()
    exact = {r[0]: r[1] for r in sold.groupBy("SKU").count().collect()}
    got = {r[0]: r[1] for r in analytics.approx_top_skus(cur).collect()}
    for sku, c in exact.items():
        if c >= 0.01 * n:
            assert sku in got
        if c < 0.005 * n:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - exact[sku]) <= 0.001 * n


def test_stratified_sample_is_reproducible_and_in_bounds(cur):
    a = analytics.stratified_line_sample(cur, 0.01, seed=7)
    b = analytics.stratified_line_sample(cur, 0.01, seed=7)
    assert sorted(a.select("id").collect()) == sorted(b.select("id").collect())
    sizes = {r[0]: r[1] for r in cur.groupBy("Ship_State").count().collect()}
    picked = {r[0]: r[1] for r in a.groupBy("Ship_State").count().collect()}
    assert a.select("id").distinct().count() == a.count()
    for state, n in sizes.items():
        f = 0.01
        assert abs(picked.get(state, 0) - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def _baskets(cur):
    out = defaultdict(set)
    for o, s in cur.where(F.col("Quantity") > 0).select("Order_ID", "SKU").collect():
        out[o].add(s)
    return out


def test_pairs_and_rules_match_brute_force(cur):
    baskets = _baskets(cur)
    t = len(baskets)
    min_orders = max(2, math.ceil(0.0005 * t))
    pairs, items = defaultdict(int), defaultdict(int)
    for skus in baskets.values():
        s = sorted(skus)
        for x in s:
            items[x] += 1
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] += 1
    want = {k: v for k, v in pairs.items() if v >= min_orders}
    got = {(r[0], r[1]): r[2] for r in analytics.frequent_sku_pairs(cur).collect()}
    assert got == want
    rules = {(r[0], r[1]): (r[2], r[3], r[4]) for r in analytics.sku_association_rules(cur).collect()}
    assert len(rules) == 2 * len(want)
    for (a, b), n in want.items():
        for x, y in [(a, b), (b, a)]:
            orders, conf, lift = rules[(x, y)]
            assert orders == n
            assert conf == pytest.approx(n / items[x])
            assert lift == pytest.approx((n / items[x]) / (items[y] / t))


def test_components_match_union_find(cur):
    baskets = _baskets(cur)
    pairs = defaultdict(int)
    vertices = set()
    for skus in baskets.values():
        s = sorted(skus)
        vertices.update(s)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] += 1
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in vertices:
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r[0]: (r[1], r[2]) for r in analytics.co_purchase_components(cur).collect()}
    assert got == want


def test_anomaly_days_match_brute_force(cur):
    series = [(r[0], float(r[1])) for r in daily_revenue_series(cur).orderBy("day").collect()]
    want = {}
    for i in range(28, len(series)):
        prev = [x for _, x in series[i - 28:i]]
        mean = sum(prev) / 28
        sd = math.sqrt(sum((x - mean) ** 2 for x in prev) / 28)
        if sd > 0 and abs((series[i][1] - mean) / sd) > 3:
            want[series[i][0]] = (series[i][1] - mean) / sd
    got = {r["day"]: r["z"] for r in analytics.revenue_anomaly_days(cur).collect()}
    assert got.keys() == want.keys()
    for d, z in want.items():
        assert got[d] == pytest.approx(z)
