"""Analytics jobs checked against brute-force Python over the same rows."""

import random
import math

import pytest

from pyspark.sql import functions as F

from clientele.operators import graph
from clientele.plans import analytics, marts, reports
from tests.conftest import data_dir


def test_components_match_union_find(spark):
    folder = data_dir("odd")
    keyed = marts.identity.keyed_records(marts.stage_customers(spark, folder))
    got = {r["customer_id"]: (r["component_id"], r["component_size"], r["people_merged"])
           for r in graph.identity_components(keyed).collect()}
    rows = keyed.select("customer_id", "customer_key", "phone_clean").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_group = {}
    for r in rows:
        find(r["customer_id"])
        groups = ["k:" + r["customer_key"]]
        phone = r["phone_clean"]
        if phone is not None and sum(ch.isdigit() for ch in phone) >= 8:
            groups.append("p:" + phone)
        for g in groups:
            if g in first_by_group:
                union(first_by_group[g], r["customer_id"])
            else:
                first_by_group[g] = r["customer_id"]
    members = {}
    for r in rows:
        members.setdefault(find(r["customer_id"]), []).append(r)
    for root, rs in members.items():
        ids = {r["customer_id"] for r in rs}
        keys = {r["customer_key"] for r in rs}
        for i in ids:
            assert got[i] == (min(ids), len(ids), len(keys)), i


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_beats_rule(spark):
    folder = data_dir("sf0.01")
    scored = analytics.churn_propensity_model(spark, folder).collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in scored)
    assert all(r["customer_key"][0] in "cdef" for r in scored)
    model_auc = _auc([(r["churn_probability"], r["churned"]) for r in scored])
    test_keys = {r["customer_key"] for r in scored}
    rule = [(1.0 if r["predicted_churn"] else 0.0, r["churned"])
            for r in analytics._backtest_people(spark, folder).collect() if r["customer_key"] in test_keys]
    assert model_auc >= 0.6 and model_auc >= _auc(rule)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, scale):
    folder = data_dir(scale)
    approx = {r["month"]: r["approx_buyers"] for r in analytics.approx_monthly_buyers(spark, folder).collect()}
    exact = {r["month"]: r["buyers"] for r in reports.monthly_revenue_trend(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n, m


def test_top_spenders_within_bounds(spark):
    folder = data_dir("sf0.01")
    tx = marts.tables.purchases(spark, folder).filter(F.col("customer_key").isNotNull() & (F.col("amount") >= 0))
    exact = {r[0]: float(r[1]) for r in tx.groupBy("customer_key").agg(F.sum("amount")).collect()}
    total = sum(exact.values())
    got = {r["customer_key"]: r["approx_spent"] for r in analytics.approx_top_spenders(spark, folder).collect()}
    assert len(got) == 100
    for k, v in exact.items():
        if v > 0.01 * total:
            assert k in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total


def test_revenue_concentration_matches_sort(spark):
    folder = data_dir("sf0.001")
    rfm = marts.customer_rfm(spark, folder).select("customer_key", "total_spent").collect()
    ordered = sorted(rfm, key=lambda r: (-r["total_spent"], r["customer_key"]))
    total = sum(r["total_spent"] for r in ordered)
    got = {r["top_percent"]: r for r in reports.revenue_concentration(spark, folder).collect()}
    for p in (1, 5, 10, 20, 50):
        k = math.ceil(p * len(ordered) / 100)
        assert got[p]["top_customers"] == k
        assert got[p]["top_revenue"] == sum(r["total_spent"] for r in ordered[:k])
        assert abs(got[p]["revenue_share"] - float(got[p]["top_revenue"]) / float(total)) < 1e-12


def test_spend_quantiles_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    rfm = marts.customer_rfm(spark, folder).select("customer_segment", "total_spent").collect()
    by_segment = {}
    for r in rfm:
        by_segment.setdefault(r["customer_segment"], []).append(r["total_spent"])
    got = analytics.approx_spend_quantiles_by_segment(spark, folder).collect()
    last = {}
    for r in sorted(got, key=lambda r: (r["customer_segment"], r["p"])):
        values = sorted(by_segment[r["customer_segment"]])
        n = len(values)
        assert r["customers"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["spend_quantile"]]
        assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1
        assert r["spend_quantile"] >= last.get(r["customer_segment"], r["spend_quantile"])
        last[r["customer_segment"]] = r["spend_quantile"]


def test_approx_quintiles_are_monotone_and_consistent(spark):
    rows = analytics.approx_rfm_quintiles(spark, data_dir("sf0.01")).collect()
    for measure, score in [("total_orders", "approx_frequency_score"), ("total_spent", "approx_monetary_score")]:
        by_value = {}
        for r in rows:
            by_value.setdefault(r[measure], set()).add(r[score])
        assert all(len(s) == 1 for s in by_value.values())
        scores = [next(iter(by_value[v])) for v in sorted(by_value)]
        assert scores == sorted(scores) and set(scores) <= {1, 2, 3, 4, 5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_cohorts_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {(r["cohort_month"], r["months_since_first"]): r
             for r in marts.cohort_grid(spark, folder).collect() if r["months_since_first"] is not None}
    got = analytics.approx_cohort_retention(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["cohort_month"], r["months_since_first"])]
        assert abs(r["approx_cohort_size"] - e["cohort_size"]) <= 0.05 * e["cohort_size"]
        assert abs(r["approx_active_customers"] - e["active_customers"]) <= 0.05 * e["active_customers"]
        assert r["cohort_revenue"] == e["cohort_revenue"]


def test_rfm_clusters_are_consistent_and_repeatable(spark):
    folder = data_dir("sf0.01")
    rows = analytics.rfm_cluster_segments(spark, folder).collect()
    people = marts.customer_rfm(spark, folder).count()
    assert len(rows) == people == len({r["customer_key"] for r in rows})
    clusters = {}
    for r in rows:
        clusters.setdefault(r["cluster"], []).append(r)
    assert set(clusters) == {1, 2, 3, 4, 5}
    means = []
    for c, members in sorted(clusters.items()):
        assert all(m["cluster_customers"] == len(members) for m in members)
        mean = sum(float(m["total_spent"]) for m in members) / len(members)
        assert abs(members[0]["cluster_avg_spent"] - mean) < 1e-6
        means.append(mean)
    assert means == sorted(means)
    again = {r["customer_key"]: r["cluster"] for r in analytics.rfm_cluster_segments(spark, folder).collect()}
    assert again == {r["customer_key"]: r["cluster"] for r in rows}


def test_components_follow_long_chains(spark):
    # A made-up chain of 40 records, each linked to the next by an alternating shared group.
    rows = [(f"n{i:03d}", f"g{i // 2}" if i % 2 == 0 else f"h{(i - 1) // 2}") for i in range(40)]
    rows += [(f"n{i:03d}", f"h{i // 2}" if i % 2 == 0 else f"g{(i + 1) // 2}") for i in range(40)]
    labels = graph.connected_components(spark.createDataFrame(rows, "customer_id string, grp string").distinct())
    assert {r["label"] for r in labels.collect()} == {"n000"}


def test_heavy_keys_stay_within_their_bound(spark):
    from clientele.operators.approximate import heavy_keys
    rng = random.Random(1)
    rows = [(f"k{min(int(rng.paretovariate(0.6)), 5000)}", float(rng.randrange(1, 9))) for _ in range(20000)]
    exact = {}
    for k, x in rows:
        exact[k] = exact.get(k, 0) + x
    found = {r["key"]: r["amount"] for r in heavy_keys(spark.createDataFrame(rows, "key string, amount double").repartition(4), 50).collect()}
    bound = sum(exact.values()) / 50
    assert len(found) <= 4 * 50 < len(exact)
    assert all(exact[k] - bound <= x <= exact[k] + 1e-6 for k, x in found.items())
    assert all(k in found for k, x in exact.items() if x > bound)
    assert heavy_keys(spark.createDataFrame([], "key string, amount double")).count() == 0
