"""Connected components of rows made up for the test."""

import random

from clientele.operators import graph


def test_only_shared_groups_take_part_in_the_rounds(spark, monkeypatch):
    seen, spread = [], graph._spread_labels
    monkeypatch.setattr(graph, "_spread_labels", lambda members: seen.extend(members.collect()) or spread(members))
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "only c"), ("d", "only d")]
    labels = graph.connected_components(spark.createDataFrame(rows, "customer_id string, grp string"))
    assert sorted(map(tuple, labels.collect())) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")]
    assert {r["grp"] for r in seen} == {"x", "y"}


def test_chains_and_hubs_get_their_smallest_node(spark):
    rng = random.Random(7)
    names = [f"{k:03d}" for k in range(200)]
    rng.shuffle(names)
    rows = [(names[k], f"chain {k // 60} {j}") for k in range(180) for j in (k, k + 1)]
    rows += [(n, "hub") for n in names[150:]] * 2 + [(None, "hub"), (names[0], None)]
    group = {n: {n} for n in names}
    for g in {g for _, g in rows if g}:
        together = set().union(*(group[n] for n, other in rows if other == g and n))
        group |= dict.fromkeys(together, together)
    labels = graph.connected_components(spark.createDataFrame(rows, "customer_id string, grp string").repartition(5))
    assert {r["customer_id"]: r["label"] for r in labels.where("customer_id IS NOT NULL").collect()} == {n: min(group[n]) for n in names}


def test_a_large_group_is_settled_in_one_round(spark, monkeypatch):
    stored, stable = [], graph.stable
    monkeypatch.setattr(graph, "stable", lambda df: stored.append(df) or stable(df))
    labels = graph.connected_components(spark.range(500).selectExpr("id AS customer_id", "7L AS grp"))
    assert {r["label"] for r in labels.collect()} == {0}
    assert len(stored) == 3  # the members, their links and one round
