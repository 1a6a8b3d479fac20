"""Mixes of made-up sources."""

import random

import numpy as np
import pytest

from clientele.llm.mixing import fly, mix_sources, source_targets

WEIGHTS = (5, 2, 1)


def plain_targets(sizes, weights):
    """Share by weight; whoever is over its limit keeps that, and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 500, 9000]) for s in [None, "", "é", "a", "B", "ab", "z"][:rng.randrange(1, 8)]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), WEIGHTS).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(plain_targets(sizes, WEIGHTS))


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    chance, size = rng.random(1000), rng.integers(0, 50, 1000)
    done = fly(chance, size, rng.random(1000))
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert np.allclose([done.sum(), done @ size], [chance.sum(), chance @ size])


def test_draws_are_fair():
    rng = np.random.default_rng(2)
    chance, size = np.linspace(0.1, 0.9, 9), np.array([1, 5, 2, 2, 8, 3, 1, 9, 4])
    mean = np.mean([fly(chance, size, rng.random(9)) for _ in range(4000)], 0)
    assert np.allclose(mean, chance, atol=0.05)


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice([None, "a", "b", "c", "c", "c", "c", "c"]), rng.choice([None, *range(60)]), "kept") for k in range(6000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, copies string")
    mix = mix_sources(df.repartition(5), WEIGHTS, bucket_rows=100)
    assert mix.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    found = {r["doc_id"]: r for r in mix.collect()}
    assert found.keys() == set(range(6000)) and all(0 <= r["copies"] <= 3 for r in found.values())
    for source in (None, "a", "b", "c"):
        own = [r for r in found.values() if r["source"] == source]
        ratio = own[0]["target"] / own[0]["source_size"]
        assert sum(r["copies"] * (r["size"] or 0) for r in own) == pytest.approx(own[0]["target"], abs=10)
        assert sum(r["copies"] for r in own) == pytest.approx(ratio * len(own), abs=12)
    again = {r["doc_id"]: r["copies"] for r in mix_sources(df.repartition(3), WEIGHTS, bucket_rows=100).collect()}
    assert again == {k: r["copies"] for k, r in found.items()}


def test_no_rows_and_no_words(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, size bigint")
    assert mix_sources(empty, WEIGHTS).count() == 0
    assert mix_sources(spark.createDataFrame([(1, "a", None), (1, "a", 0)], empty.schema), WEIGHTS).count() == 2
