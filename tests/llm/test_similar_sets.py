"""Near-duplicate groups against all pairs of sets, on small made-up texts."""

import random
import re

import pytest

from clientele.llm.similar_sets import near_duplicate_groups, possible_rows


def expected(rows):
    """Per row (id, set size, smallest id reachable by links), by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets.append(grams)
    label = list(range(len(rows)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                label[root(i)] = root(j)
    least = {}
    for k, (doc, _) in enumerate(rows):
        least[root(k)] = min(doc, least.get(root(k), doc))
    return sorted((doc, len(sets[k]), least[root(k)]) for k, (doc, _) in enumerate(rows))


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    return sorted(tuple(r) for r in near_duplicate_groups(df).collect())


def texts_with_copies(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    shared = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 6, 9, 30, 80, 400]))
        if rng.random() < 0.3:
            words += shared
        for _ in range(rng.choice([0, 1, 1, 4])):
            edited = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, len(words) // 40])):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\t", "  "]).join(edited).upper() if rng.random() < 0.3 else " ".join(edited))
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return [(3 * k - 50, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rows = texts_with_copies(seed)
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, "A  b\n"), (6, "a b c"), (7, "Ä b"), (8, "ä b"), (9, "a b"), (9, "a b")]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_links_at_exactly_three_quarters(spark):
    words = [f"x{k}" for k in range(60)]
    # 16 n-grams in common of 20 or 22 in all.
    rows = [(1, " ".join(words[:20])), (2, " ".join(words[:20] + words[30:34])), (3, " ".join(words[:19] + words[40:46])), (4, " ".join(words[:24]))]
    assert found(spark, rows) == expected(rows)


def test_extra_columns_and_chains(spark):
    # Each text is like the next one only; all are one group.
    words = [f"y{k}" for k in range(400)]
    rows = [(k, " ".join(words[10 * k:10 * k + 100])) for k in range(30)]
    df = spark.createDataFrame([(k, t, 1, "x", 2) for k, t in rows], "doc_id bigint, text string, node int, set_id string, block int")
    assert sorted(tuple(r) for r in near_duplicate_groups(df).collect()) == expected(rows)
    assert {r[2] for r in expected(rows)} == {0}


def test_few_rows_without_a_wanted_key_are_moved(spark):
    rows = spark.range(40_000).selectExpr("nullif(id, 7) AS doc_id", "concat('text ', id) AS text")
    wanted = rows.where("doc_id % 10 = 3 OR doc_id IS NULL").select("doc_id")
    left = [r.doc_id for r in possible_rows(rows, "doc_id", wanted).collect()]
    assert {k for k in range(40_000) if k % 10 == 3} | {None} <= set(left)
    assert len(left) == len(set(left)) < 4_001 + 36_000 / 10
    assert possible_rows(rows, "doc_id", wanted.limit(0)).isEmpty()
