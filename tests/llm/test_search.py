"""Search results on made-up texts, compared with scores computed one by one."""

import math
import random
import re
import tempfile

import pytest

from clientele.llm import search
from clientele.llm.search import search_index, write_index


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, text, k):
    terms = {d: terms_of(t) for d, t in docs}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    scores = dict.fromkeys(terms, 0)
    for term in terms_of(text):
        held = sum(term in own for own in terms.values())
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        for d, own in terms.items():
            if times := own.count(term):
                m = 25 + 75 * len(own) * n_docs // n_terms
                scores[d] += weight * (1000000000 * times // (1000 * times + 8 * m))
    return sorted(((-s, d) for d, s in scores.items() if s > 0))[:k]


@pytest.mark.parametrize("size", [900, 1 << 21])
def test_results_equal_plain_scores(spark, monkeypatch, size):
    monkeypatch.setattr(search, "SHARD_TERMS", size)
    rng = random.Random(size)
    words = ["The", "the", "a", "É", "é", "x1", "漢字", "it's", *(f"w{k}" for k in range(300))]
    chances = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(rng.choices(words, chances, k=rng.choice([1, 5, 40, 200]))) for _ in range(700)]
    texts += [None, "", "-- ..", "the " * 700, *[texts[0]] * 30]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    folder = tempfile.mkdtemp(prefix="search-")
    write_index(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), f"{folder}/index")
    queries = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for k in range(60)] + [(60, texts[0]), (61, None), (62, "unheard"), (63, "the the THE")]
    found = {}
    for r in search_index(spark.createDataFrame(queries, "item_id bigint, text string"), f"{folder}/index").orderBy("item_id", "rank").collect():
        found.setdefault(r["item_id"], []).append((-r["score"], r["doc_id"]))
        assert r["rank"] == len(found[r["item_id"]])
    for k, text in queries:
        assert found.get(k, []) == plain_search(docs, text, 10), text


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="search-")
    empty = spark.createDataFrame([], "item_id bigint, doc_id bigint, text string")
    write_index(empty, f"{folder}/index")
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search_index(asked, f"{folder}/index").count() == search_index(empty, f"{folder}/index").count() == 0
