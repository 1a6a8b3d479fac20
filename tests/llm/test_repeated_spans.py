"""Removal of repeated passages against a plain scan over all strings, on small made-up texts."""

import random

import numpy as np
import pytest

from clientele.llm.repeated_spans import block_sizes, compare_texts, parted_suffixes, remove_repeated_spans, suffix_order

LENGTH = 100


def expected(rows):
    """Per row (id, kept bytes, removed runs), by remembering every string."""
    seen, out = set(), []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - LENGTH + 1):
            string = data[at:at + LENGTH]
            if string in seen:
                gone[at:at + LENGTH] = True
            seen.add(string)
        edges = np.flatnonzero(np.diff(np.append(False, gone).astype(int)))
        out.append((doc, bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]), [tuple(x) for x in edges.reshape(-1, 2).tolist()]))
    return out


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    return sorted((r["doc_id"], bytes(r["kept"]), [tuple(x) for x in r["removed"]]) for r in remove_repeated_spans(df).collect())


@pytest.mark.parametrize("seed, crowd", [(0, 5000), (1, 5000), (2, 3)])
def test_equals_plain_scan(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(compare_texts, "__defaults__", (crowd,))
    rng = random.Random(seed)

    def letters(n, alphabet="abcdefghij \néß漢"):
        return "".join(rng.choices(alphabet, k=n))

    passages = [letters(n) for n in (99, 100, 101, 130, 250, 600)] + ["ab" * 90, "z" * 300, letters(150, "ab")]
    rows = []
    for k in range(60):
        text = "".join(rng.choice([letters(rng.randrange(200)), rng.choice(passages), rng.choice(passages)[rng.randrange(60):]]) for _ in range(rng.randrange(8)))
        rows.append((k * 7 % 61, text))
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    same = "The quick brown fox jumps over the lazy dog. " * 5
    rows = [(1, None), (2, ""), (3, same), (4, same), (5, "x" + same), (6, "x" * 99), (7, "x" * 101), (8, "y")]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_repeated_row_is_one_document(spark):
    text = "".join(map(str, range(100, 200)))
    rows = [(1, text), (1, text), (2, text)]
    assert [(d, len(kept)) for d, kept, _ in found(spark, rows)] == [(1, 300), (1, 300), (2, 0)]


def test_extra_columns_stay(spark):
    df = spark.createDataFrame([(1, "a" * 150, 5, "x", 7)], "doc_id bigint, text string, doc int, version string, spans int")
    row = remove_repeated_spans(df).first()
    assert (row["doc"], row["version"], row["spans"], len(row["kept"])) == (5, "x", 7, 1)


def test_parted_suffixes_on_one_text():
    rng = np.random.default_rng(5)
    text = np.append(rng.integers(1, 4, 400), 0)
    order = suffix_order(text, 6)
    parted = parted_suffixes(text[order - 1], 6)
    strings = [tuple(text[at:at + 6]) for at in order]
    assert parted.tolist() == [True] + [a != b for a, b in zip(strings, strings[1:])]


def test_blocks_stay_small_however_many_rows_arrive():
    anchor = np.repeat(np.arange(6_000), 3)
    sizes = block_sizes(anchor, 1_000)
    assert max(sizes) <= 1_002 and 0 < len(anchor) - sum(sizes) <= 1_002
    # An anchor is never divided, and its last row may still be to come.
    assert all(anchor[end] != anchor[end - 1] for end in np.cumsum(sizes))
    assert block_sizes(np.zeros(5_000, np.int64), 1_000) == []
