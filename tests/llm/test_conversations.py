"""Repairs of made-up conversations, compared with a search over all edits."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from clientele.llm import conversations
from clientele.llm.conversations import repair_conversations, summarize_repairs, walk


def plain_repair(rows):
    """Least (cost, letters) by Dijkstra's search; rows are (role, text, fault) in order."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, kept
        state = "" if not roles else roles[-1]
        if (at, state) in done:
            continue
        done.add((at, state))
        ways = []
        for role in ("user", "assistant"):
            ways.append((2, "I", at, role, f"{role}:"))
        if at < len(rows):
            role, text, fault = rows[at]
            ways.append((3, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                ways.append((extra, "K", at + 1, role, f"{role}:{text}"))
                ways += [(2 + extra, "R", at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for more, letter, then, role, line in ways:
            new = roles + ("" if letter == "D" else role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, audit + letter, then, new, kept + ((line,) if line is not None else ())))


def plain_report(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        core = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit, kept = plain_repair([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_chunks_make_no_difference(monkeypatch):
    rng = np.random.default_rng(1)
    kinds, last = rng.integers(0, 12, 300), rng.random(300) < 0.1
    behind = np.array([9, 3, 1, 2])
    whole = list(walk(kinds, last, behind, 2))
    monkeypatch.setattr(conversations, "CHUNK_ROWS", 7)
    parts = list(walk(kinds, last, behind, 2))
    assert whole[0][3] == parts[-1][3]
    for k in range(3):
        assert (np.concatenate([p[k] for p in parts]) == whole[0][k]).all()


@pytest.mark.parametrize("seed", [3, 4])
def test_repairs_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    # Made-up turns: few texts and roles, so that rows repeat; some fields are missing.
    data = {c: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant"] * 4 + ["system", None, "tool", ""]), rng.choice(["Yes.", "No!", "Why", "é?", "", " \n", None, *map(str, range(40))]))
                for _ in range(rng.randrange(1, 9))] for c in [None, *range(150)]}
    data[7] = [(k, rng.choice(["user", "assistant"]), f"{k}{rng.choice('.a')}") for k in range(400)]  # over several tasks
    data[8] = [(k // 9, "user", "Again.") for k in range(60)]
    df = spark.createDataFrame([(c, *row) for c, rows in data.items() for row in rows], "conv_id bigint, turn bigint, role string, text string").repartition(5)
    report = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(df)).collect()}
    assert report.keys() == data.keys()
    for c, rows in data.items():
        assert report[c] == plain_report(rows), (c, rows)


def test_no_rows(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))).count() == 0
