"""Tokenization, token files and packing against the tokenizers library, on small made-up texts."""

import random
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientele.llm.bpe import load_bpe, tokenizer_path
from clientele.llm.packing import choose_cuts, pack_documents
from clientele.llm.token_store import all_tokens, build_levels, read_token_store, token_at, write_token_store
from clientele.llm.tokens import decode_tokens, encode_text
from clientele.session import checkpoint_dir

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = [None, "", " ", "\n\n \t", "don't STOP we'll", "ÀÉî ſtraße İstanbul ǅ", "漢字かな交じり文 한국어", "🙂🙂👩‍👩‍👧 x", "a" * 3000, "ab" * 2500 + "!", "=" * 700,
       "<|endoftext|> in <|startoftext|>text<|endoftext|>", "é ñ ̧́", "1234567 3.14", "  wide　", "\r\nline\x0b\x0c\x00\x7f", "x‍y﻿", "Ωμέγα Σ ΣΑΣ"]


def plain_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def random_texts(seed, n=60):
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnop   \n.,'ABCXYZ019-_ȩ́ß漢🙂İ\t"
    return ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(n)]


@pytest.mark.parametrize("name", FILES)
def test_round_trip_equals_library(spark, name):
    texts = ODD + random_texts(3)
    df = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id bigint, text string, token_ids string").repartition(3)
    ids = encode_text(df, tokenizer_path(name)).select("doc_id", "token_ids")
    found = {r["doc_id"]: (r["ids"], r["text"]) for r in decode_tokens(ids.withColumn("ids", F.col("token_ids")), tokenizer_path(name)).collect()}
    library = plain_tokenizer(name)
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert found[k] == (want, library.decode(want, skip_special_tokens=False)), repr(text)


def test_token_files(spark):
    path = f"{checkpoint_dir(spark)}/token-store-{uuid.uuid4().hex}"
    texts = ODD + random_texts(4)
    rows = [((k * 37) % 101 - 20, text) for k, text in enumerate(texts)]
    write_token_store(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), path, tokenizer_path(FILES[1]), 2)
    library, start, want = plain_tokenizer(FILES[1]), 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in read_token_store(spark, path).collect()) == want


def test_any_token_is_found_directly():
    ids = np.random.default_rng(1).choice([0, 1, 200, 255, 256, 257, 65535, 65536, 1 << 20], 3000)
    levels = build_levels(ids)
    assert [token_at(levels, at) for at in range(len(ids))] == ids.tolist() == all_tokens(levels).tolist()
    assert len(all_tokens(build_levels(ids[:0]))) == 0


def test_packing(spark):
    texts = ODD + [t * 9 for t in random_texts(5)]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string").repartition(2)
    size = 1024
    pieces = sorted(pack_documents(df, tokenizer_path(FILES[0]), 2, size).collect(), key=lambda r: (r["doc_id"], r["start"]))
    library, whole = plain_tokenizer(FILES[0]), {}
    for r in pieces:
        assert r["start"] * 4 == len(whole.setdefault(r["doc_id"], b"")) and r["length"] * 4 == len(r["ids"])
        whole[r["doc_id"]] += bytes(r["ids"])
    assert whole == {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for k, t in enumerate(texts)}
    used = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    padding = sum(0 if n & (n - 1) == 0 else size - n for n in used.values())
    assert max(used.values()) <= size and padding < 0.05 * sum(used.values())


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(30):
        places = np.append(0, np.cumsum(rng.integers(1, 5, 12)))
        costs = np.append(0, rng.integers(0, 6, 12)).astype(float)
        size, best = 8, {0: 0.0}
        for j in range(1, len(places)):
            best[j] = min(best[i] + size - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= size)
        cuts = choose_cuts(places, costs, size)
        index = [0, *np.searchsorted(places, cuts)]
        assert cuts[-1] == places[-1]
        assert sum(size - (places[b] - places[a]) + costs[b] for a, b in zip(index, index[1:])) == best[len(places) - 1]


def test_long_text_in_small_pieces():
    text = "".join(random_texts(6, 300)) * 12
    bpe, library = load_bpe(tokenizer_path(FILES[0])), plain_tokenizer(FILES[0])
    assert len(text) > 1 << 18 and bpe.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_crc_of_ids_is_that_of_their_bytes(spark):
    ids = np.array([1, 70000], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
