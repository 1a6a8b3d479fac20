"""Licence scan, quality rules, languages, site lines and fingerprints on small made-up texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from clientele.llm import languages
from clientele.llm.fingerprints import add_fingerprints, likeness, shared_phrases
from clientele.llm.languages import fit_languages, identify_languages
from clientele.llm.licenses import NAMES, scan_licenses
from clientele.llm.line_dedup import drop_site_boilerplate, html_text
from clientele.llm.quality import BUCKETS, quality_counts, wording_weights


def make(spark, texts):
    return spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)


def test_license_names_equal_plain_search(spark):
    rng = random.Random(1)
    words = "GNU General Public License apache LICENSE cc by CC-BY mit ﬁ É version 2 3".split()
    texts = [None, "", "---", "MIT License", "x" * 5000 + " cc/by", *(rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(80))]
    found = {r["doc_id"]: r for r in scan_licenses(make(spark, texts)).collect()}
    for k, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((at, label) for label, phrase in NAMES for at in range(len(own)) if own[at:at + len(phrase.split())] == phrase.split())
        assert found[k]["n_words"] == len(own)
        assert sorted((m["start"], m["label"]) for m in found[k]["matches"] if m["is_name"]) == want


def test_longer_license_wordings(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
              "files (the Software), to deal in the Software without restriction")
    texts = [notice, notice.replace("associated", "related"), notice.replace("free of charge", "for money"), "Licensed under the Apache License, Version 2.0"]
    labels = [{m["label"] for m in r["matches"]} for r in scan_licenses(make(spark, texts)).orderBy("doc_id").collect()]
    assert labels == [{"mit-notice"}, {"mit-notice"}, set(), {"apache", "apache-2.0"}]


def test_quality_counts_equal_plain_counts(spark):
    rng = random.Random(2)
    vocabulary = ["a", "b", "c#", "$d", "é", "|", "<x>", "漢字"]
    texts = [None, "", " \n\n", "one", *("".join(rng.choice(vocabulary[:rng.choice([2, 8])]) + rng.choice([" ", " ", "\n", "\t\n", "\x0b"]) for _ in range(rng.randrange(90))) for _ in range(60))]
    found = {r["doc_id"]: r for r in quality_counts(make(spark, texts), np.zeros(2 * BUCKETS)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed, not failed)
        assert tuple(found[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")) == want


def test_wording_unlike_trusted_documents_is_dropped(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(["the", "river", "runs", "to", "sea,", "and", "back."], k=2000)) for _ in range(40)]
    bad = [" ".join(rng.choices(["$$$", "win", "###", "click", "now!!!", "%%%"], k=2000)) for _ in range(40)]
    df = make(spark, good + bad)
    weights = wording_weights(df, spark.createDataFrame([(k,) for k in range(30)], "doc_id bigint"))
    kept = {r["doc_id"] for r in quality_counts(df, weights).where("kept").collect()}
    assert kept == set(range(40))
    assert not wording_weights(df.limit(0), df.limit(0)).any()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "ti", "mo", "re"], "bb": ["sch", "ung", "ver", "ich"], "cc": ["ção", "lhe", "ñu", "é"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(50))

    learned = fit_languages(spark.createDataFrame([(k, text(lang), lang) for lang in syllables for k in range(30)] + [(99, None, "aa"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    rows = [(k, text(lang), lang, 1) for lang in syllables for k in range(20)] + [(1, None, "und", 1), (2, "", "und", 1), (3, "12 !?", "und", 1)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, truth string, score int"), learned).collect()
    assert len(found) == len(rows) and all(r["lang_pred"] == r["truth"] and 0 <= r["score"] <= 1 for r in found)
    nothing = fit_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert identify_languages(make(spark, ["abc"]), nothing).first()["lang_pred"] == "und"


def test_rare_languages_are_learned_from_large_corpora(spark, monkeypatch):
    monkeypatch.setattr(languages, "FIT_DOCUMENTS", 30)
    rng = random.Random(7)
    syllables = {"aa": ["ka", "ti", "mo", "re"], "bb": ["sch", "ung", "ver", "ich"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(50)), lang) for k, lang in enumerate(["aa"] * 3000 + ["bb"] * 20)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = identify_languages(df.where("doc_id >= 2980"), fit_languages(df)).collect()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.3 for r in found)


def test_site_lines(spark):
    rows = [("a", f" Menu \npage {k}\n\nMenu") for k in range(20)] + [("b", f"Menu\npage {k}") for k in range(5)] + [(None, None), ("a", "")]
    df = spark.createDataFrame([(s, t, "x") for s, t in rows], "site string, text string, boilerplate string")
    found = drop_site_boilerplate(df, "site").collect()
    assert sorted((r["site"] or "", r["text"] or "", r["n_dropped"]) for r in found) == sorted(
        [("a", f"page {k}\n", 2) for k in range(20)] + [("b", f"page {k}", 1) for k in range(5)] + [("", "", 0), ("a", "", 0)])
    assert {r["boilerplate"] for r in found} == {"x"}


def test_copied_pages_keep_their_text(spark):
    rng = random.Random(5)

    def lines(n):
        return ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(n)]

    article = lines(12)
    near = [[*article[:k % 12], f"edited {k}", *article[k % 12 + 1:]] for k in range(30)]
    plain = [lines(12) for _ in range(60)]
    pages = [(site, "\n".join(["Menu", *x])) for site, copies in (("exact", [article] * 30), ("near", near)) for x in copies + plain]
    pages += [("exact", "Menu")]
    found = drop_site_boilerplate(spark.createDataFrame(pages, "site string, text string"), "site").collect()
    assert sorted((r["site"], r["text"]) for r in found) == sorted((s, t.removeprefix("Menu\n")) for s, t in pages)


def test_text_of_a_page(spark):
    page = "<html><head><title>T</title><style>p{}</style></head><body><!-- x --><p>a <b>b</b>&amp;lt;</p><ul><li>c</li></ul></body></html>"
    assert spark.range(1).select(html_text(F.lit(page))).first()[0] == "T\na b&lt;\nc"


def test_fingerprints_follow_content(spark):
    rng = random.Random(6)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    one, two = text(500), text(500)
    df = spark.createDataFrame([(0, one, one), (1, one, "shifted " + one), (2, one, one[:2700] + two[:800]), (3, one, two), (4, None, ""), (5, "", one)], "doc_id int, text string, other string")
    prints = add_fingerprints(df, {"text": "a", "other": "b"}).select("doc_id", "a", "b", likeness("a", "b").alias("near")).orderBy("doc_id").collect()
    near = [r["near"] for r in prints]
    assert near[0] == 1 and near[1] > 0.9 and 0.5 < near[2] < 0.95 and near[3] < 0.1 and near[4] == 1 and near[5] == 0
    assert prints[0]["a"] == prints[0]["b"] and shared_phrases(None, "") == 1
