"""The corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, key int, left int"


def documents(spark, rows):
    return spark.createDataFrame([(d, t, lang, s, len(t or ""), "r", 1, 2) for d, t, lang, s in rows], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choices(["ka", "ti", "mo", "re", "ß"], k=4)) for _ in range(n))


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    plain = [words(rng, 60) for _ in range(30)]
    passage = words(rng, 50)
    rows = [(k, f"Menu of the site\n{t}", "aa", "s") for k, t in enumerate(plain)]
    rows += [(100, plain[3], "aa", "t"), (100, plain[3], "aa", "t"), (101, plain[3] + " more", None, None)]
    rows += [(102, words(rng, 40) + passage, "aa", "t"), (103, passage + words(rng, 40), "aa", "t"), (104, None, "aa", "t"), (105, "", None, "t"), (106, "12 34", "aa", "t")]
    docs, seen = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, "").write.parquet(path)
        new = spark.read.parquet(path)
        assert new.schema.names == docs.schema.names
        docs, seen[name] = new, {r["doc_id"]: r for r in new.collect()}
    assert set(seen["language"]) == {*range(30), 100, 101, 102, 103}
    assert seen["boilerplate_lines"][5]["text"] == plain[5] and seen["boilerplate_lines"][5]["n_chars"] == len(plain[5])
    assert set(seen["near_duplicates"]) == {*range(30), 102, 103} and docs.count() == 32
    last = seen["repeated_passages"]
    assert last[102]["text"] == rows[33][1] and passage[5:-5] not in last[103]["text"] and last[103]["text"].endswith(rows[34][1][-100:])
    assert last[103]["row"] == "r" and last[103]["n_chars"] == len(last[103]["text"])


def test_one_of_many_copies_stays(spark):
    rng = random.Random(2)
    copied = [words(rng, 20) for _ in range(10)]
    near = [[*copied[:9], words(rng, 2)] for _ in range(15)]
    for copies in ([copied] * 15, near):
        texts = ["\n".join(x) for x in copies + [[words(rng, 20) for _ in range(10)] for _ in range(30)]]
        docs = documents(spark, [(k, t, "aa", "s") for k, t in enumerate(texts)])
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, corpus_pipeline.drop_boilerplate_lines(spark, docs, ""), "").collect()
        assert {r["doc_id"]: r["text"] for r in kept} == {k: texts[k] for k in (0, *range(15, 45))}


def test_repeated_rows_without_words_stay_once(spark):
    docs = documents(spark, [(1, "", None, None), (1, "", None, None), (2, None, None, None), (None, "a b c", None, None), (3, "a b c", None, None)])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, "a b c"), (1, ""), (2, "")]


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
