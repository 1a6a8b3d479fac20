"""Quality rules: counts over each text, and how much its wording resembles trusted documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.text_arrays import settled

SPACES = " \t\n\x0b\f\r"
GAPS = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 8
# Hash buckets for words, and as many again for pairs of neighbouring word shapes.
BUCKETS = 8192
# Trusted documents used; the rest of the corpus is counted in full.
MAX_TRUSTED = 20_000
# Mean log-likelihood ratio per feature from which on a text is kept.
MIN_RATIO = -0.25


def text_words(text: str) -> tuple[Column, Column]:
    """The words of a text and their shapes, in which each run of letters or digits is one ``a``."""
    trimmed = F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAPS))
    shapes = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(F.regexp_replace(trimmed, r"[\p{L}\p{N}]+", "a"), GAPS))
    return words, shapes


def word_bucket(word: Column) -> Column:
    return F.pmod(word, F.lit(BUCKETS)).cast("int")


def shape_buckets(shapes: str) -> Column:
    """Buckets of all pairs of neighbouring shapes, given by their hashes."""
    return F.transform(shapes, lambda s, i: (F.pmod(F.xxhash64(s, F.get(shapes, i - 1)), F.lit(BUCKETS)) + BUCKETS).cast("int"))


def wording_weights(df: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each feature bucket between trusted documents and the whole corpus.

    ``trusted`` has the ``doc_id`` of trusted documents; at most ``MAX_TRUSTED`` of them are used,
    chosen by a hash of the id. All rows of ``df`` are counted. Each ratio is pulled towards 0 by as
    many corpus-like counts as there are buckets, so rare features weigh little.
    """
    chosen = trusted.select(F.col(doc_id).alias("trusted_id")).dropna().distinct().orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(MAX_TRUSTED)
    words, shapes = text_words(text)
    counted = (df.select(F.col(doc_id).alias("id"), words.alias("words"), shapes.alias("shapes"))
               .select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.transform("shapes", lambda s: F.xxhash64(s)).alias("shapes"))
               .join(F.broadcast(chosen), F.col("id") == F.col("trusted_id"), "left")
               .select(F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(F.concat(F.transform("hashes", word_bucket), shape_buckets("shapes"))).alias("bucket"))
               .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")))
    raw, good = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    for row in counted.collect():  # at most one row per bucket
        raw[row["bucket"]], good[row["bucket"]] = row["n"], row["good"]
    weights = np.zeros(2 * BUCKETS)
    for part in (slice(0, BUCKETS), slice(BUCKETS, 2 * BUCKETS)):
        share = raw[part] / max(raw[part].sum(), 1)
        seen = share > 0
        likely = (good[part] + BUCKETS * share) / (good[part].sum() + BUCKETS)
        weights[part][seen] = np.log(likely[seen] / share[seen])
    return weights


def ordered_windows(windows: str, bits: str) -> Column:
    """Window hashes in order, each with its place in the low bits, so that equal windows are neighbours."""
    return F.sort_array(F.transform(windows, lambda w, i: F.call_function("shiftleft", w, F.col(bits)).bitwiseOR(i.cast("long"))))


def repeat_starts(ordered: str, windows: str, bits: str) -> Column:
    """Places of the windows that occur twice or more, in order."""
    def place(x: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(bits)) - 1).cast("int")

    def same(x: Column, y: Column) -> Column:
        alike = F.call_function("shiftright", x.bitwiseXOR(y), F.col(bits)) == 0
        return F.coalesce(alike & (F.get(windows, place(x)) == F.get(windows, place(y))), F.lit(False))

    repeated = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)))
    return F.sort_array(F.transform(repeated, place))


def quality_counts(df: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality measures and verdict of every text.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in eight-word windows found twice or more), ``ratio`` (mean of ``weights`` over the text's
    features), ``base_failed`` (under 20 words, or over 30 % of them repeated) and ``kept``. Null and
    empty texts have no words and fail. Repeated rows each get their result; other columns are left
    out. Nothing is shuffled.
    """
    words, shapes = text_words(text)
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    table = F.lit(weights)
    first = df.select(
        F.col(doc_id).alias("doc_id"), words.alias("words"), shapes.alias("shapes"), lines.alias("lines"),
        (F.length(content) - F.length(F.regexp_replace(content, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    hashed = first.select(
        "doc_id", "n_symbols", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.transform("shapes", lambda s: F.xxhash64(s)).alias("shapes"),
        F.length(F.bin(F.size("words"))).alias("bits"))
    window = F.when(F.size("hashes") >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - REPEAT_WORDS), lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(REPEAT_WORDS)))))
    scored = hashed.withColumns({
        "windows": F.coalesce(window, F.array().cast("array<bigint>")),
        "ratio": F.aggregate(shape_buckets("shapes"), F.aggregate("hashes", F.lit(0.0), lambda total, w: total + F.get(table, word_bucket(w))),
                             lambda total, b: total + F.get(table, b)) / F.greatest(2 * F.col("n_words"), F.lit(1))})
    # Most texts repeat nothing and need no sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = (scored.withColumn("ordered", F.when(repeats, ordered_windows("windows", "bits")).otherwise(F.array().cast("array<bigint>")))
              .withColumn("starts", repeat_starts("ordered", "windows", "bits")))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("starts", i + 1) - s, F.lit(REPEAT_WORDS)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = placed.withColumn("n_repeat_words", covered).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed",
        (~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO)).alias("kept"))
    return settled(measured)
