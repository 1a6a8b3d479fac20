"""Language identification with Bloom filters whose slots hold one bit per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.text_arrays import chunks, column_bytes, spread

# Labelled documents of each language that the filter is fitted on, about; chosen by a hash of their
# ids. Of languages with fewer documents all are taken.
FIT_DOCUMENTS = 10_000
# An n-gram belongs to a language if it makes up this share of its n-grams, so there are at most
# 1 / MIN_SHARE per language, and if it is at least OTHERS as frequent as where it is most frequent.
MIN_SHARE = 2e-5
OTHERS = 0.2
SLOT_BITS = 20
PROBES = 3
UNKNOWN = "und"
# ASCII letters in lower case, spaces for other ASCII characters; bytes of other characters stay.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def byte_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte n-grams whose middle is no space, and the number of them before each text."""
    data, offsets = column_bytes(column)
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    folded = FOLD[data]
    grams = folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)
    inside = (folded[1:-2] != 32) & (folded[2:-1] != 32)
    for k in range(1, 4):  # not across texts
        edge = offsets[1:-1] - k
        inside[edge[(edge >= 0) & (edge < len(inside))]] = False
    return grams[inside], np.append(0, np.cumsum(inside))[np.minimum(offsets, len(inside))]


def slots(grams: np.ndarray) -> list[np.ndarray]:
    key = spread(grams.astype(np.uint64))
    return [((key >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass
class LanguageFilter:
    """The languages, most frequent first, and the filter's slots, in which bit k stands for language k."""

    languages: list[str]
    table: np.ndarray

    @property
    def chance(self) -> np.ndarray:
        """Per language, the share of unknown n-grams that the filter takes for its own."""
        return np.array([((self.table >> self.table.dtype.type(k)) & self.table.dtype.type(1)).mean() ** PROBES for k in range(len(self.languages))])

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Best language of each text and its share of the text's n-grams, false positives taken off."""
        grams, before = byte_grams(column)
        found = np.full(len(grams), ~self.table.dtype.type(0))
        for slot in slots(grams):
            found &= self.table[slot]
        total, shares = np.diff(before), np.zeros((len(self.languages), len(column)))
        for k, chance in enumerate(self.chance):
            ones = np.append(0, np.cumsum(found >> found.dtype.type(k) & found.dtype.type(1), dtype=np.int64))
            hits = ones[before[1:]] - ones[before[:-1]]
            shares[k] = (hits - chance * total) / np.maximum(total, 1) / (1 - chance)
        return shares.argmax(0), shares.max(0).clip(0, 1)


def fit_languages(df: DataFrame, label: str = "lang", doc_id: str = "doc_id", text: str = "text") -> LanguageFilter:
    """Learn the n-grams of each language from the labelled rows of ``df``.

    About ``FIT_DOCUMENTS`` of each language are read, so rare ones are learned in full. Up to 64 languages are supported. Rows without label or
    text teach nothing; with no labelled row there are no languages.
    """
    rows = df.select(F.col(doc_id).alias("id"), F.col(label).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    if len(languages) > 64:
        raise ValueError("more than 64 languages")
    if not languages:
        return LanguageFilter([], np.zeros(1 << SLOT_BITS, np.uint8))
    bounds = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, FIT_DOCUMENTS / n) * (1 << 30))))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < bounds[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for _, part in chunks(texts):
                    grams, n = np.unique(byte_grams(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    grams = sample.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    # At most 1 / MIN_SHARE rows per language reach the driver.
    common = grams.join(F.broadcast(totals), "lang").where(F.col("n") >= MIN_SHARE * F.col("total")).select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).toPandas()
    common = common[common.share >= OTHERS * common.groupby("gram").share.transform("max")]
    kind = next(k for k, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if len(languages) <= bits)
    table = np.zeros(1 << SLOT_BITS, kind)
    for k, lang in enumerate(languages):
        for slot in slots(common.gram[common.lang == lang].to_numpy()):
            table[slot] |= kind(1 << k)
    return LanguageFilter(languages, table)


def identify_languages(df: DataFrame, learned: LanguageFilter, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most likely language of every text, and the share of its n-grams known to be of that language.

    Texts without a letter, null and empty ones included, get ``und`` and 0. Texts of which no n-gram
    is known get the most frequent language and 0. Existing columns of the two names are replaced.
    """
    names = [c for c in df.columns if c not in (language, score)]
    lettered = df.select(*(df[c] for c in names), F.coalesce(df[text].rlike(r"\p{L}"), F.lit(False)).alias(language))
    schema = T.StructType([*lettered.schema[:-1]]).add(language, "string").add(score, "double")
    shared = df.sparkSession.sparkContext.broadcast((learned.languages, learned.table))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = shared.value
        model = LanguageFilter(languages, table)
        for batch in batches:
            for at, texts in chunks(batch.column(names.index(text))):
                rows = batch.slice(at, len(texts))
                known = rows.column(len(names)).to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
                best, share = model.score(texts) if languages else (np.zeros(len(texts), np.int64), np.zeros(len(texts)))
                found = [languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(found, pa.string()), pa.array(np.where(known, share, 0.0))], [*names, language, score])

    return lettered.mapInArrow(predict, schema)
