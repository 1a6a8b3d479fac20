"""From a raw document table to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents its predecessor kept.
``docs`` has at least ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; further columns, whatever
their names, pass through. All stages but the last return the columns they got. Where a stage changes a
text, ``n_chars`` follows. An empty table gives an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.bpe import tokenizer_path
from clientele.llm.languages import UNKNOWN, fit_languages, identify_languages
from clientele.llm.line_dedup import drop_site_boilerplate
from clientele.llm.packing import pack_documents
from clientele.llm.queries import END_ID, WORD_BPE
from clientele.llm.repeated_spans import remove_repeated_spans
from clientele.llm.similar_sets import near_duplicate_groups
from clientele.session import checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Texts with a smaller share of n-grams known from their language are in none of the learned ones.
MIN_LANGUAGE_SCORE = 0.3


def guarded(docs: DataFrame) -> DataFrame:
    """The same rows, with names for the further columns that no operator uses."""
    return docs.toDF(*(c if c in COLUMNS else f"further_{k}" for k, c in enumerate(docs.columns)))


def unguarded(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows made from ``guarded(docs)``, with the columns and names of ``docs``; ``n_chars`` follows the text."""
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*guarded(docs).columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: those without letters, null and empty texts included, and
    those that hardly resemble any language. Languages are learned from the labelled documents; with
    no labels nothing can be judged, and only documents without letters go."""
    learned = fit_languages(docs)
    if not learned.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = identify_languages(guarded(docs), learned).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return rows.select(*guarded(docs).columns).toDF(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents of one source share. Null texts stay null."""
    return unguarded(drop_site_boilerplate(guarded(docs), "source"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, once.

    Documents without words are no duplicates of each other, but of rows with the same id and text one
    stays. Of different texts with one id each is a document of its own.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("version"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), "text")
    groups = near_duplicate_groups(rows, doc_id="key")
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.to_json("doc_id").alias("id"))
    return rows.select("row", F.to_json("key").alias("id")).join(first, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 100 bytes or more that stand earlier in the corpus. Documents of which
    nothing but white space is left go."""
    kept = remove_repeated_spans(guarded(docs), whole_characters=True)
    # Only null texts have no kept text.
    left = kept.withColumn("text", F.when(F.col("text").isNotNull(), F.decode("kept", "UTF-8")))
    return unguarded(left.where((F.size("removed") == 0) | F.col("text").rlike(r"\S")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training; one row per piece of a document, with its token ids."""
    return pack_documents(docs, tokenizer_path(WORD_BPE), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate_lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder/documents.parquet``.

    Each stage's result is written to a new folder in the shared checkpoint folder and read from there,
    so a lost executor never sets the work back by more than a stage.
    """
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
