"""The operators applied to the tables of a data folder.

Each function takes (spark, folder) and reads whole tables from ``folder/NAME.parquet``. Results carry
digests of texts and token ids, so that two runs can be compared without shipping the texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.bpe import tokenizer_path
from clientele.llm.languages import fit_languages, identify_languages
from clientele.llm.licenses import scan_licenses
from clientele.llm.line_dedup import drop_site_boilerplate, html_text
from clientele.llm.mixing import mix_sources
from clientele.llm.packing import pack_documents
from clientele.llm.quality import quality_counts, wording_weights
from clientele.llm.repeated_spans import remove_repeated_spans
from clientele.llm.search import search_index, write_index
from clientele.llm.similar_sets import near_duplicate_groups
from clientele.llm.token_store import read_token_store, write_token_store
from clientele.llm.tokens import decode_tokens, encode_text
from clientele.session import checkpoint_dir, stable

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2
MIX_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and wordings in every document, summed up per document.

    ``base`` columns count the short licence names only; ``labels`` has those of longer wordings too.
    """
    found = scan_licenses(read_table(spark, folder, "documents"))
    names = F.filter("matches", lambda m: m["is_name"])
    found = found.select("doc_id", "n_words", "matches", names.alias("names"), F.array_sort(F.transform(names, lambda m: m["start"])).alias("starts"))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.get("starts", F.lit(0)).cast("long").alias("first_word"), F.get("starts", F.size("starts") - 1).cast("long").alias("last_word"),
        labels("names").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("score"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept.

    Documents labelled as good serve as the trusted wording.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return quality_counts(documents, wording_weights(documents, trusted))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and the text."""
    path = tokenizer_path(WORD_BPE)
    ids = encode_text(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    ids = ids.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                     F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "token_ids")
    return decode_tokens(ids, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece of a document."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path(WORD_BPE), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in the shared folder and describe what these hold."""
    path = f"{checkpoint_dir(spark)}/token-store-{uuid.uuid4().hex}"
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer_path(BYTE_BPE), END_ID)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats. Pages with a malformed URL form a site."""
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    # The texts are read several times, and taken from the HTML once.
    pages = stable(read_table(spark, folder, "pages").select("page_id", host.alias("host"), html_text(F.col("html")).alias("text")))
    return drop_site_boilerplate(pages, "host").select("page_id", "host", "n_lines", "n_dropped", "text")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    learned = fit_languages(documents.where(fold != 0))
    rows = documents.select("doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    return identify_languages(rows, learned).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word five-grams have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier in the corpus."""
    rows = remove_repeated_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return rows.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources at target weights."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    mix = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", words.alias("size")), MIX_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    path = f"{checkpoint_dir(spark)}/search-index-{uuid.uuid4().hex}"
    write_index(read_table(spark, folder, "documents"), path)
    return search_index(read_table(spark, folder, "benchmark"), path)
