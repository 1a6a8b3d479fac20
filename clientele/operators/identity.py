"""Identity resolution: person keys from clean emails, ranking, golden records,
phonetic name blocking and the customer dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from clientele.functions import soundex
from clientele.operators.cleaning import STAGED_COLUMNS
from clientele.operators.ranking import rank_within_groups
from clientele.session import broadcast_if_small, stable

NULL_EMAIL_PREFIX = "NULL_EMAIL_"

DEDUPED_COLUMNS = [
    "customer_key", "original_customer_id", "email_clean", "first_name_clean", "last_name_clean",
    "phone_clean", "address", "city", "country", "created_at_parsed", "duplicate_count",
    "loaded_at", "source_file", "was_duplicate",
]

FUZZY_COLUMNS = [
    "customer_key", "original_customer_id", "email_clean", "first_name_clean", "last_name_clean", "phone_clean",
    "address", "city", "country", "created_at_parsed", "duplicate_count", "was_duplicate", "was_fuzzy_matched",
    "name_soundex", "fuzzy_match_key", "loaded_at", "source_file",
]

DIMENSION_COLUMNS = [
    "customer_key", "original_customer_id", "email", "first_name", "last_name", "full_name",
    "phone", "address", "city", "country", "first_seen_date", "account_created_date",
    "had_duplicates", "duplicate_count", "loaded_at", "source_file", "updated_at",
]


def identity_match_keys(staged: DataFrame) -> DataFrame:
    """The clean email, or a per-record placeholder so records without one never merge."""
    return staged.withColumn(
        "identity_match_key",
        F.coalesce(F.col("email_clean"), F.concat(F.lit(NULL_EMAIL_PREFIX), F.col("customer_id"))),
    )


def surrogate_keys(df: DataFrame, source: str = "identity_match_key", out: str = "customer_key") -> DataFrame:
    """Deterministic person key: lower-case hex MD5 of the match key's UTF-8 bytes."""
    return df.withColumn(out, F.md5(F.col(source)))


def keyed_records(staged: DataFrame) -> DataFrame:
    return surrogate_keys(identity_match_keys(staged))


# After date and id, records that share an id are ordered by these raw
# values (NULLs last) so that the golden record never depends on row order.
TIEBREAK_COLUMNS = ["first_name_raw", "last_name_raw", "email_raw", "phone_raw", "address", "city",
                    "country", "created_at_raw", "loaded_at", "source_file"]


def _record_order() -> list[Column]:
    """Golden-record preference: earliest parsed sign-up date (undated last), then id."""
    return [F.col("created_at_parsed").asc_nulls_last(), F.col("customer_id").asc(),
            *[F.col(c).asc_nulls_last() for c in TIEBREAK_COLUMNS]]


def _ordered_record() -> Column:
    """A record as one struct that compares in the same order (NULLs last via leading null flags)."""
    parts = [F.col("created_at_parsed").isNull().alias("undated"), F.col("created_at_parsed"), F.col("customer_id")]
    for c in TIEBREAK_COLUMNS:
        parts += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    return F.struct(*parts, "email_clean", "first_name_clean", "last_name_clean", "phone_clean")


def rank_identity_records(keyed: DataFrame) -> DataFrame:
    """Rank the records of each person; all rows are kept as the merge audit trail."""
    # Sign-up date and the start of the record id keep the order and divide even a person with very many records.
    part = F.concat(F.coalesce(F.col("created_at_parsed").cast("string"), F.lit("~")), F.lit(" "), F.coalesce(F.substring("customer_id", 1, 2), F.lit("")))
    ranked = rank_within_groups(keyed, ["customer_key"], part, _record_order(), name="record_rank", group_size="duplicate_count")
    return ranked.select(
        *STAGED_COLUMNS, "customer_key", "identity_match_key", "record_rank", "duplicate_count",
        (F.col("record_rank") == 1).alias("is_golden_record"),
    )


def resolve_identity(staged: DataFrame) -> DataFrame:
    return rank_identity_records(keyed_records(staged))


def golden_records(keyed: DataFrame) -> DataFrame:
    """One row per person key: its first-ranked record, copied whole.

    Computed as an aggregate (the least record in the ranking order) rather than
    filtering the full ranking, so partial aggregation absorbs hot keys and
    no sort of all records is needed. Gaps are not filled from duplicates.
    """
    best = keyed.groupBy("customer_key").agg(F.min(_ordered_record()).alias("g"), F.count(F.lit(1)).alias("duplicate_count"))
    return best.select(
        "customer_key",
        F.col("g.customer_id").alias("original_customer_id"),
        "g.email_clean", "g.first_name_clean", "g.last_name_clean", "g.phone_clean",
        "g.address", "g.city", "g.country", "g.created_at_parsed", "duplicate_count",
        "g.loaded_at", "g.source_file",
        (F.col("duplicate_count") > 1).alias("was_duplicate"),
    )


def first_ranked(ranked: DataFrame) -> DataFrame:
    """The same golden records, picked from the stored ranking of ``rank_identity_records`` without a shuffle."""
    return ranked.where("is_golden_record").select(
        "customer_key", F.col("customer_id").alias("original_customer_id"), "email_clean", "first_name_clean", "last_name_clean",
        "phone_clean", "address", "city", "country", "created_at_parsed", "duplicate_count", "loaded_at", "source_file",
        (F.col("duplicate_count") > 1).alias("was_duplicate"))


def dedupe(staged: DataFrame) -> DataFrame:
    return golden_records(keyed_records(staged))


def phonetic_block_keys(deduped: DataFrame) -> DataFrame:
    """Add ``name_soundex`` and ``fuzzy_match_key`` (Soundex, '_', name length div 3)."""
    def letters(c: str) -> Column:
        return F.coalesce(F.upper(F.trim(F.col(c))), F.lit(""))

    joined = F.regexp_replace(F.concat(letters("first_name_clean"), letters("last_name_clean")), "[^A-Z]", "")
    code = soundex(joined)
    length_bucket = F.floor(F.length(F.concat(F.col("first_name_clean"), F.col("last_name_clean"))) / 3)
    return deduped.withColumns({
        "name_soundex": code,
        "fuzzy_match_key": F.concat(code, F.lit("_"), length_bucket.cast("string")),
    })


def fuzzy_merge(blocked: DataFrame, isolate_null_keys: bool = False) -> DataFrame:
    """Relabel each row with the key of its block's earliest member.

    Blocks are rows sharing ``fuzzy_match_key``. Rows with a NULL key (a
    missing first or last name) form one block, so unrelated people merge;
    with ``isolate_null_keys`` each such row stays on its own.
    The block master comes from an aggregate, so a huge common-name block
    costs one partial aggregation, not one window task; the join back is
    split by adaptive execution if a block is skewed.
    """
    if isolate_null_keys:
        keyed = blocked.filter(F.col("fuzzy_match_key").isNotNull())
        alone = blocked.filter(F.col("fuzzy_match_key").isNull()).select(
            *DEDUPED_COLUMNS[:-1], "was_duplicate", F.lit(False).alias("was_fuzzy_matched"),
            "name_soundex", "fuzzy_match_key")
        return fuzzy_merge(keyed).unionByName(alone.select(*FUZZY_COLUMNS))
    order = F.struct(F.col("created_at_parsed").isNull(), F.col("created_at_parsed"), F.col("customer_key"))
    masters = blocked.groupBy("fuzzy_match_key").agg(F.min_by("customer_key", order).alias("master_key"))
    # Codes and lengths of names are few, so the rows need not move to their blocks.
    masters = broadcast_if_small(stable(masters.withColumnRenamed("fuzzy_match_key", "_block")))
    joined = blocked.join(masters, blocked["fuzzy_match_key"].eqNullSafe(masters["_block"]))
    return joined.select(
        F.col("master_key").alias("customer_key"), "original_customer_id", "email_clean",
        "first_name_clean", "last_name_clean", "phone_clean", "address", "city", "country",
        "created_at_parsed", "duplicate_count", "was_duplicate",
        (F.col("master_key") != F.col("customer_key")).alias("was_fuzzy_matched"),
        "name_soundex", "fuzzy_match_key", "loaded_at", "source_file",
    )


def fuzzy_match(deduped: DataFrame, isolate_null_keys: bool = False) -> DataFrame:
    return fuzzy_merge(phonetic_block_keys(deduped), isolate_null_keys)


def fuzzy_match_review(deduped: DataFrame) -> DataFrame:
    """How alike each person is to the one that fuzzy matching would merge them into.

    One row per relabelled person: both names and their edit distance, whether phone, address and city are
    the same (missing and empty values never are), and the days between the sign-ups. Blocks are
    reduced to their first member before they meet their rows, so a large block costs no more per person.
    """
    compared = ["customer_key", "name", "phone_clean", "address", "city", "created_at_parsed"]
    people = phonetic_block_keys(deduped).withColumn("name", full_name(F.col("first_name_clean"), F.col("last_name_clean")))
    order = F.struct(F.col("created_at_parsed").isNull(), F.col("created_at_parsed"), F.col("customer_key"))
    masters = people.groupBy(F.col("fuzzy_match_key").alias("_block")).agg(F.min_by(F.struct(*compared), order).alias("master"))
    joined = people.join(masters, F.col("fuzzy_match_key").eqNullSafe(F.col("_block"))) \
        .where(F.col("customer_key") != F.col("master.customer_key"))

    def same(c: str) -> Column:
        return F.coalesce((F.col(c) == F.col(f"master.{c}")) & (F.col(c) != ""), F.lit(False))

    return joined.select(
        "customer_key", F.col("master.customer_key").alias("master_key"), F.col("name").alias("full_name"),
        F.col("master.name").alias("master_name"), F.levenshtein("name", "master.name").alias("name_distance"),
        same("phone_clean").alias("same_phone"), same("address").alias("same_address"), same("city").alias("same_city"),
        F.abs(F.datediff("created_at_parsed", "master.created_at_parsed")).alias("signup_gap_days"))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a NULL part counts as ''."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def customer_dimension(deduped: DataFrame, now: datetime) -> DataFrame:
    """One row per person with display name and sign-up dates (exact matches only)."""
    return deduped.select(
        "customer_key", "original_customer_id",
        F.col("email_clean").alias("email"),
        F.col("first_name_clean").alias("first_name"),
        F.col("last_name_clean").alias("last_name"),
        full_name(F.col("first_name_clean"), F.col("last_name_clean")).alias("full_name"),
        F.col("phone_clean").alias("phone"),
        "address", "city", "country",
        F.col("created_at_parsed").alias("first_seen_date"),
        F.col("created_at_parsed").alias("account_created_date"),
        F.col("was_duplicate").alias("had_duplicates"),
        "duplicate_count", "loaded_at", "source_file",
        F.lit(now).cast("timestamp").alias("updated_at"),
    )
