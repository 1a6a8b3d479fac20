"""Data-quality checks: each returns offending rows (or one row per offending
value); an empty result is a pass. The suite folds every declared test into a
few aggregates and reports one row per test."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from clientele.functions import parse_mixed_date
from clientele.functions.dates import DATE_SHAPES
from clientele.operators.rfm import SEGMENTS
from clientele.sources.tables import CUSTOMER_MAX_LENGTHS


def check_not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL, after the optional filter."""
    scoped = df.filter(where) if where is not None else df
    return scoped.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """One row per non-NULL value of ``col`` that occurs more than once, with its count."""
    scoped = df.filter(where) if where is not None else df
    return (scoped.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("record_count")).filter(F.col("record_count") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its count."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("record_count")))


def email_format_failures(staged: DataFrame) -> DataFrame:
    """Clean emails lacking '@' or any '.', with the reason."""
    email = F.col("email_clean")
    bad = email.isNotNull() & (~email.contains("@") | ~email.contains("."))
    return staged.filter(bad).select(
        "customer_id", "email_raw", "email_clean",
        F.when(~email.contains("@"), "missing_at").otherwise("missing_dot").alias("failure_reason"))


def date_parse_failures(staged: DataFrame) -> DataFrame:
    """Records with a sign-up date text that did not parse (an empty text counts)."""
    return staged.filter(F.col("created_at_raw").isNotNull() & F.col("created_at_parsed").isNull()).select(
        "customer_id", "created_at_raw", F.lit("unparseable_date").alias("failure_reason"))


def repeated_emails(staged: DataFrame) -> DataFrame:
    """Clean emails shared by more than one staged record."""
    return check_unique(staged, "email_clean").select("email_clean", "record_count")


def too_long_flags(max_lengths: Mapping[str, int] = CUSTOMER_MAX_LENGTHS) -> dict[str, Column]:
    """Per column, whether the value has more characters than the raw table allows."""
    return {c: F.coalesce(F.length(F.col(c)) > limit, F.lit(False)) for c, limit in max_lengths.items()}


def contract_violations(df: DataFrame, key: str = "customer_id",
                        max_lengths: Mapping[str, int] = CUSTOMER_MAX_LENGTHS) -> DataFrame:
    """Rows the raw table would reject, one row per (key, violation) with its row count.

    One aggregation by key counts every rule at once; the counts are then
    unpivoted and zero counts dropped. Lengths are in characters, untrimmed.
    """
    flags = too_long_flags(max_lengths)
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("repeated_key"),
        *[F.count_if(flag).alias(f"too_long:{c}") for c, flag in flags.items()],
    )
    labels = ["repeated_key", *[f"too_long:{c}" for c in flags]]
    long = per_key.select(key, F.explode(F.array(*[
        F.struct(F.lit(label).alias("violation"), F.col(f"`{label}`").alias("row_count")) for label in labels
    ])).alias("v")).select(key, "v.violation", "v.row_count")
    keep = F.when(F.col("violation") == "repeated_key", (F.col("row_count") >= 2) & F.col(key).isNotNull()) \
        .otherwise(F.col("row_count") > 0)
    null_keys = per_key.filter(F.col(key).isNull()).select(
        key, F.lit("null_key").alias("violation"), F.col("repeated_key").alias("row_count"))
    return long.filter(keep).unionByName(null_keys).select(
        F.col(key).cast("string"), "violation", F.col("row_count").cast("bigint"))


def quality_profile(raw: DataFrame) -> DataFrame:
    """Counts and shares of all rows for the export's typical defects."""
    email = F.col("email")
    stats = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(email.isNull()).alias("null_email"),
        F.count_if(F.col("phone").isNull()).alias("null_phone"),
        F.count_if(email.isNotNull() & ~email.contains("@")).alias("email_without_at"),
        F.count_if(F.coalesce(F.col("first_name").contains("  "), F.lit(False))).alias("first_name_double_space"),
        (F.count(email) - F.count_distinct(email)).alias("repeated_email"),
    )
    metrics = ["null_email", "null_phone", "email_without_at", "first_name_double_space", "repeated_email"]
    rows = stats.select("n", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("row_count")) for m in metrics
    ])).alias("m"))
    return rows.select("m.metric", "m.row_count",
                       (F.col("m.row_count") * 100.0 / F.nullif(F.col("n"), F.lit(0))).alias("percent_of_rows"))


def sample_values(raw: DataFrame, columns: Sequence[str] = ("created_at", "email", "phone"),
                  key: str = "customer_id", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest MD5 of the key, per column: a repeatable sample.

    The columns are stacked and ranked per column; Spark plans the rank
    filter as a group limit applied before the shuffle, so only ``n`` rows
    per column and partition move.
    """
    stacked = raw.select(
        F.md5(F.col(key)).alias("_h"), F.col(key).alias("customer_id"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("s"))
    ranked = stacked.select("_h", "customer_id", "s.column_name", "s.value").withColumn(
        "sample_rank", F.row_number().over(
            Window.partitionBy("column_name").orderBy(F.col("_h").asc(), F.col("value").asc_nulls_first())))
    return ranked.filter(F.col("sample_rank") <= n).select(
        "column_name", F.col("sample_rank").cast("int"), "customer_id", "value")


def source_file_quality(raw: DataFrame) -> DataFrame:
    """Defect counts per landed file."""
    email = F.col("email")
    created = F.col("created_at")
    any_long = None
    for flag in too_long_flags().values():
        any_long = flag if any_long is None else any_long | flag
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(email.isNull()).alias("null_email"),
        F.count_if(email.isNotNull() & ~email.contains("@")).alias("email_without_at"),
        F.count_if(F.col("phone").isNull()).alias("null_phone"),
        F.count_if(created.isNotNull() & parse_mixed_date(created).isNull()).alias("unparseable_dates"),
        F.count_if(any_long).alias("too_long"),
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("repeated_ids"),
        F.max("loaded_at").alias("loaded_at"),
    )


def _suite_row(name: str, failures: Column) -> Column:
    return F.struct(F.lit(name).alias("test_name"), failures.cast("bigint").alias("failures"))


def quality_suite(staged: DataFrame, identity: DataFrame, deduped: DataFrame,
                  dimension: DataFrame, rfm: DataFrame) -> DataFrame:
    """The warehouse's declared tests: one row per test with failures and status.

    Row-level tests of a relation share one aggregate; each uniqueness test
    is one grouped count.
    """
    def not_null_counts(df: DataFrame, prefix: str, cols: Sequence[str], extra: dict[str, Column] | None = None):
        aggs = [_suite_row(f"{prefix}.not_null.{c}", F.count_if(F.col(c).isNull())) for c in cols]
        for name, cond in (extra or {}).items():
            aggs.append(_suite_row(name, F.count_if(cond)))
        return df.agg(F.array(*aggs).alias("t")).select(F.explode("t").alias("t")).select("t.*")

    def unique_count(df: DataFrame, name: str, col: str) -> DataFrame:
        return check_unique(df, col).agg(F.count(F.lit(1)).cast("bigint").alias("failures")) \
            .select(F.lit(name).alias("test_name"), "failures")

    email = F.col("email_clean")
    parts = [
        not_null_counts(staged, "staged", ["customer_id", "first_name_clean", "last_name_clean"], {
            "staged.not_null.created_at_parsed":
                F.col("created_at_raw").isNotNull() & F.col("created_at_parsed").isNull(),
            "staged.email_format": email.isNotNull() & (~email.contains("@") | ~email.contains(".")),
            "staged.date_parsing": F.col("created_at_raw").isNotNull() & F.col("created_at_parsed").isNull(),
        }),
        unique_count(staged, "staged.unique.email_clean", "email_clean"),
        not_null_counts(identity, "identity", ["customer_key"]),
        not_null_counts(deduped, "deduped", ["customer_key"]),
        unique_count(deduped, "deduped.unique.customer_key", "customer_key"),
        not_null_counts(dimension, "dimension", ["customer_key", "full_name", "first_seen_date"]),
        unique_count(dimension, "dimension.unique.customer_key", "customer_key"),
        not_null_counts(rfm, "rfm", ["customer_key", "rfm_score", "customer_segment"]),
        unique_count(rfm, "rfm.unique.customer_key", "customer_key"),
        check_accepted_values(rfm, "customer_segment", SEGMENTS).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        .select(F.lit("rfm.accepted_values.customer_segment").alias("test_name"), "failures"),
    ]
    suite = parts[0]
    for p in parts[1:]:
        suite = suite.unionByName(p)
    return suite.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def date_format_profile(raw: DataFrame) -> DataFrame:
    """Rows per sign-up date shape and per file, with how many of them parse.

    The shape is the first accepted format whose pattern the text matches,
    'empty' for '', 'null' for a missing value, else 'other'.
    """
    created = F.col("created_at")
    shape = F.when(created.isNull(), "null").when(created == "", "empty")
    for pattern, fmt, _ in DATE_SHAPES:
        shape = shape.when(created.rlike(pattern), fmt)
    shape = shape.otherwise("other")
    parsed = parse_mixed_date(created).isNotNull()
    return raw.groupBy("source_file", shape.alias("date_shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(parsed).alias("parsed_rows"),
        F.count_if(~parsed).alias("unparsed_rows"))


def phone_format_profile(raw: DataFrame, min_digits: int = 8) -> DataFrame:
    """Rows per phone shape and landed file, and how many keep enough digits to link records.

    Shapes: 'null'; 'word' when the text has letters other than an
    extension marker; 'extension' for an 'x' or 'ext' suffix;
    'international' for a leading '+'; otherwise 'local'.
    """
    phone = F.col("phone")
    shape = (F.when(phone.isNull(), "null")
             .when(phone.rlike(r"(?i)(x|ext\.?)\s*\d+\s*$"), "extension")
             .when(phone.rlike(r"\p{L}"), "word")
             .when(F.trim(phone).startswith("+"), "international")
             .otherwise("local"))
    digits = F.length(F.regexp_replace(phone, r"[^0-9]", ""))
    return raw.groupBy("source_file", shape.alias("phone_shape")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(digits >= min_digits, F.lit(False))).alias("linkable_rows"))
