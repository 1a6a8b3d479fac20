"""Staging: clean and type raw customer records in one projection.

No rows are dropped and no shuffle happens; raw values are kept beside the
cleaned ones so every cleaning decision can be audited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clientele.functions import clean_email, clean_name, clean_phone, parse_mixed_date

STAGED_COLUMNS = [
    "customer_id", "email_clean", "email_raw", "first_name_clean", "last_name_clean",
    "first_name_raw", "last_name_raw", "phone_clean", "phone_raw", "address", "city",
    "country", "created_at_raw", "created_at_parsed", "loaded_at", "source_file",
]


def clean_emails(df: DataFrame, col: str = "email", out: str = "email_clean") -> DataFrame:
    return df.withColumn(out, clean_email(F.col(col)))


def clean_names(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Clean each name column of ``cols`` (input name -> output name)."""
    return df.withColumns({out: clean_name(F.col(src)) for src, out in cols.items()})


def clean_phones(df: DataFrame, col: str = "phone", out: str = "phone_clean") -> DataFrame:
    return df.withColumn(out, clean_phone(F.col(col)))


def standardize_dates(df: DataFrame, col: str = "created_at", out: str = "created_at_parsed",
                      strict: bool = False) -> DataFrame:
    return df.withColumn(out, parse_mixed_date(F.col(col), strict=strict))


def stage_customers(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Clean and type every raw customer record, keeping the raw values.

    email_clean is trimmed and lower-cased (NULL without '@'); names lose the
    export's symbols, are trimmed and title-cased; phones keep digits and '+';
    the sign-up date is parsed by its shape.
    """
    return raw.select(
        F.col("customer_id"),
        clean_email(F.col("email")).alias("email_clean"),
        F.col("email").alias("email_raw"),
        clean_name(F.col("first_name")).alias("first_name_clean"),
        clean_name(F.col("last_name")).alias("last_name_clean"),
        F.col("first_name").alias("first_name_raw"),
        F.col("last_name").alias("last_name_raw"),
        clean_phone(F.col("phone")).alias("phone_clean"),
        F.col("phone").alias("phone_raw"),
        "address", "city", "country",
        F.col("created_at").alias("created_at_raw"),
        parse_mixed_date(F.col("created_at"), strict=strict_dates).alias("created_at_parsed"),
        "loaded_at", "source_file",
    )
