"""Data-quality jobs over a raw-data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import identity, quality
from clientele.plans import marts
from clientele.session import stable
from clientele.sources import tables


def load_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records the raw table would reject: NULL or repeated id, over-long text."""
    return quality.contract_violations(tables.customer_records(spark, data_dir))


def email_format_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.email_format_failures(marts.stage_customers(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_parse_failures(marts.stage_customers(spark, data_dir))


def repeated_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_emails(marts.stage_customers(spark, data_dir))


def fuzzy_match_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every person that fuzzy matching would merge away, how alike they are to the other one."""
    return identity.fuzzy_match_review(marts.dedupe_customers(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_profile(tables.customer_records(spark, data_dir))


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sample_values(tables.customer_records(spark, data_dir))


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, over the export and the daily change files together."""
    raw = tables.customer_records(spark, data_dir).unionByName(tables.customer_updates(spark, data_dir))
    return quality.source_file_quality(raw)


def run_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nineteen declared tests over staged, identity, deduped, dimension and RFM."""
    staged = stable(marts.stage_customers(spark, data_dir))
    keyed = identity.keyed_records(staged)
    deduped = stable(identity.golden_records(keyed))
    dim = identity.customer_dimension(deduped, marts.RUN_TIME)
    rfm_mart = marts.customer_rfm(spark, data_dir, dim=dim)
    return quality.quality_suite(staged, identity.rank_identity_records(keyed), deduped, dim, rfm_mart)


def signup_date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up date shapes per landed file (export and change files) and how many parse."""
    raw = tables.customer_records(spark, data_dir).unionByName(tables.customer_updates(spark, data_dir))
    return quality.date_format_profile(raw)


def phone_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone shapes per landed file (export and change files) and how many can link records."""
    raw = tables.customer_records(spark, data_dir).unionByName(tables.customer_updates(spark, data_dir))
    return quality.phone_format_profile(raw)
