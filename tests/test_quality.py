"""Every check must be seen failing on bad input, and passing on clean input."""

from datetime import date, datetime

from pyspark.sql import functions as F

from clientele.operators import cleaning, identity, quality, rfm
from clientele.sources.publish import publish_relation
from clientele.sources.tables import CUSTOMER_SCHEMA

LOADED = datetime(2025, 1, 5, 2, 0)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(i, fn, ln, em, ph, "1 Rue", city, country, d, LOADED, src) for i, fn, ln, em, ph, city, country, d, src in rows],
        CUSTOMER_SCHEMA)


# Made-up records: a NULL id, a repeated id, and over-long country and phone values.
BAD = [
    (None, "Ann", "Lee", "a@x.com", None, "Town", "FR", "2024-01-01", "f.csv"),
    ("r1", "Bo", "Lee", "b@x.com", None, "Town", "FR", "2024-01-01", "f.csv"),
    ("r1", "Bo", "Lee", "b@x.com", None, "Town", "FR", "2024-01-01", "f.csv"),
    ("r2", "Cy", "Lee", "c@x.com", "1" * 51, "Town", "Netherlands!", "2024-01-01", "f.csv"),
]


def test_contract_violations_find_every_rule(spark):
    got = {(r["customer_id"], r["violation"]): r["row_count"]
           for r in quality.contract_violations(_raw(spark, BAD)).collect()}
    assert got == {(None, "null_key"): 1, ("r1", "repeated_key"): 2, ("r2", "too_long:phone"): 1,
                   ("r2", "too_long:country"): 1}
    assert quality.contract_violations(_raw(spark, BAD[3:]).withColumn("phone", F.lit(None))
                                       .withColumn("country", F.lit("FR"))).count() == 0


def test_suite_passes_and_fails(spark):
    clean = _raw(spark, [("k1", "Ann", "Lee", "a@x.com", None, "Town", "FR", "2024-01-01", "f.csv"),
                         ("k2", "Bo", "Lee", "b@x.com", None, "Town", "FR", "2024-01-02", "f.csv")])
    staged = cleaning.stage_customers(clean)
    keyed = identity.keyed_records(staged)
    deduped = identity.golden_records(keyed)
    dim = identity.customer_dimension(deduped, datetime(2025, 1, 1))
    tx = spark.createDataFrame([], "transaction_id bigint, customer_key string, transaction_date date, "
                                   "amount decimal(12,2), received_at timestamp")
    mart = rfm.customer_rfm(dim, tx, date(2025, 1, 1), datetime(2025, 1, 1))
    suite = {r["test_name"]: r for r in quality.quality_suite(
        staged, identity.rank_identity_records(keyed), deduped, dim, mart).collect()}
    assert len(suite) == 19 and all(r["status"] == "pass" for r in suite.values())
    broken_rfm = mart.unionByName(mart.limit(1).withColumn("customer_segment", F.lit("Gold")))
    broken_staged = staged.unionByName(staged.limit(1).withColumn("email_clean", F.lit("x@y"))
                                       .withColumn("created_at_parsed", F.lit(None).cast("date")))
    failing = {r["test_name"]: r["failures"] for r in quality.quality_suite(
        broken_staged, identity.rank_identity_records(keyed), deduped, dim, broken_rfm).collect()
        if r["status"] == "fail"}
    assert failing == {"rfm.unique.customer_key": 1, "rfm.accepted_values.customer_segment": 1,
                       "staged.email_format": 1, "staged.date_parsing": 1,
                       "staged.not_null.created_at_parsed": 1}


def test_accepted_values_and_not_null_checks(spark):
    df = spark.createDataFrame([("VIP",), ("Gold",), ("Gold",), (None,)], "customer_segment string")
    assert [(r[0], r[1]) for r in quality.check_accepted_values(df, "customer_segment", rfm.SEGMENTS).collect()] == [
        ("Gold", 2)]
    assert quality.check_not_null(df, "customer_segment").count() == 1
    assert quality.check_not_null(df, "customer_segment", F.lit(False)).count() == 0


def test_publish_kinds(spark):
    view = publish_relation(spark.range(2), "staging", "numbers", kind="view")
    assert spark.table("staging_numbers").count() == view.count() == 2
    assert publish_relation(spark.range(3), "staging", "numbers").count() == 3
