"""Laws that hold on any input: checked on the generated tables and the odd copy."""

import pytest
from pyspark.sql import functions as F

from clientele.operators import cleaning, identity, rfm
from clientele.plans import marts
from clientele.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_identity_laws(spark, folder):
    records = tables.customer_records(spark, folder)
    ranked = marts.resolve_customer_identity(spark, folder)
    golden = ranked.filter("is_golden_record")
    assert golden.count() == ranked.select("customer_key").distinct().count()
    assert golden.agg(F.sum("duplicate_count")).first()[0] == records.count()
    deduped = marts.dedupe_customers(spark, folder)
    assert deduped.count() == deduped.select("customer_key").distinct().count() == golden.count()
    assert deduped.agg(F.sum("duplicate_count")).first()[0] == records.count()
    same = deduped.select("customer_key", "original_customer_id").exceptAll(
        golden.select("customer_key", F.col("customer_id").alias("original_customer_id")))
    assert same.count() == 0


def test_email_case_and_padding_do_not_change_the_key(spark):
    # Made-up addresses differing only by case and outer spaces.
    raw = spark.createDataFrame([(i, e) for i, e in [("a", "Ann@X.com"), ("b", "  ann@x.COM "), ("c", "ann@x.com")]],
                                "customer_id string, email string")
    staged = raw.select("customer_id", cleaning.clean_email(F.col("email")).alias("email_clean"))
    keys = identity.surrogate_keys(identity.identity_match_keys(staged)).select("customer_key").distinct()
    assert keys.count() == 1


def test_tiles_are_balanced(spark, folder):
    r = marts.customer_rfm(spark, folder)
    n = r.count()
    for score in ["frequency_score", "monetary_score"]:
        sizes = sorted((row[score], row["count"]) for row in r.groupBy(score).count().collect())
        assert [s for s, _ in sizes] == [1, 2, 3, 4, 5][:min(n, 5)]
        counts = [c for _, c in sizes]
        assert max(counts) - min(counts) <= 1 and counts == sorted(counts, reverse=True)
    assert r.filter(~F.col("customer_segment").isin(rfm.SEGMENTS)).count() == 0


def test_health_range_and_month_zero_retention(spark, folder):
    h = marts.customer_health(spark, folder)
    low, high = h.agg(F.min("health_score"), F.max("health_score")).first()
    assert -8 <= low and high <= 100
    assert h.filter(F.col("high_churn_risk").isNull()).count() == 0
    grid = marts.cohort_grid(spark, folder)
    assert {row[0] for row in grid.filter("months_since_first = 0").select("retention_rate").distinct().collect()} \
        == {__import__("decimal").Decimal("100.00")}


def test_repartitioned_input_gives_the_same_marts(spark, folder, monkeypatch):
    base = sorted(marts.customer_rfm(spark, folder).collect())
    real = tables.read_table

    def shuffled(spark_, dir_, name):
        return real(spark_, dir_, name).repartition(13)

    monkeypatch.setattr(tables, "read_table", shuffled)
    assert sorted(marts.customer_rfm(spark, folder).collect()) == base
