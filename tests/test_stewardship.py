"""Laws of rekeyed purchases, change feeds, the review of fuzzy matches and row differences."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from clientele.operators import identity, lineage
from clientele.plans import marts, quality
from clientele.sources import tables
from tests.conftest import data_dir

DAY = datetime(2025, 1, 1)


def customers(spark, *rows):
    """Made-up records: id, email, sign-up date and load day."""
    return spark.createDataFrame([(i, "Ann", "Li", email, None, None, None, None, created, datetime(2025, 1, day), f"{day}.csv") for i, email, created, day in rows], tables.CUSTOMER_SCHEMA)


def key(spark, email):
    return spark.range(1).select(F.md5(F.lit(email))).first()[0]


def test_purchases_follow_people_to_their_current_keys(spark):
    records = customers(spark, ("1", "old@x.com", "2024-02-01", 1), ("2", "old@x.com", "2024-01-01", 1), ("3", "stays@x.com", "2024-01-01", 1))
    updates = customers(spark, ("1", "one@x.com", "2024-02-01", 2), ("2", " TWO@x.com", "2024-01-01", 2), ("3", "STAYS@x.com ", "2024-01-01", 2))
    emails = ["old@x.com", "one@x.com", "two@x.com", "stays@x.com", "nobody@x.com"]
    keys = {key(spark, e): e for e in emails}
    tx = spark.createDataFrame([(n, k, date(2024, 5, 1), Decimal(n), DAY) for n, k in enumerate([*keys, None, None])], tables.PURCHASE_SCHEMA)
    known = lineage.key_lineage(records, updates)
    rekeyed = lineage.rekey_purchases(tx, known)
    found = {(keys.get(r["source_key"]), keys.get(r["customer_key"]), r["key_status"]) for r in rekeyed.collect()}
    # The former key was shared; record 2 signed up first.
    assert found == {("old@x.com", "two@x.com", "moved"), ("nobody@x.com", "nobody@x.com", "unknown"), (None, None, "missing"),
                     *((e, e, "current") for e in emails[1:4])}
    again = lineage.rekey_purchases(rekeyed.select(*tx.columns), known)
    assert again.where(~F.col("source_key").eqNullSafe(F.col("customer_key"))).count() == 0
    assert again.agg(F.count("*"), F.sum("amount")).first() == tx.agg(F.count("*"), F.sum("amount")).first()


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_review_covers_everyone_that_fuzzy_matching_relabels(spark):
    folder = data_dir("odd")
    people = {r["customer_key"]: r for r in marts.dedupe_customers(spark, folder).collect()}
    merged = marts.fuzzy_match_customers(spark, folder).where("was_fuzzy_matched")
    review = {r["customer_key"]: r for r in quality.fuzzy_match_review(spark, folder).collect()}
    assert len(review) == merged.count() > 100
    for k, r in review.items():
        a, b = people[k], people[r["master_key"]]
        names = [f"{p['first_name_clean'] or ''} {p['last_name_clean'] or ''}" for p in (a, b)]
        assert r["master_key"] not in review and (r["full_name"], r["master_name"]) == tuple(names)
        assert r["name_distance"] == plain_distance(*names)
        assert (r["same_phone"], r["same_address"], r["same_city"]) == tuple(bool(a[c]) and a[c] == b[c] for c in ("phone_clean", "address", "city"))
        dates = a["created_at_parsed"], b["created_at_parsed"]
        assert r["signup_gap_days"] == (abs((dates[0] - dates[1]).days) if all(dates) else None)
