"""Small hand-built inputs with expected values worked out from the rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientele.operators import cleaning, identity, quality
from clientele.sources.tables import CUSTOMER_SCHEMA, PURCHASE_SCHEMA

LOADED = datetime(2025, 1, 5, 2, 0)

# Made-up customer records covering the cleaning and matching rules.
RAW = [
    ("c01", "  ANN  ™", "©o'neil", " Ann@Example.com ", "+33 (0)1 23 45", "2024-01-15"),
    ("c02", "Ann", "O'Neil", "ann@example.com", None, "14/01/2024"),
    ("c03", "Annx", "O'Neil", "ANN@EXAMPLE.COM", "555-0100x12", "soon"),
    ("c04", "john", "smith", "johnexample.com", "unknown", "02-03-2024"),
    ("c05", "Jon", "Smythe", None, None, "2024/03/01 14:30:00"),
    ("c06", "Jon", "Smith", "jon@examplecom", None, "02/03/2024"),
    ("c07", "Ruth", "Davis", "ruth@@example.com", None, "2024-02-29"),
    ("c08", "ÉLODIE", "Martin", "e@example.com", None, "2024-04-01"),
    ("c09", "jean-pierre", None, "jp@example.com", None, "2024-04-02"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, fn, ln, em, ph, "1 High Street", "Town", "FR", d, LOADED, "customers.csv")
            for i, fn, ln, em, ph, d in RAW]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def by_id(df, key="customer_id"):
    return {r[key]: r for r in df.collect()}


def test_cleaning(raw):
    s = by_id(cleaning.stage_customers(raw))
    assert [s[f"c0{i}"]["first_name_clean"] for i in range(1, 10)] == [
        "Ann", "Ann", "Annx", "John", "Jon", "Jon", "Ruth", "Élodie", "Jean-Pierre"]
    assert s["c01"]["last_name_clean"] == "O'Neil" and s["c09"]["last_name_clean"] is None
    assert [s[f"c0{i}"]["email_clean"] for i in (1, 3, 4, 6, 7)] == [
        "ann@example.com", "ann@example.com", None, "jon@examplecom", "ruth@@example.com"]
    assert (s["c01"]["phone_clean"], s["c02"]["phone_clean"], s["c03"]["phone_clean"], s["c04"]["phone_clean"]) == (
        "+33012345", None, "555010012", "")
    assert [s[f"c0{i}"]["created_at_parsed"] for i in range(1, 10)] == [
        date(2024, 1, 15), date(2024, 1, 14), None, date(2024, 2, 3), date(2024, 3, 1), date(2024, 3, 2),
        date(2024, 2, 29), date(2024, 4, 1), date(2024, 4, 2)]
    assert s["c01"]["first_name_raw"] == "  ANN  ™"


@pytest.mark.parametrize("text,expected", [
    ("31/02/2024", None), ("2024-1-5", None), (" 2024-01-05", None), ("2024-01-05\n", None),
    ("2024/01/05", date(2024, 1, 5)), ("2024/01/05T10:00", None), ("", None), ("05-01-2024", date(2024, 5, 1)),
])
def test_date_shapes(spark, text, expected):
    df = spark.createDataFrame([(text,)], "created_at string")
    assert cleaning.standardize_dates(df).first()["created_at_parsed"] == expected


def test_strict_dates_raise(spark):
    df = spark.createDataFrame([("31/02/2024",)], "created_at string")
    with pytest.raises(Exception):
        cleaning.standardize_dates(df, strict=True).collect()


def test_identity_and_golden_records(raw):
    keyed = identity.keyed_records(cleaning.stage_customers(raw))
    ranked = by_id(identity.rank_identity_records(keyed))
    ann = "257c57037d384ae37ea27a07e8a01665"
    assert {ranked[c]["customer_key"] for c in ("c01", "c02", "c03")} == {ann}
    assert ranked["c04"]["customer_key"] == "e91d8174e7abf22e48102f4575691234"
    assert (ranked["c02"]["record_rank"], ranked["c01"]["record_rank"], ranked["c03"]["record_rank"]) == (1, 2, 3)
    assert ranked["c01"]["duplicate_count"] == 3 and ranked["c02"]["is_golden_record"]
    golden = identity.golden_records(keyed)
    assert golden.count() == 7
    g = by_id(golden, "customer_key")
    assert g[ann]["original_customer_id"] == "c02" and g[ann]["phone_clean"] is None and g[ann]["was_duplicate"]


def test_fuzzy_blocks(raw):
    golden = identity.dedupe(cleaning.stage_customers(raw))
    blocked = by_id(identity.fuzzy_match(golden), "original_customer_id")
    assert blocked["c02"]["fuzzy_match_key"] == "A554_3"
    assert blocked["c04"]["fuzzy_match_key"] == "J525_3" and blocked["c05"]["fuzzy_match_key"] == "J525_3"
    assert blocked["c06"]["fuzzy_match_key"] == "J525_2" and blocked["c09"]["fuzzy_match_key"] is None
    assert blocked["c07"]["fuzzy_match_key"] == "R331_3" and blocked["c08"]["fuzzy_match_key"] == "L356_4"
    matched = [c for c, r in blocked.items() if r["was_fuzzy_matched"]]
    assert matched == ["c05"] and blocked["c05"]["customer_key"] == blocked["c04"]["customer_key"]


def test_soundex_separators(spark):
    from clientele.functions import soundex
    df = spark.createDataFrame([("ASHCRAFT",), ("",), ("TYMCZAK",), ("A",)], "s string")
    assert [r[0] for r in df.select(soundex(F.col("s"))).collect()] == ["A226", "", "T522", "A000"]


def test_checks_fail_on_dirty_rows(raw):
    staged = cleaning.stage_customers(raw)
    assert [r["customer_id"] for r in quality.email_format_failures(staged).collect()] == ["c06"]
    assert [r["customer_id"] for r in quality.date_parse_failures(staged).collect()] == ["c03"]
    assert [(r[0], r[1]) for r in quality.repeated_emails(staged).collect()] == [("ann@example.com", 3)]
    assert quality.check_not_null(staged, "last_name_clean").count() == 1


def test_dimension_full_name(raw):
    dim = identity.customer_dimension(identity.dedupe(cleaning.stage_customers(raw)), datetime(2025, 1, 1))
    names = {r["original_customer_id"]: r["full_name"] for r in dim.collect()}
    assert names["c09"] == "Jean-Pierre " and names["c08"] == "Élodie Martin"


# Made-up marts case: five people, all first seen 2023-01-01, reported on 2024-07-01.
AS_OF = date(2024, 7, 1)
NOW = datetime(2024, 7, 1)
TX = [
    ("A", "2024-01-31", "100.00"), ("A", "2024-02-29", "100.00"), ("A", "2024-03-31", "400.00"),
    ("A", "2024-06-20", "500.00"), ("B", "2024-01-10", "200.00"), ("B", "2024-02-10", "50.00"),
    ("B", "2024-03-12", "50.00"), ("C", "2024-06-01", "1.00"), ("C", "2024-06-01", "1.01"),
    ("D", "2023-10-01", "60.00"),
]


@pytest.fixture(scope="module")
def mart_inputs(spark):
    dim = spark.createDataFrame([(k, f"Person {k}", f"{k.lower()}@example.com", date(2023, 1, 1)) for k in "ABCDE"],
                                "customer_key string, full_name string, email string, first_seen_date date")
    tx = spark.createDataFrame(
        [(i + 1, k, date.fromisoformat(d), Decimal(a), datetime.fromisoformat(d + "T12:00:00"))
         for i, (k, d, a) in enumerate(TX)], PURCHASE_SCHEMA)
    return dim, tx


def test_null_name_blocks_merge_unless_isolated(spark):
    # Two made-up, unrelated people who both lack a last name.
    rows = [("n1", "Ann", None, "ann@example.com", None, "2024-01-01"),
            ("n2", "Zed", None, "zed@example.com", None, "2024-02-01")]
    raw = spark.createDataFrame([(i, fn, ln, em, ph, "a", "c", "FR", d, LOADED, "f.csv") for i, fn, ln, em, ph, d in rows],
                                CUSTOMER_SCHEMA)
    golden = identity.dedupe(cleaning.stage_customers(raw))
    merged = identity.fuzzy_match(golden).collect()
    assert len({r["customer_key"] for r in merged}) == 1 and sum(r["was_fuzzy_matched"] for r in merged) == 1
    isolated = identity.fuzzy_match(golden, isolate_null_keys=True).collect()
    assert len({r["customer_key"] for r in isolated}) == 2 and not any(r["was_fuzzy_matched"] for r in isolated)
