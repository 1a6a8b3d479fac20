"""Edge cases of the scoring rules, built from small rows in the test."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientele.operators import  rfm
from clientele.sources.tables import PURCHASE_SCHEMA


@pytest.mark.parametrize("orders,expected", [
    (1, {"VIP": 8, "Champion": 10, "Loyal": 18, "At Risk": 6, "Promising": 20, "Need Attention": 1, "Lost": 8,
         "New": 12, "Other": 42}),
    (2, {"VIP": 8, "Champion": 10, "Loyal": 18, "At Risk": 6, "Promising": 20, "Need Attention": 1, "Lost": 8,
         "Other": 54}),
])
def test_all_score_triples(spark, orders, expected):
    triples = [(r, f, m, orders) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r int, f int, m int, o bigint")
    got = Counter(row[0] for row in df.select(rfm.segment_of(F.col("r"), F.col("f"), F.col("m"), F.col("o"))).collect())
    assert dict(got) == expected


def test_equal_values_split_by_key(spark):
    df = spark.createDataFrame([(f"k{i}", 3, Decimal("5")) for i in range(7)],
                               "customer_key string, total_orders bigint, total_spent decimal(12,2)")
    got = rfm.quintile_scores(df, {"total_orders": "f"}).orderBy("customer_key").collect()
    assert [r["f"] for r in got] == [1, 1, 2, 2, 3, 4, 5]
    three = rfm.quintile_scores(df.limit(3), {"total_orders": "f"}).orderBy("customer_key").collect()
    assert [r["f"] for r in three] == [1, 2, 3]
    assert rfm.quintile_scores(df.limit(0), {"total_orders": "f"}).count() == 0
