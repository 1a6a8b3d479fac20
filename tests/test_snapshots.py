"""Periods between snapshots, from rows made up for the test."""

import datetime as dt
from decimal import Decimal

from clientele.operators import snapshots
from clientele.sources.tables import PURCHASE_SCHEMA


def test_people_have_one_period_per_change_of_their_orders(spark):
    day = dt.date
    people = spark.createDataFrame([("p", day(2024, 1, 5)), ("q", None)], "customer_key string, first_seen_date date")
    rows = [(1, "p", day(2024, 2, 3), Decimal("5.00"), None), (2, "p", day(2024, 2, 9), None, None), (3, "p", None, Decimal("9.00"), None),
            (4, "unknown", day(2024, 1, 1), Decimal("7.00"), None), (5, None, day(2024, 1, 1), Decimal("7.00"), None), (6, "q", day(2023, 1, 1), Decimal("2.00"), None)]
    dates = [day(2024, m, 1) for m in range(1, 7)]
    found = snapshots.order_periods(people, spark.createDataFrame(rows, PURCHASE_SCHEMA), dates, inclusive=False)
    periods = sorted((r["customer_key"], r["_from"], r["_until"], r["total_orders"], r["total_spent"]) for r in found.collect())
    assert periods == [("p", 1, 3, 0, None), ("p", 3, 7, 2, Decimal("5.00")), ("q", 1, 7, 1, Decimal("2.00"))]
