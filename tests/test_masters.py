"""Master customers against a comparison of all pairs."""

import random
import unicodedata
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from clientele.plans import marts
from clientele.sources import tables
from tests.conftest import data_dir
from tests.test_stewardship import plain_distance

FIELDS = ["customer_key", "first_name_clean", "last_name_clean", "phone_clean", "address", "city", "country", "created_at_parsed", "email_clean", "duplicate_count"]


def plain_groups(people):
    def name(n):
        return unicodedata.normalize("NFC", (n or "").lower()) if (n or "").strip() else None

    def linked(a, b):
        if None in (name(a[1]), name(a[2]), name(b[1])) or name(a[2]) != name(b[2]) or plain_distance(name(a[1]), name(b[1])) > 1:
            return False
        phone = a[3] == b[3] and sum(c.isdigit() for c in a[3] or "") >= 8
        return phone or (a[4:6] == b[4:6] and all((x or "").strip() for x in a[4:6]))

    order = {p[0]: (p[7] is None, p[7] or date.min, p[0]) for p in people}
    group = {p[0]: {p[0]} for p in people}
    for a in people:
        for b in people:
            if a[0] < b[0] and group[a[0]] is not group[b[0]] and linked(a, b):
                group[a[0]] |= group[b[0]]
                for k in group[b[0]]:
                    group[k] = group[a[0]]
    return {k: min(g, key=order.get) for k, g in group.items()}


def test_published_masters_keep_people_records_and_purchases(spark):
    folder = data_dir("odd")
    table = marts.unify_split_people(spark, folder)
    people = marts.dedupe_customers(spark, folder)
    totals = table.agg(F.sum("people_merged"), F.sum("record_count"), F.sum("total_spent"), F.max("people_merged")).first()
    known = tables.purchases(spark, folder).join(people, "customer_key", "left_semi")
    assert totals[:3] == (people.count(), people.agg(F.sum("duplicate_count")).first()[0], known.agg(F.sum("amount")).first()[0] or Decimal(0))
    assert totals[3] > 1 and spark.table("warehouse.master_map").count() == people.count()
