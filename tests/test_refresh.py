"""A refresh from raw tables to tested marts, checks across stored relations, and withdrawn versions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientele.plans import history, ingest, marts, quality, reports, warehouse
from clientele.sources import tables
from clientele.sources.loads import LoadRejected
from clientele.sources.publish import publish, table_location, withdraw
from clientele.sources.runlog import read_run_log
from tests.compare import rows_of
from tests.conftest import data_dir


def stored(spark):
    return {name: rows_of(spark.table(f"warehouse.{name}").collect()) for name in warehouse.RELATIONS}


def test_refresh_builds_marts_from_the_loaded_tables(spark):
    folder = data_dir("sf0.001")
    report = {r["table_name"]: r for r in warehouse.daily_warehouse_refresh(spark, folder).collect()}
    assert list(report) and set(report) == {"csv_customers", "transactions", *warehouse.RELATIONS}
    first = stored(spark)
    assert {n: report[n]["row_count"] for n in first} == {n: len(rows) for n, rows in first.items()}
    assert report["csv_customers"]["revenue"] is None and report["transactions"]["failed_tests"] is None
    assert report["transactions"]["revenue"] == spark.table("raw.transactions").agg(F.sum("amount")).first()[0]
    # A change file's address has reached the dimension.
    changed = tables.customer_updates(spark, folder).join(spark.table("raw.csv_customers").select("customer_id", "loaded_at"), ["customer_id", "loaded_at"])
    reached = changed.join(spark.table("warehouse.dimension").withColumnRenamed("original_customer_id", "id"), F.col("id") == F.col("customer_id"))
    assert reached.count() > 0
    again = {r["table_name"]: r for r in warehouse.daily_warehouse_refresh(spark, folder).collect()}
    assert again == report and stored(spark) == first


def test_failed_tests_are_those_of_the_stored_tables(spark):
    folder = data_dir("sf0.001")
    failing = {}
    warehouse.rebuild_warehouse(spark, folder)
    for r in quality.run_quality_tests(spark, folder).where("status = 'fail'").collect():
        failing[r["test_name"].split(".")[0]] = failing.get(r["test_name"].split(".")[0], 0) + 1
    assert failing.get("staged", 0) > 0 and failing.get("rfm", 0) == 0


def test_failed_load_stops_the_refresh_and_shows_in_the_run_history(spark):
    before = read_run_log(spark).where("run_status = 'failed'").count()
    with pytest.raises(LoadRejected):
        ingest.ingest_purchases(spark, "/nowhere")
    assert read_run_log(spark).where("run_status = 'failed'").count() == before + 1
    latest = {r["pipeline_name"]: r for r in reports.run_history(spark).collect()}["ingest_transactions"]
    assert latest["last_status"] == "failed" and latest["total_failures"] >= 1


def test_applied_files_are_logged_once(spark):
    folder = data_dir("sf0.001")
    history.upsert_customer_updates(spark, folder)
    runs = read_run_log(spark).where("pipeline_name = 'upsert_customer_updates'").count()
    history.upsert_customer_updates(spark, folder)
    assert read_run_log(spark).where("pipeline_name = 'upsert_customer_updates'").count() == runs


def test_damage_to_a_stored_relation_shows(spark):
    folder = data_dir("sf0.001")
    warehouse.rebuild_warehouse(spark, folder)
    report = warehouse.reconcile_warehouse(spark, folder).collect()
    assert len(report) == 12 and {r["status"] for r in report} == {"pass"}
    rfm = spark.table("warehouse.rfm")
    lost = rfm.orderBy(F.col("total_spent").desc(), "customer_key").first()
    publish(rfm.where(F.col("customer_key") != lost["customer_key"]), "warehouse", "rfm")
    report = {r["check_name"]: r for r in warehouse.reconcile_warehouse(spark, folder).collect()}
    assert (report["rfm.people"]["difference"], report["rfm.people"]["status"]) == (Decimal(-1), "fail")
    assert report["rfm.revenue"]["difference"] == -lost["total_spent"] and report["health.revenue"]["difference"] == lost["total_spent"]
    assert report["staged.rows"]["status"] == "pass"


def test_withdrawn_version_gives_way_to_the_one_before(spark):
    for n in (3, 4, 5):
        publish(spark.range(n), "scratch", "counted")
    withdraw(spark, ["scratch.counted"])
    assert spark.table("scratch.counted").count() == 4
    publish(spark.range(6), "scratch", "counted")
    withdraw(spark, ["scratch.counted"])
    assert spark.table("scratch.counted").count() == 4
    publish(spark.range(1), "scratch", "single")
    with pytest.raises(ValueError):
        withdraw(spark, ["scratch.counted", "scratch.single"])
    assert spark.table("scratch.counted").count() == 4 and table_location(spark, "scratch.single")


def test_tied_records_go_by_their_values_in_column_order(spark):
    # Made-up records of one person, alike but for the name and the case of the email.
    rows = [("c1", first, "Li", email, None, "1 High St", "Town", "FR", "2024-01-01", None, "a.csv") for first, email in (("Bo", "A@x.com"), ("Al", "a@x.com"))]
    staged = marts.cleaning.stage_customers(spark.createDataFrame(rows, tables.CUSTOMER_SCHEMA))
    ranked = marts.identity.resolve_identity(staged).orderBy("record_rank").collect()
    assert [r["first_name_clean"] for r in ranked] == ["Al", "Bo"]
    assert marts.identity.dedupe(staged).first()["first_name_clean"] == "Al"
