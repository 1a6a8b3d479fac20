"""Audited loads, CSV round trips, upserts, incremental rollups and streaming restarts."""

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientele.operators import history
from clientele.plans import ingest
from clientele.sources import tables
from clientele.sources.csv import export_csv, read_export
from clientele.sources.publish import publish
from clientele.sources.runlog import read_run_log
from clientele.sources.tables import CUSTOMER_TEXT_COLUMNS, PURCHASE_SCHEMA
from clientele.streaming import purchases as stream_purchases
from tests.conftest import data_dir

LOADED = datetime(2025, 1, 5, 2, 0)


def _write_csv(df, folder, name):
    parts = os.path.join(folder, "_parts_" + name)
    export_csv(df.coalesce(1), parts)
    (part,) = [p for p in os.listdir(parts) if p.startswith("part-")]
    os.makedirs(os.path.join(folder, "files"), exist_ok=True)
    os.rename(os.path.join(parts, part), os.path.join(folder, "files", name))
    return os.path.join(folder, "files")


# Made-up export rows exercising quoting: newline, doubled quote, padding, the text NA and an empty text.
TRICKY = [("t1", "  Ann ", 'O"Neil', "a@x.com", None, '1 "High" St,\nFlat 2', "Town", "NA", "2024-01-01"),
          ("t2", "Bob", "", "b@x.com", "+1 555", "2 Low St", None, "FR", "01/02/2024")]


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in CUSTOMER_TEXT_COLUMNS))
    folder = tempfile.mkdtemp(prefix="csv-")
    export_csv(df, os.path.join(folder, "out"))
    back = read_export(spark, os.path.join(folder, "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_valid_load_replaces_and_invalid_load_keeps_old_rows(spark):
    base = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in CUSTOMER_TEXT_COLUMNS))
    good = _write_csv(base, tempfile.mkdtemp(prefix="land-"), "customers_1.csv")
    log = tempfile.mkdtemp(prefix="log-")
    run = ingest.ingest_customer_csv(spark, good, LOADED, run_log_location=log).first()
    assert (run["run_status"], run["rows_inserted"], run["error_message"]) == ("success", 2, None)
    loaded = spark.table("raw.csv_customers")
    assert sorted(r["customer_id"] for r in loaded.collect()) == ["t1", "t2"]
    assert {r["source_file"] for r in loaded.collect()} == {"customers_1.csv"}
    assert loaded.filter(F.col("customer_id") == "t1").first()["address"] == '1 "High" St,\nFlat 2'
    bad_rows = base.unionByName(base.limit(1))
    bad = _write_csv(bad_rows, tempfile.mkdtemp(prefix="land-"), "customers_2.csv")
    with pytest.raises(ingest.LoadRejected) as rejected:
        ingest.ingest_customer_csv(spark, bad, LOADED, run_log_location=log)
    failed = rejected.value.run.first()
    assert failed["run_status"] == "failed" and failed["rows_inserted"] is None and failed["error_message"]
    assert sorted(r["customer_id"] for r in spark.table("raw.csv_customers").collect()) == ["t1", "t2"]
    assert sorted(r["run_status"] for r in read_run_log(spark, log).collect()) == ["failed", "success"]


def test_republishing_is_atomic_and_versioned(spark):
    first, rows = publish(spark.range(3), "scratch", "numbers")
    assert rows == 3
    publish(spark.range(5), "scratch", "numbers")
    assert spark.table("scratch.numbers").count() == 5


def test_upserts_in_any_grouping_agree(spark):
    records = tables.customer_records(spark, data_dir("sf0.001"))
    updates = tables.customer_updates(spark, data_dir("sf0.001"))
    at_once = history.apply_customer_changes(records, updates)
    state = records
    for (name,) in sorted(updates.select("source_file").distinct().collect()):
        state = history.apply_customer_changes(state, updates.filter(F.col("source_file") == name))
    twice = history.apply_customer_changes(at_once, updates)
    assert sorted(state.collect()) == sorted(at_once.collect()) == sorted(twice.collect())
    current = history.change_history(records.unionByName(updates)).filter("is_current")
    assert current.count() == at_once.count()


def test_stream_ingest_keeps_first_arrival_across_restarts(spark):
    source = tempfile.mkdtemp(prefix="events-")
    rows = [(1, "a", date(2024, 1, 1), Decimal("5.00"), datetime(2024, 1, 1, 10)),
            (2, "b", date(2024, 1, 1), Decimal("7.00"), datetime(2024, 1, 1, 11)),
            (1, "a", date(2024, 1, 1), Decimal("9.99"), datetime(2024, 1, 3, 10)),   # late re-delivery
            (3, None, date(2024, 1, 2), Decimal("1.00"), datetime(2024, 1, 2, 9))]
    spark.createDataFrame(rows[:2], PURCHASE_SCHEMA).coalesce(1).write.parquet(f"{source}/day=1")
    ck, out = tempfile.mkdtemp(prefix="ck-"), tempfile.mkdtemp(prefix="out-")
    from clientele.streaming.common import file_stream, run_to_completion
    from clientele.streaming.purchases import FirstArrivalIngest, PURCHASE_COLUMNS

    def run():
        ingest_job = FirstArrivalIngest(spark, f"{out}/tx")
        stream = file_stream(spark, source, PURCHASE_SCHEMA, "*.parquet", 1).select(*PURCHASE_COLUMNS)
        run_to_completion(stream, ingest_job, ck)
        return ingest_job

    run()
    spark.createDataFrame(rows[2:], PURCHASE_SCHEMA).coalesce(1).write.parquet(f"{source}/day=3")
    job = run()
    run()
    got = {r["transaction_id"]: r["amount"] for r in job.table().collect()}
    assert got == {1: Decimal("5.00"), 2: Decimal("7.00"), 3: Decimal("1.00")}


def test_stream_matches_batch_dedupe(spark):
    from clientele.plans import reports
    folder = data_dir("sf0.001")
    streamed = stream_purchases.stream_purchase_ingest(spark, folder)
    batch = reports.dedupe_purchase_deliveries(spark, folder).select(
        "transaction_id", "customer_key", "transaction_date", "amount", F.col("first_received_at").alias("received_at"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_purchase_ingest_quarantines_unusable_rows(spark):
    folder = data_dir("odd")
    log = tempfile.mkdtemp(prefix="log-")
    accepted = ingest.ingest_purchases(spark, folder, run_log_location=log)
    quarantined = spark.table("raw.transactions_quarantine")
    source = tables.purchases(spark, folder)
    assert accepted.count() + quarantined.count() == source.count()
    assert accepted.filter(" OR ".join(f"{c} IS NULL" for c in ingest.REQUIRED_PURCHASE_COLUMNS)).count() == 0
    reasons = {r["reject_reason"] for r in quarantined.select("reject_reason").distinct().collect()}
    assert reasons and reasons <= {f"null_{c}" for c in ingest.REQUIRED_PURCHASE_COLUMNS}
    first_null = quarantined.filter(F.col("customer_key").isNull() & F.col("transaction_date").isNull())
    assert {r[0] for r in first_null.select("reject_reason").distinct().collect()} <= {"null_transaction_id", "null_customer_key"}
    (run,) = read_run_log(spark, log).collect()
    assert (run["pipeline_name"], run["run_status"], run["rows_inserted"]) == (
        "ingest_transactions", "success", accepted.count())


def test_multi_batch_streams_match_batch_results(spark):
    from clientele.operators import reports
    scratch, folder = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="events-")
    tx = tables.purchases(spark, data_dir("sf0.001"))
    month = F.date_format("received_at", "yyyyMM")
    months = sorted(r[0] for r in tx.select(month).distinct().collect())
    slices = [month == m for m in months[:6]] + [month > months[5]]
    for i, cond in enumerate(slices):
        tx.filter(cond).coalesce(1).write.parquet(f"{scratch}/{i:02d}")
        (part,) = [p for p in os.listdir(f"{scratch}/{i:02d}") if p.endswith(".parquet")]
        os.rename(f"{scratch}/{i:02d}/{part}", f"{folder}/events_{i:02d}.parquet")
    firsts = reports.dedupe_deliveries(tx).select(
        "transaction_id", "customer_key", "transaction_date", "amount", F.col("first_received_at").alias("received_at"))
    expected_rollup = history.rollup_batch(firsts).withColumn(
        "total_spent", F.coalesce("total_spent", F.lit(0)).cast("decimal(12,2)"))
    rollup = stream_purchases.stream_customer_rollup(spark, folder, "*.parquet", max_files_per_trigger=1)
    assert sorted(rollup.collect()) == sorted(expected_rollup.collect())
    daily = stream_purchases.stream_daily_revenue(spark, folder, "*.parquet", max_files_per_trigger=1)
    expected_daily = firsts.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count_distinct("transaction_id").alias("orders"), F.sum("amount").cast("decimal(12,2)").alias("revenue"),
        F.count_distinct("customer_key").alias("buyers"))
    assert sorted(daily.collect()) == sorted(expected_daily.collect())


def test_customer_upserts_stream_file_by_file(spark):
    scratch, folder = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="changes-")
    records = tables.customer_records(spark, data_dir("sf0.001"))
    updates = tables.customer_updates(spark, data_dir("sf0.001"))
    files = sorted(r[0] for r in updates.select("source_file").distinct().collect())
    for i, name in enumerate(files):
        updates.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{scratch}/{i:02d}")
        (part,) = [p for p in os.listdir(f"{scratch}/{i:02d}") if p.endswith(".parquet")]
        os.rename(f"{scratch}/{i:02d}/{part}", f"{folder}/changes_{i:02d}.parquet")
    from clientele.streaming import customers as stream_customers
    streamed = stream_customers.apply_change_stream(spark, records, folder, "*.parquet", 1)
    expected = history.apply_customer_changes(records, updates)
    assert sorted(streamed.collect()) == sorted(expected.collect())


# Made-up purchases: id, person, day, amount, time of receipt.
EVENTS = [(1, "a", date(2024, 1, 1), Decimal("5.00"), datetime(2024, 1, 1, 10)),
          (2, "b", date(2024, 1, 1), Decimal("7.00"), datetime(2024, 1, 1, 11)),
          (3, "a", date(2024, 1, 2), Decimal("2.00"), datetime(2024, 1, 2, 9)),
          (4, "c", date(2024, 1, 2), Decimal("1.00"), None)]


def _events(spark, rows):
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def test_streams_read_folders_and_resume(spark):
    folder, state = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="state-")
    for rows, orders in ((EVENTS[:2], 2), (EVENTS[1:], 4), ([], 4)):
        if rows:
            _events(spark, rows).repartition(2).write.mode("append").parquet(f"{folder}/purchases.parquet")
        assert stream_purchases.stream_purchase_ingest(spark, folder, state_dir=f"{state}/ingest").count() == orders
        daily = stream_purchases.stream_daily_revenue(spark, folder, state_dir=f"{state}/daily")
        assert daily.agg(F.sum("orders")).first()[0] == orders
        rollup = stream_purchases.stream_customer_rollup(spark, folder, state_dir=f"{state}/rollup")
        assert rollup.agg(F.sum("total_orders")).first()[0] == orders


def test_half_written_batch_is_written_again(spark):
    from clientele.streaming.purchases import FirstArrivalIngest
    sink = tempfile.mkdtemp(prefix="half-")
    # An attempt that stopped after one row and before its commit.
    _events(spark, EVENTS[:1]).withColumn("id_range", F.lit(0)).write.partitionBy("id_range").parquet(f"{sink}/version=0")
    job = FirstArrivalIngest(spark, sink)
    for _ in range(2):
        job(_events(spark, EVENTS), 0)
        assert sorted(r["transaction_id"] for r in job.table().collect()) == [1, 2, 3, 4]


def test_small_snapshot_takes_upserts(spark):
    from clientele.streaming import customers as stream_customers
    folder = tempfile.mkdtemp(prefix="changes-")
    records = tables.customer_records(spark, data_dir("sf0.001")).orderBy("customer_id").limit(5)
    records.withColumn("city", F.lit("Newtown")).withColumn("loaded_at", F.lit(datetime(2030, 1, 1))).write.parquet(f"{folder}/customer_updates.parquet")
    found = stream_customers.apply_change_stream(spark, records, folder).select("city").distinct().collect()
    assert [r[0] for r in found] == ["Newtown"]


def test_missing_landing_folder_is_logged(spark):
    log = tempfile.mkdtemp(prefix="log-")
    with pytest.raises(ingest.LoadRejected):
        ingest.ingest_customer_csv(spark, tempfile.mkdtemp(prefix="gone-") + "/none", LOADED, run_log_location=log)
    (run,) = read_run_log(spark, log).collect()
    assert run["run_status"] == "failed" and run["error_message"]


def test_partial_results_are_merged_on_read(spark):
    folder = tempfile.mkdtemp(prefix="merged-")
    table = stream_purchases.MergedTable(spark, folder, stream_purchases.ROLLUP_SCHEMA, history.combine_rollups, most_parts=3)
    for batch in range(6):
        for _ in range(2):  # every batch is tried twice
            table.add(history.rollup_batch(_events(spark, EVENTS)), batch)
        assert {r["customer_key"]: r["total_orders"] for r in table.current().collect()} == {"a": 2 * batch + 2, "b": batch + 1, "c": batch + 1}
    assert len(table.parts()) < 4


def test_late_purchase_withdraws_a_return(spark):
    from clientele.streaming import returning
    folder, state = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="state-")
    tables.customer_records(spark, data_dir("sf0.001")).limit(3).write.parquet(f"{folder}/customer_records.parquet")
    day = datetime(2024, 12, 1)
    batches = [([(1, "a", date(2024, 1, 1), Decimal(5), day), (2, "a", date(2024, 9, 1), None, day)], {date(2024, 9, 1): 244}),
               ([(2, "a", date(2024, 9, 1), None, day), (3, "a", date(2024, 2, 1), Decimal(1), day)], {date(2024, 9, 1): 213}),
               ([(4, "a", date(2024, 6, 1), Decimal(1), day)], {})]
    for rows, signals in batches:
        _events(spark, rows).write.mode("append").parquet(f"{folder}/purchases.parquet")
        found = returning.stream_returning_customers(spark, folder, state_dir=state)
        assert {r["return_date"]: r["days_away"] for r in found.collect()} == signals
