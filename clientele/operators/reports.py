"""Summary reports over the marts and the raw facts.

Reports aggregate per-person marts (one row per person) or pre-aggregate
purchases before any join, so no report moves more than one row per person
or per (person, day) across the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from clientele.functions import month_start, rounded_ratio
from clientele.operators.cuts import cut_rows
from clientele.session import stable

MONEY = "decimal(12,2)"


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY)


def executive_kpis(rfm: DataFrame) -> DataFrame:
    """Customers, total revenue, mean actual lifetime value and VIP figures."""
    vip = F.col("customer_segment") == "VIP"
    return rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        _money_sum("total_spent").alias("total_revenue"),
        F.avg(F.col("ltv_actual").cast("double")).alias("avg_ltv"),
        F.count_if(vip).alias("vip_customers"),
        F.coalesce(F.sum(F.when(vip, F.col("total_spent"))), F.lit(0)).cast(MONEY).alias("vip_revenue"),
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers and revenue per segment with shares of the whole.

    Shares use window totals over the aggregated rows (at most one per
    segment), so no table-sized data moves to compute them.
    """
    per_segment = rfm.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent").alias("total_revenue"))
    whole = Window.partitionBy()
    all_customers = F.sum("customers").over(whole)
    all_revenue = F.sum("total_revenue").over(whole)
    return per_segment.select(
        "customer_segment", F.col("customers").cast("bigint"),
        (F.col("customers") * 100.0 / all_customers).alias("customer_share"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        (F.col("total_revenue").cast("double") / F.col("customers")).alias("avg_revenue"),
        F.when(all_revenue != 0,
               F.col("total_revenue").cast("double") * 100.0 / all_revenue.cast("double")).alias("revenue_share"),
    )


def health_distribution(health: DataFrame) -> DataFrame:
    return health.groupBy("health_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("high_churn_risk")).alias("churn_flagged"),
        F.avg(F.col("health_score").cast("double")).alias("avg_health_score"),
        F.min("health_score").cast("int").alias("min_health_score"),
        F.max("health_score").cast("int").alias("max_health_score"),
    )


def top_k(df: DataFrame, k: int, columns: Sequence[str]) -> DataFrame:
    """The first k rows by spend descending then key, with rank 1..k.

    ``orderBy().limit(k)`` plans as a bounded top-k per partition; the window
    then only sees k rows.
    """
    top = df.orderBy(F.col("total_spent").desc(), F.col("customer_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_spent").desc(), F.col("customer_key").asc()))
    return top.select(rank.cast("int").alias("rank"), *columns)


def top_at_risk(rfm: DataFrame, k: int = 20) -> DataFrame:
    return top_k(rfm.filter(F.col("customer_segment") == "At Risk"), k,
                 ["customer_key", "full_name", "email", "total_spent", "total_orders", "recency_days",
                  "last_order_date"])


def churn_watchlist(health: DataFrame, k: int = 50) -> DataFrame:
    return top_k(health.filter(F.col("high_churn_risk")), k,
                 ["customer_key", "full_name", "email", "customer_segment", "health_score", "total_spent",
                  "recency_days"])


def retention_curve(retention: DataFrame, as_of: date) -> DataFrame:
    """Cohort-size-weighted retention per month offset over cohorts old enough.

    A cohort counts for offset k once its month plus k + 2 months is on or
    before ``as_of``; a missing grid cell counts as 0 retained. The grid
    has one row per (cohort month, offset), so it is small.
    """
    as_of_col = F.lit(as_of).cast("date")
    cohorts = retention.select("cohort_month", "cohort_size").distinct()
    max_k = (F.year(as_of_col) - F.year("cohort_month")) * 12 + F.month(as_of_col) - F.month("cohort_month") - 2
    max_k = max_k - F.when(F.dayofmonth(as_of_col) < F.dayofmonth("cohort_month"), 1).otherwise(0)
    eligible = cohorts.filter(max_k >= 0).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), max_k)).alias("months_since_first"))
    cells = retention.filter(F.col("months_since_first").isNotNull()).select(
        "cohort_month", "months_since_first", "active_customers")
    joined = eligible.join(cells, ["cohort_month", "months_since_first"], "left")
    return joined.groupBy("months_since_first").agg(
        F.count(F.lit(1)).alias("eligible_cohorts"),
        F.sum("cohort_size").cast("bigint").alias("eligible_customers"),
        F.coalesce(F.sum("active_customers"), F.lit(0)).cast("bigint").alias("retained"),
    ).select(F.col("months_since_first").cast("int"), "eligible_cohorts", "eligible_customers", "retained",
             (F.col("retained") * 100.0 / F.col("eligible_customers")).alias("retention_rate"))


def customer_drilldown(rfm: DataFrame, health: DataFrame,
                       segments: Sequence[str] = ("At Risk", "Loyal"),
                       statuses: Sequence[str] = ("Fair", "Poor", "Critical")) -> DataFrame:
    h = health.filter(F.col("health_status").isin(list(statuses))).select(
        "customer_key", "health_status", "health_score", "high_churn_risk")
    r = rfm.filter(F.col("customer_segment").isin(list(segments))).select(
        "customer_key", "full_name", "customer_segment", "total_spent", "total_orders", "recency_days")
    return r.join(h, "customer_key").select(
        "customer_key", "full_name", "customer_segment", "health_status", "total_spent", "total_orders",
        "recency_days", "health_score", "high_churn_risk")


def dedup_summary(keyed: DataFrame) -> DataFrame:
    """Source records, resolved people, records merged away and the merge rate."""
    per_person = keyed.groupBy("customer_key").agg(F.count(F.lit(1)).alias("c"))
    return per_person.agg(
        F.sum("c").cast("bigint").alias("source_rows"),
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("c") > 1).alias("people_with_duplicates"),
    ).select("source_rows", "people", (F.col("source_rows") - F.col("people")).alias("rows_merged"),
             ((F.col("source_rows") - F.col("people")) / F.col("source_rows")).alias("merge_rate"),
             "people_with_duplicates")


def segment_value_cohorts(rfm: DataFrame) -> DataFrame:
    """Per month of first purchase and RFM segment: customers, revenue and their shares of the month.

    People without a dated purchase form one group without a month. Revenue shares are null where the
    month's revenue is 0. The windows run over at most nine segments per month.
    """
    month = Window.partitionBy("cohort_month")
    cells = rfm.groupBy(F.trunc("first_order_date", "month").alias("cohort_month"), "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent").cast("decimal(22,2)").alias("revenue"))
    return cells.select(
        "cohort_month", "customer_segment", "customers",
        (100.0 * F.col("customers") / F.sum("customers").over(month)).alias("customer_share"), "revenue",
        (100.0 * F.col("revenue").cast("double") / F.nullif(F.sum("revenue").over(month).cast("double"), F.lit(0.0))).alias("revenue_share"))


def run_history(log: DataFrame, day: date) -> DataFrame:
    """Each pipeline's latest run and its failures on ``day`` and overall."""
    started = F.col("started_at")
    latest = F.struct(started.isNotNull(), started, F.col("run_id"))
    last = F.max_by(F.struct("run_id", "run_status", "started_at", "completed_at"), latest)
    failed = F.col("run_status") == "failed"
    on_day = F.coalesce(F.to_date(started) == F.lit(day).cast("date"), F.lit(False))
    return log.groupBy("pipeline_name").agg(
        last.alias("l"),
        F.count_if(on_day).alias("runs_on_day"),
        F.count_if(on_day & failed).alias("failures_on_day"),
        F.count_if(failed).alias("total_failures"),
    ).select("pipeline_name", F.col("l.run_id").alias("last_run_id"), F.col("l.run_status").alias("last_status"),
             F.col("l.started_at").alias("last_started_at"), F.col("l.completed_at").alias("last_completed_at"),
             "runs_on_day", "failures_on_day", "total_failures")


def customer_full_profile(dim: DataFrame, rfm: DataFrame, health: DataFrame, metrics: DataFrame) -> DataFrame:
    """One wide row per person; every mart has one row per person, so these are 1:1 joins."""
    d = dim.select("customer_key", "full_name", "email", "phone", "city", "country", "first_seen_date",
                   "had_duplicates")
    r = rfm.select("customer_key", "customer_segment", "rfm_score", "total_orders", "total_spent", "ltv_predicted")
    h = health.select("customer_key", "health_score", "health_status", "high_churn_risk")
    m = metrics.select("customer_key", "spending_trend", "predicted_next_purchase_date", "is_overdue")
    return d.join(r, "customer_key", "left").join(h, "customer_key", "left").join(m, "customer_key", "left")


def segment_health_matrix(health: DataFrame) -> DataFrame:
    return health.groupBy("customer_segment", "health_status").agg(
        F.count(F.lit(1)).alias("customers"), _money_sum("total_spent").alias("total_revenue"),
        F.count_if(F.col("high_churn_risk")).alias("churn_flagged"))


def churn_risk_by_cohort(rfm: DataFrame, health: DataFrame) -> DataFrame:
    joined = rfm.select("customer_key", "first_order_date").join(
        health.select("customer_key", "high_churn_risk", "health_score"), "customer_key")
    return joined.groupBy(month_start(F.col("first_order_date")).alias("first_order_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("high_churn_risk")).alias("churn_flagged"),
        F.avg(F.col("health_score").cast("double")).alias("avg_health_score"),
    ).select("first_order_month", "customers", "churn_flagged",
             (F.col("churn_flagged") / F.col("customers")).alias("churn_rate"), "avg_health_score")


def spending_trend_by_segment(rfm: DataFrame, metrics: DataFrame) -> DataFrame:
    joined = rfm.select("customer_key", "customer_segment").join(
        metrics.select("customer_key", "spending_trend", "lifetime_value", "purchases_per_month"), "customer_key")
    return joined.groupBy("customer_segment", "spending_trend").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("lifetime_value").cast("double")).alias("avg_lifetime_value"),
        F.avg(F.col("purchases_per_month").cast("double")).alias("avg_purchases_per_month"))


def overdue_customers_by_segment(rfm: DataFrame, metrics: DataFrame) -> DataFrame:
    joined = rfm.select("customer_key", "customer_segment").join(
        metrics.select("customer_key", "is_overdue", "days_since_last_purchase"), "customer_key")
    return joined.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_overdue")).alias("overdue"),
        F.avg(F.col("days_since_last_purchase").cast("double")).alias("avg_days_since_last"),
    ).select("customer_segment", "customers", "overdue", (F.col("overdue") / F.col("customers")).alias("overdue_share"),
             "avg_days_since_last")


def country_segment_revenue(dim: DataFrame, rfm: DataFrame) -> DataFrame:
    joined = dim.select("customer_key", F.upper(F.trim(F.col("country"))).alias("country_code")).join(
        rfm.select("customer_key", "customer_segment", "total_spent"), "customer_key")
    return joined.groupBy("country_code", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), _money_sum("total_spent").alias("total_revenue"))


def ltv_by_signup_month(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy(month_start(F.col("first_seen_date")).alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("total_orders") > 0).alias("buyers"),
        _money_sum("ltv_actual").alias("total_revenue"),
        F.avg(F.col("ltv_actual").cast("double")).alias("avg_ltv_actual"),
        F.avg(F.col("ltv_predicted").cast("double")).alias("avg_ltv_predicted"))


def next_purchase_due_list(metrics: DataFrame, rfm: DataFrame, as_of: date, days: int = 14) -> DataFrame:
    start = F.lit(as_of).cast("date")
    due = metrics.filter(F.col("predicted_next_purchase_date").between(start, F.date_add(start, days - 1)))
    return due.select("customer_key", "full_name", "email", "predicted_next_purchase_date",
                      "avg_days_between_purchases", "last_transaction_date").join(
        rfm.select("customer_key", "customer_segment"), "customer_key")


def monthly_revenue_trend(tx: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return tx.filter(F.col("transaction_date").isNotNull()).groupBy(
        month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.count_distinct("customer_key").alias("buyers"),
        _money_sum("amount").alias("revenue"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(MONEY).alias("refunds"),
        F.count_if(F.col("customer_key").isNull()).alias("null_key_rows"))


def keys_unknown_to(tx_keys: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase keys with no dimension row (a left anti join on keys)."""
    return tx_keys.join(dim.select("customer_key"), "customer_key", "left_anti")


def orphan_purchase_report(tx: DataFrame, dim: DataFrame) -> DataFrame:
    """Purchases no customer can claim, by reason and month.

    Purchases are first reduced to one row per (key, month) so the anti join
    sees at most one row per key and month, however hot a key is.
    """
    month = month_start(F.col("transaction_date")).alias("month")
    per_key = tx.groupBy("customer_key", month).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    nulls = per_key.filter(F.col("customer_key").isNull()).withColumn("reason", F.lit("null_key"))
    known = per_key.filter(F.col("customer_key").isNotNull())
    unknown = known.join(dim.select("customer_key"), "customer_key", "left_anti").withColumn("reason", F.lit("unknown_key"))
    return nulls.unionByName(unknown).groupBy("reason", "month").agg(
        F.sum("rows").cast("bigint").alias("purchase_rows"),
        F.count_distinct("customer_key").alias("distinct_keys"),
        _money_sum("amount").alias("revenue"))


def fuzzy_block_skew_report(fuzzy: DataFrame) -> DataFrame:
    return fuzzy.groupBy("fuzzy_match_key").agg(
        F.count(F.lit(1)).alias("block_size"),
        F.count_if(F.col("was_fuzzy_matched")).alias("relabelled"),
        F.count_distinct("last_name_clean").alias("distinct_last_names"),
        F.min("customer_key").alias("master_key"),
    ).filter(F.col("block_size") >= 2)


def revenue_concentration(rfm: DataFrame, percents: Sequence[int] = (1, 5, 10, 20, 50)) -> DataFrame:
    """Share of revenue from the top p percent of people by spend."""
    people = stable(rfm.select("customer_key", "total_spent"))
    # The top people are those above a row of the ascending order; among equal spenders it doesn't matter who.
    found = cut_rows(people, ["total_spent"], "customer_key", lambda n: [n - F.ceil(F.lit(p) * n / 100) for p in percents])
    row = F.struct("total_spent", "customer_key")

    def top(k: int, p: int) -> F.Column:
        below = found.get((None, "total_spent", k))
        above = F.lit(True) if below is None else row > F.struct(F.lit(below[0]).cast(MONEY), F.lit(below[1]))
        return F.sum(F.when(above, F.col("total_spent"))).alias(f"t{p}")

    sums = people.agg(F.count("*").alias("n"), F.sum("total_spent").alias("all"), *(top(*x) for x in enumerate(percents)))
    rows = sums.select("n", "all", F.explode(F.array(*[
        F.struct(F.lit(p).alias("top_percent"), F.col(f"t{p}").alias("top_revenue")) for p in percents])).alias("r"))
    return rows.select(
        F.col("r.top_percent").cast("int").alias("top_percent"),
        F.ceil(F.col("r.top_percent") * F.col("n") / 100).cast("bigint").alias("top_customers"),
        F.coalesce(F.col("r.top_revenue"), F.lit(0)).cast(MONEY).alias("top_revenue"),
        F.when(F.col("all") != 0, F.col("r.top_revenue").cast("double") / F.col("all").cast("double")).alias("revenue_share"))


def new_vs_returning_revenue(tx: DataFrame) -> DataFrame:
    """Each month's buyers and revenue split by whether it is the buyer's first month."""
    dated = tx.filter(F.col("customer_key").isNotNull() & F.col("transaction_date").isNotNull())
    monthly = dated.groupBy("customer_key", month_start(F.col("transaction_date")).alias("month")).agg(
        F.sum("amount").alias("amount"))
    # Per buyer at most one row per month, so this window stays small even for a hot buyer.
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    tagged = monthly.withColumn("is_new", F.col("month") == first_month)
    return tagged.groupBy("month").agg(
        F.count_if(F.col("is_new")).alias("new_buyers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("amount"))), F.lit(0)).cast(MONEY).alias("new_revenue"),
        F.count_if(~F.col("is_new")).alias("returning_buyers"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("amount"))), F.lit(0)).cast(MONEY).alias("returning_revenue"))


LAG_BANDS = [("negative", None, -1), ("0", 0, 0), ("1", 1, 1), ("2-7", 2, 7), ("8-30", 8, 30)]


def late_purchase_report(tx: DataFrame) -> DataFrame:
    """Purchases, revenue and worst lag per arrival-lag band (days from purchase to arrival)."""
    lag = F.datediff(F.to_date(F.col("received_at")), F.col("transaction_date"))
    band = (F.when(F.col("transaction_date").isNull(), "no_date").when(lag < 0, "negative")
            .when(lag == 0, "0").when(lag == 1, "1").when(lag <= 7, "2-7").when(lag <= 30, "8-30")
            .otherwise("31+"))
    return tx.select(band.alias("lag_band"), lag.alias("lag"), "amount").groupBy("lag_band").agg(
        F.count(F.lit(1)).alias("purchase_rows"), _money_sum("amount").alias("revenue"),
        F.max("lag").cast("int").alias("max_lag_days"))


def purchase_quality_profile(tx: DataFrame, dim: DataFrame, as_of: date,
                             late_after_hours: int = 48, earliest: date = date(2000, 1, 1)) -> DataFrame:
    """Defect counts over purchase facts, with each metric's share of all rows."""
    d, amount = F.col("transaction_date"), F.col("amount")
    midnight = F.to_timestamp(d)
    stats = tx.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_key").isNull()).alias("null_key"),
        F.count_if(amount.isNull()).alias("null_amount"),
        F.count_if(amount < 0).alias("negative_amount"),
        F.count_if(amount == 0).alias("zero_amount"),
        F.count_if(d.isNull()).alias("null_date"),
        F.count_if((d < F.lit(earliest).cast("date")) | (d > F.lit(as_of).cast("date"))).alias("date_out_of_range"),
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("repeated_id_rows"),
        F.count_if(F.col("received_at") > midnight + F.make_interval(hours=F.lit(late_after_hours))).alias("late_rows"),
    )
    per_key = tx.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(F.count(F.lit(1)).alias("c"))
    unknown = keys_unknown_to(per_key, dim).agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("unknown_key"))
    metrics = ["rows", "null_key", "null_amount", "negative_amount", "zero_amount", "null_date",
               "date_out_of_range", "repeated_id_rows", "late_rows"]
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("row_count")) for m in metrics])).alias("m"))
    unioned = rows.select("m.metric", "m.row_count").unionByName(
        unknown.select(F.lit("unknown_key").alias("metric"), F.col("unknown_key").alias("row_count")))
    # Ten metric rows: the window total is computed over those rows only.
    total = F.max(F.when(F.col("metric") == "rows", F.col("row_count"))).over(Window.partitionBy())
    return unioned.select("metric", "row_count", (F.col("row_count") / total).alias("share"))


def arrival_order() -> F.Column:
    """Delivery order: arrival time; deliveries arriving at the same instant by their values (NULLs last)."""
    return F.struct(F.col("received_at"),
                    *[p for c in ["transaction_date", "customer_key", "amount"] for p in (F.col(c).isNull(), F.col(c))])


def dedupe_deliveries(tx: DataFrame) -> DataFrame:
    """One row per transaction id: its earliest delivery, with delivery counts and arrival span."""
    first = F.min_by(F.struct("customer_key", "transaction_date", "amount"), arrival_order())
    return tx.groupBy("transaction_id").agg(
        first.alias("f"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"), F.count(F.lit(1)).alias("delivery_count"),
    ).select("transaction_id", "f.customer_key", "f.transaction_date", "f.amount", "first_received_at",
             "last_received_at", "delivery_count")


def segment_revenue_by_month(tx: DataFrame, rfm: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per purchase month and the buyer's current segment.

    Purchases are first reduced to one row per (person, month), so the join
    with the one-row-per-person RFM mart never sees a hot buyer's full history.
    """
    monthly = (tx.filter(F.col("customer_key").isNotNull() & F.col("transaction_date").isNotNull())
               .groupBy("customer_key", month_start(F.col("transaction_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")))
    joined = monthly.join(rfm.select("customer_key", "customer_segment"), "customer_key")
    return joined.groupBy("month", "customer_segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("rows").cast("bigint").alias("purchase_rows"),
        F.sum("amount").cast(MONEY).alias("revenue"))


def duplicate_conflicts(keyed: DataFrame) -> DataFrame:
    """People whose merged records disagree on phone, first or last name, or sign-up date.

    Distinct values are counted per person key over the clean values, so
    identical repeated lines never look like a conflict.
    """
    counts = keyed.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("duplicate_count"),
        F.count_distinct("phone_clean").alias("phones"),
        F.count_distinct("first_name_clean").alias("first_names"),
        F.count_distinct("last_name_clean").alias("last_names"),
        F.count_distinct("created_at_parsed").alias("signup_dates"))
    conflict = (F.col("phones") > 1) | (F.col("first_names") > 1) | (F.col("last_names") > 1) | \
        (F.col("signup_dates") > 1)
    return counts.filter((F.col("duplicate_count") > 1) & conflict)


def email_domains(deduped: DataFrame) -> DataFrame:
    """Resolved people per email domain (text after the last '@'), with malformed and merged counts."""
    email = F.col("email_clean")
    return deduped.filter(email.isNotNull()).groupBy(F.substring_index(email, "@", -1).alias("domain")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(~email.contains(".")).alias("malformed"),
        F.count_if(F.col("was_duplicate")).alias("people_with_duplicates"))


def cohort_ltv_curve(retention: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort member by whole months since first purchase.

    Runs over the cohort grid (one row per cohort month and offset), so the
    per-cohort running total is a window over a small table.
    """
    dated = retention.filter(F.col("months_since_first").isNotNull())
    running = Window.partitionBy("cohort_month").orderBy("months_since_first").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum(F.coalesce(F.col("cohort_revenue"), F.lit(0))).over(running)
    return dated.select(
        "cohort_month", "months_since_first", "cohort_size", "cohort_revenue",
        cumulative.cast(MONEY).alias("cumulative_revenue"),
        rounded_ratio(cumulative, F.col("cohort_size")).alias("cumulative_revenue_per_customer"))
