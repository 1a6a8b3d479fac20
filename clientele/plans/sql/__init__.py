"""DuckDB statements of what several jobs return, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names (customer_records, customer_updates, purchases,
run_log). They state the rules independently of the Spark code: money is
rounded in integer cents and ties are broken the same way.
"""

from __future__ import annotations

# Date shapes of the export, in DuckDB: whole-text shapes, then a date prefix followed by end or a space.
PARSED_DATE = """CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE
  WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({c}, '%d/%m/%Y')::DATE
  WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN try_strptime({c}, '%m-%d-%Y')::DATE
  WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{2}}/\\d{{2}}( .*)?', 's') THEN try_strptime(substr({c}, 1, 10), '%Y/%m/%d')::DATE
END"""

# Title case: first character of every run of letters and digits upper-cased, the rest lower-cased.
TITLE_CASE = """CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(
  regexp_extract_all({c}, '([\\pL\\pN]+|[^\\pL\\pN]+)'),
  lambda r: CASE WHEN regexp_matches(r, '^[\\pL\\pN]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END),
  '') END"""


def clean_name(c: str) -> str:
    return TITLE_CASE.format(c=f"trim(replace(replace({c}, '™', ''), '©', ''), ' ')")


STAGED_SQL = f"""
SELECT customer_id,
  CASE WHEN strpos(trim(email, ' '), '@') > 0 THEN lower(trim(email, ' ')) END AS email_clean,
  email AS email_raw,
  {clean_name('first_name')} AS first_name_clean,
  {clean_name('last_name')} AS last_name_clean,
  first_name AS first_name_raw, last_name AS last_name_raw,
  regexp_replace(phone, '[^0-9+]', '', 'g') AS phone_clean, phone AS phone_raw,
  address, city, country, created_at AS created_at_raw,
  {PARSED_DATE.format(c='created_at')} AS created_at_parsed,
  loaded_at::TIMESTAMP AS loaded_at, source_file
FROM customer_records
"""

RECORD_ORDER = ("created_at_parsed ASC NULLS LAST, customer_id, first_name_raw NULLS LAST, "
                "last_name_raw NULLS LAST, email_raw NULLS LAST, phone_raw NULLS LAST, address NULLS LAST, city NULLS LAST, "
                "country NULLS LAST, created_at_raw NULLS LAST, loaded_at NULLS LAST, source_file NULLS LAST")

IDENTITY_SQL = f"""
WITH staged AS ({STAGED_SQL}),
keyed AS (
  SELECT *, coalesce(email_clean, 'NULL_EMAIL_' || customer_id) AS identity_match_key,
         md5(coalesce(email_clean, 'NULL_EMAIL_' || customer_id)) AS customer_key
  FROM staged)
SELECT customer_id, email_clean, email_raw, first_name_clean, last_name_clean, first_name_raw, last_name_raw,
  phone_clean, phone_raw, address, city, country, created_at_raw, created_at_parsed, loaded_at, source_file,
  customer_key, identity_match_key,
  CAST(row_number() OVER (PARTITION BY customer_key ORDER BY {RECORD_ORDER}) AS INTEGER)
    AS record_rank,
  CAST(count(*) OVER (PARTITION BY customer_key) AS BIGINT) AS duplicate_count,
  row_number() OVER (PARTITION BY customer_key ORDER BY {RECORD_ORDER}) = 1
    AS is_golden_record
FROM keyed
"""

DEDUPED_SQL = f"""
SELECT customer_key, customer_id AS original_customer_id, email_clean, first_name_clean, last_name_clean,
  phone_clean, address, city, country, created_at_parsed, duplicate_count, loaded_at, source_file,
  duplicate_count > 1 AS was_duplicate
FROM ({IDENTITY_SQL}) WHERE record_rank = 1
"""

DIMENSION_SQL = f"""
SELECT customer_key, original_customer_id, email_clean AS email, first_name_clean AS first_name,
  last_name_clean AS last_name, coalesce(first_name_clean, '') || ' ' || coalesce(last_name_clean, '') AS full_name,
  phone_clean AS phone, address, city, country, created_at_parsed AS first_seen_date,
  created_at_parsed AS account_created_date, was_duplicate AS had_duplicates, duplicate_count, loaded_at,
  source_file, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM ({DEDUPED_SQL})
"""


def cents_ratio(num_cents: str, den: str) -> str:
    """Half-away-from-zero rounding of num_cents / den (den > 0) to whole cents, as decimal(12,2)."""
    return (f"CAST(sign({num_cents}) * ((2 * abs({num_cents}) + ({den})) // (2 * ({den}))) / 100.0 "
            f"AS DECIMAL(12,2))")


RFM_SQL = f"""
WITH dim AS ({DIMENSION_SQL}),
tx AS (SELECT customer_key, count(*) AS total_orders, sum(amount) AS total_spent,
              min(transaction_date) AS first_order_date, max(transaction_date) AS last_order_date
       FROM purchases GROUP BY customer_key),
m AS (
  SELECT d.customer_key, d.full_name, d.email, d.first_seen_date,
    CAST(coalesce(t.total_orders, 0) AS BIGINT) AS total_orders,
    CAST(coalesce(t.total_spent, 0) AS DECIMAL(12,2)) AS total_spent,
    CAST(coalesce(DATE '2025-01-01' - t.last_order_date, DATE '2025-01-01' - d.first_seen_date) AS INTEGER)
      AS recency_days,
    t.first_order_date, t.last_order_date
  FROM dim d LEFT JOIN tx t USING (customer_key)),
s AS (
  SELECT *,
    CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4 WHEN recency_days <= 90 THEN 3
         WHEN recency_days <= 180 THEN 2 ELSE 1 END AS recency_score,
    CAST(ntile(5) OVER (ORDER BY total_orders, customer_key) AS INTEGER) AS frequency_score,
    CAST(ntile(5) OVER (ORDER BY total_spent, customer_key) AS INTEGER) AS monetary_score
  FROM m)
SELECT customer_key, full_name, email, recency_days, total_orders, total_spent, recency_score, frequency_score,
  monetary_score, recency_score::VARCHAR || frequency_score::VARCHAR || monetary_score::VARCHAR AS rfm_score,
  CASE
    WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'VIP'
    WHEN recency_score >= 4 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Champion'
    WHEN frequency_score >= 4 AND monetary_score >= 3 THEN 'Loyal'
    WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
    WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'Promising'
    WHEN recency_score = 3 AND frequency_score = 3 AND monetary_score = 3 THEN 'Need Attention'
    WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'Lost'
    WHEN total_orders = 1 AND recency_score >= 4 THEN 'New'
    ELSE 'Other' END AS customer_segment,
  total_spent AS ltv_actual,
  CASE WHEN total_orders > 0 THEN {cents_ratio('CAST(total_spent * 100 AS HUGEINT) * (total_orders + 12)', 'total_orders')}
       ELSE CAST(0 AS DECIMAL(12,2)) END AS ltv_predicted,
  CASE WHEN total_orders > 0 THEN {cents_ratio('CAST(total_spent * 100 AS HUGEINT)', 'total_orders')} END
    AS avg_order_value,
  first_seen_date, last_order_date, first_order_date, TIMESTAMP '2025-01-01 00:00:00' AS calculated_at
FROM s
"""

SEGMENT_SUMMARY_SQL = f"""
WITH r AS ({RFM_SQL}),
g AS (SELECT customer_segment, count(*) AS customers, sum(total_spent) AS total_revenue FROM r GROUP BY 1)
SELECT customer_segment, CAST(customers AS BIGINT) AS customers,
  customers * 100.0 / sum(customers) OVER () AS customer_share,
  CAST(total_revenue AS DECIMAL(12,2)) AS total_revenue,
  CAST(total_revenue AS DOUBLE) / customers AS avg_revenue,
  CASE WHEN sum(total_revenue) OVER () <> 0
       THEN CAST(total_revenue AS DOUBLE) * 100.0 / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM g
"""

DEDUPE_PURCHASE_DELIVERIES_SQL = """
WITH g AS (
  SELECT transaction_id,
    arg_min({'k': customer_key, 'd': transaction_date, 'a': amount},
            (received_at, transaction_date IS NULL, transaction_date, customer_key IS NULL, customer_key,
             amount IS NULL, amount)) AS f,
    min(received_at)::TIMESTAMP AS first_received_at, max(received_at)::TIMESTAMP AS last_received_at,
    CAST(count(*) AS BIGINT) AS delivery_count
  FROM purchases GROUP BY transaction_id)
SELECT transaction_id, f.k AS customer_key, f.d AS transaction_date, f.a AS amount, first_received_at,
  last_received_at, delivery_count
FROM g
"""

LATE_PURCHASE_REPORT_SQL = """
WITH t AS (
  SELECT amount, CAST(received_at AS DATE) - transaction_date AS lag,
    CASE WHEN transaction_date IS NULL THEN 'no_date'
         WHEN CAST(received_at AS DATE) - transaction_date < 0 THEN 'negative'
         WHEN CAST(received_at AS DATE) - transaction_date = 0 THEN '0'
         WHEN CAST(received_at AS DATE) - transaction_date = 1 THEN '1'
         WHEN CAST(received_at AS DATE) - transaction_date <= 7 THEN '2-7'
         WHEN CAST(received_at AS DATE) - transaction_date <= 30 THEN '8-30'
         ELSE '31+' END AS lag_band
  FROM purchases)
SELECT lag_band, CAST(count(*) AS BIGINT) AS purchase_rows, CAST(sum(amount) AS DECIMAL(12,2)) AS revenue,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM t GROUP BY lag_band
"""

MONTHLY_REVENUE_TREND_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS purchase_rows,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS buyers, CAST(sum(amount) AS DECIMAL(12,2)) AS revenue,
  CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(12,2)) AS refunds,
  CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS null_key_rows
FROM purchases WHERE transaction_date IS NOT NULL GROUP BY 1
"""

_RUN_HISTORY_INNER = """
SELECT pipeline_name,
  arg_max({'i': run_id, 's': run_status, 'b': started_at, 'c': completed_at},
          (started_at IS NOT NULL, coalesce(started_at, TIMESTAMP '0001-01-01'), run_id)) AS l,
  CAST(count(*) FILTER (WHERE CAST(started_at AS DATE) = DATE '2025-01-10') AS BIGINT) AS runs_on_day,
  CAST(count(*) FILTER (WHERE CAST(started_at AS DATE) = DATE '2025-01-10' AND run_status = 'failed') AS BIGINT)
    AS failures_on_day,
  CAST(count(*) FILTER (WHERE run_status = 'failed') AS BIGINT) AS total_failures
FROM run_log GROUP BY pipeline_name
"""
RUN_HISTORY_SQL = f"""
SELECT pipeline_name, l.i AS last_run_id, l.s AS last_status, l.b::TIMESTAMP AS last_started_at,
  l.c::TIMESTAMP AS last_completed_at, runs_on_day, failures_on_day, total_failures
FROM ({_RUN_HISTORY_INNER})
"""

# Column limits of the raw customer table, in characters; address has none.
_LIMITS = {"customer_id": 100, "first_name": 100, "last_name": 100, "email": 255, "phone": 50,
           "city": 100, "country": 10, "created_at": 50, "source_file": 255}

LOAD_CONTRACT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    ["SELECT NULL::VARCHAR AS customer_id, 'null_key' AS violation, CAST(count(*) AS BIGINT) AS row_count "
     "FROM customer_records WHERE customer_id IS NULL HAVING count(*) > 0",
     "SELECT customer_id, 'repeated_key', CAST(count(*) AS BIGINT) FROM customer_records "
     "WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2"]
    + [f"SELECT customer_id, 'too_long:{c}', CAST(count(*) AS BIGINT) FROM customer_records "
       f"WHERE length({c}) > {n} GROUP BY customer_id" for c, n in _LIMITS.items()])

QUALITY_PROFILE_SQL = """
WITH s AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE email IS NULL) AS null_email,
  count(*) FILTER (WHERE phone IS NULL) AS null_phone,
  count(*) FILTER (WHERE email IS NOT NULL AND strpos(email, '@') = 0) AS email_without_at,
  count(*) FILTER (WHERE strpos(first_name, '  ') > 0) AS first_name_double_space,
  count(email) - count(DISTINCT email) AS repeated_email
  FROM customer_records)
SELECT metric, CAST(row_count AS BIGINT) AS row_count, row_count * 100.0 / n AS percent_of_rows
FROM s UNPIVOT (row_count FOR metric IN (null_email, null_phone, email_without_at, first_name_double_space,
                                         repeated_email))
"""

EMAIL_FORMAT_FAILURES_SQL = f"""
SELECT customer_id, email_raw, email_clean,
  CASE WHEN strpos(email_clean, '@') = 0 THEN 'missing_at' ELSE 'missing_dot' END AS failure_reason
FROM ({STAGED_SQL}) WHERE email_clean IS NOT NULL AND (strpos(email_clean, '@') = 0 OR strpos(email_clean, '.') = 0)
"""

DATE_PARSE_FAILURES_SQL = f"""
SELECT customer_id, created_at_raw, 'unparseable_date' AS failure_reason
FROM ({STAGED_SQL}) WHERE created_at_raw IS NOT NULL AND created_at_parsed IS NULL
"""

REPEATED_EMAIL_REPORT_SQL = f"""
SELECT email_clean, CAST(count(*) AS BIGINT) AS record_count
FROM ({STAGED_SQL}) WHERE email_clean IS NOT NULL GROUP BY email_clean HAVING count(*) > 1
"""

DEDUP_SUMMARY_SQL = f"""
WITH i AS ({IDENTITY_SQL}), p AS (SELECT customer_key, count(*) AS c FROM i GROUP BY 1)
SELECT CAST(sum(c) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS people,
  CAST(sum(c) - count(*) AS BIGINT) AS rows_merged, (sum(c) - count(*)) / sum(c) AS merge_rate,
  CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS people_with_duplicates
FROM p
"""


def health_sql(rfm_relation: str) -> str:
    """Health components, capped score, status and churn flag over an RFM relation."""
    return f"""
WITH r AS ({rfm_relation}),
c AS (
  SELECT *,
    CASE WHEN recency_days <= 30 THEN 30 WHEN recency_days <= 60 THEN 25 WHEN recency_days <= 90 THEN 20
         WHEN recency_days <= 180 THEN 10 ELSE 0 END AS recency_health,
    CASE WHEN total_orders >= 10 THEN 25 WHEN total_orders >= 7 THEN 20 WHEN total_orders >= 5 THEN 15
         WHEN total_orders >= 3 THEN 10 WHEN total_orders >= 1 THEN 5 ELSE 0 END AS frequency_health,
    CASE WHEN total_spent >= 1000 THEN 25 WHEN total_spent >= 500 THEN 20 WHEN total_spent >= 250 THEN 15
         WHEN total_spent >= 100 THEN 10 WHEN total_spent >= 50 THEN 5 ELSE 0 END AS monetary_health,
    CASE WHEN avg_order_value >= 150 THEN 10 WHEN avg_order_value >= 100 THEN 7 WHEN avg_order_value >= 50 THEN 5
         ELSE 2 END AS aov_health,
    CASE customer_segment WHEN 'VIP' THEN 10 WHEN 'Champion' THEN 8 WHEN 'Loyal' THEN 6 WHEN 'Promising' THEN 4
         WHEN 'At Risk' THEN -5 WHEN 'Lost' THEN -10 ELSE 0 END AS segment_bonus
  FROM r),
t AS (SELECT *, CAST(least(100, recency_health + frequency_health + monetary_health + aov_health + segment_bonus)
                     AS INTEGER) AS health_score FROM c)
SELECT customer_key, full_name, email, customer_segment, health_score,
  CASE WHEN health_score >= 75 THEN 'Excellent' WHEN health_score >= 60 THEN 'Good' WHEN health_score >= 40 THEN 'Fair'
       WHEN health_score >= 20 THEN 'Poor' ELSE 'Critical' END AS health_status,
  coalesce(recency_days > 180 AND total_orders <= 2, false)
    OR (recency_health + frequency_health + monetary_health) < 30 AS high_churn_risk,
  recency_health, frequency_health, monetary_health, aov_health, segment_bonus, recency_days, total_orders,
  total_spent, avg_order_value, TIMESTAMP '2025-01-01 00:00:00' AS calculated_at
FROM t
"""


HEALTH_SQL = health_sql(RFM_SQL)

PURCHASE_METRICS_SQL = f"""
WITH dim AS ({DIMENSION_SQL}),
r AS (
  SELECT customer_key, amount, transaction_date,
    row_number() OVER (PARTITION BY customer_key ORDER BY transaction_date ASC NULLS LAST, transaction_id,
                       amount ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY customer_key) AS cnt
  FROM purchases WHERE customer_key IS NOT NULL),
s AS (
  SELECT customer_key, count(*) AS n, sum(amount) AS value, avg(CAST(amount AS DOUBLE)) AS mean,
    min(amount) AS mn, max(amount) AS mx, stddev_samp(CAST(amount AS DOUBLE)) AS dev,
    min(transaction_date) AS first_d, max(transaction_date) AS last_d,
    sum(amount) FILTER (WHERE rn <= cnt // 2) AS es, count(amount) FILTER (WHERE rn <= cnt // 2) AS ec,
    sum(amount) FILTER (WHERE rn > cnt // 2) AS ls, count(amount) FILTER (WHERE rn > cnt // 2) AS lc
  FROM r GROUP BY customer_key),
c AS (
  SELECT *, last_d - first_d AS lifetime, CASE WHEN n > 1 THEN (last_d - first_d) // (n - 1) END AS gap,
    DATE '2025-01-01' - last_d AS since
  FROM s)
SELECT d.customer_key, d.full_name, d.email,
  CAST(coalesce(c.n, 0) AS BIGINT) AS total_transactions,
  CAST(coalesce(c.value, 0) AS DECIMAL(12,2)) AS lifetime_value,
  coalesce(c.mean, 0.0) AS avg_transaction_value,
  CAST(c.mn AS DECIMAL(12,2)) AS min_transaction, CAST(c.mx AS DECIMAL(12,2)) AS max_transaction,
  coalesce(c.dev, 0.0) AS spending_consistency,
  c.first_d AS first_transaction_date, c.last_d AS last_transaction_date,
  CAST(coalesce(c.lifetime, 0) AS INTEGER) AS customer_lifetime_days,
  CAST(coalesce(c.gap, 0) AS INTEGER) AS avg_days_between_purchases,
  CAST(coalesce(c.since, 999) AS INTEGER) AS days_since_last_purchase,
  CASE WHEN coalesce(c.lifetime, 0) > 0 THEN {cents_ratio('CAST(c.n AS HUGEINT) * 30 * 100', 'c.lifetime')}
       ELSE CAST(0 AS DECIMAL(12,2)) END AS purchases_per_month,
  CASE WHEN coalesce(c.lifetime, 0) > 0
       THEN {cents_ratio('CAST(coalesce(c.value, 0) * 100 AS HUGEINT)', 'c.lifetime')}
       ELSE CAST(0 AS DECIMAL(12,2)) END AS revenue_per_day,
  CASE WHEN c.ec > 0 AND c.lc > 0 AND c.ls * c.ec * 10 > c.es * c.lc * 12 THEN 'Growing'
       WHEN c.ec > 0 AND c.lc > 0 AND c.ls * c.ec * 10 < c.es * c.lc * 8 THEN 'Declining'
       ELSE 'Stable' END AS spending_trend,
  CASE WHEN c.gap > 0 THEN c.last_d + CAST(c.gap AS INTEGER) END AS predicted_next_purchase_date,
  coalesce(c.since * 2 > c.gap * 3, false) AS is_overdue,
  TIMESTAMP '2025-01-01 00:00:00' AS calculated_at
FROM dim d LEFT JOIN c USING (customer_key)
"""

COHORT_RETENTION_SQL = f"""
WITH tx AS (SELECT * FROM purchases WHERE customer_key IS NOT NULL),
f AS (SELECT customer_key, min(transaction_date) AS first_d FROM tx GROUP BY customer_key
      HAVING min(transaction_date) IS NOT NULL),
a AS (
  SELECT CAST(date_trunc('month', f.first_d) AS DATE) AS cohort_month, tx.customer_key, tx.amount,
    CASE WHEN tx.transaction_date IS NOT NULL THEN
      (year(tx.transaction_date) - year(f.first_d)) * 12 + month(tx.transaction_date) - month(f.first_d)
      - CASE WHEN day(tx.transaction_date) < day(f.first_d) THEN 1 ELSE 0 END END AS m
  FROM tx JOIN f USING (customer_key)),
sz AS (SELECT CAST(date_trunc('month', first_d) AS DATE) AS cohort_month, count(*) AS size FROM f GROUP BY 1),
g AS (SELECT cohort_month, m, count(DISTINCT customer_key) AS active, sum(amount) AS revenue FROM a GROUP BY 1, 2)
SELECT g.cohort_month, CAST(sz.size AS BIGINT) AS cohort_size, CAST(g.m AS INTEGER) AS months_since_first,
  CAST(g.active AS BIGINT) AS active_customers, CAST(g.revenue AS DECIMAL(12,2)) AS cohort_revenue,
  CAST({cents_ratio('CAST(g.active AS HUGEINT) * 100 * 100', 'sz.size')} AS DECIMAL(8,2)) AS retention_rate,
  {cents_ratio('CAST(g.revenue * 100 AS HUGEINT)', 'sz.size')} AS revenue_per_customer
FROM g JOIN sz USING (cohort_month)
"""

EXECUTIVE_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(sum(total_spent) AS DECIMAL(12,2)) AS total_revenue,
  avg(CAST(ltv_actual AS DOUBLE)) AS avg_ltv,
  CAST(count(*) FILTER (WHERE customer_segment = 'VIP') AS BIGINT) AS vip_customers,
  CAST(coalesce(sum(total_spent) FILTER (WHERE customer_segment = 'VIP'), 0) AS DECIMAL(12,2)) AS vip_revenue
FROM ({RFM_SQL})
"""

HEALTH_DISTRIBUTION_SQL = f"""
SELECT health_status, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE high_churn_risk) AS BIGINT) AS churn_flagged,
  avg(CAST(health_score AS DOUBLE)) AS avg_health_score,
  CAST(min(health_score) AS INTEGER) AS min_health_score, CAST(max(health_score) AS INTEGER) AS max_health_score
FROM ({HEALTH_SQL}) GROUP BY health_status
"""

SEGMENT_HEALTH_MATRIX_SQL = f"""
SELECT customer_segment, health_status, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(total_spent) AS DECIMAL(12,2)) AS total_revenue,
  CAST(count(*) FILTER (WHERE high_churn_risk) AS BIGINT) AS churn_flagged
FROM ({HEALTH_SQL}) GROUP BY customer_segment, health_status
"""

TOP_AT_RISK_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_key) AS INTEGER) AS rank, customer_key,
  full_name, email, total_spent, total_orders, recency_days, last_order_date
FROM ({RFM_SQL}) WHERE customer_segment = 'At Risk'
ORDER BY total_spent DESC, customer_key LIMIT 20
"""

NEW_VS_RETURNING_REVENUE_SQL = """
WITH t AS (SELECT customer_key, CAST(date_trunc('month', transaction_date) AS DATE) AS month, amount
           FROM purchases WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT customer_key, min(month) AS first_month FROM t GROUP BY 1),
x AS (SELECT t.*, t.month = f.first_month AS is_new FROM t JOIN f USING (customer_key))
SELECT month,
  CAST(count(DISTINCT customer_key) FILTER (WHERE is_new) AS BIGINT) AS new_buyers,
  CAST(coalesce(sum(amount) FILTER (WHERE is_new), 0) AS DECIMAL(12,2)) AS new_revenue,
  CAST(count(DISTINCT customer_key) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_buyers,
  CAST(coalesce(sum(amount) FILTER (WHERE NOT is_new), 0) AS DECIMAL(12,2)) AS returning_revenue
FROM x GROUP BY month
"""


CHURN_WATCHLIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_key) AS INTEGER) AS rank, customer_key,
  full_name, email, customer_segment, health_score, total_spent, recency_days
FROM ({HEALTH_SQL}) WHERE high_churn_risk
ORDER BY total_spent DESC, customer_key LIMIT 50
"""

LTV_BY_SIGNUP_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', first_seen_date) AS DATE) AS signup_month, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE total_orders > 0) AS BIGINT) AS buyers,
  CAST(sum(ltv_actual) AS DECIMAL(12,2)) AS total_revenue,
  avg(CAST(ltv_actual AS DOUBLE)) AS avg_ltv_actual, avg(CAST(ltv_predicted AS DOUBLE)) AS avg_ltv_predicted
FROM ({RFM_SQL}) GROUP BY 1
"""

COUNTRY_SEGMENT_REVENUE_SQL = f"""
SELECT upper(trim(d.country, ' ')) AS country_code, r.customer_segment, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(r.total_spent) AS DECIMAL(12,2)) AS total_revenue
FROM ({DIMENSION_SQL}) d JOIN ({RFM_SQL}) r USING (customer_key) GROUP BY 1, 2
"""

ORPHAN_PURCHASE_REPORT_SQL = f"""
WITH dim AS ({DIMENSION_SQL}),
t AS (
  SELECT CASE WHEN p.customer_key IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason,
    CAST(date_trunc('month', p.transaction_date) AS DATE) AS month, p.customer_key, p.amount
  FROM purchases p WHERE p.customer_key IS NULL
     OR NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_key = p.customer_key))
SELECT reason, month, CAST(count(*) AS BIGINT) AS purchase_rows,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_keys, CAST(sum(amount) AS DECIMAL(12,2)) AS revenue
FROM t GROUP BY reason, month
"""

SOURCE_FILE_QUALITY_SQL = f"""
WITH raw AS (SELECT * FROM customer_records UNION ALL SELECT * FROM customer_updates)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_email,
  CAST(count(*) FILTER (WHERE email IS NOT NULL AND strpos(email, '@') = 0) AS BIGINT) AS email_without_at,
  CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS null_phone,
  CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND ({PARSED_DATE.format(c='created_at')}) IS NULL) AS BIGINT)
    AS unparseable_dates,
  CAST(count(*) FILTER (WHERE {" OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in _LIMITS.items())})
    AS BIGINT) AS too_long,
  CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS repeated_ids,
  max(loaded_at)::TIMESTAMP AS loaded_at
FROM raw GROUP BY source_file
"""

OVERDUE_CUSTOMERS_BY_SEGMENT_SQL = f"""
SELECT r.customer_segment, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE m.is_overdue) AS BIGINT) AS overdue,
  count(*) FILTER (WHERE m.is_overdue) / count(*) AS overdue_share,
  avg(CAST(m.days_since_last_purchase AS DOUBLE)) AS avg_days_since_last
FROM ({RFM_SQL}) r JOIN ({PURCHASE_METRICS_SQL}) m USING (customer_key) GROUP BY 1
"""

SPENDING_TREND_BY_SEGMENT_SQL = f"""
SELECT r.customer_segment, m.spending_trend, CAST(count(*) AS BIGINT) AS customers,
  avg(CAST(m.lifetime_value AS DOUBLE)) AS avg_lifetime_value,
  avg(CAST(m.purchases_per_month AS DOUBLE)) AS avg_purchases_per_month
FROM ({RFM_SQL}) r JOIN ({PURCHASE_METRICS_SQL}) m USING (customer_key) GROUP BY 1, 2
"""

RETENTION_CURVE_SQL = f"""
WITH g AS ({COHORT_RETENTION_SQL}),
c AS (SELECT DISTINCT cohort_month, cohort_size FROM g),
e AS (
  SELECT cohort_month, cohort_size, unnest(range(0, CAST(
    (year(DATE '2025-01-01') - year(cohort_month)) * 12 + month(DATE '2025-01-01') - month(cohort_month) - 2
    - CASE WHEN day(DATE '2025-01-01') < day(cohort_month) THEN 1 ELSE 0 END + 1 AS BIGINT))) AS k
  FROM c),
j AS (SELECT e.k, e.cohort_size, g.active_customers FROM e
      LEFT JOIN g ON g.cohort_month = e.cohort_month AND g.months_since_first = e.k)
SELECT CAST(k AS INTEGER) AS months_since_first, CAST(count(*) AS BIGINT) AS eligible_cohorts,
  CAST(sum(cohort_size) AS BIGINT) AS eligible_customers, CAST(coalesce(sum(active_customers), 0) AS BIGINT) AS retained,
  coalesce(sum(active_customers), 0) * 100.0 / sum(cohort_size) AS retention_rate
FROM j GROUP BY k
"""



def soundex_sql(c: str) -> str:
    """Soundex in DuckDB: map letters, collapse runs of each digit, drop the first digit, drop zeros, pad."""
    digits = f"translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202')"
    for d in "0123456":
        digits = f"regexp_replace({digits}, '{d}+', '{d}', 'g')"
    code = f"rpad(substr({c}, 1, 1) || replace(substr({digits}, 2), '0', ''), 4, '0')"
    return f"CASE WHEN {c} = '' THEN '' ELSE substr({code}, 1, 4) END"


_NAME_LETTERS = ("regexp_replace(coalesce(upper(trim(first_name_clean, ' ')), '') || "
                 "coalesce(upper(trim(last_name_clean, ' ')), ''), '[^A-Z]', '', 'g')")

FUZZY_SQL = f"""
WITH d AS ({DEDUPED_SQL}),
b AS (
  SELECT *, {soundex_sql(_NAME_LETTERS)} AS name_soundex,
    {soundex_sql(_NAME_LETTERS)} || '_' || CAST(length(first_name_clean || last_name_clean) // 3 AS VARCHAR)
      AS fuzzy_match_key
  FROM d),
m AS (
  SELECT fuzzy_match_key, arg_min(customer_key, (created_at_parsed IS NULL, created_at_parsed, customer_key))
    AS master_key
  FROM b GROUP BY fuzzy_match_key)
SELECT m.master_key AS customer_key, original_customer_id, email_clean, first_name_clean, last_name_clean,
  phone_clean, address, city, country, created_at_parsed, duplicate_count, was_duplicate,
  m.master_key <> b.customer_key AS was_fuzzy_matched, name_soundex, b.fuzzy_match_key, loaded_at, source_file
FROM b JOIN m ON b.fuzzy_match_key IS NOT DISTINCT FROM m.fuzzy_match_key
"""

FUZZY_BLOCK_SKEW_REPORT_SQL = f"""
SELECT fuzzy_match_key, CAST(count(*) AS BIGINT) AS block_size,
  CAST(count(*) FILTER (WHERE was_fuzzy_matched) AS BIGINT) AS relabelled,
  CAST(count(DISTINCT last_name_clean) AS BIGINT) AS distinct_last_names, min(customer_key) AS master_key
FROM ({FUZZY_SQL}) GROUP BY fuzzy_match_key HAVING count(*) >= 2
"""

UPSERT_CUSTOMER_UPDATES_SQL = """
WITH raw AS (SELECT * FROM customer_records UNION ALL SELECT * FROM customer_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, source_file DESC,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
        address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
      FROM raw)
SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at,
  loaded_at::TIMESTAMP AS loaded_at, source_file
FROM r WHERE rn = 1
"""

CUSTOMER_CHANGE_HISTORY_SQL = """
WITH raw AS (SELECT DISTINCT * FROM (SELECT * FROM customer_records UNION ALL SELECT * FROM customer_updates)),
v AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to
  FROM raw
  WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, source_file, first_name NULLS FIRST, last_name NULLS FIRST,
               email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
               created_at NULLS FIRST))
SELECT customer_id, CAST(version AS INTEGER) AS version, email, phone, address, city, country, first_name, last_name,
  source_file, loaded_at::TIMESTAMP AS valid_from, valid_to::TIMESTAMP AS valid_to, valid_to IS NULL AS is_current
FROM v
"""

INCREMENTAL_DIMENSION_REFRESH_SQL = DIMENSION_SQL.replace(
    "FROM customer_records", f"FROM ({UPSERT_CUSTOMER_UPDATES_SQL})")

_ROLLUP_SQL = """
SELECT customer_key, CAST(count(*) AS BIGINT) AS total_orders,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(12,2)) AS total_spent,
  min(transaction_date) AS first_order_date, max(transaction_date) AS last_order_date,
  max(received_at)::TIMESTAMP AS last_received_at
FROM {source} WHERE customer_key IS NOT NULL GROUP BY customer_key
"""

INCREMENTAL_PURCHASE_ROLLUP_SQL = _ROLLUP_SQL.format(source="purchases")

STREAM_PURCHASE_INGEST_SQL = f"""
SELECT transaction_id, customer_key, transaction_date, amount, first_received_at AS received_at
FROM ({DEDUPE_PURCHASE_DELIVERIES_SQL})
"""

STREAM_CUSTOMER_ROLLUP_SQL = _ROLLUP_SQL.format(source=f"({STREAM_PURCHASE_INGEST_SQL})")

STREAM_DAILY_REVENUE_SQL = f"""
SELECT transaction_date, CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
  CAST(sum(amount) AS DECIMAL(12,2)) AS revenue, CAST(count(DISTINCT customer_key) AS BIGINT) AS buyers
FROM ({STREAM_PURCHASE_INGEST_SQL}) WHERE transaction_date IS NOT NULL GROUP BY transaction_date
"""

STREAM_CUSTOMER_UPSERTS_SQL = UPSERT_CUSTOMER_UPDATES_SQL

STREAM_RUN_FAILURES_SQL = """
SELECT pipeline_name, CAST(started_at AS DATE) AS run_day, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE run_status = 'failed') AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE run_status = 'running') AS BIGINT) AS running,
  (arg_max({'e': error_message}, (started_at, run_id)) FILTER (WHERE run_status = 'failed')).e AS last_error
FROM run_log WHERE started_at IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_DRILLDOWN_SQL = f"""
SELECT r.customer_key, r.full_name, r.customer_segment, h.health_status, r.total_spent, r.total_orders,
  r.recency_days, h.health_score, h.high_churn_risk
FROM ({RFM_SQL}) r JOIN ({HEALTH_SQL}) h USING (customer_key)
WHERE r.customer_segment IN ('At Risk', 'Loyal') AND h.health_status IN ('Fair', 'Poor', 'Critical')
"""

CHURN_RISK_BY_COHORT_SQL = f"""
SELECT CAST(date_trunc('month', r.first_order_date) AS DATE) AS first_order_month, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE h.high_churn_risk) AS BIGINT) AS churn_flagged,
  count(*) FILTER (WHERE h.high_churn_risk) / count(*) AS churn_rate,
  avg(CAST(h.health_score AS DOUBLE)) AS avg_health_score
FROM ({RFM_SQL}) r JOIN ({HEALTH_SQL}) h USING (customer_key) GROUP BY 1
"""

NEXT_PURCHASE_DUE_LIST_SQL = f"""
SELECT m.customer_key, m.full_name, m.email, m.predicted_next_purchase_date, m.avg_days_between_purchases,
  m.last_transaction_date, r.customer_segment
FROM ({PURCHASE_METRICS_SQL}) m JOIN ({RFM_SQL}) r USING (customer_key)
WHERE m.predicted_next_purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-14'
"""

CUSTOMER_FULL_PROFILE_SQL = f"""
SELECT d.customer_key, d.full_name, d.email, d.phone, d.city, d.country, d.first_seen_date, d.had_duplicates,
  r.customer_segment, r.rfm_score, r.total_orders, r.total_spent, r.ltv_predicted, h.health_score, h.health_status,
  h.high_churn_risk, m.spending_trend, m.predicted_next_purchase_date, m.is_overdue
FROM ({DIMENSION_SQL}) d LEFT JOIN ({RFM_SQL}) r USING (customer_key) LEFT JOIN ({HEALTH_SQL}) h USING (customer_key)
LEFT JOIN ({PURCHASE_METRICS_SQL}) m USING (customer_key)
"""

PURCHASE_QUALITY_PROFILE_SQL = f"""
WITH dim AS ({DIMENSION_SQL}),
s AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE customer_key IS NULL) AS null_key,
    count(*) FILTER (WHERE customer_key IS NOT NULL
                       AND customer_key NOT IN (SELECT customer_key FROM dim)) AS unknown_key,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE amount < 0) AS negative_amount,
    count(*) FILTER (WHERE amount = 0) AS zero_amount, count(*) FILTER (WHERE transaction_date IS NULL) AS null_date,
    count(*) FILTER (WHERE transaction_date < DATE '2000-01-01' OR transaction_date > DATE '2025-01-01')
      AS date_out_of_range,
    count(*) - count(DISTINCT transaction_id) AS repeated_id_rows,
    count(*) FILTER (WHERE received_at > CAST(transaction_date AS TIMESTAMP) + INTERVAL 48 HOUR) AS late_rows
  FROM purchases)
SELECT metric, CAST(row_count AS BIGINT) AS row_count, row_count / total_rows AS share
FROM (SELECT rows AS total_rows, * FROM s) UNPIVOT (row_count FOR metric IN (rows, null_key, unknown_key, null_amount,
  negative_amount, zero_amount, null_date, date_out_of_range, repeated_id_rows, late_rows))
"""

SAMPLE_VALUES_SQL = """
WITH s AS (
  SELECT md5(customer_id) AS h, customer_id, column_name, value
  FROM customer_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (created_at, email, phone))),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY h, value NULLS FIRST) AS rk FROM s)
SELECT column_name, CAST(rk AS INTEGER) AS sample_rank, customer_id, value FROM r WHERE rk <= 5
"""



SEGMENT_RULES = """CASE
    WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'VIP'
    WHEN recency_score >= 4 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Champion'
    WHEN frequency_score >= 4 AND monetary_score >= 3 THEN 'Loyal'
    WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
    WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'Promising'
    WHEN recency_score = 3 AND frequency_score = 3 AND monetary_score = 3 THEN 'Need Attention'
    WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'Lost'
    WHEN total_orders = 1 AND recency_score >= 4 THEN 'New'
    ELSE 'Other' END"""


def snapshot_rfm_sql(dates: list[str], inclusive: bool) -> str:
    """RFM of every dimension person at each snapshot date from purchases dated before (or on) it."""
    values = ", ".join(f"(DATE '{d}')" for d in dates)
    cmp = "<=" if inclusive else "<"
    return f"""
WITH dim AS ({DIMENSION_SQL}),
dates AS (SELECT * FROM (VALUES {values}) v(x)),
p AS (SELECT * FROM purchases WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL),
roll AS (
  SELECT x, customer_key, count(*) AS n, sum(amount) AS spent, max(transaction_date) AS last_d
  FROM dates JOIN p ON p.transaction_date {cmp} dates.x GROUP BY 1, 2),
m AS (
  SELECT dates.x, d.customer_key, d.full_name, d.email,
    CAST(coalesce(roll.n, 0) AS BIGINT) AS total_orders, CAST(coalesce(roll.spent, 0) AS DECIMAL(12,2)) AS total_spent,
    CAST(coalesce(dates.x - roll.last_d, dates.x - d.first_seen_date) AS INTEGER) AS recency_days
  FROM dates CROSS JOIN dim d LEFT JOIN roll ON roll.x = dates.x AND roll.customer_key = d.customer_key),
s AS (
  SELECT *,
    CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4 WHEN recency_days <= 90 THEN 3
         WHEN recency_days <= 180 THEN 2 ELSE 1 END AS recency_score,
    ntile(5) OVER (PARTITION BY x ORDER BY total_orders, customer_key) AS frequency_score,
    ntile(5) OVER (PARTITION BY x ORDER BY total_spent, customer_key) AS monetary_score
  FROM m)
SELECT x AS snapshot_date, customer_key, full_name, email, total_orders, total_spent, recency_days,
  {SEGMENT_RULES} AS customer_segment,
  CASE WHEN total_orders > 0 THEN {cents_ratio('CAST(total_spent * 100 AS HUGEINT)', 'total_orders')} END
    AS avg_order_value
FROM s
"""


def _months(first: str = "2022-02-01", count: int = 36) -> list[str]:
    y, m = int(first[:4]), int(first[5:7])
    out = []
    for _ in range(count):
        out.append(f"{y:04d}-{m:02d}-01")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


MONTHLY_SEGMENT_SNAPSHOTS_SQL = f"""
SELECT snapshot_date, customer_segment, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE total_orders > 0) AS BIGINT) AS buyers,
  CAST(sum(total_spent) AS DECIMAL(12,2)) AS total_spent
FROM ({snapshot_rfm_sql(_months(), inclusive=False)}) GROUP BY 1, 2
"""

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH s AS ({snapshot_rfm_sql(["2024-07-01", "2025-01-01"], inclusive=True)}),
a AS (SELECT * FROM s WHERE snapshot_date = DATE '2024-07-01'),
b AS (SELECT * FROM s WHERE snapshot_date = DATE '2025-01-01')
SELECT a.customer_segment AS segment_from, b.customer_segment AS segment_to, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(a.total_spent) AS DECIMAL(12,2)) AS revenue_from, CAST(sum(b.total_spent) AS DECIMAL(12,2)) AS revenue_to
FROM a JOIN b USING (customer_key) GROUP BY 1, 2
"""

CHURN_RULE_BACKTEST_SQL = f"""
WITH h AS ({health_sql(snapshot_rfm_sql(["2024-07-01"], inclusive=True))}),
later AS (SELECT DISTINCT customer_key FROM purchases
          WHERE transaction_date > DATE '2024-07-01' AND transaction_date <= DATE '2024-07-01' + INTERVAL 180 DAY),
e AS (SELECT h.high_churn_risk AS predicted_churn, later.customer_key IS NULL AS churned
      FROM h LEFT JOIN later USING (customer_key) WHERE h.total_orders > 0),
c AS (SELECT predicted_churn, churned, count(*) AS customers FROM e GROUP BY 1, 2)
SELECT predicted_churn, churned, CAST(customers AS BIGINT) AS customers,
  sum(CASE WHEN predicted_churn = churned THEN customers ELSE 0 END) OVER () / sum(customers) OVER () AS accuracy
FROM c
"""

INGEST_PURCHASES_SQL = """
SELECT transaction_id, customer_key, transaction_date, amount, received_at::TIMESTAMP AS received_at
FROM purchases
WHERE transaction_id IS NOT NULL AND customer_key IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
"""

REBUILD_WAREHOUSE_SQL = f"""
SELECT 'staged' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM ({STAGED_SQL})
UNION ALL SELECT 'identity', count(*) FROM ({IDENTITY_SQL})
UNION ALL SELECT 'deduped', count(*) FROM ({DEDUPED_SQL})
UNION ALL SELECT 'fuzzy', count(*) FROM ({FUZZY_SQL})
UNION ALL SELECT 'dimension', count(*) FROM ({DIMENSION_SQL})
UNION ALL SELECT 'rfm', count(*) FROM ({RFM_SQL})
UNION ALL SELECT 'health', count(*) FROM ({HEALTH_SQL})
UNION ALL SELECT 'purchase_metrics', count(*) FROM ({PURCHASE_METRICS_SQL})
UNION ALL SELECT 'cohort_retention', count(*) FROM ({COHORT_RETENTION_SQL})
"""

EXPORT_MARTS_CSV_SQL = f"""
SELECT 'dimension' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM ({DIMENSION_SQL})
UNION ALL SELECT 'rfm', count(*) FROM ({RFM_SQL})
UNION ALL SELECT 'health', count(*) FROM ({HEALTH_SQL})
UNION ALL SELECT 'purchase_metrics', count(*) FROM ({PURCHASE_METRICS_SQL})
UNION ALL SELECT 'cohort_retention', count(*) FROM ({COHORT_RETENTION_SQL})
"""


def _not_null(name: str, relation: str, col: str, where: str = "TRUE") -> str:
    return f"SELECT '{name}' AS test_name, CAST(count(*) AS BIGINT) AS failures FROM ({relation}) WHERE {where} AND {col} IS NULL"


def _unique(name: str, relation: str, col: str) -> str:
    return (f"SELECT '{name}', CAST(count(*) AS BIGINT) FROM (SELECT {col} FROM ({relation}) WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)")


RUN_QUALITY_TESTS_SQL = "SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + \
    "\nUNION ALL ".join([
        _not_null("staged.not_null.customer_id", STAGED_SQL, "customer_id"),
        _not_null("staged.not_null.first_name_clean", STAGED_SQL, "first_name_clean"),
        _not_null("staged.not_null.last_name_clean", STAGED_SQL, "last_name_clean"),
        _not_null("staged.not_null.created_at_parsed", STAGED_SQL, "created_at_parsed", "created_at_raw IS NOT NULL"),
        _unique("staged.unique.email_clean", STAGED_SQL, "email_clean"),
        f"SELECT 'staged.email_format', count(*) FROM ({EMAIL_FORMAT_FAILURES_SQL})",
        f"SELECT 'staged.date_parsing', count(*) FROM ({DATE_PARSE_FAILURES_SQL})",
        _not_null("identity.not_null.customer_key", IDENTITY_SQL, "customer_key"),
        _not_null("deduped.not_null.customer_key", DEDUPED_SQL, "customer_key"),
        _unique("deduped.unique.customer_key", DEDUPED_SQL, "customer_key"),
        _not_null("dimension.not_null.customer_key", DIMENSION_SQL, "customer_key"),
        _not_null("dimension.not_null.full_name", DIMENSION_SQL, "full_name"),
        _not_null("dimension.not_null.first_seen_date", DIMENSION_SQL, "first_seen_date"),
        _unique("dimension.unique.customer_key", DIMENSION_SQL, "customer_key"),
        _not_null("rfm.not_null.customer_key", RFM_SQL, "customer_key"),
        _not_null("rfm.not_null.rfm_score", RFM_SQL, "rfm_score"),
        _not_null("rfm.not_null.customer_segment", RFM_SQL, "customer_segment"),
        _unique("rfm.unique.customer_key", RFM_SQL, "customer_key"),
        f"SELECT 'rfm.accepted_values.customer_segment', count(*) FROM (SELECT DISTINCT customer_segment FROM ({RFM_SQL}) "
        "WHERE customer_segment NOT IN ('VIP', 'Champion', 'Loyal', 'At Risk', 'Promising', 'Need Attention', 'Lost', "
        "'New', 'Other'))",
    ]) + ")"


# Reachability by recursion over record pairs sharing a group: fine for checking small tables.
IDENTITY_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE
keyed AS (SELECT customer_id, customer_key, phone_clean FROM ({IDENTITY_SQL})),
m AS (SELECT customer_id, 'k:' || customer_key AS grp FROM keyed
      UNION SELECT customer_id, 'p:' || phone_clean FROM keyed
      WHERE length(regexp_replace(phone_clean, '[^0-9]', '', 'g')) >= 8),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM m a JOIN m b USING (grp)),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
labels AS (SELECT src AS customer_id, min(dst) AS component_id FROM reach GROUP BY src),
pairs AS (SELECT DISTINCT k.customer_id, k.customer_key, l.component_id FROM keyed k JOIN labels l USING (customer_id)),
sizes AS (SELECT component_id, count(DISTINCT customer_id) AS component_size,
                 count(DISTINCT customer_key) AS people_merged FROM pairs GROUP BY component_id)
SELECT p.customer_id, min(p.customer_key) AS customer_key, p.component_id,
  CAST(any_value(s.component_size) AS BIGINT) AS component_size,
  CAST(any_value(s.people_merged) AS BIGINT) AS people_merged
FROM pairs p JOIN sizes s USING (component_id) GROUP BY p.customer_id, p.component_id
"""


SEGMENT_REVENUE_BY_MONTH_SQL = f"""
WITH m AS (SELECT customer_key, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n,
                  sum(amount) AS amount
           FROM purchases WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT m.month, r.customer_segment, CAST(count(*) AS BIGINT) AS buyers, CAST(sum(m.n) AS BIGINT) AS purchase_rows,
  CAST(sum(m.amount) AS DECIMAL(12,2)) AS revenue
FROM m JOIN ({RFM_SQL}) r USING (customer_key) GROUP BY 1, 2
"""

SIGNUP_DATE_FORMAT_PROFILE_SQL = f"""
WITH raw AS (SELECT * FROM customer_records UNION ALL SELECT * FROM customer_updates),
t AS (
  SELECT source_file,
    CASE WHEN created_at IS NULL THEN 'null' WHEN created_at = '' THEN 'empty'
         WHEN regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN 'yyyy-MM-dd'
         WHEN regexp_full_match(created_at, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN 'dd/MM/yyyy'
         WHEN regexp_full_match(created_at, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN 'MM-dd-yyyy'
         WHEN regexp_full_match(created_at, '\\d{{4}}/\\d{{2}}/\\d{{2}}( .*)?', 's') THEN 'yyyy/MM/dd'
         ELSE 'other' END AS date_shape,
    ({PARSED_DATE.format(c='created_at')}) IS NOT NULL AS parsed
  FROM raw)
SELECT source_file, date_shape, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE parsed) AS BIGINT) AS parsed_rows,
  CAST(count(*) FILTER (WHERE NOT parsed) AS BIGINT) AS unparsed_rows
FROM t GROUP BY 1, 2
"""


DUPLICATE_CONFLICT_REPORT_SQL = f"""
SELECT customer_key, CAST(count(*) AS BIGINT) AS duplicate_count,
  CAST(count(DISTINCT phone_clean) AS BIGINT) AS phones, CAST(count(DISTINCT first_name_clean) AS BIGINT) AS first_names,
  CAST(count(DISTINCT last_name_clean) AS BIGINT) AS last_names,
  CAST(count(DISTINCT created_at_parsed) AS BIGINT) AS signup_dates
FROM ({IDENTITY_SQL}) GROUP BY customer_key
HAVING count(*) > 1 AND (count(DISTINCT phone_clean) > 1 OR count(DISTINCT first_name_clean) > 1
  OR count(DISTINCT last_name_clean) > 1 OR count(DISTINCT created_at_parsed) > 1)
"""

EMAIL_DOMAIN_SUMMARY_SQL = f"""
SELECT split_part(email_clean, '@', -1) AS domain, CAST(count(*) AS BIGINT) AS people,
  CAST(count(*) FILTER (WHERE strpos(email_clean, '.') = 0) AS BIGINT) AS malformed,
  CAST(count(*) FILTER (WHERE was_duplicate) AS BIGINT) AS people_with_duplicates
FROM ({DEDUPED_SQL}) WHERE email_clean IS NOT NULL GROUP BY 1
"""


REVENUE_CONCENTRATION_SQL = f"""
WITH r AS (SELECT total_spent, row_number() OVER (ORDER BY total_spent DESC, customer_key) AS pos,
                  count(*) OVER () AS n, sum(total_spent) OVER () AS total
           FROM ({RFM_SQL})),
p AS (SELECT unnest([1, 5, 10, 20, 50]) AS top_percent)
SELECT CAST(p.top_percent AS INTEGER) AS top_percent, CAST(ceil(p.top_percent * any_value(r.n) / 100.0) AS BIGINT)
    AS top_customers,
  CAST(coalesce(sum(r.total_spent) FILTER (WHERE r.pos <= ceil(p.top_percent * r.n / 100.0)), 0) AS DECIMAL(12,2))
    AS top_revenue,
  CASE WHEN any_value(r.total) <> 0 THEN CAST(coalesce(sum(r.total_spent) FILTER (
    WHERE r.pos <= ceil(p.top_percent * r.n / 100.0)), 0) AS DOUBLE) / CAST(any_value(r.total) AS DOUBLE) END
    AS revenue_share
FROM p, r GROUP BY p.top_percent
"""


COHORT_LTV_CURVE_SQL = f"""
WITH g AS ({COHORT_RETENTION_SQL}),
c AS (SELECT *, sum(coalesce(cohort_revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since_first
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM g WHERE months_since_first IS NOT NULL)
SELECT cohort_month, months_since_first, cohort_size, cohort_revenue, CAST(cum AS DECIMAL(12,2)) AS cumulative_revenue,
  {cents_ratio('CAST(cum * 100 AS HUGEINT)', 'cohort_size')} AS cumulative_revenue_per_customer
FROM c
"""


PHONE_FORMAT_PROFILE_SQL = """
WITH raw AS (SELECT * FROM customer_records UNION ALL SELECT * FROM customer_updates),
t AS (
  SELECT source_file,
    CASE WHEN phone IS NULL THEN 'null'
         WHEN regexp_matches(phone, '(?i)(x|ext\\.?)\\s*\\d+\\s*$') THEN 'extension'
         WHEN regexp_matches(phone, '\\pL') THEN 'word'
         WHEN starts_with(trim(phone, ' '), '+') THEN 'international'
         ELSE 'local' END AS phone_shape,
    coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8, false) AS linkable
  FROM raw)
SELECT source_file, phone_shape, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE linkable) AS BIGINT) AS linkable_rows
FROM t GROUP BY 1, 2
"""


_KEY = "md5(coalesce(email_clean, 'NULL_EMAIL_' || customer_id))"
_ALL_VERSIONS = "(SELECT * FROM customer_records UNION ALL SELECT * FROM customer_updates)"

REKEY_PURCHASES_SQL = f"""
WITH now_ AS (SELECT customer_id, created_at_parsed, {_KEY} AS k
  FROM ({STAGED_SQL.replace("FROM customer_records", f"FROM ({UPSERT_CUSTOMER_UPDATES_SQL})")})),
had AS (SELECT DISTINCT customer_id, {_KEY} AS k FROM ({STAGED_SQL.replace("FROM customer_records", f"FROM {_ALL_VERSIONS}")})),
heirs AS (SELECT had.k AS source_key, now_.k AS heir, row_number() OVER (PARTITION BY had.k
    ORDER BY now_.created_at_parsed NULLS LAST, customer_id) AS place FROM had JOIN now_ USING (customer_id))
SELECT transaction_id, p.customer_key AS source_key,
  CASE WHEN p.customer_key IN (SELECT k FROM now_) THEN p.customer_key ELSE coalesce(h.heir, p.customer_key) END AS customer_key,
  CASE WHEN p.customer_key IS NULL THEN 'missing' WHEN p.customer_key IN (SELECT k FROM now_) THEN 'current'
       WHEN h.heir IS NOT NULL THEN 'moved' ELSE 'unknown' END AS key_status,
  transaction_date, amount, received_at::TIMESTAMP AS received_at
FROM purchases p LEFT JOIN heirs h ON h.source_key = p.customer_key AND h.place = 1
"""

_FEED_COLUMNS = ["original_customer_id", "email", "first_name", "last_name", "full_name", "phone", "address", "city",
                 "country", "first_seen_date", "account_created_date", "had_duplicates", "duplicate_count"]

DIMENSION_CHANGE_FEED_SQL = f"""
WITH b AS ({DIMENSION_SQL}), a AS ({INCREMENTAL_DIMENSION_REFRESH_SQL}),
j AS (SELECT coalesce(a.customer_key, b.customer_key) AS customer_key,
    CASE WHEN b.customer_key IS NULL THEN 'added' WHEN a.customer_key IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _FEED_COLUMNS)}],
      lambda x: x IS NOT NULL AND a.customer_key = b.customer_key) AS changed_columns,
    {", ".join(f"CASE WHEN a.customer_key IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in _FEED_COLUMNS)}
  FROM b FULL JOIN a ON a.customer_key = b.customer_key)
SELECT * REPLACE (CASE WHEN change_type = 'changed' THEN changed_columns ELSE [] END AS changed_columns)
FROM j WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""

SEGMENT_VALUE_COHORTS_SQL = f"""
WITH c AS (SELECT date_trunc('month', first_order_date)::DATE AS cohort_month, customer_segment, count(*) AS customers,
    sum(total_spent) AS revenue FROM ({RFM_SQL}) GROUP BY 1, 2)
SELECT cohort_month, customer_segment, customers, 100.0 * customers / sum(customers) OVER m AS customer_share,
  CAST(revenue AS DECIMAL(22,2)) AS revenue, 100.0 * revenue::DOUBLE / nullif((sum(revenue) OVER m)::DOUBLE, 0) AS revenue_share
FROM c WINDOW m AS (PARTITION BY cohort_month)
"""

_RFM_2024_SQL = RFM_SQL.replace("FROM purchases GROUP BY", "FROM purchases WHERE transaction_date < DATE '2024-01-01' GROUP BY") \
    .replace("DATE '2025-01-01' -", "DATE '2024-01-01' -")

LTV_FORECAST_BACKTEST_SQL = f"""
WITH later AS (SELECT customer_key, count(*) AS n, sum(amount) AS spent FROM purchases
  WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
p AS (SELECT customer_segment, coalesce(n, 0) AS n, ltv_predicted - ltv_actual AS forecast, coalesce(spent, 0) AS spent
  FROM ({_RFM_2024_SQL}) r LEFT JOIN later USING (customer_key) WHERE total_orders > 0)
SELECT customer_segment, count(*) AS customers, count(*) FILTER (WHERE n > 0) AS returned, avg(n) AS avg_further_orders,
  CAST(sum(forecast) AS DECIMAL(22,2)) AS forecast_spend, CAST(sum(spent) AS DECIMAL(22,2)) AS actual_spend,
  avg(abs(forecast - spent)::DOUBLE) AS mean_abs_error
FROM p GROUP BY 1
"""


def _report_sql(known: str, received: str, as_of: str) -> str:
    """Customers and revenue per segment from the rows loaded and received before the given days."""
    rows = f"(SELECT * FROM {_ALL_VERSIONS} WHERE loaded_at < TIMESTAMP '{known}')"
    snapshot = UPSERT_CUSTOMER_UPDATES_SQL.replace("SELECT * FROM customer_records UNION ALL SELECT * FROM customer_updates", f"SELECT * FROM {rows}")
    rfm = RFM_SQL.replace("FROM customer_records", f"FROM ({snapshot})").replace("DATE '2025-01-01' -", f"DATE '{as_of}' -") \
        .replace("FROM purchases GROUP BY", f"FROM purchases WHERE received_at < TIMESTAMP '{received}' GROUP BY")
    return f"(SELECT customer_segment, count(*) AS n, sum(total_spent) AS r FROM ({rfm}) GROUP BY 1)"


_STATES = [_report_sql("2025-01-06", "2025-01-06", "2025-01-06"), _report_sql("2025-01-20", "2025-01-06", "2025-01-06"),
           _report_sql("2025-01-20", "2025-01-20", "2025-01-06"), _report_sql("2025-01-20", "2025-01-20", "2025-01-20")]

EXPLAIN_SEGMENT_CHANGES_SQL = f"""
WITH s AS ({" UNION ALL ".join(f"SELECT {k} AS state, * FROM {q}" for k, q in enumerate(_STATES))}),
w AS (SELECT customer_segment, {", ".join(f"coalesce(sum({c}) FILTER (WHERE state = {k}), 0) AS {c}{k}" for c in "nr" for k in range(4))} FROM s GROUP BY 1)
SELECT customer_segment, n0, n1 - n0, n2 - n1, n3 - n2, n3, r0, r1 - r0, r2 - r1, r3 - r2, r3 FROM w
"""


STREAM_RETURNING_CUSTOMERS_SQL = f"""
WITH d AS (SELECT customer_key, transaction_date, count(*) AS orders, coalesce(sum(amount), 0) AS revenue FROM ({STREAM_PURCHASE_INGEST_SQL})
  WHERE customer_key IS NOT NULL AND transaction_date BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' GROUP BY 1, 2),
l AS (SELECT *, lag(transaction_date) OVER (PARTITION BY customer_key ORDER BY transaction_date) AS previous_date FROM d)
SELECT customer_key, transaction_date AS return_date, previous_date, CAST(transaction_date - previous_date AS INTEGER) AS days_away,
  orders, CAST(revenue AS DECIMAL(22,2)) AS revenue, full_name, email
FROM l LEFT JOIN ({DIMENSION_SQL}) USING (customer_key) WHERE transaction_date - previous_date > 180
"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "stage_customers": STAGED_SQL,
        "resolve_customer_identity": IDENTITY_SQL,
        "dedupe_customers": DEDUPED_SQL,
        "build_customer_dimension": DIMENSION_SQL,
        "build_customer_rfm": RFM_SQL,
        "segment_summary": SEGMENT_SUMMARY_SQL,
        "dedupe_purchase_deliveries": DEDUPE_PURCHASE_DELIVERIES_SQL,
        "late_purchase_report": LATE_PURCHASE_REPORT_SQL,
        "monthly_revenue_trend": MONTHLY_REVENUE_TREND_SQL,
        "run_history": RUN_HISTORY_SQL,
        "load_contract_violations": LOAD_CONTRACT_VIOLATIONS_SQL,
        "quality_profile": QUALITY_PROFILE_SQL,
        "email_format_failures": EMAIL_FORMAT_FAILURES_SQL,
        "date_parse_failures": DATE_PARSE_FAILURES_SQL,
        "repeated_email_report": REPEATED_EMAIL_REPORT_SQL,
        "dedup_summary": DEDUP_SUMMARY_SQL,
        "build_customer_health": HEALTH_SQL,
        "build_purchase_metrics": PURCHASE_METRICS_SQL,
        "build_cohort_retention": COHORT_RETENTION_SQL,
        "executive_kpis": EXECUTIVE_KPIS_SQL,
        "health_distribution": HEALTH_DISTRIBUTION_SQL,
        "segment_health_matrix": SEGMENT_HEALTH_MATRIX_SQL,
        "top_at_risk_customers": TOP_AT_RISK_CUSTOMERS_SQL,
        "new_vs_returning_revenue": NEW_VS_RETURNING_REVENUE_SQL,
        "churn_watchlist": CHURN_WATCHLIST_SQL,
        "ltv_by_signup_month": LTV_BY_SIGNUP_MONTH_SQL,
        "country_segment_revenue": COUNTRY_SEGMENT_REVENUE_SQL,
        "orphan_purchase_report": ORPHAN_PURCHASE_REPORT_SQL,
        "source_file_quality": SOURCE_FILE_QUALITY_SQL,
        "overdue_customers_by_segment": OVERDUE_CUSTOMERS_BY_SEGMENT_SQL,
        "spending_trend_by_segment": SPENDING_TREND_BY_SEGMENT_SQL,
        "retention_curve": RETENTION_CURVE_SQL,
        "fuzzy_match_customers": FUZZY_SQL,
        "fuzzy_block_skew_report": FUZZY_BLOCK_SKEW_REPORT_SQL,
        "upsert_customer_updates": UPSERT_CUSTOMER_UPDATES_SQL,
        "customer_change_history": CUSTOMER_CHANGE_HISTORY_SQL,
        "stream_purchase_ingest": STREAM_PURCHASE_INGEST_SQL,
        "stream_customer_rollup": STREAM_CUSTOMER_ROLLUP_SQL,
        "stream_daily_revenue": STREAM_DAILY_REVENUE_SQL,
        "stream_customer_upserts": STREAM_CUSTOMER_UPSERTS_SQL,
        "stream_run_failures": STREAM_RUN_FAILURES_SQL,
        "customer_drilldown": CUSTOMER_DRILLDOWN_SQL,
        "churn_risk_by_cohort": CHURN_RISK_BY_COHORT_SQL,
        "next_purchase_due_list": NEXT_PURCHASE_DUE_LIST_SQL,
        "customer_full_profile": CUSTOMER_FULL_PROFILE_SQL,
        "purchase_quality_profile": PURCHASE_QUALITY_PROFILE_SQL,
        "sample_values": SAMPLE_VALUES_SQL,
        "monthly_segment_snapshots": MONTHLY_SEGMENT_SNAPSHOTS_SQL,
        "rfm_segment_migration": RFM_SEGMENT_MIGRATION_SQL,
        "churn_rule_backtest": CHURN_RULE_BACKTEST_SQL,
        "ingest_purchases": INGEST_PURCHASES_SQL,
        "rebuild_warehouse": REBUILD_WAREHOUSE_SQL,
        "export_marts_csv": EXPORT_MARTS_CSV_SQL,
        "run_quality_tests": RUN_QUALITY_TESTS_SQL,
        "identity_graph_components": IDENTITY_GRAPH_COMPONENTS_SQL,
        "segment_revenue_by_month": SEGMENT_REVENUE_BY_MONTH_SQL,
        "signup_date_format_profile": SIGNUP_DATE_FORMAT_PROFILE_SQL,
        "duplicate_conflict_report": DUPLICATE_CONFLICT_REPORT_SQL,
        "email_domain_summary": EMAIL_DOMAIN_SUMMARY_SQL,
        "revenue_concentration": REVENUE_CONCENTRATION_SQL,
        "cohort_ltv_curve": COHORT_LTV_CURVE_SQL,
        "phone_format_profile": PHONE_FORMAT_PROFILE_SQL,
        "stream_returning_customers": STREAM_RETURNING_CUSTOMERS_SQL,
        "rekey_purchases": REKEY_PURCHASES_SQL,
        "segment_value_cohorts": SEGMENT_VALUE_COHORTS_SQL,
        "ltv_forecast_backtest": LTV_FORECAST_BACKTEST_SQL,
        "explain_segment_changes": EXPLAIN_SEGMENT_CHANGES_SQL,
    }
