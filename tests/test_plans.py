"""Plan checks: the warehouse jobs stay inside the JVM and read only what they need."""

import pytest

from clientele.plans import marts, reports
from tests.conftest import data_dir

JOBS = [marts.stage_customers, marts.dedupe_customers, marts.fuzzy_match_customers, marts.cohort_grid,
        reports.monthly_revenue_trend, reports.segment_summary]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_purchase_scan_is_pruned(spark):
    plan = _plan(reports.monthly_revenue_trend(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "received_at" not in scan and "transaction_id" not in scan
    assert "isnotnull(transaction_date" in scan


def test_sample_is_limited_before_the_shuffle(spark):
    from clientele.plans import quality
    plan = _plan(quality.sample_values(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])
