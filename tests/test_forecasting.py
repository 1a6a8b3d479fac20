"""The spend forecast against a plain computation, and against simple forecasts over a held-out year."""

import datetime as dt

import pytest

from clientele.operators import forecasting
from clientele.plans import analytics
from tests.conftest import data_dir

CUTOFF = dt.date(2024, 1, 1)


def plain_forecast(tx, people):
    """Person to (forecast, actual), with one person's purchases read at a time."""
    def year(key, day):
        rows = [(d, a or 0) for k, d, a in tx if k == key and d]
        past = [(d, a) for d, a in rows if day.replace(year=day.year - 1) <= d < day]
        before = [d for d, _ in rows if d < day]
        if not before:
            return None
        idle = (day - max(before)).days
        band = (sum(len(past) >= b for b in forecasting.ORDER_BANDS), sum(idle >= b for b in forecasting.IDLE_BANDS))
        return band, max(sum(a for _, a in past), 0), sum(a for d, a in rows if day <= d < day.replace(year=day.year + 1))

    known = [y for p in people if (y := year(p, CUTOFF.replace(year=2023)))]
    spent, further = sum(y[1] for y in known), sum(y[2] for y in known)
    prior = forecasting.PRIOR_PEOPLE * spent / len(known)
    found = {}
    for p in people:
        if now := year(p, CUTOFF):
            alike = [y for y in known if y[0] == now[0]]
            share = (sum(y[2] for y in alike) + prior * further / spent) / (sum(y[1] for y in alike) + prior)
            found[p] = (now[1] * max(share, 0), now[2])
    return found


def test_forecast_equals_plain_computation(spark):
    day = dt.date
    tx = [("a", day(2022, 3, 1), 100), ("a", day(2023, 3, 1), 80), ("a", day(2024, 3, 1), 70), ("b", day(2022, 12, 31), 50),
          ("b", day(2023, 1, 1), 20), ("b", day(2023, 1, 1), None), ("c", day(2022, 5, 5), 40), ("d", day(2023, 6, 1), -30),
          ("e", day(2024, 1, 1), 10), ("f", None, 10), (None, day(2023, 2, 2), 99), ("g", day(2023, 12, 31), 60), ("unknown", day(2023, 2, 2), 5)]
    people = ["a", "b", "c", "d", "e", "f", "g", "h"]
    facts = spark.createDataFrame(tx, "customer_key string, transaction_date date, amount int").selectExpr("customer_key", "transaction_date", "CAST(amount AS decimal(12,2)) AS amount")
    dim = spark.createDataFrame([(p,) for p in people], "customer_key string")
    rows = forecasting.spend_forecast(dim, facts, [CUTOFF], known_until=day(2025, 1, 1)).collect()
    expected = plain_forecast(tx, people)
    assert {r["customer_key"] for r in rows} == set(expected) == {"a", "b", "c", "d", "g"}
    for r in rows:
        forecast, actual = expected[r["customer_key"]]
        assert r["forecast_spend"] == pytest.approx(forecast) and r["actual_spend"] == actual
    later = forecasting.spend_forecast(dim, facts, [CUTOFF], known_until=day(2024, 12, 31)).collect()
    assert all(r["actual_spend"] is None for r in later)
    assert forecasting.spend_forecast(dim, facts.limit(0), [CUTOFF], known_until=CUTOFF).count() == 0


def test_forecast_beats_simple_ones(spark):
    folder = data_dir("sf0.01")
    rows = [r for r in analytics.customer_spend_forecast(spark, folder).collect() if r["cutoff"] == CUTOFF]
    pairs = [(r["forecast_spend"], float(r["actual_spend"])) for r in rows]
    error = sum(abs(f - a) for f, a in pairs) / len(pairs)
    fixed = analytics.ltv_forecast_backtest(spark, folder).selectExpr("sum(mean_abs_error * customers) / sum(customers)").first()[0]
    assert error < fixed and error < sum(abs(a) for _, a in pairs) / len(pairs)
    assert abs(sum(f for f, _ in pairs) / sum(a for _, a in pairs) - 1) < 0.35
