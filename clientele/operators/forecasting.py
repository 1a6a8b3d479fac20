"""What each customer will spend in the year after a cutoff, learned from the year before it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from clientele.session import stable

# People are alike if they ordered about as often in the past year and have been idle about as long (lower bounds).
ORDER_BANDS = (2, 3, 5, 8, 12, 20)
IDLE_BANDS = (30, 90, 180, 270)
# The share learned from few people is drawn to that of all, as if so many average ones were among them.
PRIOR_PEOPLE = 20


def _band(value: Column, bounds: Sequence[int]) -> Column:
    return reduce(lambda total, bound: total + F.when(value >= bound, 1).otherwise(0), bounds, F.lit(0))


def spending_years(tx: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Per person and cutoff the year before a day and the year from it on, in one pass over the purchases.

    The day is the cutoff and, in rows with ``learning`` set, one year earlier: these rows use no purchase
    from the cutoff on. People without a purchase before the day have no row.
    """
    d, amount = F.col("transaction_date"), F.col("amount")

    def years(cutoff: date, learning: bool) -> Column:
        day = F.add_months(F.lit(cutoff), -12 if learning else 0)
        past, coming = (d >= F.add_months(day, -12)) & (d < day), (d >= day) & (d < F.add_months(day, 12))
        idle = F.datediff(day, F.max(F.when(d < day, d)))
        return F.struct(
            F.lit(cutoff).alias("cutoff"), F.lit(learning).alias("learning"), F.count_if(d < day).alias("orders_before"),
            F.greatest(F.coalesce(F.sum(F.when(past, amount)), F.lit(0)), F.lit(0)).cast("double").alias("spent"),
            (_band(F.count_if(past), ORDER_BANDS) * (len(IDLE_BANDS) + 1) + _band(idle, IDLE_BANDS)).alias("band"),
            F.coalesce(F.sum(F.when(coming, amount)), F.lit(0)).cast("decimal(22,2)").alias("further"))

    people = tx.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.array(*(years(c, learning) for c in cutoffs for learning in (True, False))).alias("years"))
    return people.select("customer_key", F.inline("years")).where("orders_before > 0").drop("orders_before")


def repeated_shares(years: DataFrame) -> DataFrame:
    """Per cutoff the share of a year's spend that people spend again in the next: ``share`` of all, ``shares`` by band."""
    cells = years.where("learning").groupBy("cutoff", "band").agg(
        F.count("*").alias("people"), F.sum("spent").alias("spent"), F.sum("further").cast("double").alias("further"))
    # A window over the bands of a cutoff, not over people.
    whole = Window.partitionBy("cutoff")
    total = F.sum("spent").over(whole)
    share = F.greatest(F.coalesce(F.sum("further").over(whole) / F.nullif(total, F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    prior = PRIOR_PEOPLE * total / F.sum("people").over(whole)
    cells = cells.select("cutoff", "band", "spent", "further", share.alias("share"), prior.alias("prior"))
    own = F.greatest(F.coalesce((F.col("further") + F.col("prior") * F.col("share")) / F.nullif(F.col("spent") + F.col("prior"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    return cells.groupBy("cutoff").agg(F.first("share").alias("share"), F.map_from_entries(F.collect_list(F.struct("band", own))).alias("shares"))


def spend_forecast(people: DataFrame, tx: DataFrame, cutoffs: Sequence[date], known_until: date) -> DataFrame:
    """Forecast and actual spend in the 12 months from each cutoff, for ``people`` who bought before it.

    The forecast is the person's spend in the past year times the share that people like them spent again a
    year earlier, so whoever bought nothing in the past year is expected to buy nothing. Refunds above the
    purchases count as no spend. ``actual_spend`` is null where the 12 months end after ``known_until``.
    """
    years = stable(spending_years(tx, cutoffs).join(people.select("customer_key"), "customer_key"))
    learned = F.broadcast(repeated_shares(years))  # one row per cutoff
    share = F.coalesce(F.try_element_at("shares", F.col("band")), F.col("share"), F.lit(0.0))
    over = F.add_months("cutoff", 12) <= F.lit(known_until)
    return years.where("NOT learning").join(learned, "cutoff", "left").select(
        "cutoff", "customer_key", (F.col("spent") * share).alias("forecast_spend"), F.when(over, F.col("further")).alias("actual_spend"))
