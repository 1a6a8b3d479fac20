"""Numeric expressions: cent rounding and banded point scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def round_money(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places as ``decimal(precision, scale)``.

    Spark's ``round`` on decimals rounds half up (away from zero).
    """
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2,
                  precision: int = 12) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, exactly.

    ``numerator`` is a decimal or integer and ``denominator`` a positive
    integer. The quotient is taken in whole units of 10^-scale with an exact
    integer division, so no intermediate rounding can move a value across a
    half-unit boundary (decimal division in Spark keeps only six places).
    """
    units = (numerator * F.lit(10 ** scale)).cast("decimal(38,0)")
    twice = (denominator * 2).cast("decimal(38,0)")
    n = F.abs(units) * 2 + denominator.cast("decimal(38,0)")
    whole = ((n - n % twice) / twice).cast("decimal(38,0)")
    signed = F.when(units < 0, -whole).otherwise(whole)
    return (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def band_points(value: Column, bands: Sequence[tuple[float, int]], otherwise: int,
                descending: bool) -> Column:
    """Points for the first band whose inclusive threshold the value meets.

    With ``descending`` the thresholds are lower bounds (value >= t), else
    upper bounds (value <= t). NULL takes ``otherwise``.
    """
    expr = None
    for threshold, points in bands:
        cond = value >= threshold if descending else value <= threshold
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(otherwise))
