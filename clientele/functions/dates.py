"""Date expressions: the export's mixed sign-up date formats and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted sign-up date shapes, tried in order. Slashes mean day first and
# dashes month first; the last shape is a date with an optional time after a
# space, of which only the date is read.
DATE_SHAPES = [
    (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd", False),
    (r"^\d{2}/\d{2}/\d{4}\z", "dd/MM/yyyy", False),
    (r"^\d{2}-\d{2}-\d{4}\z", "MM-dd-yyyy", False),
    (r"^\d{4}/\d{2}/\d{2}( |\z)", "yyyy/MM/dd", True),
]


def parse_mixed_date(c: Column, strict: bool = False) -> Column:
    """Parse a sign-up date text by its shape; any other shape gives NULL.

    The text is not trimmed, so a leading space or single-digit day fails.
    A well-shaped but impossible date (31 February) gives NULL, or raises
    when ``strict`` is set.
    """
    expr = None
    for pattern, fmt, prefix in DATE_SHAPES:
        text = F.substring(c, 1, 10) if prefix else c
        parsed = F.to_date(text, fmt) if strict else F.try_to_date(text, fmt)
        expr = F.when(c.rlike(pattern), parsed) if expr is None else expr.when(c.rlike(pattern), parsed)
    return expr


def month_start(c: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(c, "month")


def whole_months_between(start: Column, end: Column) -> Column:
    """Whole months elapsed from ``start`` to ``end`` (31 Jan to 29 Feb is 0).

    Twelve times the year difference plus the month difference, less one when
    the end's day of month is earlier than the start's.
    """
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")
