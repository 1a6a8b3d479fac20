"""Reporting date and run time shared by the warehouse jobs."""

from __future__ import annotations

from datetime import date, datetime

# Reporting date of the current warehouse load: the first day after the
# purchase history closes. Pass another ``as_of`` to report another day.
REPORT_DATE = date(2025, 1, 1)
# Time stamped on published marts for the current load.
RUN_TIME = datetime(2025, 1, 1, 0, 0, 0)
