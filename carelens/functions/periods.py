"""Reporting months, financial years and quarters.

Reporting months are integers counted from April 1900 (month 1), so 1453 is
April 2021 and 1492 is July 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_ONE = dt.date(1900, 4, 1)

# Month 1492 is July 2024: outcomes are read from records before it.
OUTCOME_CUTOFF_MONTH = 1492


def month_id_to_date(month_id: Column) -> Column:
    """First day of a reporting month."""
    return F.add_months(F.lit(MONTH_ONE), month_id - F.lit(1))


def date_to_month_id(date: Column) -> Column:
    """Reporting month that contains a date."""
    return (F.lit(12) * (F.year(date) - F.lit(1900)) + F.month(date) - F.lit(3)).cast("int")


def financial_year(date: Column) -> Column:
    """Year in which the April-to-March financial year of a date starts."""
    return (F.year(date) - F.when(F.month(date) < 4, F.lit(1)).otherwise(F.lit(0))).cast("int")


def is_financial_year_end(date: Column, month: int = 3, day: int = 31) -> Column:
    """True for snapshots dated on the financial year end (31 March)."""
    return (F.month(date) == F.lit(month)) & (F.dayofmonth(date) == F.lit(day))


def month_ordinal(date: Column) -> Column:
    """Months since year 0; the same calendar month a year apart differs by 12."""
    return F.year(date) * F.lit(12) + F.month(date)


def quarter_ordinal(date: Column) -> Column:
    """Calendar quarters since year 0; consecutive quarters differ by 1."""
    return F.year(date) * F.lit(4) + F.quarter(date) - F.lit(1)
