"""Fiscal periods, receivables aging and other date arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 7

# Receivables aging buckets with their inclusive upper bounds in days, followed by the open-ended bucket.
AGING_LIMITS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-120": 120}
OLDEST_BUCKET = "120+"

_SECONDS_PER_DAY = 86_400


def _shift_to_fiscal_calendar(date_col: Column | str) -> Column:
    """Shift a date forward so that its fiscal year aligns with the calendar year in which it ends."""
    return F.add_months(date_col, (13 - FISCAL_START_MONTH) % 12)


def fiscal_year(date_col: Column | str) -> Column:
    """Return the fiscal year, named for the year in which it ends: FY2025 starts on 1 July 2024."""
    return F.year(_shift_to_fiscal_calendar(date_col))


def fiscal_period(date_col: Column | str) -> Column:
    """Return the fiscal month: 1 for July through 12 for June."""
    return F.month(_shift_to_fiscal_calendar(date_col))


def fiscal_quarter(date_col: Column | str) -> Column:
    """Return the fiscal quarter: 1 for July to September."""
    return F.quarter(_shift_to_fiscal_calendar(date_col))


def days_outstanding(service_date: Column | str, as_of: date | None) -> Column:
    """Return the number of days from the service date to ``as_of``, or to today if it is None."""
    return F.datediff(F.current_date() if as_of is None else F.lit(as_of), service_date)


def aging_bucket(days: Column) -> Column:
    """Return the aging bucket of a receivable. Negative ages fall in the first bucket."""
    bucket_cases = [
        F.when(days <= limit, label) for label, limit in AGING_LIMITS.items()
    ]
    return F.coalesce(*bucket_cases, F.lit(OLDEST_BUCKET))


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for month differences and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
