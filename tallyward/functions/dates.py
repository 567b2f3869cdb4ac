"""Date expressions. They operate only on dates, so they do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(date_col: str, year: int) -> Column:
    """Check whether a date is in ``year``, using a range to allow Parquet predicate pushdown."""
    return F.col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
