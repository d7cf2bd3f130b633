"""Date expressions for reporting periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, lit, trunc

MONTH = 1
QUARTER = 3
YEAR = 12


def in_period(column: str, start: date, months: int) -> Column:
    """Return whether a date is in `[start, start + months)`. Both bounds are constant-folded and pushed down."""
    return (col(column) >= start) & (col(column) < add_months(lit(start), months))


def in_years(column: str, first_year: int, last_year: int) -> Column:
    """Return whether a date is in `first_year` through `last_year`, using a date range for predicate pushdown."""
    return col(column).between(date(first_year, 1, 1), date(last_year, 12, 31))


def quarter_start(column: str) -> Column:
    """Return the first day of a date's calendar quarter."""
    return trunc(column, "quarter")
