"""Calendar month helpers. Each month is represented by its first day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_month(day: date, months: int = 0) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def last_complete_month(day: date) -> date:
    """Return the first day of the latest complete month as of the end of ``day``."""
    return shift_month(date.fromordinal(day.toordinal() + 1), -1)
