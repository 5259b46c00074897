"""Parse numbers and dates from strings. Surrounding spaces are ignored and invalid values become null.

The format is validated first because a plain cast also accepts ``9d``, ``NaN`` and ``2024-1``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialflow.functions.numbers import finite_or_null

DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
DATE_PATTERN = r"\A *+[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, with optional sign, fraction and exponent, as a double."""
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def matches_date_pattern(text: Column) -> Column:
    """Return whether ``text`` matches the yyyy-MM-dd format, without checking that the date is valid."""
    return text.rlike(DATE_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd string in the years 0001 to 9999 as a date."""
    return F.when(
        matches_date_pattern(text) & ~text.contains("0000-"), text.try_cast("date")
    )
