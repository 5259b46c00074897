"""Display formatting for names, labels and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"


def or_missing(text: Column | str) -> Column:
    """Replace null with the string 'missing'."""
    return F.coalesce(text, F.lit(MISSING))


def safe_name(name: Column | str) -> Column:
    """Sanitize ``name`` by replacing each non-alphanumeric Unicode code point with an underscore."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}]", "_")


def title_label(key: Column | str) -> Column:
    """Convert a snake_case key to title case, e.g. 'peak_monthly_demand' to 'Peak Monthly Demand'."""
    return F.initcap(F.translate(key, "_", " "))


def whole_number_text(value: Column) -> Column:
    """Format ``value`` as an integer with comma thousands separators, rounding half to even."""
    return F.format_number(F.bround(value, 0).cast("bigint"), 0)


def month_text(day: Column | str) -> Column:
    """Format ``day`` as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")
