"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
