"""Arithmetic helpers with consistent handling of nulls, zero divisors and non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return zero_if_null(F.sum(value))


def safe_divide(numerator: str, divisor: str) -> Column:
    """Divide two columns, treating a zero divisor as 1."""
    return F.expr(f"`{numerator}` / if(`{divisor}` = 0, 1, `{divisor}`)")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.nanvl(
        F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf)), F.lit(None)
    )
