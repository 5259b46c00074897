"""Spike detection: a value is a spike if it exceeds the mean plus two sample standard deviations."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

SPIKE_DEVIATIONS = 2
# Floating-point rounding of a threshold depends on summation order. This relative tolerance ensures that
# a value exactly on its threshold is classified the same way in every run.
_TIE_TOLERANCE = 1e-14


def threshold_from_stats(mean: Column, stddev: Column) -> Column:
    """Return the spike threshold for a precomputed mean and standard deviation."""
    return mean + SPIKE_DEVIATIONS * stddev


def spike_threshold(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Compute the spike threshold of ``value`` as an aggregate or over ``window``; null for a single value."""
    mean, stddev = F.avg(value), F.stddev_samp(value)
    return (
        threshold_from_stats(mean.over(window), stddev.over(window))
        if window
        else threshold_from_stats(mean, stddev)
    )


def threshold_with_tolerance(threshold: Column) -> Column:
    """Add the floating-point tolerance to ``threshold``, giving the largest value that is not a spike."""
    return threshold + _TIE_TOLERANCE * (F.abs(threshold) + 1)


def is_spike(value_col: str, threshold_col: str = "threshold") -> Column:
    """Return whether ``value_col`` exceeds ``threshold_col`` by more than the tolerance."""
    return F.col(value_col) > threshold_with_tolerance(F.col(threshold_col))


def moment_terms(value_col: str, weight_sql: str = "1L") -> dict[str, Column]:
    """Return the count, sum and sum-of-squares terms for the integer ``value_col``, weighted by ``weight_sql``.

    All three use exact arithmetic, so they can be aggregated incrementally and in any order.
    """
    return {
        "n": F.expr(weight_sql),
        "sum": F.expr(f"{weight_sql} * `{value_col}`"),
        "squares": F.expr(
            f"CAST({weight_sql} * `{value_col}` AS decimal(19, 0)) * `{value_col}`"
        ),
    }


def mean_and_stddev() -> Column:
    """Return a struct of ``mean`` and sample standard ``deviation``, computed from the ``moment_terms`` columns."""
    # Subtract in exact decimal arithmetic to avoid catastrophic cancellation. On overflow, fall back to
    # doubles: terms that large are too far apart to cancel.
    exact_numerator_sql = (
        "double(try_multiply(n, squares) - CAST(sum AS decimal(19, 0)) * sum)"
    )
    numerator_sql = (
        f"coalesce({exact_numerator_sql}, n * double(squares) - pow(sum, 2))"
    )
    stddev_sql = f"sqrt(try_divide({numerator_sql}, n * (n - 1D)))"
    return F.expr(f"struct(try_divide(sum, n) AS mean, {stddev_sql} AS deviation)")
