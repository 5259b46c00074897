"""Distributed computation of exact column medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.operators.running import with_running_totals


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each double column, ignoring nulls and omitting columns with no values.

    Spark's built-in ``median`` collects all distinct values of a column in a single task. This function
    counts and ranks them across the cluster, then selects only the middle one or two.
    """
    value_counts_df = (
        df.select(*columns)
        .unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    ranked_df = with_running_totals(
        value_counts_df, ["column_name"], ["value"], {"up_to": F.col("copies")}
    )
    column_counts_df = ranked_df.groupBy("column_name").agg(
        F.sum("copies").alias("size")
    )
    middle_values_df = ranked_df.join(
        F.broadcast(column_counts_df), "column_name"
    ).filter("size BETWEEN 2 * (up_to - copies) AND 2 * up_to")
    return dict(middle_values_df.groupBy("column_name").avg("value").collect())
