"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add ``output_col``, evaluating ``expr`` once per row regardless of downstream use.

    After ``withColumn``, Spark may inline the expression into every later filter and lambda that references
    the column. Exploding a single-element array preserves the rows and acts as an optimization barrier.
    """
    return df.withColumn(output_col, expr).withColumn(
        output_col, F.explode_outer(F.array(output_col))
    )
