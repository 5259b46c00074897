"""Running totals and row numbers over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialflow.sources.workspace import materialize_with_metrics


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression in ``measures``.

    A plain window would sort an entire group in one task. Instead, the data is range-partitioned evenly,
    and each partition is summed independently and offset by the group's total from preceding partitions.
    ``order_by`` must be unique within a group, and measures must not be null.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "slice_no", F.spark_partition_id()
    )
    materialized_df, partition_bounds = materialize_with_metrics(
        partitioned_df, first=F.min("slice_no"), last=F.max("slice_no")
    )
    running_window = (
        Window.partitionBy(*group_by, "slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = materialized_df.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    if partition_bounds["first"] != partition_bounds["last"]:
        join_condition = " AND ".join(
            f"`{key}` <=> `carried_{key}`" for key in ("slice_no", *group_by)
        )
        # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
        offsets_df = F.broadcast(
            _compute_partition_offsets(materialized_df, group_by, measures)
        )
        totals_df = totals_df.join(
            offsets_df, F.expr(join_condition), "left"
        ).withColumns(
            {
                name: F.expr(f"`{name}` + coalesce(`carried_{name}`, 0)")
                for name in measures
            }
        )
    return totals_df.select(*df.columns, *measures)


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive 1-based row numbers within each group."""
    return with_running_totals(df, group_by, order_by, {output_col: F.lit(1)})


def _compute_partition_offsets(
    partitioned_df: DataFrame, group_by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("slice_no", *group_by)
        .agg(*agg_exprs)
        .withColumns({name: F.sum(name).over(preceding_window) for name in measures})
        .dropna(subset=list(measures))
    )
    return offsets_df.toDF(*(f"carried_{column}" for column in offsets_df.columns))
