"""Input time series for the forecast models: one row per medicine with an array of monthly demand."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.defaults import MIN_MONTHS, MIN_ORDERS
from vialflow.demand.monthly import fill_missing_months
from vialflow.functions.months import month_start, months_apart
from vialflow.functions.numbers import zero_if_null


def collect_in_month_order(column: str) -> Column:
    """Aggregate the values of ``column`` into an array sorted by month."""
    return F.expr(f"sort_array(collect_list(struct(month_start, {column}))).{column}")


def build_demand_series(
    monthly_df: DataFrame,
    through: date | None = None,
    min_months: int = MIN_MONTHS,
    **extra_aggs: Column,
) -> DataFrame:
    """Return ``first_month`` and gap-filled ``quantities`` for each medicine with at least ``min_months`` of history.

    Each series ends at the medicine's last month, or at the month of ``through`` if provided.
    ``extra_aggs`` adds named aggregations over each medicine's monthly rows.
    """
    return (
        fill_missing_months(monthly_df, through)
        .groupBy("medicine_name")
        .agg(
            F.min("month_start").alias("first_month"),
            collect_in_month_order("total_qty").alias("quantities"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .filter(f"size(quantities) >= {min_months}")
    )


def split_holdout(series: DataFrame, months: int) -> DataFrame:
    """Move the last ``months`` into ``held_out``, dropping series that would be left too short to fit."""
    return series.filter(f"size(quantities) >= {MIN_MONTHS + months}").withColumns(
        {
            "quantities": F.expr(f"slice(quantities, 1, size(quantities) - {months})"),
            "held_out": F.expr(f"slice(quantities, -{months}, {months})"),
        }
    )


def build_timeline(series: DataFrame, horizon: int) -> DataFrame:
    """Return one row per historical and forecast month, with a zero-based ``step``, ``kind`` and ``actual_qty``."""
    padded_quantities_sql = f"concat(quantities, array_repeat(NULL, {horizon}))"
    return series.selectExpr(
        "*", f"posexplode({padded_quantities_sql}) AS (step, actual_qty)"
    ).withColumns(
        {
            "month_start": F.expr("add_months(first_month, step)"),
            "kind": F.expr("if(actual_qty IS NULL, 'forecast', 'history')"),
        }
    )


def explode_future_months(series: DataFrame, horizon: int) -> DataFrame:
    """Explode each series into one row per future month, with ``horizon`` (one-based), ``step`` and ``month_start``."""
    return (
        series.withColumn(
            "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1)))
        )
        .withColumn("step", F.expr("size(quantities) - 1 + horizon"))
        .withColumn("month_start", F.expr("add_months(first_month, step)"))
    )


def build_forecast_manifest(orders: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Summarize each medicine's history, with a ``status`` of 'ready' or the reason it cannot be forecast.

    ``extra_aggs`` adds named aggregations over each medicine's orders.
    """
    first_month = month_start(F.min("order_date"))
    last_month = month_start(F.max("order_date"))
    status = (
        F.when(F.col("order_count") < MIN_ORDERS, "too_few_orders")
        .when(F.col("month_count") < MIN_MONTHS, "short_history")
        .otherwise("ready")
    )
    return (
        orders.filter("medicine_name IS NOT NULL")
        .groupBy("medicine_name")
        .agg(
            F.count("order_date").alias("order_count"),
            F.count_if(F.isnull("order_date")).alias("undated_orders"),
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .withColumn(
            "month_count", zero_if_null(months_apart("first_month", "last_month") + 1)
        )
        .withColumn("status", status)
    )
