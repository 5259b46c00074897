"""Monthly demand per medicine and the tables derived from it.

Orders are partially aggregated before the shuffle. After aggregation, each medicine has at most one row per
month regardless of order volume. Per-medicine windows and arrays are therefore bounded by the number of months,
as are the one-row-per-month tables broadcast in this module.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vialflow.functions.months import month_start, months_apart, shift_month
from vialflow.functions.nulls import known
from vialflow.functions.numbers import zero_if_null, total
from vialflow.operators.ranking import top_per_group
from vialflow.sources.workspace import materialize, materialize_with_metrics

OTHER_MEDICINES = "other_medicines"
# A bulk outlier exceeds all comparable months by more than this multiple of the mean absolute monthly change.
BULK_OUTLIER_FACTOR = 3


def medicine_month_window() -> WindowSpec:
    """Return a window partitioned by medicine and ordered by month."""
    return Window.partitionBy("medicine_name").orderBy("month_start")


def filter_dated_orders(
    orders: DataFrame, date_column: str = "order_date"
) -> DataFrame:
    """Keep orders with a non-null medicine name and date, and add the date's ``month_start``."""
    return orders.filter(known("medicine_name", date_column)).withColumn(
        "month_start", month_start(date_column)
    )


def monthly_demand(
    orders: DataFrame, date_column: str = "order_date", **extra_aggs: Column
) -> DataFrame:
    """Compute ``total_qty``, ``order_count`` and any ``extra_aggs`` for each medicine and month with orders."""
    aggs = {"total_qty": total("order_qty"), "order_count": F.count("*"), **extra_aggs}
    grouped = filter_dated_orders(orders, date_column).groupBy(
        "medicine_name", "month_start"
    )
    return grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))


def get_demand_history(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return monthly demand for orders dated on or before ``cutoff``. The filter is pushed down to the scan."""
    monthly = monthly_demand(orders.filter(F.col("order_date") <= cutoff))
    return monthly.select("medicine_name", "month_start", "order_count", "total_qty")


def range_partition_by_medicine(monthly: DataFrame) -> DataFrame:
    """Range-partition by medicine name instead of using the default hash partitioning.

    This avoids further shuffles in downstream per-medicine steps and when writing their output sorted by name.
    """
    return monthly.repartitionByRange("medicine_name")


def fill_missing_months(monthly: DataFrame, end_date: date | None = None) -> DataFrame:
    """Add a zero-filled row for each missing month in a medicine's series.

    Each series runs from the medicine's first month to its last, or through the month of ``end_date`` if given.
    """
    if end_date is None:
        end_exclusive = F.add_months("month_start", 1)
    else:
        end_exclusive = F.lit(shift_month(end_date, 1))
        monthly = monthly.filter(F.col("month_start") < end_exclusive)
    next_month = F.coalesce(
        F.lead("month_start").over(medicine_month_window()), end_exclusive
    )
    metric_columns = monthly.drop("medicine_name", "month_start").columns
    return (
        monthly.withColumn("following", next_month)
        .withColumn(
            "step",
            F.explode(
                F.sequence(F.lit(0), months_apart("month_start", "following") - 1)
            ),
        )
        .selectExpr(
            "medicine_name",
            "add_months(month_start, step) AS month_start",
            *(f"if(step = 0, {column}, 0) AS {column}" for column in metric_columns),
        )
    )


def lagged_difference(offset: int) -> Column:
    """Return the change in a medicine's ``total_qty`` from ``offset`` rows earlier, or null if there is no such row."""
    return F.col("total_qty") - F.lag("total_qty", offset).over(medicine_month_window())


def compute_demand_changes(monthly: DataFrame) -> DataFrame:
    """Return each month's demand and its change from the previous month with orders."""
    change = lagged_difference(1).alias("spike_change")
    return monthly.select("medicine_name", "month_start", "total_qty", change)


def compute_calendar_changes(monthly: DataFrame) -> DataFrame:
    """Fill missing months and add month-over-month and year-over-year changes."""
    changes = {
        "month_change": lagged_difference(1),
        "year_change": lagged_difference(12),
    }
    return fill_missing_months(monthly).withColumns(changes)


def cap_bulk_months(monthly: DataFrame) -> DataFrame:
    """Fill missing months and cap isolated bulk outliers at the highest demand one month or one year away."""
    lags = {
        offset: F.lag("total_qty", offset).over(medicine_month_window())
        for offset in (-12, -1, 1, 2, 12)
    }
    # The last month has no next value to compare with, so extrapolate the trend of the previous two months.
    next_qty = F.coalesce(lags[-1], lags[1] + (lags[1] - lags[2]))
    comparable_qty = F.greatest(lags[12], lags[1], next_qty, lags[-12])
    mean_abs_change = F.avg("swing").over(Window.partitionBy("medicine_name"))
    is_outlier = (
        F.col("total_qty") > F.col("comparable") + BULK_OUTLIER_FACTOR * mean_abs_change
    )
    return (
        fill_missing_months(monthly)
        .withColumns(
            {"comparable": comparable_qty, "swing": F.abs(lagged_difference(1))}
        )
        .withColumn(
            "total_qty",
            F.when(is_outlier, F.col("comparable")).otherwise(F.col("total_qty")),
        )
        .select(*monthly.columns)
    )


def compute_monthly_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count, quantity, stock and sales across all medicines by month, keyed by ``month_end``."""
    totals, date_range = materialize_with_metrics(
        orders.filter("order_date IS NOT NULL")
        .groupBy(F.last_day("order_date").alias("month_end"))
        .agg(
            F.count("*").alias("order_count"),
            total("order_qty").alias("total_qty"),
            total("distributor_stock").alias("total_stock"),
            total("sales_qty").alias("total_sales"),
        ),
        first_day=F.unix_date(F.min("month_end")),
        length=zero_if_null(months_apart(F.min("month_end"), F.max("month_end")) + 1),
    )
    month_end = F.last_day(
        F.add_months(F.date_from_unix_date(F.lit(date_range["first_day"])), F.col("id"))
    )
    calendar = orders.sparkSession.range(0, date_range["length"], 1, 1).select(
        month_end.alias("month_end")
    )
    return calendar.join(F.broadcast(totals), "month_end", "left").fillna(0)


def align_to_shared_months(monthly: DataFrame) -> DataFrame:
    """Return each medicine's zero-filled ``quantities``, aligned to the ``months`` in which any medicine has demand.

    The output is partitioned with ``range_partition_by_medicine``.
    """
    monthly = materialize(monthly.select("medicine_name", "month_start", "total_qty"))
    all_months = monthly.agg(F.sort_array(F.collect_set("month_start"))).scalar()
    zero_fill_expr = "map_zip_with(map_from_arrays(months, months), own, (month, same, qty) -> coalesce(qty, 0))"
    return (
        range_partition_by_medicine(monthly)
        .groupBy("medicine_name")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("month_start", "total_qty"))
            ).alias("own")
        )
        .withColumn("months", all_months)
        .selectExpr(
            "medicine_name", "months", f"map_values({zero_fill_expr}) AS quantities"
        )
    )


def build_demand_matrix(monthly: DataFrame) -> DataFrame:
    """Return a row for every medicine and every month with any demand, filling missing quantities with 0."""
    explode_expr = "inline(arrays_zip(months, quantities)) AS (month_start, total_qty)"
    return align_to_shared_months(monthly).selectExpr("medicine_name", explode_expr)


def pivot_demand(
    orders: DataFrame, medicines: Sequence[str], date_column: str = "order_date"
) -> DataFrame:
    """Pivot demand to one row per month, with a column for each of ``medicines`` and one for all others."""
    columns = [re.sub(r"\W", "_", medicine).lower() for medicine in medicines]
    if len({*columns, "month_start", OTHER_MEDICINES}) < len(columns) + 2:
        raise ValueError(
            f"these medicines do not give distinct column names: {list(medicines)}"
        )
    name_col = F.col("medicine_name")
    conditions = {
        column: name_col == medicine for column, medicine in zip(columns, medicines)
    }
    conditions[OTHER_MEDICINES] = ~name_col.isin(*medicines)
    grouped = filter_dated_orders(orders, date_column).groupBy("month_start")
    return grouped.agg(
        *(
            total("order_qty", condition).alias(column)
            for column, condition in conditions.items()
        )
    )


def rank_top_medicines(monthly: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` medicines by demand in each month, with their share of the monthly total."""
    ranked = top_per_group(
        monthly, ["month_start"], [F.desc("total_qty"), "medicine_name"], limit, "rank"
    )
    monthly_totals = monthly.groupBy("month_start").agg(
        F.sum("total_qty").alias("month_qty")
    )
    return ranked.join(F.broadcast(monthly_totals), "month_start", "left").selectExpr(
        "month_start",
        "rank AS demand_rank",
        "medicine_name",
        "total_qty",
        "try_divide(total_qty, month_qty) AS demand_share",
    )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of a monthly demand table with a full outer join, filling missing values with 0."""
    join_keys = ["medicine_name", "month_start"]
    before_totals = before.selectExpr(
        *join_keys, "total_qty AS qty_before", "order_count AS orders_before"
    )
    after_totals = after.selectExpr(
        *join_keys, "total_qty AS qty_after", "order_count AS orders_after"
    )
    joined = before_totals.join(after_totals, join_keys, "full").fillna(0)
    return joined.select(
        *join_keys, "qty_before", "qty_after", "orders_before", "orders_after"
    )
