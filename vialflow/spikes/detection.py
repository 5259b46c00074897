"""Spike detection for individual orders and monthly totals.

Orders are never windowed by medicine: thresholds are computed with partial aggregation and joined back as a lookup.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialflow.demand.monthly import filter_dated_orders, fill_missing_months
from vialflow.functions.numbers import zero_if_null, total
from vialflow.functions.spike_rule import (
    is_spike,
    spike_threshold,
    threshold_from_stats,
)
from vialflow.operators.lookup import Lookup

MIN_CITY_MONTHS = 12
# Sentinel month number for undated orders. No seasonal factor applies to it.
_UNKNOWN_MONTH = 0


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null medicine name and replace null quantities with 0."""
    return orders.filter("medicine_name IS NOT NULL").withColumn(
        "order_qty", zero_if_null("order_qty")
    )


def compute_order_thresholds(orders: DataFrame) -> DataFrame:
    """Compute the ``order_count``, ``largest`` order quantity and spike ``threshold`` for each medicine."""
    return (
        prepare_orders(orders)
        .groupBy("medicine_name")
        .agg(
            F.count("*").alias("order_count"),
            F.max("order_qty").alias("largest"),
            spike_threshold("order_qty").alias("threshold"),
        )
    )


def detect_order_spikes(orders: DataFrame) -> DataFrame:
    """Return the orders that exceed their medicine's spike threshold."""
    return filter_orders_above_threshold(
        orders, compute_order_thresholds(orders).filter(is_spike("largest"))
    )


def filter_orders_above_threshold(
    orders: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return the orders above their medicine's ``threshold``, excluding medicines missing from ``thresholds``."""
    return (
        Lookup.of(thresholds.select("medicine_name", "threshold"))
        .join(
            prepare_orders(orders), ["medicine_name"], spread_by=["row_id"], how="inner"
        )
        .filter(is_spike("order_qty"))
        .select("row_id", "medicine_name", "order_date", "order_qty", "threshold")
    )


def detect_monthly_spikes(monthly_totals: DataFrame) -> DataFrame:
    """Return the months that exceed the spike threshold of their medicine's gap-filled time series."""
    medicine_window = Window.partitionBy("medicine_name")
    return (
        fill_missing_months(
            monthly_totals.select("medicine_name", "month_start", "total_qty")
        )
        .withColumn("mean_qty", F.avg("total_qty").over(medicine_window))
        .withColumn("threshold", spike_threshold("total_qty", medicine_window))
        .filter(is_spike("total_qty"))
    )


def detect_city_monthly_spikes(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Return monthly spikes per medicine and retail city, enriched with the city's coordinates."""
    city_window = Window.partitionBy("medicine_name", "retailer_loc")
    spikes = (
        filter_dated_orders(orders.filter("retailer_loc IS NOT NULL"))
        .groupBy("medicine_name", "retailer_loc", "month_start")
        .agg(total("order_qty").alias("total_qty"))
        .withColumns(
            {
                "threshold": spike_threshold("total_qty", city_window),
                "months": F.count("*").over(city_window),
            }
        )
        .filter(is_spike("total_qty") & (F.col("months") >= MIN_CITY_MONTHS))
        .drop("months")
    )
    city_lookup = Lookup.of(
        cities.selectExpr("city AS retailer_loc", "latitude", "longitude")
    )
    return city_lookup.join(spikes, ["retailer_loc"], spread_by=["medicine_name"])


def classify_seasonal_spikes(orders: DataFrame, factors: DataFrame) -> DataFrame:
    """Classify order spikes by whether they exceed the threshold before seasonal adjustment, after it, or both."""
    orders = prepare_orders(orders).withColumn(
        "month_no", F.coalesce(F.month("order_date"), F.lit(_UNKNOWN_MONTH))
    )
    is_raw_spike = is_spike("order_qty", "raw_threshold")
    is_adjusted_spike = is_spike("adjusted_qty", "adjusted_threshold")
    label = (
        F.when(is_raw_spike & is_adjusted_spike, "unexplained")
        .when(is_raw_spike, "seasonal")
        .otherwise("hidden")
    )
    return (
        Lookup.of(_compute_seasonal_thresholds(orders, factors))
        .join(orders, ["medicine_name", "month_no"], spread_by=["row_id"], how="inner")
        .withColumn("adjusted_qty", F.expr("order_qty / factor"))
        .filter(is_raw_spike | is_adjusted_spike)
        .select(
            "row_id",
            "medicine_name",
            "order_qty",
            "adjusted_qty",
            label.alias("verdict"),
        )
    )


def _compute_seasonal_thresholds(orders: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the factor and the raw and adjusted thresholds for each medicine and calendar month with a spike.

    A seasonal factor scales all orders in its month equally. Both thresholds can therefore be derived from the
    monthly means and variances, and the orders themselves are joined only once.
    """
    medicine_window = Window.partitionBy("medicine_name")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("orders") * value).over(medicine_window) / F.sum(
            "orders"
        ).over(medicine_window)

    def with_threshold(
        monthly_stats: DataFrame, output_col: str, scale: str
    ) -> DataFrame:
        variance = weighted_mean(
            F.expr(
                f"variance / pow({scale}, 2) + pow(mean / {scale} - overall_mean, 2)"
            )
        )
        order_count = F.sum("orders").over(medicine_window)
        stddev = F.sqrt(variance * F.try_divide(order_count, order_count - 1))
        stats_with_mean = monthly_stats.withColumn(
            "overall_mean", weighted_mean(F.expr(f"mean / {scale}"))
        )
        return stats_with_mean.withColumn(
            output_col, threshold_from_stats(F.col("overall_mean"), stddev)
        )

    return (
        orders.groupBy("medicine_name", "month_no")
        .agg(
            F.count("*").alias("orders"),
            F.avg("order_qty").alias("mean"),
            F.var_pop("order_qty").alias("variance"),
            F.max("order_qty").alias("largest"),
        )
        .join(
            factors.filter(F.col("month_no") != _UNKNOWN_MONTH),
            ["medicine_name", "month_no"],
            "left",
        )
        .fillna({"factor": 1.0})
        .transform(with_threshold, "raw_threshold", "1")
        .transform(with_threshold, "adjusted_threshold", "factor")
        .withColumn("largest_adjusted", F.expr("largest / factor"))
        .filter(
            is_spike("largest", "raw_threshold")
            | is_spike("largest_adjusted", "adjusted_threshold")
        )
        .select(
            "medicine_name", "month_no", "factor", "raw_threshold", "adjusted_threshold"
        )
    )
