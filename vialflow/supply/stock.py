"""Distributor stock metrics: status, remaining shelf life, coverage and projected expiry waste."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialflow.defaults import CRITICAL_STOCK
from vialflow.demand.monthly import medicine_month_window, monthly_demand
from vialflow.forecast import trend_season
from vialflow.forecast.series import build_demand_series
from vialflow.functions.features import expiry_risk_score
from vialflow.functions.months import last_complete_month, shift_month
from vialflow.functions.numbers import total
from vialflow.functions.stages import is_at_stage, is_in_distributor_stock
from vialflow.operators.ranking import top_per_group

STOCK_STATUSES = ("Understock", "Optimal", "Overstock")
# Prevents rounding errors from flagging a stockout when stock exactly meets the forecast.
STOCKOUT_TOLERANCE = 0.001


def summarise_stock_status(
    orders: DataFrame, critical_stock: int = CRITICAL_STOCK
) -> DataFrame:
    """Count orders by recorded status, and those at or below ``critical_stock``, per medicine and distributor city."""
    status = F.col("stock_status")
    return (
        orders.filter(
            "stage = 'Dis' AND medicine_name IS NOT NULL AND distributor_loc IS NOT NULL"
        )
        .groupBy("medicine_name", "distributor_loc")
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.count_if(status == name).alias(f"{name.lower()}_orders")
                for name in STOCK_STATUSES
            ),
            F.count_if(F.col("distributor_stock") <= critical_stock).alias(
                "critical_orders"
            ),
            total("distributor_stock").alias("total_stock"),
            total("order_qty").alias("total_qty"),
        )
    )


def rank_orders_by_expiry_risk(orders: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` unexpired orders by expiry risk score for each distributor city."""
    scored_orders = (
        orders.filter(is_in_distributor_stock())
        .filter("distributor_loc IS NOT NULL AND days_to_expiry >= 0")
        .withColumn("expiry_risk_score", expiry_risk_score())
    )
    sort_cols = [F.desc("expiry_risk_score"), "row_id"]
    return top_per_group(
        scored_orders, ["distributor_loc"], sort_cols, limit, "risk_rank"
    ).select(
        "distributor_loc",
        "risk_rank",
        "row_id",
        "medicine_name",
        "batch_number",
        "distributor_stock",
        "days_to_expiry",
        "expiry_risk_score",
    )


def bucket_stock_by_days_to_expiry(orders: DataFrame, as_of: date) -> DataFrame:
    """Bucket each medicine's distributor stock by the number of days from ``as_of`` to expiry."""
    expiry_band = F.expr("""CASE
            WHEN days_left IS NULL THEN 'unknown'
            WHEN days_left < 0 THEN 'expired'
            WHEN days_left <= 30 THEN '0-30'
            WHEN days_left <= 90 THEN '31-90'
            WHEN days_left <= 180 THEN '91-180'
            ELSE 'over_180'
        END AS band""")
    medicine_stock = F.sum("total_stock").over(Window.partitionBy("medicine_name"))
    return (
        orders.filter(is_in_distributor_stock() & F.isnotnull("medicine_name"))
        .withColumn("days_left", F.datediff("expiry_date", F.lit(as_of)))
        .groupBy("medicine_name", expiry_band)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("distributor_stock").alias("total_stock"),
        )
        .withColumn("stock_share", F.col("total_stock") / medicine_stock)
    )


def projected_waste(orders: DataFrame, as_of: date) -> DataFrame:
    """Project sales and waste per unexpired batch at the past year's sales rate, first expired, first out (FEFO).

    Cumulative sales through a batch equal cumulative stock minus cumulative waste. Cumulative waste is the
    running maximum of the excess of cumulative stock over the quantity sellable by each expiry date. Two
    running windows over a medicine's expiry dates therefore replace a sequential allocation to each batch.
    """
    next_day = as_of + timedelta(days=1)
    lookback_start = shift_month(next_day, -12) + timedelta(days=next_day.day - 1)
    is_in_stock = is_in_distributor_stock() & (F.col("expiry_date") > as_of)
    is_sold = is_at_stage("Ret") & F.col("sale_date").between(lookback_start, as_of)

    expiry_window = Window.partitionBy("medicine_name").orderBy("expiry_date")
    sellable_qty = F.expr(
        f"CAST(yearly_sales AS decimal(19, 0)) * days_left div {(next_day - lookback_start).days}"
    )
    excess_stock = F.sum("batch_stock").over(expiry_window) - sellable_qty
    previously_expired = F.lag("expired", 1, 0).over(expiry_window)
    return (
        orders.filter(F.isnotnull("medicine_name") & (is_in_stock | is_sold))
        # Each medicine's sales aggregate into a row with a null expiry date, which sorts before its batches.
        .groupBy(
            "medicine_name",
            F.when(is_in_stock, F.col("expiry_date")).alias("expiry_date"),
        )
        .agg(
            total("distributor_stock", is_in_stock).alias("batch_stock"),
            total("sales_qty", is_sold).alias("sales"),
        )
        .withColumn(
            "yearly_sales", F.greatest(F.sum("sales").over(expiry_window), F.lit(0))
        )
        .filter("expiry_date IS NOT NULL")
        .withColumn("days_left", F.datediff("expiry_date", F.lit(as_of)))
        .withColumn("excess", F.greatest(excess_stock, F.lit(0)))
        .withColumn("expired", F.max("excess").over(expiry_window))
        .withColumn("projected_waste", F.col("expired") - previously_expired)
        .withColumn("projected_sold", F.expr("batch_stock - projected_waste"))
        .select(
            "medicine_name",
            "expiry_date",
            "batch_stock",
            "projected_sold",
            "projected_waste",
        )
    )


def project_stock_coverage(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each medicine's unexpired stock, 12-month demand forecast and projected stockout month."""
    usable_stock = total(
        "distributor_stock", is_in_distributor_stock() & (F.col("expiry_date") > as_of)
    )
    # Sum before truncating the series, since stock on orders dated after the cutoff also counts.
    total_usable_stock = F.sum("usable").over(Window.partitionBy("medicine_name"))
    monthly = monthly_demand(orders, usable=usable_stock).withColumn(
        "usable", total_usable_stock
    )
    series = build_demand_series(
        monthly, through=last_complete_month(as_of), usable_stock=F.max("usable")
    )
    cumulative_demand = F.sum("forecast_qty").over(medicine_month_window())
    return (
        trend_season.forecast(series, 12)
        .withColumn("forecast_qty", F.greatest("forecast_qty", F.lit(0.0)))
        .withColumn(
            "has_run_out",
            cumulative_demand > F.col("usable_stock") + STOCKOUT_TOLERANCE,
        )
        .groupBy("medicine_name", "usable_stock")
        .agg(
            F.sum("forecast_qty").alias("forecast_year_qty"),
            F.expr("min(month_start) FILTER (WHERE has_run_out) AS runout_month"),
        )
    )
