"""Allocate each medicine's forecast to its distributor cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.demand.monthly import filter_dated_orders, monthly_demand
from vialflow.forecast import trend_season
from vialflow.forecast.series import build_demand_series, explode_future_months
from vialflow.functions.numbers import total
from vialflow.operators.lookup import Lookup
from vialflow.sources.workspace import materialize


def allocate_forecasts_to_distributors(orders: DataFrame, horizon: int) -> DataFrame:
    """Allocate each medicine's forecast to distributor cities by their share of its last 12 months of demand."""
    models = materialize(trend_season.fit(build_demand_series(monthly_demand(orders))))
    return explode_future_months(
        _compute_recent_shares(orders, models).join(models, "medicine_name"), horizon
    ).select(
        "medicine_name",
        "distributor_loc",
        "month_start",
        "demand_share",
        (F.col("demand_share") * trend_season.estimate()).alias("forecast_qty"),
    )


def _compute_recent_shares(orders: DataFrame, series: DataFrame) -> DataFrame:
    lookback_start_df = series.selectExpr(
        "medicine_name", "add_months(first_month, size(quantities) - 12) AS since"
    )
    distributor_orders_df = filter_dated_orders(orders).filter(
        "distributor_loc IS NOT NULL"
    )
    city_demand_df = (
        Lookup.of(lookback_start_df)
        .join(
            distributor_orders_df, ["medicine_name"], spread_by=["row_id"], how="inner"
        )
        .filter("order_date >= since")
        .groupBy("medicine_name", "distributor_loc")
        .agg(total("order_qty").alias("city_qty"))
        .filter("city_qty > 0")
    )
    totals_df = city_demand_df.groupBy("medicine_name").agg(
        F.sum("city_qty").alias("recent_qty")
    )
    return city_demand_df.join(totals_df, "medicine_name").withColumn(
        "demand_share", F.expr("city_qty / recent_qty")
    )
