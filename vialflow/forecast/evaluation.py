"""Evaluate forecasts against holdout months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.forecast import holt_winters, trend_season
from vialflow.forecast.series import (
    build_demand_series,
    explode_future_months,
    split_holdout,
)
from vialflow.functions.months import last_complete_month, shift_month

# Prevents rounding error from flagging an exact forecast as a breach of a zero-width interval.
BREACH_TOLERANCE = 0.001


def forecast_after_cutoff(
    monthly_df: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Return forecast, margin and actual demand for the ``months`` after the last complete month as of ``cutoff``."""
    series = build_demand_series(
        monthly_df, through=shift_month(last_complete_month(cutoff), months)
    )
    return trend_season.forecast(split_holdout(series, months), months).selectExpr(
        "medicine_name",
        "month_start",
        "held_out[horizon - 1] AS actual_qty",
        "forecast_qty",
        "margin",
    )


def find_interval_breaches(forecast_df: DataFrame) -> DataFrame:
    """Filter ``forecast_after_cutoff`` output to actuals outside the prediction interval and add ``direction``."""
    breaches_df = forecast_df.filter(
        f"abs(actual_qty - forecast_qty) > margin + {BREACH_TOLERANCE}D"
    )
    return breaches_df.withColumn(
        "direction", F.expr("if(actual_qty > forecast_qty, 'above', 'below')")
    )


def backtest(series: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and bias per medicine and model, holding out the last 12 months of each series."""
    fitted_df = holt_winters.fit(trend_season.fit(split_holdout(series, 12)))
    forecasts = {
        "seasonal_naive": F.expr("quantities[step - 12]"),
        "trend_season": trend_season.estimate(),
        "holt_winters": holt_winters.estimate(),
    }
    actual = F.expr("double(held_out[horizon - 1])")
    errors = [
        F.struct(F.lit(model).alias("model"), (actual - forecast).alias("error"))
        for model, forecast in forecasts.items()
    ]
    return (
        explode_future_months(fitted_df, 12)
        .select("medicine_name", F.inline(F.array(*errors)))
        .groupBy("medicine_name", "model")
        .agg(
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.expr("error * error"))).alias("rmse"),
            F.avg("error").alias("bias"),
        )
    )
