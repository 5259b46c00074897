"""Forecast queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialflow.defaults import CUTOFF, HORIZON
from vialflow.demand.monthly import monthly_demand
from vialflow.forecast import evaluation, holt_winters
from vialflow.forecast.allocation import allocate_forecasts_to_distributors
from vialflow.forecast.holt_winters import (
    MODEL_COLUMN_TYPES,
    ModelStore,
    SmoothingParams,
)
from vialflow.forecast.series import build_demand_series, build_forecast_manifest
from vialflow.sources.sinks import publish
from vialflow.sources.tables import read_orders
from vialflow.sources.workspace import resolve_output_dir


def series_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every medicine with its history length and forecast eligibility status."""
    return build_forecast_manifest(read_orders(spark, data_dir))


def holt_winters_forecast(
    spark: SparkSession,
    data_dir: str,
    alpha: float = SmoothingParams().alpha,
    beta: float = SmoothingParams().beta,
    gamma: float = SmoothingParams().gamma,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each medicine's demand using additive Holt-Winters with the given smoothing parameters."""
    models = holt_winters.fit(
        _load_demand_series(spark, data_dir), SmoothingParams(alpha, beta, gamma)
    )
    return holt_winters.forecast(models, horizon)


def holt_winters_parameter_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune each medicine's Holt-Winters parameters to minimize one-step-ahead error, and save the models."""
    tuned_df = holt_winters.tune(_load_demand_series(spark, data_dir))
    models = tuned_df.selectExpr(
        *MODEL_COLUMN_TYPES, "size(quantities) AS month_count", "sse"
    )
    saved_df = publish(
        models,
        resolve_output_dir(spark, output_dir, "smoothing-models"),
        "smoothing_models",
    )
    return saved_df.select(
        "medicine_name", "month_count", "alpha", "beta", "gamma", "sse"
    )


def holt_winters_roll_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Incrementally update the Holt-Winters models saved at the cutoff with the subsequent months."""
    orders = read_orders(spark, data_dir)
    store = ModelStore(spark, resolve_output_dir(spark, output_dir, "smoothing-states"))
    store.open_with(orders, cutoff)
    store.roll_forward(orders)
    return store.read().selectExpr(
        "medicine_name",
        "last_month",
        "level AS final_level",
        "trend AS final_trend",
        "seasonals",
    )


def dashboard_forecast_table(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, months: int = 6
) -> DataFrame:
    """Fit on history up to the cutoff and return forecast and actual demand for the following months."""
    monthly_df = monthly_demand(read_orders(spark, data_dir))
    return evaluation.forecast_after_cutoff(monthly_df, cutoff, months).drop("margin")


def forecast_interval_breaches(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, months: int = 6
) -> DataFrame:
    """Return post-cutoff months whose demand falls outside the 80% prediction interval computed at the cutoff."""
    monthly_df = monthly_demand(read_orders(spark, data_dir))
    return evaluation.find_interval_breaches(
        evaluation.forecast_after_cutoff(monthly_df, cutoff, months)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both forecast models and a seasonal naive baseline, holding out each medicine's last 12 months."""
    return evaluation.backtest(_load_demand_series(spark, data_dir))


def distributor_demand_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Allocate each medicine's forecast to distributor cities by their share of its last 12 months of demand."""
    return allocate_forecasts_to_distributors(read_orders(spark, data_dir), horizon)


def _load_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_demand_series(monthly_demand(read_orders(spark, data_dir)))
