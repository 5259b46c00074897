"""Publishing jobs. Each job writes its tables to an output directory, overwriting any previous run,
and returns its main table as written.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.defaults import HORIZON, MIN_ORDERS
from vialflow.demand import dashboard
from vialflow.demand.monthly import (
    compute_demand_changes,
    get_demand_history,
    range_partition_by_medicine,
    monthly_demand,
)
from vialflow.expiry.evaluation import prediction_error, regression_metrics
from vialflow.expiry.forest import PREDICTION_COL, ShelfLifeModel
from vialflow.expiry.inputs import LABEL_COL, labelled
from vialflow.forecast import bent_trend, holt_winters
from vialflow.forecast.evaluation import forecast_after_cutoff
from vialflow.forecast.series import (
    build_demand_series,
    collect_in_month_order,
    build_forecast_manifest,
    build_timeline,
)
from vialflow.functions.features import FEATURE_HEADERS, supply_features
from vialflow.functions.nulls import known
from vialflow.functions.numbers import zero_if_null
from vialflow.functions.spike_rule import spike_threshold
from vialflow.geo.heat import heat_points
from vialflow.ingest.exports import require_valid_dates, cast_export
from vialflow.operators.parallelism import ensure_min_parallelism, run_concurrently
from vialflow.orders.location_ids import build_location_dimension, with_location_ids
from vialflow.schema import CSV_HEADERS, EXPORT_COLUMNS, NUMBER_COLUMNS, require_columns
from vialflow.sources.csv_files import normalize_column_names
from vialflow.sources.sinks import (
    publish,
    publish_by_medicine,
    publish_csv,
    publish_range_partitioned,
)
from vialflow.sources.workspace import materialize
from vialflow.spikes.detection import filter_orders_above_threshold

# CSV headers for the location ID and shelf-life prediction columns.
ID_HEADERS = {
    "rms_id": "RMS ID",
    "manufacturer_id": "Manufacturer ID",
    "distributor_id": "Distributor ID",
    "retailer_id": "Retailer ID",
}
PREDICTION_HEADERS = {
    "order_date": "Order Date",
    "expiry_date": "Expiry Date",
    PREDICTION_COL: "Predicted_Days_to_Expiry",
    "prediction_error": "Prediction_Error",
}


def publish_features(
    export: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the typed orders, with features and location IDs, to ``features`` and ``features_csv``.

    Invalid numbers and dates are cast to null, and null numbers are then filled with 0. With ``strict``, an
    invalid order or expiry date fails the job instead, before anything is written.
    """
    export = normalize_column_names(export)
    require_columns(export, EXPORT_COLUMNS, "the feature table")
    if strict:
        require_valid_dates(export)
    orders = export.select(*EXPORT_COLUMNS)
    typed_orders = cast_export(
        with_location_ids(
            orders, build_location_dimension(export, "export_id"), "export_id"
        )
    )
    enriched_orders = typed_orders.withColumns(supply_features()).fillna(
        0, subset=list(NUMBER_COLUMNS)
    )
    features = publish(enriched_orders, output_dir, "features")
    headers = {**CSV_HEADERS, **FEATURE_HEADERS, **ID_HEADERS}
    ordered_headers = {
        column: headers[column] for column in features.columns if column in headers
    }
    publish_csv(features, output_dir, "features_csv", ordered_headers)
    return features


def publish_history(orders: DataFrame, output_dir: str, cutoff: date) -> DataFrame:
    """Write each medicine's monthly demand up to ``cutoff`` to ``historical_demand``."""
    return publish_by_medicine(
        get_demand_history(orders, cutoff),
        output_dir,
        "historical_demand",
        "month_start",
    )


def publish_demand_forecast(
    orders: DataFrame, output_dir: str, date_column: str, as_of: date
) -> DataFrame:
    """Write one model per medicine to ``demand_models`` and their estimates to ``demand_forecast``.

    Demand is aggregated by the month of ``date_column``. Estimates end 365 days after ``as_of``.
    """
    require_columns(
        orders, ("medicine_name", "order_qty", date_column), "the demand forecast"
    )
    models = materialize(
        bent_trend.fit_on_shared_months(monthly_demand(orders, date_column))
    )
    estimates = bent_trend.estimates(models).filter(
        F.col("month_start") <= as_of + timedelta(days=365)
    )
    forecast, _ = run_concurrently(
        orders.sparkSession,
        lambda: publish_range_partitioned(
            estimates, output_dir, "demand_forecast", "month_start"
        ),
        lambda: publish_range_partitioned(models, output_dir, "demand_models"),
    )
    return forecast


def publish_spike_analysis(
    orders: DataFrame, output_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Write the Holt-Winters model, history, forecast and spike orders for each medicine with enough history.

    The tables are ``spike_models``, ``spike_history``, ``spike_forecast`` and ``spike_orders``.
    ``spike_manifest`` is written last and records each medicine's output paths or why it was skipped.
    Returns the union of the history and the forecast.
    """
    has_order_date = known("order_date")
    manifest = materialize(
        build_forecast_manifest(
            orders,
            threshold=spike_threshold(
                F.when(has_order_date, zero_if_null("order_qty"))
            ),
        )
    )
    spikes = materialize(
        filter_orders_above_threshold(
            orders.filter(has_order_date), manifest.filter("status = 'ready'")
        )
    )
    models = materialize(
        holt_winters.tune(
            _build_series_with_spikes(orders, spikes), try_flat_start=True
        )
    )
    predictions = holt_winters.forecast(models, horizon).withColumnRenamed(
        "forecast_qty", "model_qty"
    )
    history, forecast, *_ = run_concurrently(
        orders.sparkSession,
        lambda: publish_range_partitioned(
            _build_smoothed_history(models), output_dir, "spike_history", "month_start"
        ),
        lambda: publish_range_partitioned(
            predictions, output_dir, "spike_forecast", "month_start"
        ),
        lambda: publish_range_partitioned(
            models.select(*holt_winters.MODEL_COLUMN_TYPES, "sse"),
            output_dir,
            "spike_models",
        ),
        lambda: publish_by_medicine(
            spikes, output_dir, "spike_orders", "order_date", "row_id"
        ),
    )

    publish(
        with_spike_paths(manifest.drop("threshold"), output_dir),
        output_dir,
        "spike_manifest",
    )
    forecast_rows = forecast.drop("horizon").withColumn("kind", F.lit("forecast"))
    return history.unionByName(forecast_rows, allowMissingColumns=True)


def with_spike_paths(medicines: DataFrame, output_dir: str) -> DataFrame:
    """Add the spike table paths under ``output_dir`` to the manifest row of each fitted medicine."""
    tables = ("spike_models", "spike_history", "spike_forecast", "spike_orders")
    is_fitted = F.col("status") == "ready"
    return medicines.withColumns(
        {f"{name}_path": F.when(is_fitted, f"{output_dir}/{name}") for name in tables}
    )


def _build_series_with_spikes(orders: DataFrame, spikes: DataFrame) -> DataFrame:
    """Build the demand series that have enough orders to fit, including monthly spike order counts."""
    join_keys = ["medicine_name", "month_start"]
    spikes_per_month = monthly_demand(spikes).selectExpr(
        *join_keys, "order_count AS spike_orders"
    )
    monthly = range_partition_by_medicine(
        monthly_demand(orders).join(spikes_per_month, join_keys, "left").fillna(0)
    )
    series = build_demand_series(
        monthly,
        orders=F.sum("order_count"),
        spikes=collect_in_month_order("spike_orders"),
    )
    return series.filter(F.col("orders") >= MIN_ORDERS)


def _build_smoothed_history(models: DataFrame) -> DataFrame:
    return build_timeline(models, 0).selectExpr(
        "medicine_name",
        "month_start",
        "kind",
        "actual_qty",
        "spikes[step] AS spike_orders",
        "one_step[step] AS model_qty",
    )


def publish_expiry_predictions(
    orders: DataFrame, output_dir: str, **forest_settings
) -> DataFrame:
    """Train and save ``shelf_life_model``, and write ``expiry_predictions`` (also as CSV) and ``expiry_metrics``."""
    model = ShelfLifeModel.train(orders, **forest_settings)
    scored = model.predict(ensure_min_parallelism(labelled(orders))).select(
        "row_id",
        "order_date",
        "expiry_date",
        LABEL_COL,
        PREDICTION_COL,
        prediction_error().alias("prediction_error"),
    )
    predictions, _ = run_concurrently(
        orders.sparkSession,
        lambda: publish(scored, output_dir, "expiry_predictions"),
        lambda: model.save(output_dir),
    )
    publish_csv(predictions, output_dir, "expiry_predictions_csv", PREDICTION_HEADERS)
    publish(predictions.agg(*regression_metrics()), output_dir, "expiry_metrics")
    return predictions


def publish_heat_points(
    orders: DataFrame, cities: DataFrame, output_dir: str
) -> DataFrame:
    """Write two weighted points to ``heat_points`` for every order that can be geocoded."""
    return publish(heat_points(orders, cities), output_dir, "heat_points")


def publish_dashboard(orders: DataFrame, output_dir: str) -> DataFrame:
    """Write ``medicine_names``, ``order_history``, ``monthly_change`` and ``key_figures``."""
    demand = materialize(dashboard.aggregate_demand_with_undated(orders))
    history = dashboard.order_history(orders)
    changes = compute_demand_changes(demand.filter("month_start IS NOT NULL"))
    key_figures, *_ = run_concurrently(
        orders.sparkSession,
        lambda: publish_by_medicine(
            dashboard.key_figures(demand), output_dir, "key_figures"
        ),
        lambda: publish_by_medicine(
            dashboard.rank_medicine_names(demand), output_dir, "medicine_names"
        ),
        lambda: publish_by_medicine(
            history, output_dir, "order_history", "order_date", "row_id"
        ),
        lambda: publish_by_medicine(
            changes, output_dir, "monthly_change", "month_start"
        ),
    )
    return key_figures


def publish_dashboard_forecast(
    orders: DataFrame, output_dir: str, cutoff: date, months: int = 6
) -> DataFrame:
    """Forecast ``months`` months ahead as of ``cutoff`` and write it, with actuals, to ``dashboard_forecast``."""
    forecast = materialize(
        forecast_after_cutoff(monthly_demand(orders), cutoff, months).drop("margin")
    )
    return publish_by_medicine(
        forecast, output_dir, "dashboard_forecast", "month_start"
    )
