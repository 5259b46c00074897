"""Entry points that run the publishing jobs on a data directory. Output defaults to the shared directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vialflow.defaults import AS_OF, CUTOFF, FEATURED_MEDICINES, HORIZON
from vialflow.expiry.forest import FEATURE_SUBSET_STRATEGY
from vialflow.functions.features import FEATURE_HEADERS
from vialflow.ingest.exports import cast_export
from vialflow.operators.parallelism import run_concurrently
from vialflow.orders.versions import OrderStore
from vialflow.plans import jobs
from vialflow.plans.medicine_view import build_medicine_view
from vialflow.plans.refresh import refresh
from vialflow.plans.revision import PublishedAnalyses, compare_orders
from vialflow.schema import require_columns
from vialflow.sources.csv_files import read_cities, read_export
from vialflow.sources.tables import read_orders, read_table, table_path
from vialflow.sources.workspace import resolve_output_dir

# Required columns for each analysis.
ANALYSIS_COLUMNS = {
    "history": ("medicine_name", "order_date", "order_qty"),
    "forecast": ("medicine_name", "order_qty"),
    "spikes": ("row_id", "medicine_name", "order_date", "order_qty"),
    "expiry": ("row_id", "order_date", "expiry_date"),
    "heat": ("row_id", "retailer_loc", "distributor_loc", "order_qty"),
    "dashboard": ("row_id", "medicine_name", "order_date", "order_qty"),
}


def feature_table_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the feature table from a raw order export: typed values, nine features and four location IDs.

    ``export_path`` points to CSV files or a table to read instead of the data directory's export.
    """
    export = read_export(spark, export_path or table_path(data_dir, "order_exports"))
    features = jobs.publish_features(
        export, resolve_output_dir(spark, output_dir, "features"), strict
    )
    return features.select("export_id", *FEATURE_HEADERS, *jobs.ID_HEADERS)


def historical_demand_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Publish every medicine's monthly demand history up to a cutoff date."""
    target_dir = resolve_output_dir(spark, output_dir, "history")
    return jobs.publish_history(read_orders(spark, data_dir), target_dir, cutoff).drop(
        "order_count"
    )


def demand_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_column: str = "expiry_date",
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit trend and yearly seasonality to each medicine's monthly quantity; publish estimates and intervals."""
    target_dir = resolve_output_dir(spark, output_dir, "forecast")
    return jobs.publish_demand_forecast(
        read_orders(spark, data_dir), target_dir, date_column, as_of
    )


def spike_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Publish each medicine's history, order spikes and Holt-Winters forecast, with models and a manifest."""
    target_dir = resolve_output_dir(spark, output_dir, "spikes")
    return jobs.publish_spike_analysis(
        read_orders(spark, data_dir), target_dir, horizon
    )


def expiry_prediction_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inputs_per_split: str = FEATURE_SUBSET_STRATEGY,
    memory_mb: int = 0,
) -> DataFrame:
    """Train and save the shelf-life random forest, and publish each order's predicted days to expiry and error.

    ``inputs_per_split`` sets how many features are considered at each split. ``memory_mb`` is the per-task memory
    budget for split statistics; 0 derives it from executor memory.
    """
    orders = read_orders(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir, "expiry")
    return jobs.publish_expiry_predictions(
        orders, target_dir, inputs_per_split=inputs_per_split, memory_mb=memory_mb
    )


def geo_heat_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities_path: str | None = None,
) -> DataFrame:
    """Publish weighted heat map points at each order's retailer and distributor coordinates.

    ``cities_path`` points to a CSV file or a table to read instead of the data directory's city list.
    """
    cities = read_cities(spark, cities_path or table_path(data_dir, "cities"))
    target_dir = resolve_output_dir(spark, output_dir, "heat")
    return jobs.publish_heat_points(read_orders(spark, data_dir), cities, target_dir)


def dashboard_tables_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard tables and return each medicine's total, average and peak monthly demand."""
    return jobs.publish_dashboard(
        read_orders(spark, data_dir), resolve_output_dir(spark, output_dir, "dashboard")
    )


def medicine_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    medicine: str = FEATURED_MEDICINES[0],
    published_dir: str | None = None,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return one medicine's orders, six-month forecast, monthly change and key metrics from the published tables.

    If ``published_dir`` is omitted, the tables for all medicines are first published to ``output_dir``.
    """
    if published_dir is None:
        orders = read_orders(spark, data_dir)
        published_dir = resolve_output_dir(spark, output_dir, "dashboard")
        run_concurrently(
            spark,
            partial(jobs.publish_dashboard, orders, published_dir),
            partial(jobs.publish_dashboard_forecast, orders, published_dir, cutoff),
        )
    return build_medicine_view(spark, published_dir, medicine)


def feature_csv_analysis_job(
    spark: SparkSession,
    data_dir: str,
    analysis: str = "history",
    features_path: str | None = None,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    date_column: str = "expiry_date",
    horizon: int = HORIZON,
    inputs_per_split: str = FEATURE_SUBSET_STRATEGY,
    cities_path: str | None = None,
) -> DataFrame:
    """Run one analysis (history, forecast, spikes, expiry, heat or dashboard) directly on the feature CSV.

    ``features_path`` points to the CSV files or table written by ``feature_table_job``. If omitted, they are first
    built from the data directory's export. The remaining options match those of the individual jobs.
    """
    if analysis not in ANALYSIS_COLUMNS:
        raise ValueError(
            f"analysis must be one of {', '.join(ANALYSIS_COLUMNS)}, not {analysis!r}"
        )
    if features_path is None:
        features_dir = resolve_output_dir(spark, None, "features")
        feature_table_job(spark, data_dir, features_dir)
        features_path = f"{features_dir}/features_csv"
    orders = cast_export(read_export(spark, features_path)).withColumnRenamed(
        "export_id", "row_id"
    )
    require_columns(orders, ANALYSIS_COLUMNS[analysis], f"the {analysis} analysis")

    target_dir, cities_path = resolve_output_dir(
        spark, output_dir, analysis
    ), cities_path or table_path(data_dir, "cities")
    analyses = {
        "history": lambda: jobs.publish_history(orders, target_dir, cutoff),
        "forecast": lambda: jobs.publish_demand_forecast(
            orders, target_dir, date_column, as_of
        ),
        "spikes": lambda: jobs.publish_spike_analysis(orders, target_dir, horizon),
        "expiry": lambda: jobs.publish_expiry_predictions(
            orders, target_dir, inputs_per_split=inputs_per_split
        ),
        "heat": lambda: jobs.publish_heat_points(
            orders, read_cities(spark, cities_path), target_dir
        ),
        "dashboard": lambda: jobs.publish_dashboard(orders, target_dir),
    }
    return analyses[analysis]()


def revised_orders_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Apply order updates to the published history, dashboard and spike tables, refitting only affected medicines.

    Returns each medicine's change status and its published metrics after the update.
    """
    original_orders = read_orders(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir, "revised")
    order_store = OrderStore(spark, target_dir)
    analyses = PublishedAnalyses(spark, target_dir, cutoff)
    order_store.open_with(original_orders)
    analyses.open_with(order_store.read())
    order_store.merge(read_table(spark, data_dir, "order_updates"))
    analyses.revise(order_store.read())
    return compare_orders(original_orders, order_store.read()).join(
        analyses.summary(), "medicine_name", "left"
    )


def full_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    cutoff: date = CUTOFF,
    export_path: str | None = None,
    cities_path: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the raw export. Rerunning with the same ``output_dir`` resumes the previous run."""
    return refresh(
        spark,
        export_path or table_path(data_dir, "order_exports"),
        cities_path or table_path(data_dir, "cities"),
        resolve_output_dir(spark, output_dir, "refresh"),
        as_of,
        cutoff,
    )
