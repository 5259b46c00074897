"""Entry points for running the streaming jobs on a data directory.

Each job processes the available files and returns its output table; a rerun with the same ``output_dir``
processes only new files. Set ``every`` to a trigger interval such as '1 minute' to keep the job running.
``files_per_batch`` limits the number of files per micro-batch; 0 processes the whole backlog at once.
"""

from pyspark.sql import DataFrame, SparkSession

from vialflow.sources.tables import read_orders, read_table, stream_table
from vialflow.sources.workspace import resolve_output_dir
from vialflow.streaming.orders import (
    MonthClose,
    MonthlyDemand,
    RollingHeatmap,
    OrderFeatures,
    StagePositions,
)
from vialflow.streaming.spikes import RunningSpikes, SpikeAlerts


def stream_order_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Add the nine supply-chain features to orders as they arrive."""
    orders = stream_table(spark, data_dir, "drug_orders", files_per_batch)
    return OrderFeatures(
        orders, resolve_output_dir(spark, output_dir, "live-features")
    ).run(every)


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update each medicine's monthly demand as orders arrive, including all late orders."""
    orders = stream_table(spark, data_dir, "drug_orders", files_per_batch)
    return MonthlyDemand(
        orders, resolve_output_dir(spark, output_dir, "live-demand")
    ).run(every)


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Close each month's demand a week after month end, and record late orders separately as corrections."""
    orders = stream_table(spark, data_dir, "drug_orders", files_per_batch)
    return MonthClose(orders, resolve_output_dir(spark, output_dir, "live-close")).run(
        every
    )


def stream_geo_heat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain a rolling seven-day heatmap of received orders per city and day."""
    orders = stream_table(spark, data_dir, "drug_orders", files_per_batch)
    cities = read_table(spark, data_dir, "cities")
    return RollingHeatmap(
        orders, resolve_output_dir(spark, output_dir, "live-heat"), cities
    ).run(every)


def stream_stage_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain counts of updated orders by current stage and city, handling out-of-order versions."""
    updates = stream_table(spark, data_dir, "order_updates", files_per_batch)
    return StagePositions(
        updates, resolve_output_dir(spark, output_dir, "live-positions")
    ).run(every)


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Alert once on each incoming order version that exceeds the threshold computed from historical orders."""
    updates = stream_table(spark, data_dir, "order_updates", files_per_batch)
    history = read_orders(spark, data_dir)
    return SpikeAlerts(
        updates, resolve_output_dir(spark, output_dir, "live-alerts"), history
    ).run(every)


def stream_running_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Flag spikes as orders arrive, comparing each order only with earlier orders for the same medicine."""
    orders = stream_table(spark, data_dir, "drug_orders", files_per_batch)
    return RunningSpikes(
        orders, resolve_output_dir(spark, output_dir, "live-spikes")
    ).run(every)
