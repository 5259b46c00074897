"""Spike queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vialflow.demand.monthly import monthly_demand
from vialflow.sources.tables import read_orders, read_table
from vialflow.spikes import detection
from vialflow.spikes.baseline import compute_spike_free_baselines


def order_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the orders whose quantity is far above their medicine's usual order size."""
    return detection.detect_order_spikes(read_orders(spark, data_dir))


def monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a medicine's demand is far above its usual monthly level."""
    return detection.detect_monthly_spikes(monthly_demand(read_orders(spark, data_dir)))


def retail_city_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly demand spikes per medicine and retail city, with the city's coordinates."""
    return detection.detect_city_monthly_spikes(
        read_orders(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def season_adjusted_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify order spikes as seasonal, unexplained, or hidden by seasonality."""
    factors = read_table(spark, data_dir, "seasonal_factors")
    return detection.classify_seasonal_spikes(read_orders(spark, data_dir), factors)


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each medicine's baseline order size, removing spikes iteratively as large ones mask smaller ones."""
    return compute_spike_free_baselines(read_orders(spark, data_dir))
