"""Entry points for running the stock and flow queries on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialflow.defaults import AS_OF, CRITICAL_STOCK
from vialflow.sources.tables import read_orders
from vialflow.supply import flow, stock


def medicine_supply_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise shortfall, turnover, lead time, expected waste and maximum anomaly score per medicine and year."""
    return flow.build_scorecard(read_orders(spark, data_dir))


def distributor_stock_summary(
    spark: SparkSession, data_dir: str, critical_stock: int = CRITICAL_STOCK
) -> DataFrame:
    """Summarise orders by stock status for each medicine and distributor city."""
    return stock.summarise_stock_status(read_orders(spark, data_dir), critical_stock)


def expiry_risk_ranking(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """List the unexpired orders with the highest expiry risk score at each distributor city."""
    return stock.rank_orders_by_expiry_risk(read_orders(spark, data_dir), limit)


def expiring_stock_bands(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bucket each medicine's distributor stock by days to expiry."""
    return stock.bucket_stock_by_days_to_expiry(read_orders(spark, data_dir), as_of)


def expiry_waste_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project how much of each batch in distributor stock will expire unsold at last year's sales rate."""
    return stock.projected_waste(read_orders(spark, data_dir), as_of)


def stock_cover(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Project each medicine's stockout month from its unexpired stock and 12-month demand forecast."""
    return stock.project_stock_coverage(read_orders(spark, data_dir), as_of)


def batch_stage_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each batch for a recall: its quantity at each stage and the retail cities that hold it."""
    return flow.summarize_batches_by_stage(read_orders(spark, data_dir))


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order dwell times per stage and city to identify bottlenecks."""
    return flow.compute_dwell_times(read_orders(spark, data_dir))


def lane_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-sale lead times for each distributor-to-retailer lane."""
    return flow.compute_lead_times_by_lane(read_orders(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each medicine's p50, p90 and p99 lead time."""
    return flow.estimate_lead_time_percentiles(read_orders(spark, data_dir))


def approx_distinct_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct batches and medicines each retail city ordered, per year and over all years."""
    return flow.estimate_distinct_batches_and_medicines(read_orders(spark, data_dir))
