"""Audit queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialflow.defaults import AS_OF
from vialflow.quality import audits
from vialflow.sources.tables import read_orders, read_table


def order_rule_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find stored orders that violate the stage, stock, expiry or sale rules."""
    return audits.find_rule_violations(read_orders(spark, data_dir), as_of)


def batch_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting batch numbers for the same medicine and expiry date."""
    return audits.find_batch_conflicts(read_orders(spark, data_dir))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate order IDs as resent or reused, and measure the excess demand from resent orders."""
    return audits.find_duplicate_ids(read_orders(spark, data_dir))


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose medicine is not in the catalog, or whose medicine ID or description does not match it."""
    return audits.find_catalog_mismatches(
        read_orders(spark, data_dir), read_table(spark, data_dir, "medicines")
    )
