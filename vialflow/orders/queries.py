"""Order record queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialflow.defaults import AS_OF, OVERSTOCK_THRESHOLD, UNDERSTOCK_THRESHOLD
from vialflow.orders import entries
from vialflow.orders.location_ids import LocationRegistry, build_location_dimension
from vialflow.orders.medicine_ids import build_medicine_dimension
from vialflow.orders.versions import OrderStore
from vialflow.schema import CSV_HEADERS
from vialflow.sources.sinks import publish, publish_csv
from vialflow.sources.tables import read_orders, read_table
from vialflow.sources.workspace import resolve_output_dir


def seasonal_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor each entry's quantity to a multiple of ten and apply the medicine's factor for the order month."""
    entries_df = read_table(spark, data_dir, "order_entries")
    adjusted_df = entries.with_seasonal_quantity(
        entries_df, read_table(spark, data_dir, "seasonal_factors")
    )
    return adjusted_df.select("entry_id", "rounded_qty", "factor", "order_qty")


def distributor_stock_status(
    spark: SparkSession,
    data_dir: str,
    understock_below: int = UNDERSTOCK_THRESHOLD,
    overstock_above: int = OVERSTOCK_THRESHOLD,
) -> DataFrame:
    """Classify each distributor-stage order entry as understock, optimal or overstock."""
    entries_df = read_table(spark, data_dir, "order_entries")
    factors_df = read_table(spark, data_dir, "seasonal_factors")
    return entries.classify_stock_levels(
        entries_df, factors_df, understock_below, overstock_above
    )


def order_lifecycle_columns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Derive each order entry's lifecycle columns for the ``as_of`` date."""
    return entries.derive_lifecycle(read_table(spark, data_dir, "order_entries"), as_of)


def batch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first proposed batch number to all entries with the same medicine and expiry date."""
    batched_df = entries.with_batch_number(read_table(spark, data_dir, "order_entries"))
    return batched_df.select(
        "entry_id", "medicine_name", "expiry_date", "batch_number", "source_entry_id"
    )


def order_record_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build full order records from order entries and publish them as a table and as CSV."""
    output_path = resolve_output_dir(spark, output_dir, "order-records")
    records_df = entries.build_records(
        read_table(spark, data_dir, "order_entries"),
        read_table(spark, data_dir, "medicines"),
        read_table(spark, data_dir, "seasonal_factors"),
        as_of,
    )
    published_df = publish(records_df, output_path, "order_records")
    publish_csv(published_df, output_path, "order_records_csv", CSV_HEADERS)
    return published_df


def medicine_id_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign medicine IDs in order of first appearance to seed a catalog."""
    return build_medicine_dimension(read_table(spark, data_dir, "order_entries"))


def location_id_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to supplier, manufacturer, distributor and retailer locations in order of first appearance."""
    return build_location_dimension(read_orders(spark, data_dir), "row_id").selectExpr(
        "location_id",
        "role",
        "location_name",
        "first_seen AS first_row_id",
        "order_count",
    )


def location_ids_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new locations from order updates to the persisted dimension, preserving existing IDs."""
    registry = LocationRegistry(
        spark, resolve_output_dir(spark, output_dir, "location-ids")
    )
    registry.register(read_orders(spark, data_dir), "row_id")
    registry.register(read_table(spark, data_dir, "order_updates"), "update_id")
    return registry.table.read()


def order_updates_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated orders into the persisted order table, keeping the latest version of each."""
    store = OrderStore(spark, resolve_output_dir(spark, output_dir, "order-book"))
    store.open_with(read_orders(spark, data_dir))
    store.merge(read_table(spark, data_dir, "order_updates"))
    return store.read()
