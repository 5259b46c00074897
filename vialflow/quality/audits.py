"""Data quality checks on stored orders: business rules, cross-record consistency and catalog integrity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.defaults import MAX_SHELF_LIFE, MIN_SHELF_LIFE
from vialflow.functions import stages
from vialflow.functions.features import shelf_life_days
from vialflow.functions.nulls import known
from vialflow.functions.numbers import total
from vialflow.operators.lookup import Lookup
from vialflow.schema import RECORD_COLUMNS


def find_rule_violations(orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per order and violated rule. If the stage is unknown, no other rule can be checked."""
    violations = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in _build_violation_conditions(as_of).items()
        )
    )
    rule_names = F.when(stages.is_known_stage(), violations).otherwise(
        F.lit(["unknown_stage"])
    )
    return orders.select("row_id", F.explode(rule_names).alias("rule_name")).filter(
        "rule_name IS NOT NULL"
    )


def _build_violation_conditions(as_of: date) -> dict[str, Column]:
    expected = {
        "stage_location": stages.stage_location(),
        "days_in_stage": stages.days_in_stage("days_in_stage", as_of),
        "days_to_expiry": stages.days_to_expiry(as_of),
        "stock_status": stages.stock_status("distributor_stock", "order_qty"),
    }
    return {
        **{
            column: ~F.col(column).eqNullSafe(value)
            for column, value in expected.items()
        },
        "stray_stock": F.expr("stage != 'Dis' AND distributor_stock != 0"),
        "stray_sales": F.expr("stage != 'Ret' AND sales_qty IS NOT NULL"),
        "sale_before_order": F.expr("sale_date < order_date"),
        "shelf_life": ~shelf_life_days().between(MIN_SHELF_LIFE, MAX_SHELF_LIFE),
    }


def find_batch_conflicts(orders: DataFrame) -> DataFrame:
    """Return the (medicine, expiry date) pairs that have more than one batch number."""
    batch_keys = ["medicine_name", "expiry_date"]
    return (
        orders.filter(known(*batch_keys, "batch_number"))
        .groupBy(*batch_keys, "batch_number")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("orders"))
        .groupBy(*batch_keys)
        .agg(
            F.min_by("batch_number", "first_row_id").alias("first_batch_number"),
            F.count("*").alias("batch_numbers"),
            F.sum("orders").alias("order_count"),
            (F.sum("orders") - F.min_by("orders", "first_row_id")).alias(
                "deviating_orders"
            ),
        )
        .filter("batch_numbers > 1")
    )


def find_duplicate_ids(orders: DataFrame) -> DataFrame:
    """Classify duplicate order IDs as 'resent' (identical records), 'reused' (different records) or 'both'.

    Records are compared by a SHA-256 hash truncated to 128 bits, which keeps long strings out of the shuffle.
    """
    record_hash = F.unhex(
        F.substring(F.sha2(F.to_json(F.struct(*RECORD_COLUMNS)), 256), 1, 32)
    ).alias("record")
    duplicate_type = F.expr(
        "CASE distinct_records WHEN 1 THEN 'resent' WHEN row_count THEN 'reused' ELSE 'both' END AS kind"
    )
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id", "order_qty", record_hash)
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_row_id"))
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_records"),
            F.min("first_row_id").alias("first_row_id"),
            total(F.expr("(copies - 1) * order_qty")).alias("surplus_qty"),
        )
        .filter("row_count > 1")
        .select(
            "order_id",
            "row_count",
            "distinct_records",
            "first_row_id",
            duplicate_type,
            "surplus_qty",
        )
    )


def find_catalog_mismatches(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the orders that do not match the catalog, each with its first failed check."""
    catalog_entries = catalog.selectExpr(
        "medicine_name",
        "medicine_id AS catalog_medicine_id",
        "description AS catalog_description",
    )
    mismatch_reason = F.expr("""CASE
            WHEN medicine_name IS NULL THEN 'no_name'
            WHEN catalog_medicine_id IS NULL THEN 'unknown_name'
            WHEN medicine_id IS DISTINCT FROM catalog_medicine_id THEN 'wrong_id'
            WHEN description IS DISTINCT FROM catalog_description THEN 'wrong_description'
        END""")
    return (
        Lookup.of(catalog_entries)
        .join(orders, ["medicine_name"], spread_by=["row_id"])
        .select(
            "row_id",
            "medicine_name",
            "medicine_id",
            "catalog_medicine_id",
            mismatch_reason.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )
