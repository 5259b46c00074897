"""Transform raw order entries into order records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.defaults import OVERSTOCK_THRESHOLD, UNDERSTOCK_THRESHOLD
from vialflow.functions import stages
from vialflow.functions.nulls import known
from vialflow.operators.lookup import Lookup
from vialflow.operators.parallelism import ensure_min_parallelism
from vialflow.schema import RECORD_COLUMNS

BATCH_KEY = ["medicine_name", "expiry_date"]


def with_seasonal_quantity(entries_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Add ``rounded_qty`` (floored to tens), the order month's ``factor``, and their truncated product ``order_qty``."""
    return _apply_seasonal_factors(
        Lookup.of(_factors_by_medicine(factors_df)).join(
            entries_df, ["medicine_name"], ["entry_id"]
        )
    )


def _factors_by_medicine(factors_df: DataFrame) -> DataFrame:
    monthly_factors = F.array(
        *(
            F.max(F.when(F.col("month_no") == month, F.col("factor")))
            for month in range(1, 13)
        )
    )
    return factors_df.groupBy("medicine_name").agg(monthly_factors.alias("factors"))


def _apply_seasonal_factors(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df.withColumn(
            "factor", F.expr("coalesce(factors[month(order_date) - 1], 1D)")
        )
        .drop("factors")
        .withColumn("rounded_qty", F.expr("base_qty - pmod(base_qty, 10)"))
        .withColumn("order_qty", F.expr("bigint(rounded_qty * factor)"))
    )


def with_batch_number(entries_df: DataFrame) -> DataFrame:
    """Add the first proposed ``batch_number`` per medicine and expiry date, along with its ``source_entry_id``."""
    return _build_batch_number_lookup(entries_df).join(
        entries_df, BATCH_KEY, ["entry_id"]
    )


def _build_batch_number_lookup(entries_df: DataFrame) -> Lookup:
    return Lookup.of(
        entries_df.filter(known(*BATCH_KEY, "batch_no"))
        .groupBy(*BATCH_KEY)
        .agg(
            _add_prefix("B-", F.min_by("batch_no", "entry_id")).alias("batch_number"),
            F.min("entry_id").alias("source_entry_id"),
        )
    )


def with_stage_columns(entries_df: DataFrame, as_of: date) -> DataFrame:
    """Add the stage-dependent record columns for the ``as_of`` date."""
    return entries_df.withColumns(
        {
            "stage_location": stages.stage_location(),
            "days_in_stage": stages.days_in_stage("stage_days", as_of),
            "days_to_expiry": stages.days_to_expiry(as_of),
            "distributor_stock": F.when(
                stages.is_at_stage("Dis"), F.col("counted_stock")
            ).otherwise(0),
            "sales_qty": F.when(stages.is_at_stage("Ret"), F.col("sold_qty")),
        }
    )


def derive_lifecycle(entries_df: DataFrame, as_of: date) -> DataFrame:
    """Derive each entry's lifecycle columns for the ``as_of`` date.

    For orders placed before ``as_of``, the sale date is at least one day after the order date.
    For orders placed on or after ``as_of``, it equals the order date.
    """
    adjusted_sale_date = F.greatest("sale_date", F.date_add("order_date", 1))
    sale_date = F.when(F.col("order_date") >= as_of, F.col("order_date"))
    sale_date = sale_date.when(known("order_date", "sale_date"), adjusted_sale_date)
    return with_stage_columns(entries_df, as_of).select(
        "entry_id",
        "stage_location",
        "days_in_stage",
        "days_to_expiry",
        "distributor_stock",
        "sales_qty",
        sale_date.alias("sale_date"),
    )


def classify_stock_levels(
    entries_df: DataFrame,
    factors_df: DataFrame,
    understock_below: int = UNDERSTOCK_THRESHOLD,
    overstock_above: int = OVERSTOCK_THRESHOLD,
) -> DataFrame:
    """Return distributor-stage entries with their total stock (counted plus ordered) and its stock status."""
    status = stages.stock_status(
        "counted_stock", "order_qty", understock_below, overstock_above
    )
    return with_seasonal_quantity(
        entries_df.filter("stage = 'Dis'"), factors_df
    ).select(
        "entry_id",
        "medicine_name",
        "distributor_loc",
        F.expr("order_qty + counted_stock").alias("total_stock"),
        status.alias("stock_status"),
    )


def build_records(
    entries_df: DataFrame, catalog_df: DataFrame, factors_df: DataFrame, as_of: date
) -> DataFrame:
    """Build the full order record for each entry, keyed by ``entry_id``."""
    medicines_df = catalog_df.select("medicine_name", "medicine_id", "description")
    medicine_lookup = Lookup.of(
        medicines_df.join(_factors_by_medicine(factors_df), "medicine_name", "full")
    )
    batched_df = _build_batch_number_lookup(entries_df).join(
        ensure_min_parallelism(entries_df),
        BATCH_KEY,
        ["entry_id"],
        counted_on=entries_df,
    )
    enriched_df = medicine_lookup.join(
        batched_df, ["medicine_name"], ["entry_id"], counted_on=entries_df
    )
    return (
        with_stage_columns(_apply_seasonal_factors(enriched_df), as_of)
        .withColumn("order_id", _add_prefix("O-", F.col("order_no")))
        .withColumn(
            "stock_status", stages.stock_status("distributor_stock", "order_qty")
        )
        .select("entry_id", *RECORD_COLUMNS)
    )


def _add_prefix(prefix: str, number: Column) -> Column:
    return F.concat(F.lit(prefix), number.cast("string"))
