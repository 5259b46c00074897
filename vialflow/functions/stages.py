"""Business rules based on an order's stage, used both to build order records and to audit them."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialflow.defaults import OVERSTOCK_THRESHOLD, UNDERSTOCK_THRESHOLD
from vialflow.schema import STAGE_LOCATIONS


def is_at_stage(stage: str) -> Column:
    """Return whether the order's stage equals ``stage``; never null."""
    return F.col("stage").eqNullSafe(stage)


def is_known_stage() -> Column:
    """Return whether the order has a valid supply-chain stage; never null."""
    return F.coalesce(F.col("stage").isin(*STAGE_LOCATIONS), F.lit(False))


def is_in_distributor_stock() -> Column:
    """Return whether the order is at the distributor stage with positive stock."""
    return F.expr("stage = 'Dis' AND distributor_stock > 0")


def stage_location() -> Column:
    """Return the city of the order's current stage, or null for an unknown stage."""
    cases = " ".join(
        f"WHEN '{stage}' THEN {column}" for stage, column in STAGE_LOCATIONS.items()
    )
    return F.expr(f"CASE stage {cases} END")


def days_in_stage(reported_days_col: str, as_of: date) -> Column:
    """Return the order's age in days at the raw-material supplier stage, and the reported days otherwise."""
    return F.when(is_at_stage("RMS"), F.datediff(F.lit(as_of), "order_date")).otherwise(
        F.col(reported_days_col)
    )


def days_to_expiry(as_of: date) -> Column:
    """Return the days from ``as_of`` to expiry; negative if expired, null for raw material (no expiry yet)."""
    return F.when(~is_at_stage("RMS"), F.datediff("expiry_date", F.lit(as_of)))


def stock_status(
    stock_col: str,
    quantity_col: str,
    understock_threshold: int = UNDERSTOCK_THRESHOLD,
    overstock_threshold: int = OVERSTOCK_THRESHOLD,
) -> Column:
    """Classify distributor stock plus order quantity as Understock, Overstock or Optimal; null at other stages."""
    units = F.when(
        is_at_stage("Dis"), F.col(stock_col).cast("double") + F.col(quantity_col)
    )
    return (
        F.when(units < understock_threshold, "Understock")
        .when(units > overstock_threshold, "Overstock")
        .when(units.isNotNull(), "Optimal")
    )
