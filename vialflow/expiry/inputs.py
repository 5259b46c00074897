"""Label and feature definitions for the shelf-life model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.functions.features import (
    days_to_sale,
    shelf_life_days,
    supply_features,
    turnover_ratio,
)
from vialflow.functions.nulls import known
from vialflow.functions.numbers import zero_if_null
from vialflow.operators.medians import exact_medians
from vialflow.schema import require_columns

LABEL_COL = "shelf_life_days"

# Maps each numeric feature to its source columns in the orders table.
NUMERIC_FEATURES = {
    "days_in_stage": {"days_in_stage"},
    "order_qty": {"order_qty"},
    "distributor_stock": {"distributor_stock"},
    "lead_time": {"order_date", "sale_date"},
    "expiry_risk_score": {"distributor_stock", "days_to_expiry"},
    "anomaly_score": {"distributor_stock", "order_qty"},
    "turnover_ratio": {"sales_qty", "order_qty"},
    "supply_chain_velocity": {"order_date", "sale_date"},
    "stage_transition_time": {"days_in_stage"},
    "time_to_critical": {"distributor_stock"},
    "stock_turnover_rate": {"sales_qty", "distributor_stock"},
    "time_since_sale": {"order_date", "sale_date"},
}


def require_label_columns(orders: DataFrame) -> None:
    """Raise if either date column needed for the label is missing."""
    require_columns(orders, ("order_date", "expiry_date"), "the shelf-life model")


def with_label(orders: DataFrame) -> DataFrame:
    """Add the label (days from order to expiry), null if either date is null or its column is missing."""
    has_dates = {"order_date", "expiry_date"} <= set(orders.columns)
    return orders.withColumn(
        LABEL_COL, shelf_life_days() if has_dates else F.lit(None).cast("int")
    )


def labelled(orders: DataFrame) -> DataFrame:
    """Filter to orders with both an order date and an expiry date, and add the label."""
    require_label_columns(orders)
    return with_label(orders.filter(known("order_date", "expiry_date")))


def is_held_out() -> Column:
    """Return the holdout predicate: every fifth day of the month, so duplicate orders stay in the same split."""
    return F.dayofmonth("order_date") % 5 == 0


def numeric_features(orders: DataFrame) -> dict[str, Column]:
    """Return the numeric features whose source columns are in ``orders``. Only ``time_since_sale`` can be null."""
    exprs = {
        **supply_features(),
        **{
            name: zero_if_null(name)
            for name in ("days_in_stage", "order_qty", "distributor_stock")
        },
        # Retailers hold no distributor stock, so their rate is about 1e9 times their sales.
        "stock_turnover_rate": F.try_divide(
            zero_if_null("sales_qty"), zero_if_null("distributor_stock") + 1e-9
        ),
        "time_since_sale": days_to_sale(),
    }
    available = set(orders.columns)
    return {
        name: exprs[name].cast("double")
        for name, required in NUMERIC_FEATURES.items()
        if required <= available
    }


def select_raw_features(orders: DataFrame) -> DataFrame:
    """Select ``row_id`` and the five features taken directly from each record, without imputing nulls."""
    features = {
        **{
            name: F.col(name)
            for name in ("order_qty", "days_in_stage", "distributor_stock")
        },
        "time_since_sale": days_to_sale(),
        "turnover_ratio": turnover_ratio(),
    }
    return orders.select(
        "row_id",
        *(value.cast("double").alias(name) for name, value in features.items())
    )


def build_training_table(orders: DataFrame) -> DataFrame:
    """Return the label and numeric features of each labelled order. The imputation median uses all orders."""
    features = numeric_features(orders)
    medians = exact_medians(orders.withColumns(features), ["time_since_sale"])
    training_df = (
        labelled(orders).withColumns(features).select("row_id", LABEL_COL, *features)
    )
    return training_df.fillna({"time_since_sale": 0.0, **medians})
