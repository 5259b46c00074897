"""Row-level features derived from a single order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialflow.defaults import CRITICAL_STOCK
from vialflow.functions.numbers import zero_if_null, safe_divide

# Maps each supply-chain feature to its CSV header.
FEATURE_HEADERS = {
    "order_shortfall": "Order Shortfall",
    "expiry_risk_score": "Expiry Risk Score",
    "turnover_ratio": "Turn Over Ratio",
    "supply_chain_velocity": "Supply Chain Velocity",
    "stage_transition_time": "Stage Transition Time",
    "time_to_critical": "Time to Critical",
    "predicted_expiry_waste": "Predicted Expiry Waste",
    "anomaly_score": "Anomaly Score",
    "lead_time": "Lead Time",
}


def days_to_sale() -> Column:
    """Return the days from order date to sale date; negative if the sale precedes the order."""
    return F.datediff("sale_date", "order_date")


def lead_time() -> Column:
    """Return the days from order date to sale date, or 0 if negative or null."""
    return F.greatest(days_to_sale(), F.lit(0))


def shelf_life_days() -> Column:
    """Return the days from order date to expiry date."""
    return F.datediff("expiry_date", "order_date")


def turnover_ratio() -> Column:
    """Return the ratio of units sold to units ordered."""
    return safe_divide("sales_qty", "order_qty")


def expiry_risk_score() -> Column:
    """Return the units per day the distributor must ship to clear its stock before expiry."""
    return safe_divide("distributor_stock", "days_to_expiry")


def supply_features(critical_stock: int = CRITICAL_STOCK) -> dict[str, Column]:
    """Return the nine supply-chain feature expressions keyed by name. Null results default to 0."""
    quantity = F.col("order_qty")
    stock = F.col("distributor_stock")
    return {
        "order_shortfall": zero_if_null(quantity - zero_if_null(stock)),
        "expiry_risk_score": zero_if_null(expiry_risk_score()),
        "turnover_ratio": zero_if_null(turnover_ratio()),
        "supply_chain_velocity": zero_if_null(days_to_sale()),
        "stage_transition_time": zero_if_null("days_in_stage"),
        "time_to_critical": zero_if_null(
            F.when(stock > critical_stock, stock - critical_stock)
        ),
        "predicted_expiry_waste": zero_if_null(
            safe_divide("days_to_expiry", "sales_qty") * quantity
        ),
        "anomaly_score": zero_if_null(F.abs(stock - quantity)),
        "lead_time": lead_time(),
    }
