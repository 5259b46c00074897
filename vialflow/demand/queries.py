"""Demand queries over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.defaults import FEATURED_MEDICINES
from vialflow.demand import dashboard, monthly, seasons
from vialflow.demand.monthly import monthly_demand
from vialflow.functions.months import month_start
from vialflow.orders.versions import VersionedTotals
from vialflow.sources.tables import read_orders, read_table
from vialflow.sources.workspace import resolve_output_dir


def monthly_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medicine's monthly demand and its change from the previous month with orders."""
    return monthly.compute_demand_changes(monthly_demand(read_orders(spark, data_dir)))


def calendar_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each medicine's gap-filled monthly series with month-over-month and year-over-year changes."""
    return monthly.compute_calendar_changes(
        monthly_demand(read_orders(spark, data_dir))
    )


def calendar_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, stock and sales across all medicines by month, including months with no orders."""
    return monthly.compute_monthly_totals(read_orders(spark, data_dir))


def expiry_month_demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense matrix of ordered quantity by expiry month and medicine, in long format."""
    return monthly.build_demand_matrix(
        monthly_demand(read_orders(spark, data_dir), "expiry_date")
    )


def medicine_demand_pivot(
    spark: SparkSession,
    data_dir: str,
    medicines: Sequence[str] = FEATURED_MEDICINES,
    date_column: str = "order_date",
) -> DataFrame:
    """Pivot monthly demand to one column per listed medicine and one for all others."""
    return monthly.pivot_demand(read_orders(spark, data_dir), medicines, date_column)


def top_medicines_by_month(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank the top medicines by demand in each month, with their share of the monthly total."""
    return monthly.rank_top_medicines(
        monthly_demand(read_orders(spark, data_dir)), limit
    )


def monthly_demand_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order updates to the stored monthly demand and return the totals before and after."""
    orders, updates = (
        read_table(spark, data_dir, name).withColumn(
            "month_start", month_start("order_date")
        )
        for name in ("drug_orders", "order_updates")
    )
    target_dir = resolve_output_dir(spark, output_dir, "monthly-demand")
    key_schema = {"medicine_name": "string", "month_start": "date"}
    demand = VersionedTotals(spark, target_dir, "monthly_demand", key_schema)
    demand.open_with(orders)
    demand.apply(updates, originals=orders)
    return monthly.compare_totals(demand.totals.read(before=1), demand.totals.read())


def medicine_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the medicines with orders, with sort positions and filename-safe names, flagging name collisions."""
    return dashboard.build_medicine_directory(read_orders(spark, data_dir))


def medicine_order_history(
    spark: SparkSession, data_dir: str, medicine: str = FEATURED_MEDICINES[0]
) -> DataFrame:
    """Return the order history for one medicine."""
    medicine_orders = read_orders(spark, data_dir).filter(
        F.col("medicine_name") == medicine
    )
    return dashboard.order_history(medicine_orders).drop("medicine_name")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medicine's KPIs as labelled, formatted text for reports."""
    return dashboard.build_kpi_cards(
        dashboard.aggregate_demand_with_undated(read_orders(spark, data_dir))
    )


def seasonal_factor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed seasonal factor with the observed uplift in order size."""
    factors = read_table(spark, data_dir, "seasonal_factors")
    return seasons.compute_observed_factors(read_orders(spark, data_dir), factors)


def demand_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster medicines by seasonal demand profile so that similar medicines can be planned together."""
    return seasons.cluster_profiles(
        seasons.build_yearly_profiles(read_orders(spark, data_dir))
    )
