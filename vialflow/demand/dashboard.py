"""Tables for the per-medicine dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.functions.months import month_start
from vialflow.functions.numbers import zero_if_null, total
from vialflow.functions.text import (
    month_text,
    safe_name,
    title_label,
    whole_number_text,
)
from vialflow.operators.lookup import Lookup
from vialflow.operators.running import with_row_number


def aggregate_demand_with_undated(orders: DataFrame) -> DataFrame:
    """Aggregate ``total_qty`` by medicine and month, grouping undated orders under a null month."""
    named_orders = orders.filter("medicine_name IS NOT NULL")
    grouped = named_orders.groupBy(
        "medicine_name", month_start("order_date").alias("month_start")
    )
    return grouped.agg(total("order_qty").alias("total_qty"))


def key_figures(demand: DataFrame) -> DataFrame:
    """Compute total, average monthly and peak monthly demand per medicine from ``aggregate_demand_with_undated``."""
    return _summarize_demand(demand).selectExpr(
        "medicine_name",
        "total_qty",
        "active_months",
        "try_divide(dated_qty, active_months) AS avg_monthly_qty",
        "peak_monthly_qty",
        "peak_month",
    )


def build_kpi_cards(demand: DataFrame) -> DataFrame:
    """Format each medicine's three KPIs as labelled text, given the output of ``aggregate_demand_with_undated``."""

    def build_card(
        metric: str, value_expr: str, month_expr: str = "date(NULL)"
    ) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            title_label(F.lit(metric)).alias("metric_label"),
            whole_number_text(F.expr(value_expr)).alias("value_text"),
            month_text(F.expr(month_expr)).alias("month_text"),
        )

    cards = F.array(
        build_card("total_quantity_ordered", "total_qty"),
        # Use decimal division so that floating-point error cannot affect how exact .5 values are rounded.
        build_card(
            "average_monthly_demand",
            "try_divide(CAST(dated_qty AS decimal(25, 6)), active_months)",
        ),
        build_card("peak_monthly_demand", "peak_monthly_qty", "peak_month"),
    )
    return _summarize_demand(demand).select("medicine_name", F.inline(cards))


def _summarize_demand(demand: DataFrame) -> DataFrame:
    dated_filter = "FILTER (WHERE month_start IS NOT NULL)"
    return demand.groupBy("medicine_name").agg(
        F.sum("total_qty").alias("total_qty"),
        F.count("month_start").cast("int").alias("active_months"),
        F.expr(f"sum(total_qty) {dated_filter} AS dated_qty"),
        F.expr(f"max(total_qty) {dated_filter} AS peak_monthly_qty"),
        F.expr(
            f"max_by(month_start, (total_qty, -unix_date(month_start))) {dated_filter} AS peak_month"
        ),
    )


def order_history(orders: DataFrame) -> DataFrame:
    """Return the date and quantity of each order with a non-null medicine name."""
    named_orders = orders.filter("medicine_name IS NOT NULL")
    return named_orders.select(
        "medicine_name",
        "row_id",
        "order_date",
        zero_if_null("order_qty").alias("order_qty"),
    )


def rank_medicine_names(df: DataFrame) -> DataFrame:
    """Return the distinct medicine names in ``df`` with their ``sort_position`` in Unicode code point order."""
    names = df.filter("medicine_name IS NOT NULL").select("medicine_name").distinct()
    return with_row_number(names, [], ["medicine_name"], "sort_position")


def build_medicine_directory(df: DataFrame) -> DataFrame:
    """Add filename-safe names to the output of ``rank_medicine_names`` and flag any that collide."""
    names = rank_medicine_names(df).withColumn("safe_name", safe_name("medicine_name"))
    collisions = Lookup.of(names.groupBy("safe_name").count().filter("count > 1"))
    joined = collisions.join(names, ["safe_name"], spread_by=["medicine_name"])
    return joined.select(*names.columns, F.isnotnull("count").alias("safe_name_shared"))
