"""Dashboard view for one medicine. The published tables are sorted by medicine name, which enables data skipping."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vialflow.sources.files import is_write_complete

log = logging.getLogger(__name__)

VIEW_SCHEMA = (
    "section string, item string, item_date date, qty double, forecast_qty double"
)
_MONTH_EXPRS = (
    "date_format(month_start, 'yyyy-MM') AS item",
    "month_start AS item_date",
)
_METRICS_SQL = ", ".join(
    f"'{name}', double({name})"
    for name in ("total_qty", "avg_monthly_qty", "peak_monthly_qty")
)
# Maps each section to its published table and select expressions.
SECTIONS = {
    "orders": (
        "order_history",
        ("string(row_id) AS item", "order_date AS item_date", "order_qty AS qty"),
    ),
    "forecast": (
        "dashboard_forecast",
        (*_MONTH_EXPRS, "actual_qty AS qty", "forecast_qty"),
    ),
    "spike_change": ("monthly_change", (*_MONTH_EXPRS, "spike_change AS qty")),
    "key_figures": ("key_figures", (f"stack(3, {_METRICS_SQL}) AS (item, qty)",)),
}


def build_medicine_view(
    spark: SparkSession, published_dir: str, medicine: str
) -> DataFrame:
    """Union the rows of all sections for ``medicine``, logging a warning for each missing or empty section."""
    schema = StructType.fromDDL(VIEW_SCHEMA)
    section_dfs = [spark.range(0).select().to(schema)]
    for section, (table, select_exprs) in SECTIONS.items():
        path = f"{published_dir}/{table}"
        medicine_df = (
            spark.read.parquet(path).filter(F.col("medicine_name") == medicine)
            if is_write_complete(spark, path)
            else None
        )
        if medicine_df is None or medicine_df.isEmpty():
            log.warning(
                "%s has nothing for the section '%s' of %r",
                published_dir,
                section,
                medicine,
            )
        else:
            section_dfs.append(
                medicine_df.selectExpr(f"'{section}' AS section", *select_exprs).to(
                    schema
                )
            )
    return reduce(DataFrame.union, section_dfs)
