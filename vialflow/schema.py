"""Schemas for the order record and the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Order record fields as (column name, CSV header, data type), in file order.
RECORD_FIELDS = (
    ("medicine_id", "Medicine ID", "string"),
    ("order_id", "Order ID", "string"),
    ("medicine_name", "Name", "string"),
    ("description", "Description", "string"),
    ("batch_number", "Batch Number", "string"),
    ("order_date", "Order Date", "date"),
    ("order_qty", "Quantity of Order", "bigint"),
    ("stage", "Current Stage", "string"),
    ("stage_location", "Current Stage Location", "string"),
    ("days_in_stage", "Days in Current Stage", "int"),
    ("expiry_date", "Expiry Date", "date"),
    ("days_to_expiry", "Days to Expiry", "int"),
    ("retailer_loc", "Retailer Location", "string"),
    ("distributor_loc", "Distributor Location", "string"),
    ("manufacturer_loc", "Manufacturer Location", "string"),
    ("rms_loc", "Raw Material Supplier Location", "string"),
    ("distributor_stock", "Stock at Distributor", "bigint"),
    ("stock_status", "Stock Status", "string"),
    ("sales_qty", "Sales Quantity", "bigint"),
    ("sale_date", "Sale Date", "date"),
)
RECORD_COLUMNS = tuple(column for column, _, _ in RECORD_FIELDS)
EXPORT_COLUMNS = ("export_id", *RECORD_COLUMNS)
CSV_HEADERS = {column: header for column, header, _ in RECORD_FIELDS}
NUMBER_COLUMNS = tuple(
    column for column, _, dtype in RECORD_FIELDS if dtype in ("int", "bigint")
)
DATE_COLUMNS = tuple(column for column, _, dtype in RECORD_FIELDS if dtype == "date")

# Supply chain stages, in order, mapped to their location columns.
STAGE_LOCATIONS = {
    "RMS": "rms_loc",
    "Man": "manufacturer_loc",
    "Dis": "distributor_loc",
    "Ret": "retailer_loc",
}
LOCATION_COLUMNS = (
    "stage_location",
    "retailer_loc",
    "distributor_loc",
    "manufacturer_loc",
    "rms_loc",
)

RECORD_SCHEMA = ", ".join(f"{column} {dtype}" for column, _, dtype in RECORD_FIELDS)
TEXT_RECORD_SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS)
# Numbers parsed from text may be fractional, so they are typed as double.
PARSED_RECORD_SCHEMA = ", ".join(
    f"{column} {'double' if column in NUMBER_COLUMNS else dtype}"
    for column, _, dtype in RECORD_FIELDS
)

TABLE_SCHEMAS = {
    "drug_orders": f"row_id bigint, {RECORD_SCHEMA}, received_at timestamp_ntz",
    "order_updates": f"update_id bigint, row_id bigint, {RECORD_SCHEMA}, changed_at timestamp_ntz",
    "order_exports": f"export_id bigint, {TEXT_RECORD_SCHEMA}",
    "order_csv_lines": "file_id bigint, line_no int, line_text string",
    "order_entries": (
        "entry_id bigint, order_no bigint, medicine_name string, order_date date, expiry_date date, "
        "base_qty bigint, stage string, stage_days int, retailer_loc string, distributor_loc string, "
        "manufacturer_loc string, rms_loc string, counted_stock bigint, sold_qty bigint, "
        "sale_date date, batch_no bigint"
    ),
    "medicines": "medicine_name string, medicine_id string, description string",
    "seasonal_factors": "medicine_name string, month_no int, factor double",
    "cities": "city string, latitude double, longitude double",
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns that a job requires."""


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any of ``columns``, listing all that are missing."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{purpose} needs the absent column(s): {', '.join(missing_columns)}"
        )


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the given order."""
    return [column for column in columns if column in df.columns]
