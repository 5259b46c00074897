"""Ingestion queries over a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialflow.defaults import AS_OF
from vialflow.ingest import exports
from vialflow.ingest.csv_orders import (
    OrderLoader,
    build_header_report,
    build_rejection_report,
)
from vialflow.operators.parallelism import ensure_min_parallelism
from vialflow.sources.csv_files import read_csv_lines, read_export
from vialflow.sources.sinks import publish
from vialflow.sources.tables import table_path
from vialflow.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def csv_order_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load order CSV files into one typed table, quarantining invalid lines and files.

    ``csv_path`` is a directory of CSV files to load instead of the ``order_csv_lines`` table in ``data_dir``.
    Reruns with the same ``output_dir`` read only new or modified files.
    """
    loader = OrderLoader(spark, resolve_output_dir(spark, output_dir, "csv-orders"))
    loaded_files = loader.files.read() if loader.files.exists() else None
    loader.load(
        read_csv_lines(
            spark, csv_path or table_path(data_dir, "order_csv_lines"), loaded_files
        )
    )
    return loader.orders.read()


def csv_header_check(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Validate each CSV header before loading, reporting missing columns and whether the file can be loaded."""
    return build_header_report(
        read_csv_lines(spark, csv_path or table_path(data_dir, "order_csv_lines"))
    )


def csv_quarantine_report(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Count the CSV lines that would be quarantined, by file and reason, without loading anything."""
    return build_rejection_report(
        read_csv_lines(spark, csv_path or table_path(data_dir, "order_csv_lines"))
    )


def order_book_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_path: str | None = None,
    received_on: date = AS_OF,
) -> DataFrame:
    """Import an export as the order book in ``output_dir``, which analysis queries can then use as ``data_dir``.

    Also writes an ``import_changes`` table that counts the values that were rounded or became null.
    """
    export = read_export(spark, export_path or table_path(data_dir, "order_exports"))
    orders = exports.to_order_schema(ensure_min_parallelism(export), received_on)
    target_dir = resolve_output_dir(spark, output_dir, "order-book")
    for column, change, count in publish(
        exports.import_changes(export), target_dir, "import_changes"
    ).collect():
        log.warning("%d value(s) of %s are %s", count, column, change.replace("_", " "))
    return publish(orders, target_dir, "drug_orders.parquet")


def export_parse_report(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> DataFrame:
    """Report how many values in each numeric and date column of an export fail to parse and become null."""
    return exports.build_parse_report(
        read_export(spark, export_path or table_path(data_dir, "order_exports"))
    )


def strict_date_rejects(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> DataFrame:
    """List the order and expiry dates that would fail a strict load (``feature_table_job`` with ``strict``)."""
    return exports.find_invalid_dates(
        read_export(spark, export_path or table_path(data_dir, "order_exports"))
    )
