"""Incremental updates of the published history, dashboard and spike tables from revised orders.

Only medicines whose orders differ from the published order history are recomputed. Their rows then replace
the existing ones, table by table. A marker file flags the directory while the update is in progress; a run
that finds an in-progress marker treats the tables as inconsistent and rebuilds them all.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.demand.dashboard import order_history, rank_medicine_names
from vialflow.operators.lookup import Lookup
from vialflow.operators.parallelism import run_concurrently
from vialflow.plans import jobs
from vialflow.sources.files import is_write_complete, read_text_file, write_text_file
from vialflow.sources.sinks import publish_by_medicine
from vialflow.sources.workspace import materialize, resolve_output_dir

# Tables keyed by medicine, mapped to their sort columns within each medicine.
TABLES = {
    "historical_demand": ("month_start",),
    "key_figures": (),
    "order_history": ("order_date", "row_id"),
    "monthly_change": ("month_start",),
    "spike_models": (),
    "spike_history": ("month_start",),
    "spike_forecast": ("month_start",),
    "spike_orders": ("order_date", "row_id"),
    "spike_manifest": (),
}
NAMES_TABLE = "medicine_names"
IN_PROGRESS = "under way"


class PublishedAnalyses:
    """Manages the history, dashboard and spike tables in one output directory."""

    def __init__(self, spark: SparkSession, folder: str, cutoff: date):
        self.spark = spark
        self.folder = folder
        self.cutoff = cutoff
        self._note = f"{folder}/_REVISION"
        self._complete = f"complete to {cutoff}"

    def open_with(self, orders: DataFrame) -> None:
        """Publish all tables from ``orders`` if any is missing, a write was interrupted or the cutoff has changed."""
        all_tables_written = all(
            is_write_complete(self.spark, f"{self.folder}/{table}")
            for table in (*TABLES, NAMES_TABLE)
        )
        if not all_tables_written or read_text_file(self.spark, self._note) not in (
            None,
            self._complete,
        ):
            write_text_file(self.spark, self._note, IN_PROGRESS)
            self._analyse(orders, self.folder)
            write_text_file(self.spark, self._note, self._complete)

    def revise(self, orders: DataFrame) -> None:
        """Update the tables to reflect ``orders``. If no medicine's orders have changed, nothing is written."""
        changed_medicines = Lookup.of(
            compare_orders(self._read("order_history"), orders).filter(
                "status != 'unchanged'"
            )
        )
        if not changed_medicines.row_count:
            return
        staging_dir = resolve_output_dir(self.spark, None, "revised-medicines")
        join_keys = ["medicine_name"]
        self._analyse(
            materialize(
                changed_medicines.join(
                    order_history(orders), join_keys, ["row_id"], "inner"
                )
            ),
            staging_dir,
        )

        def replace_changed_rows(table: str) -> None:
            published = self._read(table)
            staged = self.spark.read.parquet(f"{staging_dir}/{table}")
            flagged = changed_medicines.renamed(*join_keys, "revision").join(
                published, join_keys, TABLES[table] or None
            )
            merged = (
                flagged.filter("revision IS NULL").drop("revision").unionByName(staged)
            )
            if table == "spike_manifest":
                merged = jobs.with_spike_paths(merged, self.folder)
            publish_by_medicine(materialize(merged), self.folder, table, *TABLES[table])

        write_text_file(self.spark, self._note, IN_PROGRESS)
        run_concurrently(
            self.spark, *(partial(replace_changed_rows, table) for table in TABLES)
        )
        publish_by_medicine(
            rank_medicine_names(self._read("key_figures")), self.folder, NAMES_TABLE
        )
        write_text_file(self.spark, self._note, self._complete)

    def summary(self) -> DataFrame:
        """Return each medicine's published total, historical and forecast-year quantities and spike order count."""
        metric_dfs = (
            self._read("key_figures").selectExpr(
                "medicine_name", "total_qty", "0L AS history_qty"
            ),
            self._read("historical_demand").selectExpr(
                "medicine_name", "total_qty AS history_qty"
            ),
            self._read("spike_history").select("medicine_name", "spike_orders"),
            self._read("spike_forecast").selectExpr(
                "medicine_name", "model_qty AS forecast_year_qty"
            ),
        )
        metrics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        return metrics.groupBy("medicine_name").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[1:])
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def _analyse(self, orders: DataFrame, folder: str) -> None:
        run_concurrently(
            self.spark,
            lambda: jobs.publish_history(orders, folder, self.cutoff),
            lambda: jobs.publish_dashboard(orders, folder),
            lambda: jobs.publish_spike_analysis(orders, folder),
        )


def compare_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each medicine's change ``status``: 'added', 'removed', 'changed' or 'unchanged'.

    Orders are compared by checksum (summed hashes of ID, date and quantity) to avoid shuffling order rows.
    """
    digest_sql = (
        "CAST(xxhash64(row_id, order_date, double(order_qty)) AS decimal(20, 0))"
    )
    signed_digests = [
        order_history(orders).selectExpr(
            "medicine_name", f"{sign} AS side", f"{sign} * {digest_sql} AS digest"
        )
        for sign, orders in ((-1, before), (1, after))
    ]
    status_sql = """CASE
        WHEN min(side) = 1 THEN 'added'
        WHEN max(side) = -1 THEN 'removed'
        WHEN sum(side) = 0 AND sum(digest) = 0 THEN 'unchanged'
        ELSE 'changed'
    END AS status"""
    return (
        signed_digests[0]
        .union(signed_digests[1])
        .groupBy("medicine_name")
        .agg(F.expr(status_sql))
    )
