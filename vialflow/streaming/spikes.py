"""Streaming spike detection for orders and order updates.

Both jobs store their state in tables and process each micro-batch as a whole. A stateful operator keyed by
medicine would send all of a medicine's rows through a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vialflow.defaults import MIN_ORDERS
from vialflow.functions.spike_rule import (
    is_spike,
    mean_and_stddev,
    moment_terms,
    threshold_from_stats,
)
from vialflow.operators.columns import compute_once
from vialflow.operators.lookup import Lookup
from vialflow.operators.running import with_running_totals
from vialflow.sources.stored_tables import AppendTable, KeyedTable
from vialflow.sources.workspace import materialize_with_metrics
from vialflow.spikes.detection import compute_order_thresholds, prepare_orders
from vialflow.streaming.base import StreamJob

_ORDER_SCHEMA = "row_id bigint, medicine_name string, order_qty bigint"


class SpikeAlerts(StreamJob):
    """Appends one row to ``spike_alerts`` per update above the threshold computed from ``stored_orders``."""

    def __init__(self, stream: DataFrame, output_dir: str, stored_orders: DataFrame):
        super().__init__(stream, output_dir)
        self.stored_orders = stored_orders
        schema = f"update_id bigint, {_ORDER_SCHEMA}, threshold double"
        self.alerts = AppendTable(self.spark, f"{output_dir}/spike_alerts", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        baseline_stats = compute_order_thresholds(self.stored_orders).filter(
            F.col("order_count") >= MIN_ORDERS
        )
        thresholds = Lookup.of(baseline_stats.select("medicine_name", "threshold"))

        def append_new_alerts(updates: DataFrame, _batch_id: int) -> None:
            with_thresholds = thresholds.join(
                updates.distinct(), ["medicine_name"], ["update_id"], how="inner"
            )
            spikes, id_range = materialize_with_metrics(
                with_thresholds.filter(is_spike("order_qty")),
                lowest=F.min("update_id"),
                highest=F.max("update_id"),
            )
            if id_range["lowest"] is not None:
                # Filter on update_id so the scan skips existing alerts outside this range.
                existing = self.result().filter(
                    F.col("update_id").between(id_range["lowest"], id_range["highest"])
                )
                self.alerts.append(spikes.join(existing, "update_id", "anti"))

        prepared_updates = prepare_orders(self.stream).select(
            "update_id", "row_id", "medicine_name", "order_qty"
        )
        return {
            "spike_alerts": prepared_updates.writeStream.foreachBatch(append_new_alerts)
        }

    def result(self) -> DataFrame:
        return self.alerts.read()


class RunningSpikes(StreamJob):
    """Appends orders to ``running_spikes`` if they exceed the threshold from their medicine's earlier orders.

    Files must arrive in ``received_at`` order; rows are sorted within each micro-batch. ``running_figures``
    stores each medicine's exact count, sum and sum of squares, so results do not depend on batch boundaries.
    It also tracks the medicine's latest order. An older order fails the job before the batch writes anything,
    since subsequent orders have already been evaluated without it.
    """

    def __init__(self, stream: DataFrame, output_dir: str):
        super().__init__(stream, output_dir)
        spike_schema = f"{_ORDER_SCHEMA}, earlier_orders bigint, threshold double"
        latest_field = "latest struct<received_at: timestamp_ntz, row_id: bigint>"
        state_schema = f"medicine_name string, n bigint, sum bigint, squares decimal(38, 0), {latest_field}"
        self.spikes = AppendTable(
            self.spark, f"{output_dir}/running_spikes", spike_schema
        )
        self.figures = KeyedTable(
            self.spark, f"{output_dir}/running_figures", state_schema, ["medicine_name"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        prepared_orders = prepare_orders(self.stream).select(
            "medicine_name", "received_at", "row_id", "order_qty"
        )
        return {
            "running_spikes": prepared_orders.writeStream.foreachBatch(self._take_in)
        }

    def result(self) -> DataFrame:
        return self.spikes.read()

    def _take_in(self, orders: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, versioning both tables by ``batch_id`` so a replay starts from the same state."""
        terms = moment_terms("order_qty")
        arrival_key = F.struct("received_at", "row_id")
        batch_stats = orders.groupBy("medicine_name").agg(
            *(F.sum(term).alias(name) for name, term in terms.items()),
            F.min(arrival_key).alias("earliest"),
            F.max(arrival_key).alias("latest"),
        )
        state = self.figures.read(batch_id).toDF(
            "medicine_name", *(f"stored_{name}" for name in (*terms, "latest"))
        )
        medicine_stats, metrics = materialize_with_metrics(
            batch_stats.join(state, "medicine_name", "left"),
            overtaken=F.expr(
                "min(if(earliest <= stored_latest, earliest.row_id, NULL))"
            ),
        )
        if metrics["overtaken"] is not None:
            raise ValueError(
                f"files arrived out of order: row_id {metrics['overtaken']} was received before orders of its medicine "
                "that have already been judged; start again in a new output folder"
            )

        initial_stats = medicine_stats.filter("stored_n IS NOT NULL").select(
            *state.drop("stored_latest").columns
        )
        self.spikes.append(
            _detect_running_spikes(orders, initial_stats), version=batch_id
        )
        total_exprs = (
            f"{name} + coalesce(stored_{name}, 0) AS {name}" for name in terms
        )
        self.figures.upsert(
            medicine_stats.selectExpr("medicine_name", *total_exprs, "latest"),
            version=batch_id,
        )


def _detect_running_spikes(orders: DataFrame, initial_stats: DataFrame) -> DataFrame:
    """Detect spikes using running totals seeded by ``initial_stats`` rows, whose null timestamps sort first."""
    seeded_orders = orders.unionByName(initial_stats, allowMissingColumns=True)
    increments = {
        name: F.coalesce(f"stored_{name}", term)
        for name, term in moment_terms("order_qty").items()
    }
    with_prior_totals = (
        with_running_totals(
            seeded_orders, ["medicine_name"], ["received_at", "row_id"], increments
        )
        .withColumns(
            {name: F.col(name) - increment for name, increment in increments.items()}
        )
        .filter(F.col("n") >= MIN_ORDERS)
    )
    return (
        compute_once(with_prior_totals, "moments", mean_and_stddev())
        .withColumn(
            "threshold",
            threshold_from_stats(F.col("moments.mean"), F.col("moments.deviation")),
        )
        .filter(is_spike("order_qty"))
        .withColumnRenamed("n", "earlier_orders")
    )
