"""Apply versioned order updates incrementally to persisted tables.

Each version fully replaces the order with the same ``row_id``. The latest ``changed_at`` takes precedence,
with ties broken by the highest ``update_id``. Tables track each order's current version, so merges are
idempotent and handle out-of-order updates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.functions.nulls import known
from vialflow.functions.numbers import total
from vialflow.operators.lookup import Lookup
from vialflow.operators.ranking import top_per_group
from vialflow.schema import RECORD_COLUMNS, RECORD_SCHEMA
from vialflow.sources.stored_tables import KeyedTable, RangePartitionedTable
from vialflow.sources.workspace import materialize_with_metrics

_VERSION_SCHEMA = "row_id bigint, update_id bigint, changed_at timestamp_ntz"


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each ``row_id``."""
    newest_first = [F.desc("changed_at"), F.desc("update_id")]
    return top_per_group(updates_df, ["row_id"], newest_first, 1, "recency").drop(
        "recency"
    )


def get_newer_versions(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest updates that supersede ``existing_df``, with the existing row, if any, as ``replaced``."""
    # An outer join would shuffle all existing rows. Semi-join first, since a small set of updates can be broadcast.
    matched_df = existing_df.join(
        updates_df.select("row_id").distinct(), "row_id", "semi"
    )
    replaced_df = matched_df.select(
        "row_id", F.struct(*existing_df.columns).alias("replaced")
    )
    return (
        get_latest_updates(updates_df)
        .join(replaced_df, "row_id", "left")
        .filter("""replaced.update_id IS NULL
            OR (changed_at, update_id) > (replaced.changed_at, replaced.update_id)""")
    )


class OrderStore:
    """A persisted table holding the latest version of each order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"{_VERSION_SCHEMA}, {RECORD_SCHEMA}, change_kind string"
        self.table = RangePartitionedTable(
            spark, f"{output_dir}/orders", schema, "row_id"
        )

    def open_with(self, orders_df: DataFrame) -> None:
        """Initialize the table with ``orders_df`` if it does not exist yet."""
        if not self.table.exists():
            null_version_cols = {"update_id": F.lit(None), "changed_at": F.lit(None)}
            self.table.upsert(
                orders_df.withColumns(
                    {**null_version_cols, "change_kind": F.lit("unchanged")}
                )
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert versions newer than the stored ones, reading and writing only the affected ID ranges."""
        existing_df = self.table.read(near=updates_df).select(
            "row_id", "update_id", "changed_at", "change_kind"
        )
        change_kind = F.expr(
            "if(replaced.change_kind IN ('unchanged', 'updated'), 'updated', 'inserted')"
        )
        changes_df, metrics = materialize_with_metrics(
            get_newer_versions(updates_df, existing_df), rows=F.count("*")
        )
        if metrics["rows"]:
            self.table.upsert(changes_df.withColumn("change_kind", change_kind))

    def read(self) -> DataFrame:
        """Return all orders with their ``last_update_id`` and their ``change_kind`` relative to the initial load."""
        last_update_id = F.col("update_id").alias("last_update_id")
        return self.table.read().select(
            "row_id", *RECORD_COLUMNS, last_update_id, "change_kind"
        )


class VersionedTotals:
    """Persisted ``order_count`` and ``total_qty`` per group, updated incrementally as orders change or switch groups.

    ``groups`` maps grouping columns to their data types. Orders with a null in any of them are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        table_name: str,
        groups: Mapping[str, str],
    ):
        self.groups = list(groups)
        group_schema = ", ".join(
            f"{column} {data_type}" for column, data_type in groups.items()
        )
        self.totals = KeyedTable(
            spark,
            f"{output_dir}/{table_name}",
            f"{group_schema}, order_count bigint, total_qty bigint",
            self.groups,
        )
        self.counted = RangePartitionedTable(
            spark,
            f"{output_dir}/{table_name}_counted",
            f"{_VERSION_SCHEMA}, {group_schema}, order_qty bigint",
            "row_id",
        )

    def open_with(self, originals: DataFrame) -> None:
        """Initialize the totals table from the original orders if it does not exist yet."""
        if not self.totals.exists():
            self.totals.replace(self._summed(self._weighted(originals, 1)))

    def apply(self, updates_df: DataFrame, originals: DataFrame | None = None) -> None:
        """Add newer versions to the totals and retract the ones they replace, writing only the affected groups.

        ``originals`` are the orders used to initialize the table, if any.
        """
        # Totals are committed last, so order versions recorded by an attempt that failed earlier are ignored.
        version = self.totals.next_version()
        newer_df = get_newer_versions(
            updates_df.select(*self.counted.schema.names),
            self.counted.read(version, near=updates_df),
        )
        changes_df, metrics = materialize_with_metrics(newer_df, rows=F.count("*"))
        if not metrics["rows"]:
            return

        retractions_df = changes_df.select("replaced.*")
        if originals is not None:
            first_update_lookup = Lookup.of(
                changes_df.filter("replaced IS NULL").select("row_id")
            )
            replaced_originals_df = first_update_lookup.join(
                originals, ["row_id"], spread_by=None, how="inner"
            )
            retractions_df = retractions_df.unionByName(
                replaced_originals_df, allowMissingColumns=True
            )
        deltas_df = self._summed(
            self._weighted(changes_df, 1).union(self._weighted(retractions_df, -1))
        )
        existing_totals_df = self.totals.read().toDF(
            *self.groups, "stored_count", "stored_qty"
        )
        updated_totals_df = deltas_df.join(
            existing_totals_df, self.groups, "left"
        ).selectExpr(
            *self.groups,
            "order_count + coalesce(stored_count, 0) AS order_count",
            "total_qty + coalesce(stored_qty, 0) AS total_qty",
        )
        self.counted.upsert(changes_df, version=version)
        self.totals.upsert(
            updated_totals_df, removed=F.col("order_count") == 0, version=version
        )

    def _weighted(self, orders_df: DataFrame, sign: int) -> DataFrame:
        valid_df = orders_df.filter(known(*self.groups))
        return valid_df.selectExpr(
            *self.groups, f"{sign} AS orders", f"{sign} * order_qty AS units"
        )

    def _summed(self, weighted_df: DataFrame) -> DataFrame:
        agg_exprs = total("orders").alias("order_count"), total("units").alias(
            "total_qty"
        )
        return weighted_df.groupBy(*self.groups).agg(*agg_exprs)
