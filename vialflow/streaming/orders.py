"""Streaming jobs for order features, demand and heatmaps, and for stage positions from order updates.

The aggregations have no watermark, so late orders are never dropped. State grows with the number of
groups, such as medicines times months, rather than with the number of orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vialflow.demand.monthly import filter_dated_orders, monthly_demand
from vialflow.functions.features import supply_features
from vialflow.functions.numbers import total
from vialflow.functions.text import MISSING
from vialflow.geo.heat import geocode_points
from vialflow.orders.versions import VersionedTotals
from vialflow.sources.stored_tables import KeyedTable
from vialflow.streaming.base import StreamJob

ALLOWED_LATENESS_DAYS = 7
HEATMAP_WINDOW = "7 days"

_MONTH_KEY = ["medicine_name", "month_start"]
_MONTH_SCHEMA = "medicine_name string, month_start date"


class OrderFeatures(StreamJob):
    """Appends each order's supply-chain features to ``order_features``."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"order_features": self._append_to(self._features(), "order_features")}

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._features().schema).parquet(
            f"{self.output_dir}/order_features"
        )

    def _features(self) -> DataFrame:
        features = supply_features()
        return self.stream.withColumns(features).select("row_id", *features)


class MonthlyDemand(StreamJob):
    """Upserts changed monthly totals into ``monthly_demand``."""

    def __init__(self, stream: DataFrame, output_dir: str):
        super().__init__(stream, output_dir)
        schema = f"{_MONTH_SCHEMA}, total_qty bigint, order_count bigint"
        self.demand = KeyedTable(
            self.spark, f"{output_dir}/monthly_demand", schema, _MONTH_KEY
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "monthly_demand": self._upsert_into(
                monthly_demand(self.stream), self.demand
            )
        }

    def result(self) -> DataFrame:
        return self.demand.read()


class MonthClose(StreamJob):
    """Upserts separate on-time and late totals into ``month_close`` and appends late orders to ``late_orders``.

    Lateness is based on the order's ``received_at``, so it does not depend on processing time.
    """

    def __init__(self, stream: DataFrame, output_dir: str):
        super().__init__(stream, output_dir)
        totals_schema = "closed_orders bigint, closed_qty bigint, late_orders bigint, late_qty bigint"
        schema = f"{_MONTH_SCHEMA}, {totals_schema}"
        self.months = KeyedTable(
            self.spark, f"{output_dir}/month_close", schema, _MONTH_KEY
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        orders = filter_dated_orders(self.stream)
        is_late = (
            F.datediff(F.to_date("received_at"), F.last_day("order_date"))
            > ALLOWED_LATENESS_DAYS
        )
        monthly_totals = orders.groupBy(*_MONTH_KEY).agg(
            F.count_if(~is_late).alias("closed_orders"),
            total("order_qty", ~is_late).alias("closed_qty"),
            F.count_if(is_late).alias("late_orders"),
            total("order_qty", is_late).alias("late_qty"),
        )
        return {
            "month_close": self._upsert_into(monthly_totals, self.months),
            "late_orders": self._append_to(orders.filter(is_late), "late_orders"),
        }

    def result(self) -> DataFrame:
        return self.months.read()


class RollingHeatmap(StreamJob):
    """Upserts each city's total weight into ``moving_heat``, using seven-day windows that slide by one day."""

    def __init__(self, stream: DataFrame, output_dir: str, cities: DataFrame):
        super().__init__(stream, output_dir)
        self.cities = cities
        location_schema = "city string, latitude double, longitude double"
        schema = f"window_start date, {location_schema}, point_count bigint, total_weight bigint"
        self.windows = KeyedTable(
            self.spark, f"{output_dir}/moving_heat", schema, ["window_start", "city"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        window_totals = (
            geocode_points(
                self.stream, self.cities, ["row_id", "received_at", "order_qty"]
            )
            .groupBy(
                F.window("received_at", HEATMAP_WINDOW, "1 day"),
                "city",
                "latitude",
                "longitude",
            )
            .agg(
                F.count("*").alias("point_count"),
                total("order_qty").alias("total_weight"),
            )
            .withColumn("window_start", F.to_date("window.start"))
        )
        return {"moving_heat": self._upsert_into(window_totals, self.windows)}

    def result(self) -> DataFrame:
        return self.windows.read()


class StagePositions(StreamJob):
    """Maintains counts by stage and city in ``stage_positions``, using each updated order's latest version."""

    def __init__(self, stream: DataFrame, output_dir: str):
        super().__init__(stream, output_dir)
        group_key_types = {"stage": "string", "stage_location": "string"}
        self.positions = VersionedTotals(
            self.spark, output_dir, "stage_positions", group_key_types
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        versions = self.stream.select(*self.positions.counted.schema.names).fillna(
            MISSING
        )
        return {
            "stage_positions": versions.writeStream.foreachBatch(
                lambda batch, _: self.positions.apply(batch)
            )
        }

    def result(self) -> DataFrame:
        return self.positions.totals.read()
