"""Assign location IDs for each supply chain role, in order of first appearance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.operators.lookup import Lookup
from vialflow.operators.parallelism import ensure_min_parallelism
from vialflow.operators.running import with_row_number
from vialflow.sources.stored_tables import AppendTable

# Maps each role to its (location column, output ID column).
LOCATION_ROLES = {
    "RMS": ("rms_loc", "rms_id"),
    "MAN": ("manufacturer_loc", "manufacturer_id"),
    "DIS": ("distributor_loc", "distributor_id"),
    "RET": ("retailer_loc", "retailer_id"),
}


def build_location_dimension(orders_df: DataFrame, sequence_col: str) -> DataFrame:
    """Return one row per role and location (including null), numbered in order of minimum ``sequence_col``."""
    numbered_df = _assign_location_numbers(
        _aggregate_locations(orders_df, sequence_col)
    )
    return numbered_df.withColumn("location_id", F.concat_ws("-", "role", "number"))


def with_location_ids(
    orders_df: DataFrame, dimension_df: DataFrame, key_col: str
) -> DataFrame:
    """Join the four location IDs onto orders keyed by ``key_col``, placing each right after its location column."""
    id_lookup = Lookup.of(dimension_df.select("role", "location_name", "location_id"))
    joined_df = ensure_min_parallelism(orders_df)
    columns = list(orders_df.columns)
    for role, (location_col, id_col) in LOCATION_ROLES.items():
        role_lookup = id_lookup.part("role", role).renamed(location_col, id_col)
        joined_df = role_lookup.join(
            joined_df,
            [location_col],
            spread_by=[key_col],
            match_nulls=True,
            counted_on=orders_df,
        )
        columns.insert(columns.index(location_col) + 1, id_col)
    return joined_df.select(*columns)


class LocationRegistry:
    """A persisted, append-only location dimension. Assigned IDs never change."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "location_id string, role string, location_name string, is_new boolean"
        self.table = AppendTable(spark, f"{output_dir}/location_ids", schema)

    def register(self, orders_df: DataFrame, sequence_col: str) -> None:
        """Append unregistered locations. Those added after the initial load are flagged ``is_new``."""
        existing_df = self.table.read()
        join_condition = F.expr(
            "seen.role = known.role AND seen.location_name <=> known.location_name"
        )
        new_locations_df = (
            _aggregate_locations(orders_df, sequence_col)
            .alias("seen")
            .join(existing_df.alias("known"), join_condition, "anti")
        )
        id_offsets_df = existing_df.groupBy("role").agg(F.count("*").alias("taken"))
        self.table.append(
            _assign_location_numbers(new_locations_df)
            .join(F.broadcast(id_offsets_df), "role", "left")
            .withColumn(
                "location_id",
                F.expr("concat_ws('-', role, number + coalesce(taken, 0))"),
            )
            .withColumn("is_new", F.lit(self.table.exists()))
        )


def _aggregate_locations(orders_df: DataFrame, sequence_col: str) -> DataFrame:
    role_cols = [
        F.col(location_col).alias(role)
        for role, (location_col, _) in LOCATION_ROLES.items()
    ]
    return (
        orders_df.unpivot(sequence_col, role_cols, "role", "location_name")
        .groupBy("role", "location_name")
        .agg(F.min(sequence_col).alias("first_seen"), F.count("*").alias("order_count"))
    )


def _assign_location_numbers(locations_df: DataFrame) -> DataFrame:
    return with_row_number(locations_df, ["role"], ["first_seen"], "number")
