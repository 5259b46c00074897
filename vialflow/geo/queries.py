"""Geospatial queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vialflow.geo import heat
from vialflow.geo.lanes import compute_lane_flows
from vialflow.sources.tables import read_orders, read_table


def geo_heat_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heat map points by location, so the result is small enough to plot at any order volume."""
    return heat.aggregate_heat_by_location(
        read_orders(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def geo_heat_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each medicine's heat map weight into web map tiles at several zoom levels."""
    return heat.aggregate_heat_tiles(
        read_orders(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations that cannot be geocoded and the demand excluded from the map for each."""
    return heat.find_unmapped_locations(
        read_orders(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def supply_lane_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the routed quantity and distance for each city-to-city leg of the supply chain."""
    return compute_lane_flows(
        read_orders(spark, data_dir), read_table(spark, data_dir, "cities")
    )
