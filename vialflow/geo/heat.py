"""Demand heat maps. Each order adds weight to its retailer's city and its distributor's city.

An order is included only if both cities can be geocoded: each is in the cities table and has both coordinates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.functions.coordinates import tile_x, tile_y
from vialflow.functions.numbers import zero_if_null, total
from vialflow.functions.text import or_missing
from vialflow.operators.lookup import Lookup
from vialflow.sources.workspace import materialize_with_metrics

HEAT_ROLES = {"retailer": "retailer_loc", "distributor": "distributor_loc"}
ZOOM_LEVELS = (3, 5, 7)


def geocode_points(
    df: DataFrame, cities: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return two rows per geocodable row, with ``keep_columns``, ``role``, ``city``, ``latitude`` and ``longitude``."""
    valid_cities = cities.dropna(subset=["latitude", "longitude"])
    city_lookup = Lookup.of(valid_cities.select("city", "latitude", "longitude"))
    geocoded, stack_args = df, []
    for role, location in HEAT_ROLES.items():
        geo_columns = location, f"{role}_latitude", f"{role}_longitude"
        spread_by = [*keep_columns, *HEAT_ROLES.values()]
        geocoded = city_lookup.renamed(*geo_columns).join(
            geocoded, [location], spread_by, how="inner", counted_on=df
        )
        stack_args.append(f"'{role}', {', '.join(geo_columns)}")
    return geocoded.selectExpr(
        *keep_columns,
        f"stack(2, {', '.join(stack_args)}) AS (role, city, latitude, longitude)",
    )


def heat_points(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each order's retailer and distributor points, weighted by order quantity."""
    weighted = orders.withColumn("weight", zero_if_null("order_qty"))
    points = geocode_points(weighted, cities, ["row_id", "weight"])
    return points.select("row_id", "role", "latitude", "longitude", "weight")


def aggregate_heat_by_location(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Sum weights per coordinate pair and add ``intensity``, the total weight normalized by the maximum."""
    lanes = orders.groupBy(*HEAT_ROLES.values()).agg(*_point_aggregates())
    locations, metrics = materialize_with_metrics(
        geocode_points(lanes, cities, ["points", "weight"])
        .groupBy("latitude", "longitude")
        .agg(
            F.sum("points").alias("point_count"),
            *(
                total("weight", F.col("role") == role).alias(f"{role}_weight")
                for role in HEAT_ROLES
            ),
            F.sum("weight").alias("total_weight"),
        ),
        heaviest=F.greatest(F.max("total_weight"), F.lit(0)),
    )
    return locations.withColumn(
        "intensity", F.try_divide("total_weight", F.lit(metrics["heaviest"]))
    )


def aggregate_heat_tiles(
    orders: DataFrame, cities: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate each medicine's points into web map tiles at each zoom level."""
    zoom = F.col("zoom")
    orders_with_medicine = orders.filter("medicine_name IS NOT NULL")
    return (
        geocode_points(
            orders_with_medicine, cities, ["row_id", "medicine_name", "order_qty"]
        )
        .groupBy("medicine_name", "latitude", "longitude")
        .agg(*_point_aggregates())
        .withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "medicine_name",
            zoom,
            tile_x(F.col("longitude"), zoom).alias("tile_x"),
            tile_y(F.col("latitude"), zoom).alias("tile_y"),
        )
        .agg(
            F.sum("points").alias("point_count"), F.sum("weight").alias("total_weight")
        )
    )


def _point_aggregates() -> list[Column]:
    return [F.count("*").alias("points"), total("order_qty").alias("weight")]


def find_unmapped_locations(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the locations that cannot be geocoded, with the reason, order count and total quantity."""
    role_columns = [
        F.col(location).alias(role) for role, location in HEAT_ROLES.items()
    ]
    location_demand = (
        orders.unpivot("order_qty", role_columns, "role", "city")
        .groupBy("role", "city")
        .agg(F.count("*").alias("order_count"), total("order_qty").alias("total_qty"))
    )
    has_coordinates = "isnotnull(nanvl(latitude, NULL)) AND isnotnull(nanvl(longitude, NULL)) AS placeable"
    reason = F.expr("""CASE
            WHEN city IS NULL THEN 'no_location'
            WHEN placeable IS NULL THEN 'not_listed'
            WHEN NOT placeable THEN 'no_coordinates'
        END AS reason""")
    return (
        Lookup.of(cities.selectExpr("city", has_coordinates))
        .join(location_demand, ["city"], spread_by=["role"])
        .select(
            "role",
            or_missing("city").alias("location_name"),
            reason,
            "order_count",
            "total_qty",
        )
        .filter("reason IS NOT NULL")
    )
