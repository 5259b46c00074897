"""City-to-city legs of the supply chain."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.functions.coordinates import great_circle_km
from vialflow.functions.nulls import known
from vialflow.functions.numbers import total
from vialflow.operators.lookup import Lookup
from vialflow.schema import STAGE_LOCATIONS


def compute_lane_flows(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the order count, total quantity and distance for each city pair between consecutive stages."""
    legs = [
        f"'{stage}-{next_stage}', {location}, {next_location}"
        for (stage, location), (next_stage, next_location) in pairwise(
            STAGE_LOCATIONS.items()
        )
    ]
    flows = (
        orders.selectExpr(
            "order_qty",
            f"stack({len(legs)}, {', '.join(legs)}) AS (leg, from_loc, to_loc)",
        )
        .filter(known("from_loc", "to_loc"))
        .groupBy("leg", "from_loc", "to_loc")
        .agg(F.count("*").alias("order_count"), total("order_qty").alias("total_qty"))
    )
    city_lookup = Lookup.of(cities.select("city", "latitude", "longitude"))
    geocoded = city_lookup.renamed("from_loc", "from_lat", "from_lon").join(
        flows, ["from_loc"], ["to_loc"]
    )
    geocoded = city_lookup.renamed("to_loc", "to_lat", "to_lon").join(
        geocoded, ["to_loc"], ["from_loc"]
    )
    distance = great_circle_km(
        *map(F.col, ("from_lat", "from_lon", "to_lat", "to_lon"))
    )
    return geocoded.select(*flows.columns, distance.alias("distance_km"))
