"""Demand seasonality: seasonal factors, yearly profiles and profile clustering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialflow.defaults import MIN_MONTHS, MIN_ORDERS
from vialflow.demand.monthly import filter_dated_orders
from vialflow.functions.months import months_apart
from vialflow.functions.numbers import total
from vialflow.sources.workspace import materialize

NUM_CLUSTERS = 4
# Clustering has converged when at most this fraction of medicines would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

Centroids = Mapping[int, Sequence[float]]


def compute_observed_factors(orders: DataFrame, factors: DataFrame) -> DataFrame:
    """Compare each listed seasonal factor with the observed factor.

    The observed factor is the month's mean order size divided by the mean for months with no listed factor.
    """
    monthly_totals = (
        filter_dated_orders(orders)
        .groupBy("medicine_name", F.month("order_date").alias("month_no"))
        .agg(F.count("*").alias("orders"), total("order_qty").alias("units"))
    )
    is_unlisted = F.isnull("factor")
    window = Window.partitionBy("medicine_name")
    base_units, base_orders = (
        F.sum(F.when(is_unlisted, F.col(name))).over(window)
        for name in ("units", "orders")
    )
    return (
        factors.join(monthly_totals, ["medicine_name", "month_no"], "full")
        .withColumns(
            {
                "avg_qty": F.expr("units / orders"),
                "base_avg_qty": base_units / base_orders,
            }
        )
        .filter(~is_unlisted)
        .selectExpr(
            "medicine_name",
            "month_no",
            "factor AS listed_factor",
            "coalesce(orders, 0) AS order_count",
            "avg_qty",
            "base_avg_qty",
            "try_divide(avg_qty, base_avg_qty) AS observed_factor",
        )
    )


def build_yearly_profiles(orders: DataFrame) -> DataFrame:
    """Return the peak month and ``profile`` (January-December demand shares) of each medicine with enough history."""
    sum_exprs = ", ".join(
        f"coalesce(sum(if(month_no = {month}, order_qty, 0)), 0)"
        for month in range(1, 13)
    )
    return (
        filter_dated_orders(orders)
        .withColumn("month_no", F.month("order_date"))
        .groupBy("medicine_name")
        .agg(
            F.count("*").alias("orders"),
            (months_apart(F.min("order_date"), F.max("order_date")) + 1).alias(
                "months"
            ),
            total("order_qty").alias("units"),
            F.expr(f"array({sum_exprs}) AS by_month"),
        )
        .filter(f"orders >= {MIN_ORDERS} AND months >= {MIN_MONTHS} AND units > 0")
        .selectExpr(
            "medicine_name",
            "int(array_position(by_month, array_max(by_month))) AS peak_month_no",
            "transform(by_month, qty -> qty / units) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Cluster profiles with k-means and return each profile's cluster and distance to its centroid.

    Clusters are initialized by peak-demand quarter, so the result is deterministic, unlike with random
    initialization. Iterations never increase the k-means cost, so it is never worse than grouping by quarter.
    """
    profiles = materialize(profiles)
    assigned = profiles.withColumn(
        "cluster_id", F.expr("int((peak_month_no - 1) div 3)")
    )
    centroids, _ = _compute_centroids(assigned.withColumn("moved", F.lit(False)))
    while centroids:
        nearest_id = _nearest_cluster_id(_reseed_empty_cluster(profiles, centroids))
        updated = assigned.withColumns(
            {"earlier_id": F.col("cluster_id"), "cluster_id": nearest_id}
        )
        new_centroids, change_rate = _compute_centroids(
            updated.withColumn("moved", F.expr("cluster_id != earlier_id"))
        )
        if change_rate <= CONVERGENCE_TOLERANCE and len(new_centroids) <= len(
            centroids
        ):
            break
        assigned = profiles.withColumn("cluster_id", nearest_id)
        centroids = new_centroids
    distance = F.sqrt(F.get(_squared_distances(centroids), "cluster_id"))
    return assigned.select(
        "medicine_name", "peak_month_no", "cluster_id", distance.alias("distance")
    )


def _compute_centroids(assigned: DataFrame) -> tuple[Centroids, float]:
    mean_exprs = ", ".join(f"avg(profile[{i}])" for i in range(12))
    aggs = F.expr(f"array({mean_exprs}) AS centre"), F.count("*").alias("size")
    clusters = (
        assigned.groupBy("cluster_id")
        .agg(*aggs, F.count_if("moved").alias("moved"))
        .collect()
    )
    change_rate = sum(row.moved for row in clusters) / max(
        sum(row.size for row in clusters), 1
    )
    return {row.cluster_id: row.centre for row in clusters}, change_rate


def _reseed_empty_cluster(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster with the profile farthest from its nearest centroid, unless all match a centroid."""
    empty_ids = [
        cluster_id for cluster_id in range(NUM_CLUSTERS) if cluster_id not in centroids
    ]
    if not empty_ids:
        return centroids
    candidates = profiles.withColumn(
        "gap", F.array_min(_squared_distances(centroids))
    ).filter("gap > 1e-12")
    farthest = candidates.orderBy(F.desc("gap"), "medicine_name").first()
    return {**centroids, empty_ids[0]: farthest.profile} if farthest else centroids


def _squared_distances(centroids: Centroids) -> Column:
    def build_distance_expr(cluster_id: int) -> str:
        if cluster_id not in centroids:
            return "double('inf')"
        centroid_literals = ", ".join(f"{share!r}D" for share in centroids[cluster_id])
        diff_expr = (
            f"zip_with(profile, array({centroid_literals}), (own, mean) -> own - mean)"
        )
        return f"aggregate({diff_expr}, 0D, (sum, gap) -> sum + gap * gap)"

    return F.expr(f"array({', '.join(map(build_distance_expr, range(NUM_CLUSTERS)))})")


def _nearest_cluster_id(centroids: Centroids) -> Column:
    distances = F.transform(
        _squared_distances(centroids),
        lambda dist, i: F.struct(dist, i.alias("cluster_id")),
    )
    return F.array_min(distances)["cluster_id"]
