"""Supply-chain flow metrics: batch quantities by stage, dwell times and lead times.

Exact percentiles are weighted by the order count per duration in whole days. This pre-aggregation reduces each
group to one row per distinct duration before it is shuffled to a single task, regardless of order volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.functions.features import days_to_sale, lead_time, supply_features
from vialflow.functions.nulls import known
from vialflow.functions.numbers import zero_if_null, total
from vialflow.functions.stages import is_at_stage, is_known_stage
from vialflow.operators.parallelism import merge_group
from vialflow.schema import STAGE_LOCATIONS

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A distinct count from 2^14 HyperLogLog registers has a standard error of 0.8%.
SKETCH_BITS = 14


def build_scorecard(orders: DataFrame) -> DataFrame:
    """Aggregate the supply-chain features per medicine and order year."""
    features = supply_features()
    return (
        orders.filter(known("medicine_name", "order_date"))
        .groupBy("medicine_name", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum(features["order_shortfall"]).alias("total_shortfall"),
            F.avg(features["turnover_ratio"]).alias("avg_turnover_ratio"),
            F.avg(features["lead_time"]).alias("avg_lead_time"),
            F.sum(features["predicted_expiry_waste"]).alias("total_expiry_waste"),
            F.max(features["anomaly_score"]).alias("max_anomaly_score"),
        )
    )


def summarize_batches_by_stage(orders: DataFrame) -> DataFrame:
    """Return each batch's quantity per stage and the retail cities that already hold it."""
    batch_key = ["medicine_name", "expiry_date", "batch_number"]
    retail_cities = F.sort_array(
        F.collect_set(F.when(is_at_stage("Ret"), F.col("retailer_loc")))
    )
    return (
        orders.filter(known(*batch_key))
        .groupBy(*batch_key)
        .agg(
            *(
                total("order_qty", is_at_stage(stage)).alias(f"{stage.lower()}_qty")
                for stage in STAGE_LOCATIONS
            ),
            total("order_qty", ~is_known_stage()).alias("other_qty"),
            retail_cities.alias("retail_cities"),
        )
    )


def compute_dwell_times(orders: DataFrame) -> DataFrame:
    """Compute dwell-time statistics in days per stage and city, including the ratio to the stage-wide mean."""
    dwell_histogram = (
        orders.filter(
            F.col("stage").isin(*STAGE_LOCATIONS) & F.isnotnull("stage_location")
        )
        .groupBy("stage", "stage_location", zero_if_null("days_in_stage").alias("days"))
        .agg(F.count("*").alias("orders"))
    )
    mean_days = F.expr("sum(days * orders) / sum(orders)")
    mean_per_stage = dwell_histogram.groupBy("stage").agg(mean_days.alias("stage_days"))
    return (
        dwell_histogram.groupBy("stage", "stage_location")
        .agg(
            F.sum("orders").alias("order_count"),
            mean_days.alias("avg_days"),
            F.expr("percentile(days, 0.5, orders) AS median_days"),
            F.max("days").alias("max_days"),
        )
        .join(F.broadcast(mean_per_stage), "stage")
        .withColumn("ratio_to_stage", F.try_divide("avg_days", "stage_days"))
        .drop("stage_days")
    )


def compute_lead_times_by_lane(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile lead time per distributor-to-retailer lane."""
    lane_key = ["distributor_loc", "retailer_loc"]
    return (
        orders.filter(known(*lane_key))
        .groupBy(*lane_key, lead_time().alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(days_to_sale() >= 0).alias("measured"),
        )
        .groupBy(*lane_key)
        .agg(
            F.sum("orders").alias("order_count"),
            F.expr("sum(orders - measured) AS defaulted_orders"),
            F.expr("sum(days * orders) / sum(orders) AS avg_lead_time"),
            F.expr("percentile(days, array(0.5, 0.9), orders) AS marks"),
        )
        .withColumns(
            {"median_lead_time": F.col("marks")[0], "p90_lead_time": F.col("marks")[1]}
        )
        .drop("marks")
    )


def estimate_lead_time_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate each medicine's p50, p90 and p99 lead time from sketches merged in one shuffle."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        lead_time().cast("double"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    estimates = (
        quantiles[i].alias(f"p{percentile}_days")
        for i, percentile in enumerate(percentiles)
    )
    by_medicine = orders.filter("medicine_name IS NOT NULL").groupBy("medicine_name")
    return by_medicine.agg(F.count("*").alias("order_count"), *estimates)


def estimate_distinct_batches_and_medicines(orders: DataFrame) -> DataFrame:
    """Estimate distinct batches and medicines per retail city and year, merging yearly sketches into 'all'."""
    distinct_keys = {
        "batches": ["medicine_name", "expiry_date"],
        "medicines": ["medicine_name"],
    }
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*key), SKETCH_BITS).alias(name)
        for name, key in distinct_keys.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in distinct_keys
    )
    return (
        orders.filter(
            known("retailer_loc", "order_date", "medicine_name", "expiry_date")
        )
        .groupBy("retailer_loc", F.year("order_date").alias("year"), merge_group())
        .agg(F.count("*").alias("orders"), *sketches)
        .withColumn("period_label", F.expr("explode(array(string(year), 'all'))"))
        .groupBy("retailer_loc", "period_label")
        .agg(F.sum("orders").alias("order_count"), *estimates)
    )
