"""Baseline order size per medicine, computed by iteratively removing spikes until none remain.

Each round removes the largest quantities, so the remaining orders are always those up to a quantity cutoff.
Running totals give the threshold for every possible cutoff at once. Iterative removal then becomes a
descending scan from the highest cutoff to the highest spike-free one, and the orders are read only once
regardless of the number of rounds. The scan cannot skip a spike-free cutoff, because removing spikes only
ever lowers the threshold.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.functions.spike_rule import (
    threshold_with_tolerance,
    mean_and_stddev,
    moment_terms,
    threshold_from_stats,
)
from vialflow.operators.columns import compute_once
from vialflow.operators.running import with_running_totals
from vialflow.sources.workspace import materialize_with_metrics
from vialflow.spikes.detection import prepare_orders

# Maximum cutoffs per segment, so that no single row or task has to hold all of a medicine's cutoffs.
CUTOFFS_PER_SEGMENT = 100_000

# Folds over a segment's cutoffs that contain spikes, in descending order. A cutoff within the current limit
# represents the remaining orders: it counts as one removal round, and its own limit becomes the current one.
_SPIKE_REMOVAL_SQL = """
aggregate(
    spiking,
    walked,
    (at, cut) -> if(
        cut.qty <= at.limit AND (settled IS NULL OR cut.qty > settled.qty),
        named_struct('limit', cut.limit, 'removals', at.removals + 1),
        at
    )
)"""


def compute_spike_free_baselines(
    orders: DataFrame, cutoffs_per_segment: int = CUTOFFS_PER_SEGMENT
) -> DataFrame:
    """Return the count, mean, stddev and maximum of each medicine's spike-free orders, and its removal rounds."""
    segments, segment_metrics = materialize_with_metrics(
        _build_segments(orders, cutoffs_per_segment), last=F.max("stretch")
    )
    initial_state = F.expr("named_struct('limit', double('inf'), 'removals', 0)")
    active_states = segments.groupBy("medicine_name").agg(
        F.max("orders").alias("order_count"),
        F.max("stretch").alias("stretch"),
        initial_state.alias("walked"),
    )
    steps = []
    while True:
        step = active_states.join(segments, ["medicine_name", "stretch"]).withColumn(
            "walked", F.expr(_SPIKE_REMOVAL_SQL)
        )
        step = step.select("medicine_name", "order_count", "walked", "settled")
        if not segment_metrics["last"]:
            # Every medicine fits in one segment, and the scan always converges in the lowest segment.
            return _summarize_baselines([step])
        step, step_metrics = materialize_with_metrics(
            step, walking=F.count_if(F.isnull("settled"))
        )
        steps.append(step)
        if not step_metrics["walking"]:
            return _summarize_baselines(steps)
        active_states = _advance_to_next_segment(
            step.filter("settled IS NULL"), segments
        )


def _build_segments(orders: DataFrame, cutoffs_per_segment: int) -> DataFrame:
    """Return each segment's cutoffs with spikes (descending) and highest spike-free cutoff (``settled``), if any."""
    counts = (
        prepare_orders(orders)
        .groupBy("medicine_name", F.col("order_qty").alias("qty"))
        .count()
    )
    cutoffs = with_running_totals(
        counts,
        ["medicine_name"],
        ["qty"],
        {**moment_terms("qty", "count"), "no": F.lit(1)},
    )
    return (
        compute_once(cutoffs, "moments", mean_and_stddev())
        .select("medicine_name", "qty", "n", "no", "moments.*")
        .withColumn(
            "limit",
            threshold_with_tolerance(
                threshold_from_stats(F.col("mean"), F.col("deviation"))
            ),
        )
        .withColumn("has_spike", F.expr("coalesce(qty > limit, false)"))
        .groupBy(
            "medicine_name",
            F.expr(f"(no - 1) div {cutoffs_per_segment}").alias("stretch"),
        )
        .agg(
            F.max("n").alias("orders"),
            F.min("qty").alias("lowest"),
            F.expr(
                "sort_array(collect_list(struct(qty, limit)) FILTER (WHERE has_spike), false) AS spiking"
            ),
            F.expr(
                "max(struct(qty, n, mean, deviation)) FILTER (WHERE NOT has_spike) AS settled"
            ),
        )
    )


def _advance_to_next_segment(
    active_states: DataFrame, segments: DataFrame
) -> DataFrame:
    """Advance each unconverged medicine to the highest segment with orders within its current limit."""
    return (
        active_states.join(
            segments.select("medicine_name", "stretch", "lowest"), "medicine_name"
        )
        .filter("lowest <= walked.limit")
        .groupBy("medicine_name", "order_count", "walked")
        .agg(F.max("stretch").alias("stretch"))
    )


def _summarize_baselines(steps: list[DataFrame]) -> DataFrame:
    converged_df = reduce(DataFrame.union, steps).filter("settled IS NOT NULL")
    return converged_df.selectExpr(
        "medicine_name",
        "order_count",
        "settled.n AS kept_orders",
        "walked.removals AS rounds",
        "settled.mean AS baseline_mean",
        "settled.deviation AS baseline_std",
        "settled.qty AS max_kept_qty",
    )
