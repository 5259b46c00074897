"""Feature imputation, scaling and encoding as plain DataFrames, for inspection and use by other models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.functions.numbers import zero_if_null, total
from vialflow.functions.text import or_missing
from vialflow.operators.lookup import Lookup
from vialflow.operators.medians import exact_medians
from vialflow.operators.parallelism import merge_group
from vialflow.operators.running import with_row_number
from vialflow.schema import LOCATION_COLUMNS

# A KLL sketch of this size estimates the median within 0.02% rank error at 99% confidence.
SKETCH_SIZE = 16_384


def impute_medians(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Impute nulls with each feature's exact median, and record the per-row null count in ``missing_inputs``."""
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in feature_cols))
    return df.withColumn("missing_inputs", null_count).fillna(
        exact_medians(df, feature_cols)
    )


def estimate_medians(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return each feature's non-null count, null count and approximate median, without shuffling input rows."""
    sketches_df = df.groupBy(merge_group()).agg(
        F.count("*").alias("rows"),
        *(F.count(name).alias(f"{name}_count") for name in feature_cols),
        *(
            F.kll_sketch_agg_double(name, SKETCH_SIZE).alias(name)
            for name in feature_cols
        ),
    )

    def build_agg_exprs(name: str) -> list[Column]:
        count = total(f"{name}_count")
        median = F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double(name, SKETCH_SIZE), F.lit(0.5)
        )
        return [
            count.alias("value_count"),
            (total("rows") - count).alias("null_count"),
            F.when(count > 0, median).alias("approx_median"),
        ]

    return _summarize_features(
        sketches_df, {name: build_agg_exprs(name) for name in feature_cols}
    )


def fit_scaler(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's ``mean`` and population standard ``deviation`` (exactly 0 for constant features)."""

    def build_agg_exprs(name: str) -> list[Column]:
        stddev = F.expr(
            f"if(min({name}) < max({name}), stddev_pop({name}), 0) AS deviation"
        )
        return [F.avg(name).alias("mean"), stddev]

    return _summarize_features(
        df, {name: build_agg_exprs(name) for name in feature_cols}
    )


def standard_scores(scaler_df: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    """Return a ``<feature>_z`` z-score column per feature, using a new or reloaded ``fit_scaler`` result."""
    z_scores = {
        name: zero_if_null(F.try_divide(F.col(name) - F.lit(mean), F.lit(stddev)))
        for name, mean, stddev in scaler_df.collect()
    }
    return [z_scores[name].alias(f"{name}_z") for name in feature_cols]


def _summarize_features(df: DataFrame, agg_exprs: dict[str, list[Column]]) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("input_name"), *exprs)
        for name, exprs in agg_exprs.items()
    ]
    return df.agg(F.array(*structs).alias("inputs")).select(F.inline("inputs"))


def fit_vocabulary(orders: DataFrame) -> DataFrame:
    """Assign each location column's distinct values a zero-based index (``slot``), unique across all columns."""
    values = F.posexplode(F.array(*map(or_missing, LOCATION_COLUMNS))).alias(
        "column_no", "value"
    )
    indexed_df = with_row_number(
        orders.select(values).distinct(), [], ["column_no", "value"], "position"
    )
    column_name = F.get(F.lit(list(LOCATION_COLUMNS)), "column_no").alias("column_name")
    return indexed_df.select(column_name, "value", F.expr("int(position - 1) AS slot"))


def encode_locations(orders: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """One-hot encode the locations for each distinct ``key``, returning the vector size and active indices."""
    lookup = Lookup.of(vocabulary)
    encoded_df = orders.select(
        key, *(or_missing(name).alias(name) for name in LOCATION_COLUMNS)
    ).distinct()
    for name in LOCATION_COLUMNS:
        encoded_df = (
            lookup.part("column_name", name)
            .renamed(name, f"{name}_slot")
            .join(encoded_df, [name], [key])
        )
    active_indices = F.array_compact(
        F.array(*(f"{name}_slot" for name in LOCATION_COLUMNS))
    )
    return encoded_df.select(
        key,
        F.lit(lookup.row_count).alias("vector_size"),
        active_indices.alias("active_slots"),
    )
