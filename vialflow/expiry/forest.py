"""Random forest regressor for order shelf life, packaged as a single Spark ML pipeline.

The pipeline includes median imputation, location encoding, scaling and the forest, so a saved pipeline
contains everything needed for scoring.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.expiry.growth import NUM_QUANTILES, BinnedRows
from vialflow.expiry.inputs import (
    LABEL_COL,
    NUMERIC_FEATURES,
    numeric_features,
    require_label_columns,
    with_label,
)
from vialflow.expiry.scoring import forest_prediction
from vialflow.expiry.tree_models import (
    build_forest_model,
    build_node_table,
    load_node_table,
)
from vialflow.functions.numbers import finite_or_null
from vialflow.functions.text import MISSING
from vialflow.operators.blocks import estimate_quantiles
from vialflow.operators.medians import exact_medians
from vialflow.operators.parallelism import run_concurrently, estimate_task_memory_mb
from vialflow.schema import LOCATION_COLUMNS, present_columns

log = logging.getLogger(__name__)

PREDICTION_COL = "predicted_days_to_expiry"

NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42
FEATURE_SUBSET_STRATEGY = "all"
MAX_MEMORY_MB = 512
HIGH_CARDINALITY_THRESHOLD = 2000

_CATEGORICAL_COLUMNS = [f"{name}__filled" for name in LOCATION_COLUMNS]


@dataclass(frozen=True)
class ShelfLifeModel:
    """A fitted pipeline and the node table of its forest."""

    pipeline: PipelineModel
    nodes: pa.Table

    @classmethod
    def train(
        cls,
        orders: DataFrame,
        max_depth: int = MAX_DEPTH,
        trees: int = NUM_TREES,
        **kwargs,
    ) -> "ShelfLifeModel":
        """Train on orders with both an order date and an expiry date. ``kwargs`` are passed to ``TrainingSet.fit``."""
        return TrainingSet.of(orders).fit(max_depth, trees, **kwargs)

    @classmethod
    def load(cls, output_dir: str) -> "ShelfLifeModel":
        """Load the model saved in ``output_dir``."""
        model_path = f"{output_dir}/shelf_life_model"
        pipeline = PipelineModel.load(model_path)
        forest_dir = (
            f"{model_path}/stages/{len(pipeline.stages) - 1}_{pipeline.stages[-1].uid}"
        )
        return cls(pipeline, load_node_table(SparkSession.active(), forest_dir))

    def save(self, output_dir: str) -> None:
        """Save the model to ``output_dir``, overwriting any existing model."""
        self.pipeline.write().overwrite().save(f"{output_dir}/shelf_life_model")

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add the label and prediction to ``orders``. Nulls and missing columns are imputed as in training."""
        orders = with_label(orders)
        imputer, indexer, _, assembler, scaler, _ = self.pipeline.stages
        columns = [
            *assembler.getInputCols()[: -len(_CATEGORICAL_COLUMNS)],
            *_valid_utf8_columns(),
        ]
        prediction = forest_prediction(
            self.nodes, columns, indexer.labelsArray, _get_scaling_params(scaler)
        )
        return imputer.transform(_add_raw_features(orders)).select(
            *orders.columns, prediction.alias(PREDICTION_COL)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, summing one-hot features by source column."""
        _, _, encoder, assembler, _, forest = self.pipeline.stages
        widths = {
            name: size - 1
            for name, size in zip(encoder.getOutputCols(), encoder.categorySizes)
        }
        source_cols = [
            name.partition("__")[0]
            for name in assembler.getInputCols()
            for _ in range(widths.get(name, 1))
        ]
        totals = dict.fromkeys([*NUMERIC_FEATURES, *LOCATION_COLUMNS], 0.0)
        for source_col, importance in zip(
            source_cols, forest.featureImportances.toArray(), strict=True
        ):
            totals[source_col] += float(importance)
        return totals


@dataclass(frozen=True)
class TrainingSet:
    """Labels, standardised numeric features and locations, with the encoder and scaler fitted on them.

    Each location is stored as a single categorical column, since a row sets only one of its one-hot features.
    """

    rows: DataFrame
    encoding: PipelineModel
    scaling: StandardScalerModel

    @classmethod
    def of(cls, orders: DataFrame) -> "TrainingSet":
        """Build a training set, skipping features with missing source columns. Medians include unlabelled rows."""
        require_label_columns(orders)
        expected_cols = set(LOCATION_COLUMNS).union(*NUMERIC_FEATURES.values())
        if missing_cols := sorted(expected_cols - set(orders.columns)):
            log.warning(
                "training without the inputs made from %s", ", ".join(missing_cols)
            )
        raw_df = _add_raw_features(with_label(orders))
        labelled_df = raw_df.filter(f"{LABEL_COL} IS NOT NULL")
        imputer, numeric_cols = _build_imputer(_compute_medians(raw_df))
        df = imputer.transform(labelled_df).select(
            LABEL_COL, *numeric_cols, *_valid_utf8_columns()
        )
        counts, moments = run_concurrently(
            orders.sparkSession,
            partial(_count_locations, df),
            partial(_compute_moments, df, numeric_cols),
        )
        if (num_locations := sum(map(len, counts))) > HIGH_CARDINALITY_THRESHOLD:
            log.warning(
                "training will be slow, as each of %d locations becomes an input of every node",
                num_locations,
            )
        encoder = PipelineModel(
            [imputer, *_fit_encoder(orders.sparkSession, numeric_cols, counts).stages]
        )
        vocab_counts = [
            [freq[value] for value in vocab]
            for freq, vocab in zip(counts, encoder.stages[1].labelsArray)
        ]
        scaler = _build_scaler(orders.sparkSession, moments, vocab_counts)
        scaling_params = zip(numeric_cols, _get_scaling_params(scaler))
        scaled_cols = [
            ((F.col(name) - mean) * factor).alias(name)
            for name, (mean, factor) in scaling_params
        ]
        # A deterministic row order makes binning and the seeded bootstrap reproducible.
        sorted_df = df.withColumn(
            "place", F.xxhash64(*df.columns)
        ).sortWithinPartitions("place")
        return cls(
            sorted_df.select(LABEL_COL, *scaled_cols, *_CATEGORICAL_COLUMNS),
            encoder,
            scaler,
        )

    def fit(
        self,
        max_depth: int = MAX_DEPTH,
        trees: int = NUM_TREES,
        inputs_per_split: str = FEATURE_SUBSET_STRATEGY,
        memory_mb: int = 0,
    ) -> ShelfLifeModel:
        """Fit a random forest on the full training set.

        ``inputs_per_split`` is the feature subset strategy for each split: 'all', 'onethird', 'sqrt' or a fraction.
        ``memory_mb`` is the per-task memory budget for split statistics; a larger budget needs fewer passes. It
        defaults to half the memory available to a Spark task, capped at ``MAX_MEMORY_MB``.
        """
        return self.fit_depths([max_depth], trees, inputs_per_split, memory_mb)[
            max_depth
        ]

    def fit_depths(
        self,
        depths: Sequence[int],
        trees: int = NUM_TREES,
        inputs_per_split: str = FEATURE_SUBSET_STRATEGY,
        memory_mb: int = 0,
    ) -> dict[int, ShelfLifeModel]:
        """Return the model ``fit`` would produce for each of ``depths``, training shared levels only once."""
        spark = self.rows.sparkSession
        categories = self.encoding.stages[1].labelsArray
        memory_mb = memory_mb or min(estimate_task_memory_mb(spark) // 2, MAX_MEMORY_MB)
        subset_size = _resolve_feature_subset_size(
            inputs_per_split, self.scaling.mean.size
        )
        binned = BinnedRows.of(self.rows, categories)
        tree_levels = binned.grow(trees, max(depths), subset_size, SEED, memory_mb)
        one_hot_thresholds = [
            (0.5 - mean) * factor
            for mean, factor in _get_scaling_params(self.scaling)[
                len(binned.thresholds) :
            ]
        ]

        def build_model(max_depth: int) -> ShelfLifeModel:
            estimator = RandomForestRegressor(
                featuresCol="inputs__scaled",
                labelCol=LABEL_COL,
                predictionCol=PREDICTION_COL,
                numTrees=trees,
                maxDepth=max_depth,
                seed=SEED,
                featureSubsetStrategy=inputs_per_split,
            )
            nodes = build_node_table(
                [levels[:max_depth] for levels in tree_levels],
                binned,
                one_hot_thresholds,
            )
            forest = build_forest_model(spark, estimator, nodes, self.scaling.mean.size)
            return ShelfLifeModel(
                PipelineModel([*self.encoding.stages, self.scaling, forest]), nodes
            )

        return dict(
            zip(
                depths,
                run_concurrently(
                    spark, *(partial(build_model, depth) for depth in depths)
                ),
            )
        )


def _get_scaling_params(scaler: StandardScalerModel) -> list[tuple[float, float]]:
    """Return each feature's ``(mean, factor)``, applied as ``(value - mean) * factor``."""
    stddevs = scaler.std.toArray().tolist()
    return [
        (mean, 1 / std if std else 0.0)
        for mean, std in zip(scaler.mean.toArray().tolist(), stddevs)
    ]


def _resolve_feature_subset_size(inputs_per_split: str, num_features: int) -> int:
    """Convert a Spark ML ``featureSubsetStrategy`` value to the number of candidate features per split."""
    sizes = {
        "all": num_features,
        "onethird": num_features / 3,
        "auto": num_features / 3,
        "sqrt": num_features**0.5,
        "log2": math.log2(num_features),
    }
    if inputs_per_split.lower() in sizes:
        return math.ceil(sizes[inputs_per_split.lower()])
    if inputs_per_split.isdigit() and int(inputs_per_split):
        return int(inputs_per_split)
    if not 0 < float(inputs_per_split) <= 1:
        raise ValueError(
            f"inputs_per_split must be a count, a fraction or one of {', '.join(sizes)}"
        )
    return math.ceil(float(inputs_per_split) * num_features)


def _compute_medians(raw_df: DataFrame) -> dict[str, float]:
    """Compute imputation medians, skipping all-null features. Only features with nulls get an exact median.

    An approximate median is enough for the rest, since it is used only when a column is missing at scoring time.
    """
    raw_cols = [f"{name}__raw" for name in NUMERIC_FEATURES]
    num_rows, num_labels, *counts = raw_df.agg(
        F.count("*"), F.count(LABEL_COL), *map(F.count, raw_cols)
    ).first()
    if not num_labels:
        raise ValueError(
            "the shelf-life model needs an order that has an order date and an expiry date"
        )
    complete_cols = [name for name, count in zip(raw_cols, counts) if count == num_rows]
    estimates = {
        name: values[NUM_QUANTILES // 2]
        for name, values in estimate_quantiles(
            raw_df, complete_cols, NUM_QUANTILES
        ).items()
    }
    cols_with_nulls = [
        name for name, count in zip(raw_cols, counts) if 0 < count < num_rows
    ]
    return (
        estimates | exact_medians(raw_df, cols_with_nulls)
        if cols_with_nulls
        else estimates
    )


def _add_raw_features(orders: DataFrame) -> DataFrame:
    """Add each feature as ``<name>__raw``, null if it is unknown or non-finite, or a source column is missing."""
    features = {
        **dict.fromkeys(NUMERIC_FEATURES, F.lit(None).cast("double")),
        **dict.fromkeys(LOCATION_COLUMNS, F.lit(None).cast("string")),
        **{
            name: finite_or_null(value)
            for name, value in numeric_features(orders).items()
        },
        **{name: F.col(name) for name in present_columns(orders, LOCATION_COLUMNS)},
    }
    return orders.withColumns(
        {f"{name}__raw": value for name, value in features.items()}
    )


def _build_imputer(medians: Mapping[str, float]) -> tuple[SQLTransformer, list[str]]:
    """Return a stage that adds imputed ``<name>__filled`` columns, and the names of its numeric outputs."""
    numeric_cols = [name for name in NUMERIC_FEATURES if f"{name}__raw" in medians]
    exprs = [
        f"coalesce({name}__raw, {medians[f'{name}__raw']!r}D) AS {name}__filled"
        for name in numeric_cols
    ]
    # Add a prefix because Spark ML does not allow empty category names.
    exprs += [
        f"concat('=', coalesce({name}__raw, '{MISSING}')) AS {name}__filled"
        for name in LOCATION_COLUMNS
    ]
    stage = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    return stage, [f"{name}__filled" for name in numeric_cols]


def _valid_utf8_columns() -> list[Column]:
    return [F.make_valid_utf8(name).alias(name) for name in _CATEGORICAL_COLUMNS]


def _count_locations(rows: DataFrame) -> list[dict[str, int]]:
    """Return the value counts of each location column."""
    counts = (
        rows.select(F.posexplode(F.array(*_CATEGORICAL_COLUMNS)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    return [
        {value: count for pos, value, count in counts if pos == i}
        for i in range(len(_CATEGORICAL_COLUMNS))
    ]


def _compute_moments(rows: DataFrame, numbers: Sequence[str]) -> list[Sequence[float]]:
    """Compute the mean and sample variance of each numeric column."""
    moments = (
        F.expr(f"array(avg({name}), coalesce(var_samp({name}), 0))") for name in numbers
    )
    return list(rows.agg(*moments).first()) if numbers else []


def _fit_encoder(
    spark: SparkSession, numbers: Sequence[str], counts: Sequence[Mapping[str, int]]
) -> PipelineModel:
    """Fit the indexer, one-hot encoder and assembler on a table containing every location in ``counts``."""
    vocab = pa.table(
        [list(islice(cycle(column), max(map(len, counts)))) for column in counts],
        _CATEGORICAL_COLUMNS,
    )
    index_cols, one_hot_cols = (
        [f"{name}__{suffix}" for name in LOCATION_COLUMNS]
        for suffix in ("index", "indicators")
    )
    return Pipeline(
        stages=[
            # Unseen locations get the last index, which the encoder drops, so they encode as all zeros.
            StringIndexer(
                inputCols=_CATEGORICAL_COLUMNS,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(
                inputCols=[*numbers, *one_hot_cols], outputCol="inputs__assembled"
            ),
        ]
    ).fit(spark.createDataFrame(vocab))


def _build_scaler(
    spark: SparkSession,
    moments: Sequence[Sequence[float]],
    counts: Sequence[Sequence[int]],
) -> StandardScalerModel:
    """Build the scaler for all features. One-hot moments are derived from counts to avoid vectorising the orders."""
    num_rows = sum(counts[0])
    proportions = [count / num_rows for column in counts for count in column]
    one_hot_moments = [
        (p, p * (1 - p) * num_rows / max(num_rows - 1, 1)) for p in proportions
    ]
    means, variances = np.array([*moments, *one_hot_moments]).T
    # Spark ML does not accept precomputed moments, so fit on two vectors with the same mean and variance.
    samples = pa.table(
        {"values": [means + sign * np.sqrt(variances / 2) for sign in (-1, 1)]}
    )
    scaler = StandardScaler(
        inputCol="inputs__assembled", outputCol="inputs__scaled", withMean=True
    )
    return scaler.fit(
        spark.createDataFrame(samples).select(
            array_to_vector("values").alias("inputs__assembled")
        )
    )
