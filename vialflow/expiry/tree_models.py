"""Convert trained trees to a node table, and to a Spark ML model for persistence and feature importances."""

import json
import math
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vialflow.expiry.growth import BinnedRows
from vialflow.expiry.histograms import SPLIT_DTYPE, compute_split_gain
from vialflow.operators.parallelism import run_concurrently
from vialflow.sources.workspace import resolve_output_dir

_TREE_PARAMS = (
    "featuresCol",
    "labelCol",
    "predictionCol",
    "impurity",
    "maxDepth",
    "seed",
)
# Training does not track the sum of squared labels, so node impurity (variance) is stored as NaN.
_NODE_STRUCT_SQL = """named_struct(
    'id', int(id), 'prediction', prediction, 'impurity', double('NaN'),
    'impurityStats', array(rows, total, double('NaN')), 'rawCount', bigint(rows), 'gain', gain,
    'leftChild', int(`left`), 'rightChild', int(`right`),
    'split', named_struct(
        'featureIndex', int(input),
        'leftCategoriesOrThreshold', if(input < 0, array(), array(threshold)),
        'numCategories', -1
    )
) AS nodeData"""


def build_node_table(
    forest: Sequence[list], binned: BinnedRows, indicator_thresholds: Sequence[float]
) -> pa.Table:
    """Build a table with one row per tree node from the forest's splits."""
    feature_indexes = binned.cells.inputs()
    thresholds = np.concatenate(
        [
            *(np.append(edges, math.inf) for edges in binned.thresholds),
            indicator_thresholds,
        ]
    )
    trees = (
        _build_tree_nodes(levels, binned.total, feature_indexes, thresholds)
        for levels in forest
    )
    return pa.concat_tables(
        pa.table({"tree": np.full(len(tree["id"]), i), **tree})
        for i, tree in enumerate(trees)
    )


def load_node_table(spark: SparkSession, forest_dir: str) -> pa.Table:
    """Load the node table columns needed for scoring from a saved Spark ML forest."""
    nodes_df = spark.read.parquet(f"{forest_dir}/data").select("treeID", "nodeData.*")
    return nodes_df.selectExpr(
        "treeID AS tree",
        "id",
        "prediction",
        "leftChild AS `left`",
        "rightChild AS `right`",
        "split.featureIndex AS input",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), -1) AS threshold",
    ).toArrow()


def build_forest_model(
    spark: SparkSession,
    estimator: RandomForestRegressor,
    nodes: pa.Table,
    num_features: int,
) -> RandomForestRegressionModel:
    """Build a Spark ML random forest model from ``nodes``.

    Spark ML only accepts prebuilt nodes when loading a model, so they are written to a directory and loaded back.
    """

    def build_metadata(model_type: str, *param_names: str, **extra_fields: int) -> str:
        params = {
            name: estimator.getOrDefault(name) for name in (*_TREE_PARAMS, *param_names)
        }
        common_fields = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        model_fields = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "paramMap": params,
        }
        return json.dumps(
            {**model_fields, **common_fields, "defaultParamMap": {}, **extra_fields}
        )

    sizes = {"numFeatures": num_features, "numTrees": estimator.getNumTrees()}
    forest_metadata = F.lit(
        build_metadata("RandomForest", "numTrees", "featureSubsetStrategy", **sizes)
    )
    tree_metadata_df = spark.range(0, estimator.getNumTrees(), 1, 1).select(
        F.expr("int(id) AS treeID"),
        F.lit(build_metadata("DecisionTree")).alias("metadata"),
        F.lit(1.0).alias("weights"),
    )
    model_dir = resolve_output_dir(spark, None, "grown-forest")
    run_concurrently(
        spark,
        lambda: spark.range(0, 1, 1, 1)
        .select(forest_metadata)
        .write.text(f"{model_dir}/metadata"),
        lambda: tree_metadata_df.write.parquet(f"{model_dir}/treesMetadata"),
        lambda: spark.createDataFrame(nodes)
        .selectExpr("int(tree) AS treeID", _NODE_STRUCT_SQL)
        .write.parquet(f"{model_dir}/data"),
    )
    return RandomForestRegressionModel.load(model_dir)


def _build_tree_nodes(
    levels: list,
    total_stats: complex,
    feature_indexes: np.ndarray,
    thresholds: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build the node columns for one tree: the root, followed by the left and right child of each split.

    If the tree has no splits, the root takes its row count and label sum from ``total_stats``.
    """
    splits = np.concatenate([np.empty(0, SPLIT_DTYPE), *levels])
    root_stats = splits[0]["left"] + splits[0]["right"] if levels else total_stats
    node_stats = np.append(
        root_stats, np.column_stack([splits["left"], splits["right"]])
    )
    level_sizes = [len(level) for level in levels]
    level_offsets = np.append(0, 1 + 2 * np.cumsum([0, *level_sizes]))[: len(levels)]
    split_nodes = np.repeat(level_offsets, level_sizes) + splits["node"]

    def build_split_column(values: np.ndarray) -> np.ndarray:
        column = np.full(len(node_stats), -1.0)
        column[split_nodes] = values
        return column

    return {
        "id": np.arange(len(node_stats)),
        "rows": node_stats.real,
        "total": node_stats.imag,
        "prediction": node_stats.imag / node_stats.real,
        "gain": build_split_column(
            compute_split_gain(splits["left"], splits["right"])
            / node_stats.real[split_nodes]
        ),
        "left": build_split_column(1 + 2 * np.arange(len(splits))),
        "right": build_split_column(2 + 2 * np.arange(len(splits))),
        "input": build_split_column(feature_indexes[splits["cell"]]),
        "threshold": build_split_column(thresholds[splits["cell"]]),
    }
