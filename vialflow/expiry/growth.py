"""Level-wise regression tree training, with one aggregation over all rows per level.

Spark ML trains the same kind of trees, but aggregates each row once per one-hot feature and stores a kilobyte per
row. Here each row is aggregated once per column and takes one byte per column, with a categorical column replacing
its one-hot features. Only a split's smaller child is aggregated; its sibling is derived by histogram subtraction.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.expiry.histograms import (
    SPLIT_DTYPE,
    BinLayout,
    Route,
    accumulate_histograms,
    find_best_splits,
    get_smaller_children,
)
from vialflow.operators.blocks import (
    compress_block,
    in_blocks,
    decompress_block,
    estimate_quantiles_from_blocks,
)
from vialflow.sources.workspace import materialize, materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum bins per numeric feature, as in Spark ML. Bin edges are chosen from finer-grained quantiles.
MAX_BINS = 32
NUM_QUANTILES = 1024
# Approximate number of rows a task aggregates into one set of partial histograms.
TASK_ROWS = 1 << 22
# Approximate limit on the histogram bytes a merge task reads, unless two histograms already exceed it.
TASK_SUMS_BYTES = 1 << 26
# Rows needed to justify the task overhead of an additional core.
ROWS_PER_CORE = 1 << 13
# Scanning a partition costs about as much as building its histograms for this many trees.
READING_TREES = 10
# Approximate rows per batch, reduced if the number of split outcomes would exceed the limit below.
ROWS_AT_ONCE = 1 << 18
MAX_OUTCOMES_PER_BATCH = 1 << 28

# Sparse histogram of smaller children or their parents: non-empty indices (``places``) and values (``sums``).
_HISTOGRAM_SCHEMA = "tree long, of_parents boolean, places binary, sums binary"
_HISTOGRAM_ENTRY_BYTES = np.dtype(np.uint32).itemsize + np.dtype(complex).itemsize


@dataclass(frozen=True)
class BinnedRows:
    """Blocks of labels and binned features in shared storage, with each numeric feature's bin ``thresholds``.

    ``total`` holds the overall row count (real part) and label sum (imaginary part), as in a histogram.
    """

    blocks: DataFrame
    thresholds: list[np.ndarray]
    cells: BinLayout
    total: complex
    partitions: int

    @classmethod
    def of(cls, table: DataFrame, categories: Sequence[Sequence[str]]) -> "BinnedRows":
        """Bin a table with an integer label, then numeric columns, then one string column per list in ``categories``.

        The table is evaluated once and materialised as blocks, which are read to find bin edges and then assign bins.
        """
        numeric_cols = table.columns[1 : len(table.columns) - len(categories)]

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in enumerate(
                in_blocks(batches), TaskContext.get().partitionId() << 32
            ):
                categoricals = zip(block.columns[len(numeric_cols) + 1 :], categories)
                indices = (
                    pc.index_in(column, pa.array(vocab))
                    for column, vocab in categoricals
                )
                indexed = pa.table(
                    [*block.columns[: len(numeric_cols) + 1], *indices],
                    block.column_names,
                )
                yield pa.record_batch(
                    {"block": [block_id], "content": [compress_block(indexed)]}
                )

        encoded_df = materialize(
            table.mapInArrow(encode_blocks, "block long, content binary")
        )
        quantiles = estimate_quantiles_from_blocks(
            encoded_df.select("content"), numeric_cols, NUM_QUANTILES
        )
        thresholds = [
            _compute_bin_thresholds(np.array(quantiles[name])) for name in numeric_cols
        ]
        num_bins = [len(edges) + 1 for edges in thresholds] + [
            len(vocab) for vocab in categories
        ]

        def bin_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                labels, *values = (
                    column.to_numpy()
                    for column in decompress_block(block["content"]).columns
                )
                indices = values[len(numeric_cols) :]
                bins = np.array(
                    [*map(np.searchsorted, thresholds, values), *indices],
                    np.min_scalar_type(max(num_bins)),
                )
                metadata = {
                    "block": [block["block"]],
                    "rows": [len(labels)],
                    "total": [int(labels.sum())],
                }
                payload = {
                    "labels": [labels.astype(np.int32).tobytes()],
                    "bins": [bins.tobytes()],
                }
                yield pa.record_batch(metadata | payload)

        binned_df = encoded_df.mapInArrow(
            bin_blocks, "block long, rows long, total long, labels binary, bins binary"
        )
        blocks, metrics = materialize_with_metrics(
            binned_df, rows=F.sum("rows"), total=F.sum("total")
        )
        num_partitions = math.ceil(metrics["rows"] / TASK_ROWS)
        cells = BinLayout(np.cumsum([0, *num_bins]), len(numeric_cols))
        repartitioned_df = materialize(blocks.repartition(num_partitions))
        return cls(
            repartitioned_df,
            thresholds,
            cells,
            complex(metrics["rows"], metrics["total"]),
            num_partitions,
        )

    def grow(
        self, trees: int, max_depth: int, choices: int, seed: int, memory_mb: int
    ) -> list[list[np.ndarray]]:
        """Grow the forest and return each tree's splits by level. Each split considers ``choices`` features."""
        forest = [[] for _ in range(trees)]
        active_trees, parents = dict(enumerate(forest)), []
        for depth in range(max_depth):
            histogram_dfs = [
                self._counted(group, seed)
                for group in self._in_groups(active_trees, memory_mb)
            ]
            partitioned_df = self._by_tree(
                reduce(DataFrame.union, histogram_dfs), parents, active_trees
            )
            level_df = materialize(
                self._cut(partitioned_df, active_trees, choices, seed)
            )
            for tree, splits in level_df.select("tree", "cuts").collect():
                forest[tree].append(np.frombuffer(splits, SPLIT_DTYPE))
            active_trees = {
                tree: levels
                for tree, levels in active_trees.items()
                if len(levels) > depth
            }
            parents = [level_df.drop("cuts")]
            if not active_trees:
                break
        return forest

    @property
    def _cores(self) -> int:
        return min(
            self.blocks.sparkSession.sparkContext.defaultParallelism,
            math.ceil(self.total.real / ROWS_PER_CORE),
        )

    def _in_groups(
        self, active_trees: dict[int, list], memory_mb: int
    ) -> list[dict[int, list]]:
        """Group trees so each group's histograms fit in ``memory_mb``, minimising the estimated run time."""
        num_nodes = sum(
            len(levels[-1]) if levels else 1 for levels in active_trees.values()
        )
        memory_ratio = (
            num_nodes
            * int(self.cells.starts[-1])
            * np.dtype(complex).itemsize
            / (max(memory_mb, 1) << 20)
        )
        min_groups = min(math.ceil(memory_ratio), len(active_trees))
        cores = self._cores

        def estimate_cost(num_groups: int) -> int:
            return math.ceil(num_groups * self.partitions / cores) * (
                math.ceil(len(active_trees) / num_groups) + READING_TREES
            )

        num_groups = min(range(min_groups, len(active_trees) + 1), key=estimate_cost)
        return [
            dict(list(active_trees.items())[i::num_groups]) for i in range(num_groups)
        ]

    def _counted(self, cuts: dict[int, list], seed: int) -> DataFrame:
        """Compute per-partition histograms for the given trees."""
        cells = self.cells

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            routes = {tree: Route.of(levels) for tree, levels in cuts.items()}
            histograms = {
                tree: np.zeros((len(route.paths), cells.starts[-1]), complex)
                for tree, route in routes.items()
            }
            for blocks in _iter_block_batches(batches, cells):
                accumulate_histograms(histograms, routes, cells, blocks, seed)
            yield from (
                _serialize_histogram(tree, False, histograms.pop(tree)) for tree in cuts
            )

        return self.blocks.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)

    def _by_tree(
        self, sums: DataFrame, parents: list[DataFrame], active_trees: dict[int, list]
    ) -> DataFrame:
        """Partition and sort the histograms in ``sums`` and ``parents`` by tree, limiting the input size per task.

        Each partition emits a partial histogram per tree. If there are too many for one task, merge them in rounds.
        """
        num_entries = max(
            len(levels[-1]) if levels else 1 for levels in active_trees.values()
        ) * int(self.cells.starts[-1])
        fan_in = max(TASK_SUMS_BYTES // (num_entries * _HISTOGRAM_ENTRY_BYTES), 2)
        num_trees = max(active_trees) + 1
        num_partials = self.partitions

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, partials in groupby(_rows(batches), lambda row: row["tree"]):
                total = np.zeros(num_entries, complex)
                for partial in partials:
                    _merge_histogram(total, partial)
                yield _serialize_histogram(tree, False, total)

        while num_partials + len(parents) > fan_in:
            num_partials = math.ceil(num_partials / fan_in)
            # A tree's partial histograms are in consecutive partitions, so the modulo distributes them evenly.
            task_id = (
                F.col("tree") * num_partials + F.spark_partition_id() % num_partials
            )
            shuffled_df = sums.withColumn("task", task_id.cast("int")).repartitionById(
                num_trees * num_partials, "task"
            )
            sums = shuffled_df.mapInArrow(merge_partials, _HISTOGRAM_SCHEMA)
        trees_per_task = fan_in // (num_partials + len(parents))
        num_tasks = max(
            min(len(active_trees), self._cores), math.ceil(num_trees / trees_per_task)
        )
        combined_df = reduce(DataFrame.union, parents, sums)
        return combined_df.repartitionById(
            num_tasks, F.col("tree").cast("int")
        ).sortWithinPartitions("tree")

    def _cut(
        self,
        partitioned_df: DataFrame,
        active_trees: dict[int, list],
        choices: int,
        seed: int,
    ) -> DataFrame:
        """Return the next splits (``cuts``) and the split nodes' histograms for each tree that can still grow."""
        cells = self.cells
        depth = max(map(len, active_trees.values()))
        smaller_children = {
            tree: get_smaller_children(levels[-1]) if levels else np.zeros(1, int)
            for tree, levels in active_trees.items()
        }

        def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree, partials in groupby(_rows(batches), lambda row: row["tree"]):
                child_hists, parent_hists = np.zeros(
                    (2, len(smaller_children[tree]), cells.starts[-1]), complex
                )
                for partial in partials:
                    _merge_histogram(
                        parent_hists if partial["of_parents"] else child_hists, partial
                    )
                node_hists = np.zeros((2 * len(child_hists), cells.starts[-1]), complex)
                node_hists[smaller_children[tree]] = child_hists
                if depth:
                    node_hists[smaller_children[tree] ^ 1] = parent_hists - child_hists
                if len(
                    splits := find_best_splits(
                        node_hists, cells, choices, [seed, tree, depth]
                    )
                ):
                    yield _serialize_histogram(
                        tree, True, node_hists[splits["node"]], cuts=[splits.tobytes()]
                    )

        return partitioned_df.mapInArrow(
            split_nodes, f"{_HISTOGRAM_SCHEMA}, cuts binary"
        )


def _compute_bin_thresholds(quantiles: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds for roughly equal-frequency bins. A frequent value occupies at most one bin."""
    values, counts = np.unique(quantiles, return_counts=True)
    # Offset slightly above the midpoint so rounding cannot change the bin of a value exactly on it.
    midpoints = values[:-1] + 0.500001 * np.diff(values)
    if len(values) <= MAX_BINS:
        return midpoints
    bin_sizes = (
        size
        for size in range(len(quantiles), 0, -1)
        if np.minimum(counts, size).sum() >= size * MAX_BINS
    )
    cum_counts = np.minimum(counts, next(bin_sizes)).cumsum()
    return np.unique(
        midpoints.take(
            cum_counts.searchsorted(cum_counts[-1] * np.arange(1, MAX_BINS) / MAX_BINS),
            mode="clip",
        )
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )


def _iter_block_batches(
    batches: Iterator[pa.RecordBatch], cells: BinLayout
) -> Iterator[list[tuple]]:
    """Yield batches of ``(block_id, labels, bins)`` tuples to aggregate together."""
    buffer = []
    num_rows = 0
    dtype = np.min_scalar_type(np.diff(cells.starts).max())
    for block in _rows(batches):
        bins = np.frombuffer(block["bins"], dtype).reshape(-1, block["rows"])
        buffer.append((block["block"], np.frombuffer(block["labels"], np.int32), bins))
        num_rows += block["rows"]
        if num_rows >= min(ROWS_AT_ONCE, MAX_OUTCOMES_PER_BATCH // cells.starts[-1]):
            yield buffer
            buffer, num_rows = [], 0
    if buffer:
        yield buffer


def _merge_histogram(total: np.ndarray, row: dict) -> None:
    np.add.at(
        total.reshape(-1),
        np.frombuffer(row["places"], np.uint32),
        np.frombuffer(row["sums"], complex),
    )


def _serialize_histogram(
    tree: int, of_parents: bool, sums: np.ndarray, **extra_cols: list
) -> pa.RecordBatch:
    indices = np.flatnonzero(sums.real != 0)
    sparse_cols = {
        "places": [indices.astype(np.uint32).tobytes()],
        "sums": [sums.take(indices).tobytes()],
    }
    return pa.record_batch(
        {"tree": [tree], "of_parents": [of_parents], **sparse_cols, **extra_cols}
    )
