"""Exact maximum inner product search (MIPS) with pivot-based pruning.

Distances from each vector to a set of pivots are precomputed. By the triangle inequality, the largest per-pivot
difference between a query's and a candidate's distances is a lower bound on the distance between them, which
gives an upper bound on their inner product. Candidates are scored in descending order of that bound until it
falls below the k-th best score. Pruning is effective for clustered vectors but saves nothing for uniformly
distributed high-dimensional vectors.

Queries with the same nearest pivot are batched. Bounds are then computed against the batch's range of distances
to each pivot, so the batch shares one candidate order. Each query still terminates independently.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.llm.sampling import sample_per_class
from vialflow.operators.parallelism import get_shuffle_partitions
from vialflow.operators.ranking import top_per_group
from vialflow.sources.workspace import materialize, materialize_with_metrics

# Inner products of vectors up to this squared norm cannot overflow a 64-bit integer.
MAX_SQUARED_NORM = 2.0**62
# Bounds are widened by this fraction of the largest distance, which exceeds the float32 rounding error.
ROUNDING_TOLERANCE = 1e-6
MAX_SCORING_BATCH_SIZE = 1024
MAX_QUERY_BATCH_SIZE = 64


def quantize(embedding_col: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, non-finite or too large for 64-bit scores."""
    scaled = F.transform(embedding_col, lambda x: x.cast("double") * scale)
    # Nulls propagate through the sum and Spark orders NaN above every number, so both fail the check below.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm <= MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = 32,
    pivot_sample_size: int = 1000,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantize``. Candidates with the query's
    own id are excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Other
    columns are ignored, and the result is empty if either input is empty.

    Each task searches one query block against one candidate block and returns up to ``k`` rows per query. Pivots
    are selected from a sample of ``pivot_sample_size`` candidates and affect only performance.
    """
    valid_candidates, n_candidates = _materialize_valid_vectors(candidates)
    valid_queries, n_queries = _materialize_valid_vectors(queries)
    pivots = _select_pivots(valid_candidates, n_pivots, pivot_sample_size)
    block_counts = {
        "query_block": max(1, math.ceil(n_queries / query_block)),
        "candidate_block": max(1, math.ceil(n_candidates / candidate_block)),
    }
    n_partitions = get_shuffle_partitions(queries.sparkSession)

    def group_by_block_pair(vectors: DataFrame, block_col: str, other_block_col: str):
        with_distances = materialize(_with_pivot_distances(vectors, pivots))
        bucketed = with_distances.withColumn(
            block_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col])).cast("int"),
        )
        replicated = bucketed.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))),
        )
        return replicated.repartition(n_partitions, *block_counts).groupBy(
            *block_counts
        )

    block_pairs = group_by_block_pair(
        valid_queries, "query_block", "candidate_block"
    ).cogroup(group_by_block_pair(valid_candidates, "candidate_block", "query_block"))
    local_top_k = block_pairs.applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id long, vec_id long, score long",
    )
    top_k = top_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """A search index over one block of candidates and their precomputed pivot distances."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        max_query_norm: float,
    ):
        self.ids = ids
        self.distances = np.ascontiguousarray(distances.T, np.float32)
        self.farthest = float(distances.max())
        self.squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        # Floating-point arithmetic is faster, and is exact as long as every partial sum fits in the mantissa.
        score_bound = max_query_norm * math.sqrt(self.squares.max())
        self.vectors = vectors.astype(
            np.float32
            if score_bound < 2**23
            else np.float64 if score_bound < 2**52 else np.int64
        )

    def search(
        self,
        queries: np.ndarray,
        distances: np.ndarray,
        exclude_ids: np.ndarray | int,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` candidate ids and scores, concatenated in query order, and the number of pairs scored.

        Accepts a single query or one query per row, each with an id in ``exclude_ids``. The closer the queries are
        to each other, the more candidates are pruned.
        """
        queries = np.atleast_2d(queries)
        distances = np.atleast_2d(distances)
        exclude_ids = np.atleast_1d(exclude_ids)
        query_bounds, candidate_bounds = self._bounds(queries, distances)
        order = np.argsort(-candidate_bounds)

        queries = queries.astype(self.vectors.dtype)
        top_k = _TopKAccumulator(len(queries), k, self.vectors.dtype)
        n_visited = n_scored = 0
        while n_visited < len(order):
            active = np.flatnonzero(
                query_bounds + candidate_bounds[order[n_visited]] >= top_k.to_beat
            )
            if not len(active):
                break
            batch = order[
                n_visited : n_visited
                + max(1, k, min(n_visited, MAX_SCORING_BATCH_SIZE))
            ]
            scores = queries[active] @ self.vectors.take(batch, axis=0).T
            n_visited = n_visited + len(batch)
            n_scored = n_scored + scores.size
            is_eligible = top_k.is_beaten(active, self.ids[batch], scores) & (
                self.ids[batch] != exclude_ids[active, None]
            )
            rows, columns = np.nonzero(is_eligible)
            top_k.add(active[rows], self.ids[batch[columns]], scores[rows, columns])
        return top_k.ids, top_k.scores.astype(np.int64), n_scored

    def _bounds(
        self, queries: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-query and per-candidate terms whose sum is an upper bound on the pair's score."""
        query_distances = distances.T.astype(np.float32)
        gap_below = (query_distances.min(axis=1, keepdims=True) - self.distances).max(
            axis=0
        )
        gap_above = (self.distances - query_distances.max(axis=1, keepdims=True)).max(
            axis=0
        )
        tolerance = ROUNDING_TOLERANCE * (self.farthest + float(distances.max()))
        min_distances = np.maximum(
            np.maximum(gap_below, gap_above).astype(np.float64) - tolerance, 0
        )
        query_sq_norms = np.square(queries, dtype=np.float64).sum(axis=1)
        return (
            query_sq_norms * (1 + ROUNDING_TOLERANCE) / 2,
            (self.squares * (1 + ROUNDING_TOLERANCE) - min_distances**2) / 2,
        )


class _TopKAccumulator:
    """The running top ``k`` candidates per query, sorted by query, descending score and id."""

    def __init__(self, n_queries: int, k: int, score_dtype: np.dtype):
        self.k = k
        self.queries = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, score_dtype)
        self.to_beat = np.full(n_queries, np.iinfo(np.int64).min, score_dtype)
        self.last_id = np.full(n_queries, np.iinfo(np.int64).max)

    def is_beaten(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``scores`` (rows: ``queries``, columns: ``ids``) that outrank the query's k-th best."""
        thresholds = self.to_beat[queries, None]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids < self.last_id[queries, None])
        )

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in scored pairs, keeping only the top ``k`` per query."""
        queries, ids, scores = map(
            np.append, (self.queries, self.ids, self.scores), (queries, ids, scores)
        )
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            queries[order], queries[order]
        )
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        self.queries, self.ids, self.scores = queries[top_k], ids[top_k], scores[top_k]
        self.to_beat[queries[kth]], self.last_id[queries[kth]] = scores[kth], ids[kth]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix with one row per vector and one column per pivot."""
    n_dims = max(vectors.shape[1], pivots.shape[1])
    vectors = _pad_columns(vectors, n_dims).astype(np.float64)
    return np.stack(
        [
            np.linalg.norm(vectors - pivot, axis=1)
            for pivot in _pad_columns(pivots, n_dims)
        ],
        axis=1,
    )


def _materialize_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    valid = vectors.select("vec_id", "vector").filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("vector").alias("vector")
    )
    materialized, metrics = materialize_with_metrics(deduplicated, rows=F.count("*"))
    return materialized, metrics.get("rows", 0)


def _select_pivots(vectors: DataFrame, n_pivots: int, sample_size: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of a sample of the vectors."""
    sample, _ = sample_per_class(
        vectors.withColumn("all", F.lit(True)), "all", ["vec_id"], sample_size
    )
    points = _lists_to_matrix(
        sample.toArrow().sort_by("vec_id")["vector"].combine_chunks()
    )
    if not len(points):
        return np.zeros((1, 0), np.int64)
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < n_pivots and min_distances.max() > 0:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(points, points[pivot_indices[-1:]])[:, 0]
        )
    return points[pivot_indices]


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<float>")
    def compute_distances(list_array: pa.Array) -> pa.Array:
        matrix = pivot_distances(_lists_to_matrix(list_array), pivots).astype(
            np.float32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1, dtype=np.int32) * len(pivots), matrix.ravel()
        )

    return vectors.withColumn("distances", compute_distances("vector"))


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        (query_ids, query_vectors, query_distances), (ids, vectors, distances) = map(
            _block_to_numpy, (queries, candidates)
        )
        n_dims = max(query_vectors.shape[1], vectors.shape[1])
        index = PivotTable(
            ids,
            _pad_columns(vectors, n_dims),
            distances,
            np.linalg.norm(query_vectors, axis=1).max(),
        )
        result_counts = np.minimum(k, len(ids) - np.isin(query_ids, ids))
        for batch in _batch_by_nearest_pivot(query_distances):
            top_ids, scores, _ = index.search(
                _pad_columns(query_vectors[batch], n_dims),
                query_distances[batch],
                query_ids[batch],
                k,
            )
            results.append(
                np.stack(
                    [query_ids[batch].repeat(result_counts[batch]), top_ids, scores]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _batch_by_nearest_pivot(distances: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of row indices, grouped by nearest pivot and sorted by distance to it."""
    nearest_pivots = distances.argmin(axis=1)
    for pivot in np.unique(nearest_pivots):
        rows = np.flatnonzero(nearest_pivots == pivot)
        yield from np.array_split(
            rows[distances[rows, pivot].argsort()],
            math.ceil(len(rows) / MAX_QUERY_BATCH_SIZE),
        )


def _block_to_numpy(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return block["vec_id"].to_numpy(), *(
        _lists_to_matrix(block[name].combine_chunks())
        for name in ("vector", "distances")
    )


def _lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
