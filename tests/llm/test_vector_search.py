"""Test pivot-based vector search against a brute-force top-k search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import assert_matches_reference_sql, add_conflicting_columns
from vialflow.llm.queries import nearest_embeddings
from vialflow.llm.vector_search import (
    PivotTable,
    _search_block,
    pivot_distances,
    quantize,
    top_inner_products,
)


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def test_matches_reference_sql_on_stored_embeddings(spark, medium_dir):
    assert_matches_reference_sql(spark, nearest_embeddings, medium_dir, "embeddings")


@pytest.mark.parametrize(
    ("largest", "dimensions"), [(1, 3), (50, 2), (10**5, 8), (10**9, 4)]
)
def test_matches_brute_force_across_blocks(spark, largest, dimensions):
    vectors = dict(
        enumerate(
            np.random.default_rng(1)
            .integers(-largest, largest + 1, (400, dimensions))
            .tolist()
        )
    )
    df = spark.createDataFrame(vectors.items(), "vec_id long, vector array<long>")
    result = top_inner_products(
        df.filter("vec_id < 30"), df, 7, query_block=12, candidate_block=150
    )
    assert sorted(result.collect()) == brute_force_top_k(vectors, range(30), 7)


def test_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-100, 100, (40, 32))
    vectors = centroids.repeat(100, axis=0) + rng.integers(-3, 4, (4000, 32))
    distances = pivot_distances(vectors, centroids[:16])
    table = PivotTable(
        np.arange(4000), vectors, distances, np.linalg.norm(vectors, axis=1).max()
    )
    ids, _, n_scored = table.search(vectors[3000], distances[3000], 3000, 10)
    assert ids.tolist() == [
        row[2]
        for row in brute_force_top_k(dict(enumerate(vectors.tolist())), [3000], 10)
    ]
    assert n_scored < 2000


def make_vector_block(vectors: np.ndarray, pivots: np.ndarray) -> pa.Table:
    distances = pivot_distances(vectors, pivots).astype(np.float32)
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "vector": list(vectors),
            "distances": list(distances),
        }
    )


def assert_exact_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> None:
    ids = candidates["vec_id"].to_pylist()
    vectors = np.array(candidates["vector"].to_pylist())
    expected = []
    for query in queries.to_pylist():
        hits = [
            (query["vec_id"], *hit)
            for hit in zip(ids, vectors @ query["vector"])
            if hit[0] != query["vec_id"]
        ]
        expected += sorted(hits, key=lambda hit: (-hit[2], hit[1]))[:k]
    assert sorted(
        zip(*_search_block(queries, candidates, k).to_pydict().values())
    ) == sorted(expected)


def test_batches_nearby_queries_and_prunes_most_candidates(monkeypatch):
    rng = np.random.default_rng(3)
    centroids = rng.integers(-100, 100, (16, 32))
    vectors = rng.permutation(
        centroids.repeat(60, axis=0) + rng.integers(-3, 4, (960, 32))
    )
    search_results, search = [], PivotTable.search
    monkeypatch.setattr(
        PivotTable,
        "search",
        lambda *args: search_results.append(search(*args)) or search_results[-1],
    )
    block = make_vector_block(vectors, centroids)
    assert_exact_top_k(block[:160], block, 10)
    assert len(search_results) == len(centroids)
    assert sum(n_scored for *_, n_scored in search_results) < 160 * 960 / 4


@pytest.mark.parametrize("k", [1, 7, 299, 300, 500])
def test_breaks_ties_by_id_for_duplicate_and_zero_vectors(k):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-5, 6, (360, 3))
    vectors[::2], vectors[1::10] = [5, -5, 5], 0
    block = make_vector_block(vectors, vectors[:4])
    assert_exact_top_k(block[100:], block.take(rng.permutation(300)), k)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (2, [0.5]),
        (2, [0.75]),
        (3, []),
        (4, [0.5, 0.0, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
    ]
    embeddings = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors = add_conflicting_columns(
        embeddings.withColumn("vector", quantize("embedding", 64)),
        "rank score distances all",
    )
    expected = brute_force_top_k(
        {1: [64, -1], 2: [32], 3: [], 4: [32, 0, 576]}, [1, 2, 3, 4], 20
    )
    assert sorted(top_inner_products(vectors, vectors, 20).collect()) == expected
    assert top_inner_products(vectors, vectors.limit(0), 20).collect() == []
    assert top_inner_products(vectors.limit(0), vectors, 20).collect() == []
