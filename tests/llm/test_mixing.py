"""Test source mixing against a brute-force subset search and hand-computed targets."""

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_parquet_rows
from tests.llm.corpora import documents, add_conflicting_columns
from vialflow.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from vialflow.llm.queries import source_mix
from vialflow.llm.subset_sum import fit_budget

WEIGHTS_SCHEMA = "source string, weight double"


def collect_by_source(plan) -> dict:
    rows = plan.groupBy("source", "source_size", "target").sum("taken").collect()
    return {source: tuple(metrics) for source, *metrics in rows}


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 6000), st.integers(1, 4), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_fit_budget_finds_closest_subset_sum(counts_by_length, fraction):
    lengths, counts = np.array(sorted(counts_by_length.items())).T
    budget = int(fraction * lengths @ counts)
    subset_sums = (
        np.array(list(itertools.product(*(range(count + 1) for count in counts))))
        @ lengths
    )
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert selected_counts @ lengths == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(7, 20_000, 3)
    counts = 10**11 // lengths
    budget = int(lengths @ counts) * 2 // 5 + 1
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget and np.allclose(
        selected_counts / counts, 0.4, atol=1e-3
    )


def test_targets_match_hand_computed_values(spark):
    # Of 1200 words, 'Z' and then the null source are capped at three times their size; the rest is split 2:3.
    sizes = {"Z": 10, "a": 540, "é": 590, None: 60}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    docs = documents(
        spark,
        [(doc_id, "two\twords", None, source) for doc_id, source in enumerate(sources)],
    )
    expected = {
        "Z": (10, 30, 30),
        "a": (540, 396, 396),
        "é": (590, 594, 594),
        None: (60, 180, 180),
    }
    assert collect_by_source(plan_mix(docs, assign_cyclic_weights(docs))) == expected


def test_stored_documents_meet_word_count_targets_exactly(spark, medium_dir):
    plan = source_mix(spark, medium_dir)
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_parquet_rows(medium_dir, "documents")
    }
    rows = plan.collect()
    source_metrics = collect_by_source(plan).values()
    assert {row.doc_id: row["size"] for row in rows} == sizes
    assert all(
        row.taken == row["size"] * row.copies and row.copies <= 3 for row in rows
    )
    assert sum(target for _, target, _ in source_metrics) == pytest.approx(
        sum(sizes.values())
    )
    assert all(actual == round(target) for _, target, actual in source_metrics)


@pytest.mark.usefixtures("as_if_large")
def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, "w " * (1 if doc_id % 3 else doc_id), None, "hot")
            for doc_id in range(300)
        ],
    )
    weights = spark.createDataFrame([("hot", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        sorted(
            plan_mix(df, weights, share=1.5, seed=seed)
            .select("doc_id", "copies")
            .collect()
        )
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_handles_edge_case_rows(spark):
    duplicate_row = (3, "a b", None, "x")
    long_text = "w " * 300_000
    rows = [(1, None, None, "x"), (2, "", None, "empty"), duplicate_row, duplicate_row]
    rows += [(None, "c", None, "x"), (4, long_text, None, None)]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (5, "d", None, "unlisted")]),
        "size copies row identity place count",
    )
    weights = spark.createDataFrame(
        [("x", 1.0), ("x", 1.0), (None, 1.0), ("empty", 1.0), ("absent", None)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(docs, weights)
    expected = {
        "x": (5, 15, 15),
        "empty": (0, 0, 0),
        None: (300_000, 299_991, 300_000),
        "unlisted": (1, 0, 0),
    }
    assert plan.count() == 7 and collect_by_source(plan) == expected
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.select("doc_id").collect()) == {
        3: 6,
        None: 3,
        4: 1,
    }
    empty_docs = docs.limit(0)
    assert (
        apply_mix(
            empty_docs, plan_mix(empty_docs, assign_cyclic_weights(empty_docs))
        ).collect()
        == []
    )
