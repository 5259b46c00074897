"""Tests for array-based sketch cell counting and byte-level word counting."""

from collections import defaultdict

import numpy as np

from tests.helpers import get_physical_plan
from vialflow.llm import cell_holders, jaccard_join
from vialflow.llm.parity_sketches import BAND_MASK, SimilarityRule
from vialflow.llm.words import word_count, word_count_by_splitting


def test_returns_one_row_per_signature_with_count_and_min_doc_id(spark, monkeypatch):
    monkeypatch.setattr(cell_holders, "CELLS_SENT_AT_ONCE", 100)
    monkeypatch.setattr(cell_holders, "CELLS_PASSED_AT_ONCE", 50)
    pool = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)

    def sketch(doc_id):
        yield np.append(
            np.random.default_rng(doc_id + 50).choice(pool, 30),
            [-(2**63), 0, 2**63 - 1],
        ), doc_id

    expected = defaultdict(list)
    for doc_id in range(-50, 50):
        for signature in next(sketch(doc_id))[0].tolist():
            expected[signature].append(doc_id)
    schema = "signature long, holders long, least long"
    result = cell_holders.map_signature_counts(
        spark.range(-50, 50, 1, 3), sketch, lambda *columns: [columns], schema
    )
    assert sorted(result.collect()) == sorted(
        (key, len(doc_ids), min(doc_ids)) for key, doc_ids in expected.items()
    )


def test_counts_unique_cells_without_explode(spark):
    docs = spark.createDataFrame(
        [(1, b"a b"), (2, b"a b"), (3, b"c"), (4, b"")], "doc_id long, text binary"
    )
    unique_counts = jaccard_join._count_unique_cells(docs, SimilarityRule())
    assert "Generate" not in get_physical_plan(
        unique_counts
    ) and unique_counts.collect() == [(3, {0: 1})]


def test_word_count_implementations_match(spark):
    texts = [None, "", " \t", "a\x0bb\x0cc\rd\n", " a\u00a0b\x1cc\x85d\u2028e  f"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    counts = df.select(word_count("text"), word_count_by_splitting("text")).collect()
    assert counts == [(count, count) for count in (0, 0, 0, 4, 2)]


def test_unique_cell_count_intermediate_rows_grow_at_most_linearly(spark, monkeypatch):
    monkeypatch.setattr(cell_holders, "MIN_RANGES", 64)
    monkeypatch.setattr(cell_holders, "CELLS_PASSED_AT_ONCE", 10_000)
    outputs, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
    )

    def count_intermediate_rows(size: int) -> int:
        rows = [
            (i, " ".join(f"{i}:{j}" for j in range(200 + i % 99)).encode())
            for i in range(-size, size)
        ]
        df = jaccard_join._count_unique_cells(
            spark.createDataFrame(rows, "doc_id long, text binary"), SimilarityRule()
        )
        sketches = {
            i: SimilarityRule().signatures(SimilarityRule().shingles(text))
            for i, text in rows
        }
        expected = {
            i: {keys[0] & BAND_MASK: len(keys) for _, keys in bands}
            for i, bands in sketches.items()
        }
        assert sorted(df.collect()) == sorted(expected.items())
        return sum(outputs.pop().count() for _ in range(len(outputs)))

    assert count_intermediate_rows(250) <= 5 * count_intermediate_rows(50)
