"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_matches_reference_sql,
    documents,
    add_conflicting_columns,
)
from vialflow.llm import bucket_tiles
from vialflow.llm.components import connected_components
from vialflow.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from vialflow.llm.parity_sketches import SimilarityRule, compute_intersection_sizes
from vialflow.llm.queries import near_duplicate_classes


def make_word_sequence(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def brute_force_jaccard_join(
    texts: dict[int, str], rule: SimilarityRule
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        starts = range(max(len(words) - rule.words + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[i : i + rule.words]) for i in starts}
    link_counts = dict.fromkeys(texts, 0)
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        intersection_size = len(shingles[left] & shingles[right])
        if intersection_size and 100 * intersection_size >= rule.percent * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in texts
    )


@pytest.fixture(scope="module")
def hard_texts() -> dict[int, str]:
    rng = random.Random(1)
    texts = [None, "", " \t", "", "One two", "one\x0bTWO", "one\u00a0two", "É b", "é b"]
    texts += ["a b c d e", "a a a a a a", "a " * 99]
    # Pairs at and just below the similarity threshold, on both sides of the size band boundaries.
    for size in (3, 6, 192, 255, 258, 768, 1023, 1026):
        texts += [
            make_word_sequence(f"at{size}_", 0, size + 4 + extra)
            for extra in (0, size // 3)
        ]
        texts += [
            make_word_sequence(f"below{size}_", 0, size + 4 + extra)
            for extra in (0, size // 3 + 1)
        ]
    texts += [make_word_sequence("chain", 10 * i, 100) for i in range(25)]
    texts += [
        f"{make_word_sequence('passage', 0, 80)} {make_word_sequence(f'own{i}_', 0, i)}"
        for i in range(60)
    ]
    for _ in range(80):
        words = make_word_sequence("crowd", 0, 120).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = rng.choice("xy")
        texts.append(" ".join(words))
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("rule", "block_sets"),
    [(SimilarityRule(), 8), (SimilarityRule(words=2, percent=60), 1024)],
)
def test_matches_brute_force(spark, hard_texts, rule, block_sets):
    components = find_similarity_components(
        documents(spark, hard_texts.items()), rule, block_sets=block_sets
    )
    assert sorted(components.collect()) == brute_force_jaccard_join(hard_texts, rule)


def test_components_are_exact_when_skipping_already_connected_pairs(spark, hard_texts):
    components = find_similarity_components(
        documents(spark, hard_texts.items()), count_links=False, block_sets=1
    )
    assert sorted(components.collect()) == [
        row[:3] for row in brute_force_jaccard_join(hard_texts, SimilarityRule())
    ]


@pytest.mark.parametrize(("own_words", "links"), [(16, 2999), (17, 0)])
def test_documents_sharing_a_passage_skip_tile_verification(
    spark, monkeypatch, own_words, links
):
    passage = make_word_sequence("w", 0, 100)
    verify_inputs = []
    verify = bucket_tiles._verify
    monkeypatch.setattr(
        bucket_tiles,
        "_verify",
        lambda df, *args: verify_inputs.append(df) or verify(df, *args),
    )
    texts = [
        f"{passage} {make_word_sequence(f'own{i}_', 0, own_words)}" for i in range(3000)
    ]
    components = find_similarity_components(
        documents(spark, enumerate(texts)), block_sets=50
    )
    assert sorted(components.collect()) == [
        (i, 96 + own_words, 0 if links else i, links) for i in range(3000)
    ]
    assert [df.count() for df in verify_inputs] == [0]


def test_matches_reference_sql_on_stored_documents(spark, medium_dir):
    assert_matches_reference_sql(spark, near_duplicate_classes, medium_dir, "documents")


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.integers(1, 1500),
    st.floats(0, 1),
    st.integers(60, 100),
    st.sampled_from([0, 0, 40]),
)
def test_similar_sets_share_signatures_within_tolerance(
    n_shared, split, percent, shift_bits
):
    n_differing = n_shared * (100 - percent) // percent
    hashes = np.random.default_rng(n_shared).integers(
        0, 2**64, n_shared + n_differing, np.uint64
    ) >> np.uint64(shift_bits)
    sets = [
        np.unique(hashes[: n_shared + int(split * n_differing)]),
        np.unique(hashes[int(split * n_differing) :]),
    ]
    rule = SimilarityRule(percent=percent)
    if rule.linked(sets, np.array([[0], [1]])).size:
        bands = [
            [(tolerance, set(keys)) for tolerance, keys in rule.signatures(shingles)]
            for shingles in sets
        ]
        assert any(
            left & right
            and len(left - right) <= left_tolerance
            and len(right - left) <= right_tolerance
            for (left_tolerance, left), (right_tolerance, right) in itertools.product(
                *bands
            )
        )
    else:
        assert len(np.unique(hashes)) < len(hashes)


def test_intersection_sizes_for_sets_spanning_multiple_bitmaps():
    sets = [np.arange(100_000), np.arange(20_000, 150_000), np.arange(0, 200_000, 2)]
    assert compute_intersection_sizes(
        sets, np.array([[0, 0, 1], [1, 2, 2]])
    ).tolist() == [80_000, 50_000, 65_000]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 1000)),
        (7, 7),
        (2000, 2000),
    ]
    expected = {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys(range(101, 1000), 100),
    }
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = make_word_sequence("w", 0, 150_000)
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (4, None),
        (5, None),
    ]
    rows += [(6, long_text), (7, long_text + " end"), (8, long_text[:200_000])]
    rows += [
        (9, make_word_sequence("x", 0, 50)),
        (10, make_word_sequence("x", 0, 51)),
        (10, make_word_sequence("y", 0, 200)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "component_id n_shingles count row own_cells"
    )
    assert sorted(find_similarity_components(docs).fillna(0).collect()) == [
        *[(0, 1, 0, 0)] * 2,
        *[(1, 1, 1, 2)] * 2,
        *[
            (2, 1, 1, 2),
            (4, 0, 4, 0),
            (5, 0, 5, 0),
            (6, 149_996, 6, 1),
            (7, 149_997, 6, 1),
            (8, 30_155, 8, 0),
        ],
        *[(9, 46, 9, 1), (10, 47, 9, 1), (10, 196, 9, 0)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(
        row.doc_id or 0 for row in deduplicated.select("doc_id").collect()
    ) == [0, 0, 1, 4, 5, 6, 8, 9]
    assert drop_near_duplicates(docs.limit(0)).collect() == []
