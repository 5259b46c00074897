"""Tests for fingerprint reconciliation, using the multiset difference of paragraphs as the reference."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import add_conflicting_columns
from vialflow.llm.fingerprints import (
    NUM_SUBTABLES,
    SUBTABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    hash_paragraphs,
    reconcile,
)

PARAGRAPHS = st.lists(st.integers(0, 150).map("paragraph {}".format), max_size=200)


def lines(start: int, stop: int) -> str:
    return "\n".join(f"line {i}" for i in range(start, stop))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(PARAGRAPHS, PARAGRAPHS)
def test_reconcile_recovers_exact_paragraph_diff(old, new):
    texts = "\n".join(old), "\n".join(new)
    _, _, removed, added, similarity, _ = reconcile(*texts)
    old, new = Counter(old), Counter(new)
    assert Counter(map(hash_paragraphs(texts[0]).get, removed)) == old - new
    assert Counter(map(hash_paragraphs(texts[1]).get, added)) == new - old
    assert similarity == (
        (old & new).total() / (old | new).total() if old or new else 1
    )


def test_table_size_scales_with_diff_size_not_text_length():
    *_, removed, added, _, n_cells = reconcile(lines(0, 50_000), lines(1, 50_001))
    assert (len(removed), len(added), n_cells) == (1, 1, NUM_SUBTABLES * SUBTABLE_WIDTH)
    *_, removed, added, _, n_cells = reconcile(lines(0, 3000), lines(1000, 4000))
    assert (len(removed), len(added)) == (1000, 1000) and 2000 < n_cells < 8000


def test_small_edit_to_long_paragraph_keeps_similarity_high():
    text = " ".join(f"This is sentence {i}." for i in range(200))
    assert " ".join(hash_paragraphs(text).values()) == text
    assert 0.8 < reconcile(text, text[:-30])[4] < 1


def test_stored_fingerprints_handle_edge_case_rows(spark):
    pairs = [
        (None, ""),
        *[("a\nb", "b\r\n\n a")] * 2,
        (lines(0, 9), lines(0, 10)),
        (lines(0, 99), None),
    ]
    versions = add_conflicting_columns(
        spark.createDataFrame(pairs, "old string, new string"), "likeness cells"
    )
    fingerprints = versions.withColumns(
        {
            "one": fingerprint("old"),
            "other": fingerprint("new"),
            "wide": fingerprint("new", 16),
        }
    )
    comparisons = fingerprints.select(
        "one",
        "other",
        compare_versions("old", "new"),
        compare_fingerprints("one", "other"),
        compare_fingerprints("one", "wide")["likeness"],
    )
    rows = comparisons.collect()
    similarities = [
        (exact.likeness, stored.likeness) for _, _, exact, stored, _ in rows
    ]
    assert similarities == [*[(1, 1)] * 3, (0.9, 0.9), (0, None)]
    assert all(
        (old_fp, new_fp, mixed_width) == (*exact[:2], None)
        for old_fp, new_fp, exact, _, mixed_width in rows
    )
    assert rows[0].one == rows[0].other and rows[3][3].added == [
        *hash_paragraphs("line 9")
    ]
    assert comparisons.filter("false").collect() == []
