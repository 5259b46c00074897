"""Test incremental token counts from token trees against re-encoding the full text."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_parquet_rows
from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from vialflow.llm import token_trees
from vialflow.llm.token_counts import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    apply_edits,
    attach_edits,
    index_tokens,
)
from vialflow.llm.token_trees import PRETOKENIZER_PATTERN, TokenTree, split_into_leaves
from vialflow.sources.tables import read_table

TEXT_FRAGMENTS = [
    *"a s t 1 ' . é 語 。 \U0001f600 the 're 'll <|endoftext|>".split(),
    *" \n\t\u00a0\x1c\u0301",
    "  ",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def count():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    TEXTS,
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 30), TEXTS), max_size=6),
    st.integers(1, 8),
)
def test_token_tree_matches_full_encoding_after_edits(count, text, edits, leaf_chars):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_trees, "LEAF_CHARS", leaf_chars)
        tree = TokenTree.of(split_into_leaves(text, count))
        assert tree.n_tokens == count(text)
        for start_fraction, length, replacement in edits:
            start = int(start_fraction * len(text))
            expected, tree = text[:start] + replacement + text[
                start + length :
            ], TokenTree.from_bytes(tree.to_bytes())
            text, _ = tree.edit(
                text, start, min(start + length, len(text)), replacement, count
            )
            assert (text, tree.chars[1], tree.n_tokens) == (
                expected,
                len(expected),
                count(expected),
            )


def test_counts_tokens_in_stored_documents(spark, medium_dir, vocabulary, count):
    index = index_tokens(read_table(spark, medium_dir, "documents"), vocabulary)
    expected = {
        row["doc_id"]: count(row["text"])
        for row in read_parquet_rows(medium_dir, "documents")
    }
    assert dict(index.select("doc_id", "n_tokens").collect()) == expected


def test_counts_tokens_in_texts_without_split_boundaries(spark, vocabulary, count):
    # This vocabulary has a single-space token but no multi-space tokens.
    docs = documents(spark, [(1, "x" + " " * 1_100_000 + "y"), (2, "ab" * 100_000)])
    counts = index_tokens(docs, vocabulary).select("doc_id", "n_tokens").collect()
    assert sorted(counts) == [(1, 1_100_001), (2, count("ab" * 100_000))]


def test_applies_edit_log_with_edge_cases_to_stored_index(
    spark, vocabulary, count, tmp_path
):
    long_text = generate_text(random.Random(1), 100_000)
    docs = documents(
        spark,
        [
            (1, long_text),
            (2, None),
            (3, "one two"),
            (3, "one two"),
            (None, "kept"),
            (4, ""),
        ],
    )
    index_tokens(
        add_conflicting_columns(docs, "tree n_tokens"), vocabulary
    ).write.parquet(f"{tmp_path}/index")
    edit_log = [
        (1, 1, 300_000, 5, "middle"),
        (2, None, 9, None, "new"),
        (None, 1, 0, 1, "x"),
        (4, 1, None, 1, "x"),
    ]
    edit_log += [(3, 2, -2, 3, None), (3, 1, 4, 99, "three"), (3, 2, -2, 3, None)]
    edits = spark.createDataFrame(
        edit_log,
        "doc_id long, edit_no int, start long, length long, replacement string",
    )
    index = add_conflicting_columns(
        spark.read.parquet(f"{tmp_path}/index"), "edits start encoded_chars"
    )
    rows = sorted(
        apply_edits(attach_edits(index, edits), vocabulary).fillna(0).collect()
    )

    expected = [
        "kept",
        long_text[:300_000] + "middle" + long_text[300_005:],
        "new",
        "ne three",
        "ne three",
        "",
    ]
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, count(text)) for text in expected
    ]
    assert rows[1].n_tokens_before == count(long_text) and rows[1].encoded_chars < 400
    assert (
        apply_edits(
            attach_edits(index_tokens(docs.limit(0), vocabulary), edits), vocabulary
        ).collect()
        == []
    )
