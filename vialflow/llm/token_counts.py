"""Exact token counts, updated incrementally after edits without retokenizing entire documents."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.tasks import map_partitions, sanitize_text
from vialflow.llm.token_trees import PRETOKENIZER_PATTERN, TokenTree, split_into_leaves
from vialflow.sources.files import read_text_file

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
INDEX_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"
EDIT_FIELDS = ("start", "length", "replacement")
# Longer segments are pre-tokenized here because tiktoken's splitter overflows its stack on a million spaces.
LONG_SEGMENT_CHARS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary broadcast to the executors. The broadcast is about the size of the rank file."""

    ranks: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file, by default from the ``TOKENIZER_DIR`` directory.

        Paths without a URI scheme are resolved on the driver's local filesystem.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        content = read_text_file(
            spark, path if ":" in path else f"file://{os.path.abspath(path)}"
        )
        if content is None:
            raise FileNotFoundError(path)
        pairs = (line.split() for line in content.splitlines() if line)
        return cls(
            spark.sparkContext.broadcast(
                {base64.b64decode(token): int(rank) for token, rank in pairs}
            )
        )


def index_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a token index with ``doc_id``, ``text``, total ``n_tokens`` and a segment ``tree`` for each row.

    Persist the index and pass it to ``apply_edits`` when texts change. Null text becomes an empty string with
    zero tokens. Duplicate rows and rows with a null id are kept, other columns are ignored, and empty input
    produces an empty index.
    """
    ranks = vocabulary.ranks

    def index_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        count_tokens = _build_token_counter(ranks.value)
        for doc_id, text in rows:
            tree = TokenTree.of(split_into_leaves(text, count_tokens))
            yield doc_id, text, tree.n_tokens, tree.to_bytes()

    return map_partitions(
        docs.select("doc_id", sanitize_text("text")), index_partition, INDEX_SCHEMA
    )


def attach_edits(index: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an ``edits`` column to ``index`` from a log with ``doc_id``, ``edit_no`` and the ``EDIT_FIELDS``.

    Edits are sorted by ``edit_no`` (nulls first), then by the edit fields. Identical log rows are deduplicated.
    """
    sorted_edits = F.sort_array(F.collect_set(F.struct("edit_no", *EDIT_FIELDS))).alias(
        "edits"
    )
    return index.drop("edits").join(
        edit_log.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(sorted_edits),
        "doc_id",
        "left",
    )


def apply_edits(index: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the index's ``edits`` column, adding ``n_tokens_before`` and ``encoded_chars`` (characters retokenized).

    ``edits`` is an array of structs. Each replaces ``length`` code points at ``start`` with ``replacement``,
    where ``start`` is a zero-based offset into the result of the previous edit. Ranges are clamped to the text.
    A null length is treated as 0 and a null replacement as empty. A null start or a null array is a no-op.
    """
    ranks = vocabulary.ranks

    def update_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        count_tokens = _build_token_counter(ranks.value)
        for doc_id, text, tree_bytes, edits in rows:
            tree = TokenTree.from_bytes(tree_bytes)
            n_tokens_before, encoded_chars = tree.n_tokens, 0
            for edit in edits or ():
                if edit and edit["start"] is not None:
                    bounds = edit["start"], edit["start"] + max(edit["length"] or 0, 0)
                    start, end = (min(max(offset, 0), len(text)) for offset in bounds)
                    text, region_chars = tree.edit(
                        text, start, end, edit["replacement"] or "", count_tokens
                    )
                    encoded_chars += region_chars
            yield doc_id, text, tree.n_tokens, tree.to_bytes(), n_tokens_before, encoded_chars

    schema = f"{INDEX_SCHEMA}, n_tokens_before long, encoded_chars long"
    return map_partitions(
        index.select("doc_id", "text", "tree", "edits"), update_partition, schema
    )


def _build_token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text. Special tokens are treated as ordinary text."""

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "counter", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_tokens(text: str) -> int:
        if len(text) < LONG_SEGMENT_CHARS:
            return len(get_encoder(PRETOKENIZER_PATTERN)(text))
        return sum(
            len(get_encoder("(?s).+")(pretoken))
            for pretoken in regex.findall(PRETOKENIZER_PATTERN, text)
        )

    return count_tokens
