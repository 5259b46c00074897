"""Document fingerprints from which the differences between two versions can be recovered.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Each digest is added
to three cells. Subtracting two tables cancels the shared paragraphs. The rest are decoded by peeling: a digest
is recovered from a pure cell (one holding a single digest) and removed from its other cells, which may become
pure in turn. If peeling fails, the difference exceeds the tables' capacity and larger tables are built.

The operators are column expressions that depend only on their arguments, so other columns, duplicate rows and
the row count do not affect the result.
"""

import base64
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from vialflow.llm.tasks import limit_arrow_batch_size, sanitize_text

# Each line is a paragraph. Long lines are split at sentence boundaries so a small edit affects only part of them.
PARAGRAPH_PATTERN = re.compile(r"[^\n]{200}[^\n]*?[.!?] |[^\n]+")
# A table has three subtables of equal width, and a digest maps to one cell in each.
NUM_SUBTABLES = 3
SUBTABLE_WIDTH = 8
# A cell is one 128-bit sum. From high to low bits: digest sum (64), checksum sum (32) and count (32).
CELL_BYTES = 16
CELL_MASK = (1 << 128) - 1
LOW_MASK = (1 << 32) - 1

DIFFERENCE_FIELDS = {
    "removed": "array<long>",
    "added": "array<long>",
    "likeness": "double",
    "cells": "int",
}
VERSION_COMPARISON_FIELDS = {
    "old_fingerprint": "string",
    "new_fingerprint": "string",
    **DIFFERENCE_FIELDS,
}


def fingerprint(text: Column | str, width: int = SUBTABLE_WIDTH) -> Column:
    """Return the Base64-encoded IBLT of the full text. Its length is fixed by ``width``; null is treated as empty.

    Equal texts have equal fingerprints. Paragraph order and surrounding whitespace are ignored, but the number
    of times a paragraph occurs is significant.
    """
    limit_arrow_batch_size(SparkSession.active())

    @F.pandas_udf("string")
    def compute_fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_encode(_table(_make_iblt_entries(doc), width)) for doc in texts],
            dtype=object,
        )

    return compute_fingerprints(sanitize_text(text))


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints without their source texts. See ``compare_versions`` for the fields.

    All fields are null if either fingerprint is null, their widths differ, or the difference exceeds their
    capacity, which is about 1.5 times their width in paragraphs.
    """

    @F.pandas_udf(_to_schema_ddl(DIFFERENCE_FIELDS))
    def compare(
        old_fingerprints: pd.Series, new_fingerprints: pd.Series
    ) -> pd.DataFrame:
        rows = [
            (
                old_fp
                and new_fp
                and len(old_fp) == len(new_fp)
                and _peel_difference(_decode(old_fp), _decode(new_fp))
            )
            or [None] * len(DIFFERENCE_FIELDS)
            for old_fp, new_fp in zip(old_fingerprints, new_fingerprints)
        ]
        return pd.DataFrame(rows, columns=list(DIFFERENCE_FIELDS), dtype=object)

    return compare(old, new)


def compare_versions(
    old: Column | str, new: Column | str, width: int = SUBTABLE_WIDTH
) -> Column:
    """Return a struct with both texts' fingerprints and their exact difference. Null is treated as empty.

    ``removed`` and ``added`` are the sorted digests of the paragraphs found in only one version. ``likeness``
    is the Jaccard similarity of their paragraphs, or 1 if neither has any. ``cells`` is the table size at
    which peeling succeeded; the width doubles until it does.
    """
    limit_arrow_batch_size(SparkSession.active())

    @F.pandas_udf(_to_schema_ddl(VERSION_COMPARISON_FIELDS))
    def compare(old_texts: pd.Series, new_texts: pd.Series) -> pd.DataFrame:
        rows = [
            reconcile(old_text, new_text, width)
            for old_text, new_text in zip(old_texts, new_texts)
        ]
        return pd.DataFrame(rows, columns=list(VERSION_COMPARISON_FIELDS))

    return compare(sanitize_text(old), sanitize_text(new))


def hash_paragraphs(text: str) -> dict[int, str]:
    """Return the paragraphs keyed by signed 64-bit digest. Each occurrence of a paragraph gets a distinct digest."""
    counts, paragraphs_by_digest = Counter(), {}
    for paragraph in filter(None, map(str.strip, PARAGRAPH_PATTERN.findall(text))):
        counts[paragraph] += 1
        paragraphs_by_digest[
            xxh3_64_intdigest(paragraph.encode(), counts[paragraph]) - (1 << 63)
        ] = paragraph
    return paragraphs_by_digest


def reconcile(old: str, new: str, width: int = SUBTABLE_WIDTH) -> tuple:
    """Compute the ``compare_versions`` fields for one pair of texts."""
    version_entries = _make_iblt_entries(old), _make_iblt_entries(new)
    tables = [_table(entries, width) for entries in version_entries]
    fingerprints = [_encode(table) for table in tables]
    while not (difference := _peel_difference(*tables)):
        # The difference in entry counts is a lower bound on the number of differing paragraphs.
        width = max(
            2 * width, abs(len(version_entries[0]) - len(version_entries[1])) // 2
        )
        tables = [_table(entries, width) for entries in version_entries]
    return *fingerprints, *difference


def _to_schema_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def _make_iblt_entry(digest: int) -> tuple[int, int, int, int]:
    """Return the digest's packed cell value and the three hashes that select its cells."""
    hash_bits = xxh3_128_intdigest(digest.to_bytes(8, "little", signed=True))
    packed = (digest + (1 << 63)) << 64 | (hash_bits & LOW_MASK) << 32 | 1
    return (
        packed,
        hash_bits >> 32 & LOW_MASK,
        hash_bits >> 64 & LOW_MASK,
        hash_bits >> 96,
    )


def _make_iblt_entries(text: str) -> list[tuple[int, int, int, int]]:
    return [_make_iblt_entry(digest) for digest in hash_paragraphs(text)]


def _table(entries: Iterable[tuple[int, int, int, int]], width: int) -> list[int]:
    cells = [0] * (NUM_SUBTABLES * width)
    for packed, hash1, hash2, hash3 in entries:
        cells[hash1 % width] += packed
        cells[width + hash2 % width] += packed
        cells[2 * width + hash3 % width] += packed
    return cells


def _encode(cells: Iterable[int]) -> str:
    return base64.b64encode(
        b"".join([(cell & CELL_MASK).to_bytes(CELL_BYTES, "big") for cell in cells])
    ).decode()


def _decode(encoded: str) -> list[int]:
    data = base64.b64decode(encoded)
    return [
        int.from_bytes(data[offset : offset + CELL_BYTES], "big")
        for offset in range(0, len(data), CELL_BYTES)
    ]


def _peel_difference(
    old: Sequence[int], new: Sequence[int]
) -> tuple[list[int], list[int], float, int] | None:
    """Subtract the tables and decode the result by peeling. Return None if decoding fails."""
    width = len(old) // NUM_SUBTABLES
    cells = [(old_cell - new_cell) & CELL_MASK for old_cell, new_cell in zip(old, new)]
    removed = []
    added = []
    pending = list(range(len(cells)))
    while pending and len(removed) + len(added) <= len(cells):
        cell = cells[pending.pop()]
        if cell & LOW_MASK not in (1, LOW_MASK):
            continue
        changes, cell_value = (
            (removed, cell) if cell & LOW_MASK == 1 else (added, -cell & CELL_MASK)
        )
        digest = (cell_value >> 64) - (1 << 63)
        packed, *cell_hashes = _make_iblt_entry(digest)
        if packed == cell_value:
            changes.append(digest)
            for subtable, cell_hash in enumerate(cell_hashes):
                index = subtable * width + cell_hash % width
                cells[index] = (cells[index] - cell) & CELL_MASK
                pending.append(index)
    if any(cells):
        return None
    n_old = sum(old[:width]) & LOW_MASK
    n_union = n_old + len(added)
    return (
        sorted(removed),
        sorted(added),
        (n_old - len(removed)) / n_union if n_union else 1.0,
        len(cells),
    )
