"""Best-fit bin packing of documents into training sequences, subject to conflict constraints.

Pieces are assigned to equal-sized shards in a seeded random order, which spreads large sources and large
duplicate clusters across all shards. Each shard is packed independently, longest piece first.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.llm.tasks import map_groups
from vialflow.llm.words import word_count, words
from vialflow.operators.columns import compute_once
from vialflow.operators.running import with_row_number
from vialflow.sources.workspace import materialize

PIECES_PER_SHARD = 4096
# A shard whose bins reach this fill ratio is not worth repacking.
TIGHT_FILL_RATIO = 0.99


@dataclass(frozen=True)
class BinConstraints:
    """Per-bin limits, in addition to the rule that documents from one duplicate cluster never share a bin.

    A bin holds at most ``capacity`` tokens from at most ``max_sources`` sources, and never both sources of a
    pair in ``incompatible_sources``.
    """

    capacity: int = 2048
    max_sources: int = 4
    incompatible_sources: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("capacity and max_sources must be positive")


def pack_documents(
    docs_df: DataFrame,
    rules: BinConstraints = BinConstraints(),
    size: Column | None = None,
    cluster: Column | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Split each row of ``docs_df`` (``doc_id``, ``source``, ``text``) into pieces and assign them to bins.

    ``size`` is the document length in tokens and defaults to the word count. ``cluster`` is the duplicate cluster
    key and defaults to the text. A document longer than a bin is split into full-size pieces and a remainder.

    The result has ``doc_id``, ``source``, ``cluster`` (a hash of the key), the span (``piece_start``,
    ``piece_size``) and the placement (``bin_id``, ``bin_offset``). It is independent of row order and partitioning,
    and ties go to the oldest bin. A row with null or zero size yields one empty piece with no bin.
    A null cluster never conflicts, and a null source counts as a source. Duplicate rows and rows with a null id
    are all packed, other columns are ignored, and empty input produces an empty result.
    """
    size_col = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    key_col = F.col("text") if cluster is None else cluster
    items = docs_df.select(
        "doc_id",
        "source",
        F.when(key_col.isNotNull(), F.xxhash64(key_col)).alias("cluster"),
        size_col.alias("size"),
    )
    return pack_items(items, rules, shard_pieces, seed)


def pack_items(
    items: DataFrame,
    rules: BinConstraints,
    shard_pieces: int = PIECES_PER_SHARD,
    seed: int = 0,
    repack: bool = False,
) -> DataFrame:
    """Like ``pack_documents``, for rows with ``doc_id``, ``source``, a 64-bit ``cluster`` and a precomputed ``size``.

    If ``repack`` is set, each shard is packed with ``repacked_best_fit``.
    """
    fit_fn = repacked_best_fit if repack else best_fit
    piece_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(rules.capacity)
    )
    pieces_df = items.withColumn(
        "piece_start", F.explode_outer(piece_starts)
    ).withColumns(
        {
            "piece_size": F.least(
                F.col("size") - F.col("piece_start"), F.lit(rules.capacity)
            ),
            "draw": F.xxhash64(
                F.lit(seed), "doc_id", "source", "cluster", "size", "piece_start"
            ),
            "row_no": F.monotonically_increasing_id(),
        }
    )
    numbered_df = with_row_number(
        materialize(pieces_df), [], ["draw", "row_no"], "place"
    )

    def pack_shard(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        (shard,) = key
        rows.sort(key=lambda row: (-row[0], row[1]))
        placements = fit_fn(
            [
                (size, source, cluster)
                for size, _, _, source, cluster, _ in rows
                if size
            ],
            rules,
        )
        for size, _, doc_id, source, cluster, start in rows:
            bin_idx, offset = next(placements) if size else (None, None)
            yield doc_id, source, cluster, start, size, (
                shard * shard_pieces + bin_idx if size else None
            ), offset

    value_cols = ["piece_size", "place", "doc_id", "source", "cluster", "piece_start"]
    schema = "doc_id long, source string, cluster long, piece_start long, piece_size long, bin_id long, bin_offset long"
    return map_groups(
        numbered_df.selectExpr(f"(place - 1) div {shard_pieces} AS shard", *value_cols),
        ["shard"],
        pack_shard,
        schema,
    )


def build_packed_texts(docs_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Return each bin's ordered pieces as ``bin_id``, ``doc_ids`` and ``texts``, for a packing sized by word count.

    Texts are looked up by document id. Null ids, or ids shared by different texts, require the default clusters.
    """
    hashes_df = (
        docs_df.select("doc_id", F.xxhash64("text").alias("own_hash"))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    hashes_df = materialize(hashes_df)
    unique_hash_df = hashes_df.groupBy("doc_id").agg(
        F.when(F.count("*") == 1, F.min("own_hash")).alias("only_hash")
    )
    default_cluster_match = F.expr("doc_id <=> own_id AND cluster = own_hash")
    spans_df = placements_df.filter("bin_id IS NOT NULL").join(
        unique_hash_df, "doc_id", "left"
    )
    spans_df = spans_df.join(
        hashes_df.withColumnRenamed("doc_id", "own_id"), default_cluster_match, "left"
    )
    lookup_error = F.raise_error(
        F.format_string("cannot tell the text of the document with id %s", "doc_id")
    )
    spans_df = spans_df.withColumn(
        "cluster", F.coalesce("own_hash", "only_hash", lookup_error)
    )
    slices_df = spans_df.groupBy("cluster").agg(
        F.collect_set(F.struct("piece_start", "piece_size")).alias("cuts")
    )
    texts_df = (
        docs_df.select(F.xxhash64("text").alias("cluster"), "text")
        .dropDuplicates(["cluster"])
        .join(slices_df, "cluster")
    )
    slice_expr = "struct(cut.piece_start, array_join(slice(words, int(cut.piece_start) + 1, int(cut.piece_size)), ' '))"
    pieces_df = compute_once(texts_df, "words", words("text")).selectExpr(
        "cluster",
        f"inline(transform(cuts, cut -> {slice_expr})) AS (piece_start, text)",
    )
    placed_df = spans_df.join(materialize(pieces_df), ["cluster", "piece_start"])
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "text"))
    ).alias("pieces")
    bins_df = placed_df.groupBy("bin_id").agg(sorted_pieces)
    return bins_df.selectExpr(
        "bin_id", "pieces.doc_id AS doc_ids", "pieces.text AS texts"
    )


def best_fit(
    items: Sequence[tuple[int, str | None, int | None]], rules: BinConstraints
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset of each (size, source, cluster) item, in input order.

    Open bins are sorted by remaining capacity and track their sources and clusters as bitmasks. The search
    starts at the tightest bin that fits the item and scans forward until it finds a compatible one.
    """
    source_bits = defaultdict(lambda: 1 << len(source_bits))
    cluster_bits = defaultdict(lambda: 1 << len(cluster_bits), {None: 0})
    conflict_masks = defaultdict(int)
    for source_a, source_b in rules.incompatible_sources:
        conflict_masks[source_a] |= source_bits[source_b]
        conflict_masks[source_b] |= source_bits[source_a]

    open_bins, n_bins = [], 0
    for size, source, cluster in items:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        conflict_mask = conflict_masks[source]
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_idx, source_mask, cluster_mask = open_bins[i]
            has_conflict = cluster_mask & cluster_bit or source_mask & conflict_mask
            if (
                not has_conflict
                and (source_mask | source_bit).bit_count() <= rules.max_sources
            ):
                del open_bins[i]
                break
        else:
            remaining = rules.capacity
            bin_idx = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_idx,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_idx, rules.capacity - remaining


def repacked_best_fit(
    items: Sequence[tuple[int, str | None, int | None]], rules: BinConstraints
) -> Iterator[tuple[int, int]]:
    """Run ``best_fit``, then repack a growing number of the emptiest bins in source order to reduce the bin count.

    Small items that fit no existing bin are packed last and come from all sources, so their bins hit the source
    limit long before they are full.
    """
    placements = list(best_fit(items, rules))
    n_repack_bins = 1
    while True:
        bin_loads = Counter()
        for (size, _, _), (bin_idx, _) in zip(items, placements):
            bin_loads[bin_idx] += size
        if n_repack_bins >= len(
            bin_loads
        ) or bin_loads.total() >= TIGHT_FILL_RATIO * rules.capacity * len(bin_loads):
            return iter(placements)
        n_repack_bins *= 2
        emptiest_bins = set(sorted(bin_loads, key=bin_loads.get)[:n_repack_bins])
        item_indices = [
            i for i, (bin_idx, _) in enumerate(placements) if bin_idx in emptiest_bins
        ]
        item_indices.sort(key=lambda i: (items[i][1] is None, items[i][1] or ""))
        bin_indices, new_placements = sorted(emptiest_bins), list(
            best_fit([items[i] for i in item_indices], rules)
        )
        if len({bin_idx for bin_idx, _ in new_placements}) < len(bin_indices):
            for i, (bin_idx, offset) in zip(item_indices, new_placements):
                placements[i] = bin_indices[bin_idx], offset
