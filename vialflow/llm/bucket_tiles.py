"""Verify candidate pairs of shingle sets that share a bucket, for buckets of any size.

A set has one membership row in ``seats`` for each of its buckets. Buckets are split into blocks of bounded size,
and each task processes a tile of two blocks. It emits a match count and one edge per set, never the pairs themselves.

A hot bucket has many blocks and would need a quadratic number of tiles, so sets that only share a passage with
the rest of the bucket are pruned first. The remaining near-duplicates are clustered into groups that need no
internal verification, and tiles are generated only for the sets outside the largest group.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.llm.components import connected_components, local_connected_components
from vialflow.llm.parity_sketches import SimilarityRule, compute_intersection_sizes
from vialflow.llm.tasks import map_groups, map_rows
from vialflow.sources.workspace import materialize, materialize_with_metrics

# Approximate upper bounds on the number of shingles and sets per block.
SHINGLES_PER_BLOCK = 1 << 20
SETS_PER_BLOCK = 1024
HOT_BUCKET_BLOCKS = 3


def verify_candidate_pairs(
    seats: DataFrame,
    sets: DataFrame,
    rule: SimilarityRule,
    count_links: bool,
    block_sets: int,
) -> DataFrame:
    """Return rows of ``set_no``, ``first_id``, a ``root`` ID reachable from the set, and a ``partners`` count.

    ``seats`` holds bucket memberships: ``set_no``, ``n_shingles``, the bucket's ``leader`` and all of the set's
    ``leaders``. ``sets`` has ``set_no``, ``first_id``, ``copies`` and ``shingles``. The edges from ``first_id`` to
    ``root`` connect exactly the linked sets. With ``count_links``, a set's ``partners`` values sum to the total
    ``copies`` of all sets linked to it.
    """
    ungrouped = seats.withColumns(
        {"group": F.lit(None).cast("long"), "joined": F.lit(False)}
    )
    assignments, max_blocks = _assign_blocks(ungrouped, block_sets)
    if max_blocks >= HOT_BUCKET_BLOCKS:
        ungrouped = materialize(
            _prune_hot_buckets(assignments, sets, rule).select(*ungrouped.columns)
        )
        assignments, max_blocks = _assign_blocks(ungrouped, block_sets)
    if max_blocks < HOT_BUCKET_BLOCKS:
        return _verify(assignments, "0", "blocks - 1", sets, rule)

    find_groups = _find_cliques if count_links else _find_adjacent_block_components
    groups = materialize(
        find_groups(
            assignments.filter(F.col("blocks") >= HOT_BUCKET_BLOCKS), sets, rule
        )
    )
    grouped = materialize(
        ungrouped.drop("group").join(groups.select("set_no", "group"), "set_no", "left")
    )
    group_sizes = grouped.dropna(subset="group").groupBy("leader", "group").count()
    largest_groups = materialize(
        group_sizes.groupBy("leader").agg(F.max_by("group", "count").alias("largest"))
    )
    flagged = grouped.join(largest_groups, "leader", "left").withColumn(
        "joined", F.expr("(`group` = largest) IS TRUE")
    )
    # Materialize first: Spark does not split a skewed join whose partitioning the next aggregation could reuse.
    assignments, _ = _assign_blocks(materialize(flagged), block_sets)
    return _verify(
        assignments, "0", "if(joined, open_blocks, blocks) - 1", sets, rule
    ).unionByName(groups.drop("group"))


def _prune_hot_buckets(
    seats: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Drop hot-bucket memberships whose set has too many exclusive shingles to match any set in the bucket.

    The exclusive shingles of two sets are all in their symmetric difference. A set's excess is how far its exclusive
    shingles exceed its share of the allowed difference, so a pair can match only if its excesses sum to at most zero.
    """
    hot_members = seats.filter(F.col("blocks") >= HOT_BUCKET_BLOCKS)
    hot_sets = sets.join(hot_members.select("set_no").distinct(), "set_no")
    unpacked = map_rows(
        hot_sets.select("set_no", "shingles"),
        lambda set_no, packed: [(set_no, np.frombuffer(packed, np.int64))],
        "set_no long, shingles array<long>",
    )
    by_shingle = unpacked.select(
        "set_no", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    exclusive = by_shingle.agg(
        F.count("*").alias("holders"), F.min("set_no").alias("set_no")
    ).filter("holders = 1")
    excess = f"{100 + rule.percent} * coalesce(count, 0) - {100 - rule.percent} * n_shingles AS excess"
    scored = materialize(
        hot_members.join(
            exclusive.groupBy("set_no").count(), "set_no", "left"
        ).selectExpr("*", excess)
    )
    min_excess = materialize(
        scored.groupBy("leader").agg(F.min("excess").alias("least_excess"))
    )
    candidates = scored.join(min_excess, "leader").filter("excess + least_excess <= 0")
    return seats.filter(F.col("blocks") < HOT_BUCKET_BLOCKS).union(
        candidates.select(*seats.columns)
    )


def _find_cliques(
    crowds: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find sets close enough to their largest hot bucket's centroid to form a clique by the triangle inequality.

    ``crowds`` holds the hot-bucket memberships. The centroid consists of the shingles found in a majority of the
    sets in the bucket's first block. Any centroid gives a correct result; a good one gives a larger clique.
    """

    def compute_centroid(bucket_key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        values, counts = np.unique(
            np.frombuffer(b"".join(row[0] for row in rows), np.uint64),
            return_counts=True,
        )
        yield *bucket_key, values[2 * counts > len(rows)].tobytes()

    def match_centroid(
        set_no: int,
        first_id: int,
        copies: int,
        leader: int,
        packed: bytes,
        centroid: bytes,
    ) -> Iterator[tuple]:
        shingles = np.frombuffer(packed, np.uint64)
        distance = len(
            np.setxor1d(
                shingles, np.frombuffer(centroid, np.uint64), assume_unique=True
            )
        )
        # Each set may differ from the centroid by at most its own share of a pair's allowed difference.
        if distance <= rule.max_difference(len(shingles), 0):
            yield set_no, first_id, copies, leader

    first_blocks = (
        crowds.filter("block = 0").join(sets, "set_no").select("leader", "shingles")
    )
    centroids = materialize(
        map_groups(
            first_blocks, ["leader"], compute_centroid, "leader long, centre binary"
        )
    )
    largest_buckets = crowds.groupBy("set_no").agg(
        F.max_by("leader", F.struct("seats", "leader")).alias("leader")
    )
    candidates = largest_buckets.join(sets, "set_no").join(centroids, "leader")
    members = materialize(
        map_rows(
            candidates.select(
                "set_no", "first_id", "copies", "leader", "shingles", "centre"
            ),
            match_centroid,
            "set_no long, first_id long, copies long, group long",
        )
    )
    totals = materialize(
        members.groupBy("group").agg(
            F.min("first_id").alias("root"), F.sum("copies").alias("total")
        )
    )
    return members.join(totals, "group").selectExpr(
        "set_no", "first_id", "root", "total - copies AS partners", "group"
    )


def _find_adjacent_block_components(
    crowds: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find connected components by comparing each block only with itself and its adjacent blocks."""
    edges = _verify(
        crowds, "greatest(block - 1, 0)", "least(block + 1, blocks - 1)", sets, rule
    )
    components = connected_components(
        edges.select("first_id", "root")
    ).withColumnRenamed("node", "first_id")
    labelled = (
        edges.select("set_no", "first_id")
        .distinct()
        .join(components, "first_id", "left")
    )
    root = "coalesce(component, first_id)"
    return labelled.selectExpr(
        "set_no", "first_id", f"{root} AS root", "0L AS partners", f"{root} AS `group`"
    )


def _assign_blocks(seats: DataFrame, block_sets: int) -> tuple[DataFrame, int]:
    """Return the memberships with an assigned ``block``, and the maximum block count of any bucket.

    Buckets with no pair to verify are dropped. The first ``open_blocks`` of a bucket's ``blocks`` hold the sets
    not flagged as ``joined``.
    """

    def count_blocks(condition: Column) -> Column:
        load = F.greatest(
            F.sum(F.when(condition, F.col("n_shingles"))) / SHINGLES_PER_BLOCK,
            F.count_if(condition) / block_sets,
        )
        return F.ceil(load).cast("int")

    bucket_stats = seats.groupBy("leader").agg(
        F.count("*").alias("seats"),
        count_blocks(~F.col("joined")).alias("open_blocks"),
        (count_blocks(~F.col("joined")) + count_blocks(F.col("joined"))).alias(
            "blocks"
        ),
    )
    sizes, metrics = materialize_with_metrics(
        bucket_stats.filter("seats > 1 AND open_blocks > 0"), most=F.max("blocks")
    )
    block_expr = "if(joined, open_blocks + pmod(hash(set_no), blocks - open_blocks), pmod(hash(set_no), open_blocks))"
    return (
        seats.join(sizes, "leader").withColumn("block", F.expr(block_expr)),
        metrics.get("most") or 0,
    )


def _verify(
    seats: DataFrame, first: str, last: str, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare each bucket member with blocks ``first`` through ``last``, both given as SQL expressions.

    Returns one row per tile and matched set, with its match count and the smallest ID reachable within the tile.
    """

    def verify_tile(tile_key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        leader, low_block, high_block = tile_key
        first_ids, set_nos, copies, blocks, groups, leaders, packed = zip(
            *sorted(rows, key=lambda row: row[:2])
        )
        sides = np.arange(len(rows)) if low_block == high_block else np.array(blocks)
        group_labels = {}
        labels = np.array(
            [
                i if group is None else group_labels.setdefault(group, i)
                for i, group in enumerate(groups)
            ]
        )
        pairs = np.array(
            np.nonzero((sides[:, None] < sides) & (labels[:, None] != labels))
        )
        # Verify a pair only in the first bucket it shares, so each link is counted once.
        earlier_buckets = [
            np.array([other for other in set_leaders if other < leader], np.int64)
            for set_leaders in leaders
        ]
        pairs = pairs[:, compute_intersection_sizes(earlier_buckets, pairs) == 0]
        if not pairs.size:
            return
        links = rule.linked(
            [np.frombuffer(shingles, np.uint64) for shingles in packed], pairs
        )
        match_counts = np.bincount(
            links.ravel(), np.array(copies)[links[::-1].ravel()], len(rows)
        )
        roots = local_connected_components(len(rows), links)
        for index in np.flatnonzero(match_counts):
            yield set_nos[index], first_ids[index], first_ids[roots[index]], int(
                match_counts[index]
            )

    replicated = seats.join(sets, "set_no").withColumn(
        "facing", F.expr(f"explode(sequence({first}, {last}))")
    )
    tiled = replicated.withColumns(
        {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
    )
    key_columns = ["leader", "low", "high"]
    value_columns = [
        "first_id",
        "set_no",
        "copies",
        "block",
        "group",
        "leaders",
        "shingles",
    ]
    schema = "set_no long, first_id long, root long, partners long"
    return materialize(
        map_groups(
            tiled.select(*key_columns, *value_columns), key_columns, verify_tile, schema
        )
    )
