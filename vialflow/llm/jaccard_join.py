"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Sketch each text in its size bands and count cell frequencies across all sketches. Prune texts with more
   unique cells than the tolerance allows, since they cannot match any other text.
2. Deduplicate the remaining shingle sets, so exact duplicates add no cost downstream.
3. Apply prefix filtering: join each set on its rarest ``tolerance + 1`` cells, one of which matching sets must
   share. Cells with the same leader (the first set containing them) form one bucket, which avoids generating
   a candidate pair once per shared cell.
4. Verify each bucket's candidate pairs in tiles of bounded size, first by Hamming distance and then exactly.
5. Compute connected components over the resulting edges.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from vialflow.llm.bucket_tiles import SETS_PER_BLOCK, verify_candidate_pairs
from vialflow.llm.cell_holders import map_signature_counts, count_exclusive_signatures
from vialflow.llm.components import connected_components
from vialflow.llm.parity_sketches import BAND_MASK, SimilarityRule
from vialflow.llm.tasks import limit_arrow_batch_size, map_rows, text_bytes
from vialflow.operators.lookup import Lookup
from vialflow.sources.workspace import materialize, materialize_with_metrics

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_similarity_components(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    count_links: bool = True,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased. Shingles are identified by
    64-bit hashes. ``component_id`` is the smallest id reachable through similarity links, including the row's
    own, and ``n_links`` is the number of other rows it links to. Disabling ``count_links`` omits that column,
    which is much cheaper for large clusters of near-duplicates that are not all linked pairwise.

    A null or blank text has no shingles or links, and its component is its own id. A row with a null id has no
    links and no component. Rows with a duplicate id are each linked by their own text and share that id's
    component. Other columns are ignored, and empty input yields an empty result.
    """
    texts = docs.select("doc_id", text_bytes("text").alias("text"))
    with _shuffle_cleanup_enabled(docs.sparkSession):
        shingled_docs = materialize(
            _prefilter_candidates(
                texts, materialize(_count_unique_cells(texts, rule)), rule
            )
        )
        candidates = shingled_docs.filter("set_key IS NOT NULL")
        distinct_sets = candidates.groupBy("set_key", "n_shingles").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        shingle_sets = materialize(
            distinct_sets.withColumn("set_no", F.monotonically_increasing_id())
        )
        bucket_assignments = materialize(
            _assign_buckets(shingle_sets, rule)
        ).withColumn("leader", F.explode("leaders"))
        matches = verify_candidate_pairs(
            bucket_assignments, shingle_sets, rule, count_links, block_sets
        )

        match_counts = matches.groupBy("set_no").agg(
            F.sum("partners").alias("partners")
        )
        link_counts = shingle_sets.join(match_counts, "set_no", "left").selectExpr(
            "set_key", "first_id", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
        doc_links = materialize(
            candidates.drop("shingles")
            .join(materialize(link_counts), "set_key")
            .drop("set_key")
        )
        components = connected_components(
            doc_links.select("doc_id", "first_id").union(
                matches.select("first_id", "root")
            )
        )

    doc_components = doc_links.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id"), "n_links")
    singletons = shingled_docs.filter("set_key IS NULL").select(
        "doc_id", "n_shingles", "doc_id", F.lit(0)
    )
    result = doc_components.union(singletons).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each similarity component, preserving all columns.

    If several rows share that id, the one with the greatest text is kept. Rows with a null id are always kept.
    """
    id_counts = (
        find_similarity_components(docs, rule, count_links=False)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates, metrics = materialize_with_metrics(
        id_counts.filter("doc_id != component_id OR count > 1"),
        repeated=F.count_if(F.expr("doc_id = component_id")),
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(duplicates, "doc_id", "left_anti")
    if metrics.get("repeated"):
        tied_rows = rows.join(
            duplicates.filter("doc_id = component_id"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy("doc_id").agg(F.max_by("row", text_bytes("row.text")))
        )
    return deduplicated.select("row.*")


def with_duplicate_clusters(
    docs: DataFrame,
    columns: Sequence[Column | str],
    rule: SimilarityRule = SimilarityRule(),
) -> DataFrame:
    """Return each row's ``doc_id``, the given ``columns``, and a ``cluster`` id shared by exact and near-duplicates.

    A cluster is a component from ``find_similarity_components``, identified by the text hash of its first
    document, so a text with no near-duplicates keeps its own hash. A row with a null id is clustered with its
    exact duplicates, and a null text has no cluster.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash")
    rows = materialize(
        docs.select("doc_id", text_hash, F.struct("doc_id", *columns).alias("row"))
    )
    components = (
        find_similarity_components(docs, rule, count_links=False)
        .select("doc_id", "component_id")
        .distinct()
    )
    doc_hashes = rows.select("doc_id", "text_hash").dropna()
    cluster_ids = Lookup.of(
        doc_hashes.groupBy("doc_id")
        .agg(F.min("text_hash"))
        .toDF("component_id", "name")
    )
    clustered = cluster_ids.join(
        materialize(doc_hashes.join(components, "doc_id")), ["component_id"], ["doc_id"]
    )
    hash_to_cluster = Lookup.of(
        clustered.groupBy("text_hash")
        .agg(F.min("name").alias("name"))
        .filter("name != text_hash")
    )
    cluster = F.coalesce("name", "text_hash").alias("cluster")
    return hash_to_cluster.join(rows, ["text_hash"], ["doc_id"]).select(
        "row.*", cluster
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark delete each step's shuffle files once it is checkpointed, to limit disk usage."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _signature_band() -> Column:
    return F.col("signature").bitwiseAND(BAND_MASK).alias("band")


def _count_unique_cells(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``doc_id`` and ``own_cells``, the per-band count of cells unique to that document."""

    def emit_signatures(doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = rule.shingles(text)
        if len(shingles):
            yield from ((keys, doc_id) for _, keys in rule.signatures(shingles))

    texts_with_id = texts.filter("doc_id IS NOT NULL")
    unique_counts = count_exclusive_signatures(
        texts_with_id, emit_signatures
    ).withColumnRenamed("holder", "doc_id")
    # Counts for duplicate ids cannot be attributed to individual rows, so they are unsafe for pruning.
    return unique_counts.join(
        texts_with_id.groupBy("doc_id").count().filter("count > 1"),
        "doc_id",
        "left_anti",
    )


def _prefilter_candidates(
    texts: DataFrame, unique_counts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return each row's ``n_shingles``, ``set_key`` and ``shingles``; the last two are null if it cannot match."""

    def prefilter(
        doc_id: int | None, text: bytes, counts: list[tuple] | None
    ) -> Iterator[tuple]:
        shingles = rule.shingles(text)
        counts_by_band = dict(counts or ())
        can_prune = all(
            counts_by_band.get(band, 0) > tolerance
            for band, tolerance in rule.tolerances(len(shingles)).items()
        )
        if can_prune or doc_id is None or not len(shingles):
            yield doc_id, len(shingles), None, None
        else:
            packed = shingles.tobytes()
            yield doc_id, len(shingles), xxh3_128_digest(packed), packed

    schema = "doc_id long, n_shingles long, set_key binary, shingles binary"
    return map_rows(texts.join(unique_counts, "doc_id", "left"), prefilter, schema)


def _assign_buckets(shingle_sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``set_no``, ``n_shingles`` and ``leaders``, the bucket ids of each set's rarest cells."""

    def compute_sketches(set_no: int, packed: bytes) -> Iterator[tuple]:
        shingles = np.frombuffer(packed, np.uint64)
        yield from (
            (set_no, len(shingles), *band) for band in rule.signatures(shingles)
        )

    def emit_signatures(set_no: int, packed: bytes) -> Iterator[tuple]:
        yield from ((keys, set_no) for *_, keys in compute_sketches(set_no, packed))

    def filter_shared(
        signatures: np.ndarray, frequencies: np.ndarray, leaders: np.ndarray
    ) -> Iterator[tuple]:
        yield tuple(
            column[frequencies > 1] for column in (signatures, frequencies, leaders)
        )

    shingle_sets = shingle_sets.select("set_no", "shingles")
    schema = "set_no long, n_shingles long, tolerance long, keys array<long>"
    sketches = map_rows(shingle_sets, compute_sketches, schema)
    cells = sketches.withColumn("signature", F.explode("keys")).drop("keys")
    signature_counts = map_signature_counts(
        shingle_sets,
        emit_signatures,
        filter_shared,
        "signature long, holders long, leader long",
    )
    # With both sides materialized, AQE can split the skewed join partitions of high-frequency cells.
    shared_cells = materialize(signature_counts)
    cell_groups = cells.join(shared_cells, "signature", "left").groupBy(
        "set_no", "n_shingles", _signature_band(), "tolerance", "holders", "leader"
    )
    rarest_first = Window.partitionBy("set_no", "band").orderBy(
        F.asc_nulls_first("holders"), "leader"
    )
    ranked = cell_groups.count().withColumn(
        "rarer", F.sum("count").over(rarest_first) - F.col("count")
    )
    prefix_groups = ranked.filter("rarer <= tolerance AND leader IS NOT NULL")
    return prefix_groups.groupBy("set_no", "n_shingles").agg(
        F.collect_set("leader").alias("leaders")
    )
