"""Test sequence packing against a brute-force best fit and by reconstructing the input texts."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import read_parquet_rows
from tests.llm.corpora import documents, add_conflicting_columns
from vialflow.llm.packing import (
    BinConstraints,
    best_fit,
    pack_documents,
    build_packed_texts,
    repacked_best_fit,
)
from vialflow.llm.queries import packed_sequences

ITEMS = st.lists(
    st.tuples(
        st.integers(1, 10),
        st.sampled_from(["a", "b", "c", None]),
        st.none() | st.integers(0, 5),
    )
)


def validate_and_get_bins(placements, constraints: BinConstraints) -> list[list]:
    bins = defaultdict(list)
    for piece in (
        placements.filter("bin_id IS NOT NULL").orderBy("bin_offset").collect()
    ):
        assert piece.bin_offset == sum(
            previous.piece_size for previous in bins[piece.bin_id]
        )
        bins[piece.bin_id].append(piece)
    for pieces in bins.values():
        clusters = [piece.cluster for piece in pieces if piece.cluster is not None]
        assert sum(piece.piece_size for piece in pieces) <= constraints.capacity
        assert len(
            {piece.source for piece in pieces}
        ) <= constraints.max_sources and len(set(clusters)) == len(clusters)
    return list(bins.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(ITEMS)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins = []
    for item, (bin_id, offset) in zip(
        items, best_fit(items, BinConstraints(10, 2, [("a", None)])), strict=True
    ):
        candidates = [(0, len(bins))]
        for candidate_id, bin_items in enumerate(bins):
            sizes, sources, clusters = zip(*bin_items, item)
            sources_compatible = len(set(sources)) <= 2 and not {"a", None} <= set(
                sources
            )
            if (
                sum(sizes) <= 10
                and sources_compatible
                and (item[2] is None or item[2] not in clusters[:-1])
            ):
                candidates.append((-sum(sizes[:-1]), candidate_id))
        assert (-offset, bin_id) == min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(item)


def test_underfilled_bins_are_repacked_by_source():
    constraints = BinConstraints(10, 2)
    items = [
        (4, "a", None),
        (4, "c", None),
        (3, "b", None),
        (3, "d", None),
        (3, "a", None),
        (3, "c", None),
    ]
    assert len({bin_id for bin_id, _ in best_fit(items, constraints)}) == 3
    assert list(repacked_best_fit(items, constraints)) == [
        (0, 0),
        (1, 0),
        (0, 7),
        (1, 7),
        (0, 4),
        (1, 4),
    ]


def test_stored_documents_are_packed_losslessly_with_high_utilization(
    spark, medium_dir
):
    bins = validate_and_get_bins(packed_sequences(spark, medium_dir), BinConstraints())
    packed_sizes = defaultdict(int)
    for piece in sorted(
        (piece for pieces in bins for piece in pieces),
        key=lambda piece: piece.piece_start,
    ):
        assert piece.piece_start == packed_sizes[piece.doc_id]
        packed_sizes[piece.doc_id] += piece.piece_size
    assert packed_sizes == {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_parquet_rows(medium_dir, "documents")
    }
    assert sum(packed_sizes.values()) >= 0.98 * len(bins) * BinConstraints.capacity


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(200))
    texts = [
        f"{passage} one",
        f"{passage} two",
        f"{passage} three",
        "a text of its own",
    ]
    docs = documents(spark, [*enumerate(texts), (None, texts[1]), (4, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placements = packed_sequences(spark, str(tmp_path))
    bins = validate_and_get_bins(placements, BinConstraints())
    assert [sum(piece.doc_id != 3 for piece in pieces) for pieces in bins] == [
        1,
        1,
        1,
        1,
    ]
    assert placements.count() == 6
    sequences = build_packed_texts(
        docs, placements.filter("doc_id IS NOT NULL")
    ).collect()
    assert sorted(
        piece for row in sequences for piece in zip(row.doc_ids, row.texts)
    ) == list(enumerate(texts))
    with pytest.raises(Exception, match="cannot tell the text"):
        build_packed_texts(docs, placements).collect()


@pytest.mark.usefixtures("as_if_large")
def test_skewed_cluster_is_spread_across_shards_regardless_of_partitioning(spark):
    docs = documents(
        spark, [(doc_id, "", None, f"s{doc_id % 7}") for doc_id in range(600)]
    )
    constraints = BinConstraints(64, 2)
    column_exprs = {
        "size": F.expr("1 + doc_id * 7 % 90"),
        "cluster": F.expr("if(doc_id % 3 = 0, 0, NULL)"),
    }
    baseline, repartitioned = (
        pack_documents(df, constraints, shard_pieces=100, **column_exprs)
        for df in (docs, docs.repartition(5))
    )
    assert validate_and_get_bins(baseline, constraints) and sorted(
        baseline.collect()
    ) == sorted(repartitioned.collect())
    assert (
        baseline.filter("cluster IS NOT NULL")
        .selectExpr("bin_id div 100")
        .distinct()
        .count()
        == 8
    )


def test_packs_edge_case_rows_and_reconstructs_texts(spark):
    long_text = " ".join(f"w{i}" for i in range(100_003))
    constraints = BinConstraints(capacity=1000)
    rows = [(1, None), (2, " "), (3, "a\nb"), (3, "a\nb"), (None, "c"), (4, long_text)]
    docs = add_conflicting_columns(
        documents(spark, rows), "size cluster bin_id place words"
    )
    placements = pack_documents(docs, constraints)
    assert len(validate_and_get_bins(placements, constraints)) == 102
    assert sorted(
        placements.filter("bin_id IS NULL").select("doc_id", "piece_size").collect()
    ) == [(1, 0), (2, 0)]
    sequences = sorted(build_packed_texts(docs, placements).collect())
    mixed_bins = [row[1:] for row in sequences[100:]]
    assert mixed_bins == [
        ([4, 3, None], ["w100000 w100001 w100002", "a b", "c"]),
        ([3], ["a b"]),
    ]
    assert sorted(
        word for row in sequences[:100] for word in row.texts[0].split()
    ) == sorted(long_text.split()[:-3])
    assert pack_documents(docs.limit(0)).collect() == []
