"""Audit replicas of WARC archives with Merkle trees.

The leaves of an archive's tree are the SHA-256 digests of its records as stored. Records that start in the same
offset range are hashed, in order, into a node, and consecutive nodes into their parent, up to a single root.
Replicas with equal roots are byte-identical. Where roots differ, only the children of mismatched nodes are
compared, level by level, down to the records.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.warc import scan_archives
from vialflow.llm.warc_format import span_digest, iter_spans
from vialflow.sources.workspace import materialize, materialize_with_metrics

RANGE_BYTES = 1 << 16
FAN_OUT = 16
LEAF_SCHEMA = "offset long, length long, digest string, sound boolean, record_id string, target_uri string"


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees for every archive in every replica, as leaves and bottom-up levels."""

    leaves: DataFrame
    levels: Sequence[DataFrame]
    n_replicas: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        replicas: Mapping[str, str],
        range_bytes: int = RANGE_BYTES,
    ) -> "MerkleForest":
        """Build trees for ``replicas`` (name to directory). Each archive is read once; only digests are shuffled."""
        scans = [
            scan_archives(
                spark, directory, _iter_merkle_leaves, LEAF_SCHEMA
            ).withColumn("replica", F.lit(name))
            for name, directory in replicas.items()
        ]
        bucketed_leaves = reduce(DataFrame.union, scans).withColumn(
            "parent", F.expr(f"offset div {range_bytes}")
        )
        leaves, metrics = materialize_with_metrics(
            bucketed_leaves, last=F.max("parent")
        )
        levels = [
            _build_parent_level(
                leaves,
                "offset",
                F.concat_ws(":", "offset", "length", "digest"),
                keep_single=False,
            )
        ]
        while FAN_OUT ** (len(levels) - 1) <= (metrics.get("last") or 0):
            levels.append(
                _build_parent_level(
                    levels[-1], "node", F.col("digest"), keep_single=True
                )
            )
        return cls(leaves, levels, len(replicas))

    def roots(self) -> DataFrame:
        """Return ``replica``, ``archive`` and ``root``. A root depends only on the archive bytes and range size."""
        return self.levels[-1].selectExpr("replica", "archive", "digest AS root")

    def suspect_leaves(self) -> DataFrame:
        """Traverse the trees top-down and return the leaves in ranges that differ between replicas."""
        nodes = self.levels[-1]
        for child_level in [*reversed(self.levels[:-1]), self.leaves]:
            digest_counts = nodes.groupBy(
                "archive", F.col("node").alias("parent"), "digest"
            ).count()
            mismatched = digest_counts.filter(F.col("count") < self.n_replicas).select(
                "archive", "parent"
            )
            nodes = child_level.join(mismatched, ["archive", "parent"], "left_semi")
        return nodes

    def findings(self) -> DataFrame:
        """Return one row per span that does not have the same bytes and offset in every replica."""
        candidates = materialize(self.suspect_leaves())
        matched = (
            candidates.groupBy("archive", "offset", "digest")
            .count()
            .filter(F.col("count") == self.n_replicas)
        )
        mismatched = candidates.join(
            matched, ["archive", "offset", "digest"], "left_anti"
        )
        replica_counts = mismatched.groupBy("archive", "digest").agg(
            F.size(F.collect_set("replica")).alias("holders")
        )
        finding = (
            F.when(~F.col("sound"), "corrupt")
            .when(F.col("holders") == self.n_replicas, "moved")
            .otherwise("unmatched")
        )
        return mismatched.join(replica_counts, ["archive", "digest"]).select(
            "archive",
            "replica",
            finding.alias("finding"),
            "offset",
            "length",
            "record_id",
            "target_uri",
        )


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Compare archives with the same name across the ``replicas`` directories and locate every difference.

    Each archive in each replica gets at least one row, with its ``root`` and ``roots_agree``, which is true
    if all replicas are byte-identical. Each mismatched span gets a row with its ``offset``, ``length``,
    ``record_id``, ``target_uri`` and ``finding``:

    - ``corrupt``: the span is not a complete record, or fails the record's own checksum or digest.
    - ``unmatched``: a valid record that is missing from some replica. It is the intact copy of a corrupt or
      lost record, or one of two well-formed versions.
    - ``moved``: all replicas have the record, at different offsets.

    A missing directory or archive is treated as empty. Corruption shared by all replicas is not reported.
    """
    forest = MerkleForest.of(spark, replicas, range_bytes)
    replicas_by_root = (
        forest.roots()
        .groupBy("archive", "root")
        .agg(F.collect_list("replica").alias("replicas"))
    )
    root_status = replicas_by_root.selectExpr(
        "archive",
        "explode(replicas) AS replica",
        "root",
        f"size(replicas) = {len(replicas)} AS roots_agree",
    )
    return materialize(root_status).join(
        forest.findings(), ["archive", "replica"], "left"
    )


def _iter_merkle_leaves(archive: BinaryIO) -> Iterator[tuple]:
    for offset, length, record in iter_spans(archive):
        identifiers = [
            record and record.fields.get(name)
            for name in ("warc-record-id", "warc-target-uri")
        ]
        yield offset, length, span_digest(
            archive, offset, length
        ), record is not None, *identifiers


def _build_parent_level(
    children: DataFrame, order_col: str, content: Column, keep_single: bool
) -> DataFrame:
    """Build the parent level. ``keep_single`` reuses a sole child's digest so roots don't depend on forest height."""
    sorted_content = F.sort_array(
        F.collect_list(F.struct(order_col, content.alias("content")))
    )["content"]
    nodes = children.groupBy("replica", "archive", F.col("parent").alias("node")).agg(
        sorted_content.alias("children")
    )
    digest_expr = f"if({keep_single} AND size(children) = 1, children[0], sha2(array_join(children, ' '), 256)) AS digest"
    return materialize(
        nodes.selectExpr(
            "replica", "archive", "node", f"node div {FAN_OUT} AS parent", digest_expr
        )
    )
