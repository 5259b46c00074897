"""Mix sources to target weights using whole documents, matching target word counts exactly where possible.

Each source's target is met by full passes over the source plus a subset of its documents. The subset is
fitted on the source's document length histogram, whose size is bounded by the word count of its longest
document. Documents of each length are then sampled in a seeded order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.llm.subset_sum import fit_budget
from vialflow.llm.tasks import map_groups
from vialflow.llm.words import word_count
from vialflow.operators.lookup import Lookup
from vialflow.operators.running import with_row_number
from vialflow.sources.workspace import materialize

MAX_REPEATS = 3


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    ranked_sources = with_row_number(sources, [], ["unnamed", "source"], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked_sources.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``source``, ``text``) to include in the mix.

    A budget of ``share`` times the corpus size is split across sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed to the
    other sources by weight. ``size`` is a document's length in tokens and defaults to its word count.

    The result has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (``size`` times ``copies``),
    ``copies``, ``source`` and ``text_hash``. It depends on ``seed`` but not on row order or partitioning.
    A null source is treated like any other. Multiple weights for a source are summed, and a source without a
    positive weight has a target of 0. Rows with a null or zero size are never sampled. Duplicate rows and rows
    with a null id all count, other columns are ignored, and empty input yields an empty result.
    """
    doc_size = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    sized_docs = materialize(
        docs.select(
            "doc_id",
            "source",
            doc_size.alias("size"),
            F.xxhash64("text").alias("text_hash"),
        ).withColumns(
            {
                "draw": F.xxhash64(F.lit(seed), "doc_id", "text_hash"),
                "row_no": F.monotonically_increasing_id(),
            }
        )
    )
    size_counts = materialize(sized_docs.groupBy("source", "size").count())
    targets = Lookup.of(
        _compute_source_targets(size_counts, weights, share, max_repeats)
    )
    quotas = Lookup.of(
        _compute_quotas(
            targets.join(size_counts, ["source"], ["size"], match_nulls=True), seed
        )
    )

    docs_with_quota = quotas.join(
        sized_docs, ["source", "size"], ["row_no"], match_nulls=True
    )
    ranked = with_row_number(
        docs_with_quota, ["source", "size"], ["draw", "row_no"], "place"
    )
    copies = F.col("passes") + (F.col("place") <= F.col("quota")).cast("int")
    sampled_size = (F.col("size") * copies).alias("taken")
    return ranked.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        copies.alias("copies"),
        "source",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given by ``plan``, preserving all columns.

    Rows with the same id, source and text are treated as interchangeable.
    """
    key_cols = ["doc_id", "source", "text_hash"]
    copy_counts = plan.groupBy(F.struct(*key_cols).alias("identity")).agg(
        F.sum("copies").alias("copies")
    )
    join_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    unique_docs = docs.select(
        join_key.alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    sampled_docs = unique_docs.join(copy_counts.filter("copies > 0"), "identity")
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_source_targets(
    size_counts: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, water-filling by weight until no more sources hit the cap."""
    sizes = size_counts.selectExpr(
        "source", "size * count AS source_size", "0D AS weight"
    )
    clean_weights = weights.selectExpr(
        "source",
        "0L AS source_size",
        "greatest(nanvl(double(weight), 0D), 0D) AS weight",
    )
    sources = materialize(
        sizes.union(clean_weights)
        .groupBy("source")
        .agg(*(F.sum(name).alias(name) for name in ("source_size", "weight")))
    )
    cap = max_repeats * F.col("source_size")
    size_per_weight = 0.0
    n_capped = -1
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= size_per_weight * F.col("weight"))
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("total"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("in_full"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            target = F.least(cap.cast("double"), size_per_weight * F.col("weight"))
            return sources.select("source", "source_size", target.alias("target"))
        n_capped = totals.n_full
        size_per_weight = (share * totals.total - totals.in_full) / totals.open_weight


def _compute_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Compute, per source and size, the number of full ``passes`` and the ``quota`` of documents sampled once more."""

    def fit_quotas(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        _, source_size, target = key
        passes, remainder = divmod(round(target), max(source_size, 1))
        sizes, counts = (
            np.array(sorted(row for row in rows if row[0]), np.int64).reshape(-1, 2).T
        )
        yield *key, 0, 0, 0
        for size, quota in zip(
            sizes.tolist(), fit_budget(sizes, counts, remainder, seed).tolist()
        ):
            yield *key, size, passes, quota

    group_keys = ["source", "source_size", "target"]
    schema = "source string, source_size long, target double, size long, passes int, quota long"
    return map_groups(
        size_counts.select(*group_keys, "size", "count"), group_keys, fit_quotas, schema
    )
