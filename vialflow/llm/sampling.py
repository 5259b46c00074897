"""Bounded stratified sampling and the holdout split for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.operators.ranking import top_per_group

NUM_FOLDS = 5
MAX_CLASSES = 1000
SAMPLING_HASH_RANGE = 2**53


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(True),
    )


def sample_per_class(
    df: DataFrame, label_col: str, key_cols: Sequence[str], limit: int
) -> tuple[DataFrame, dict]:
    """Return a sample of up to ``limit`` distinct rows per non-null label, and the input row count per label.

    Rows are sampled by a hash of ``key_cols``, so the result is independent of partitioning. Each class is first
    downsampled to about twice the limit, so only those rows are shuffled.
    """
    labeled = df.filter(F.col(label_col).isNotNull())
    class_counts = dict(
        labeled.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, which is too many for a class label"
        )
    if not class_counts:
        return labeled.limit(0), class_counts
    fractions = F.create_map(
        *(
            F.lit(x)
            for label, count in class_counts.items()
            for x in (label, 2 * limit / count)
        )
    )
    normalized_hash = (
        F.pmod(F.xxhash64(*key_cols), F.lit(SAMPLING_HASH_RANGE)) / SAMPLING_HASH_RANGE
    )
    downsampled = labeled.filter(
        normalized_hash < fractions[F.col(label_col)]
    ).distinct()
    return (
        top_per_group(
            downsampled, [label_col], [normalized_hash, *key_cols], limit, "_place"
        ).drop("_place"),
        class_counts,
    )
