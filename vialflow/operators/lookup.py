"""Skew-aware many-to-one joins against lookup tables of any size."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from vialflow.operators.parallelism import get_shuffle_partitions
from vialflow.sources.workspace import materialize_with_metrics

# Keep each hot-key split smaller than an average partition, since several may hash to the same partition.
PIECES_PER_PARTITION = 4
# Keys are counted by hash bucket. Use enough buckets that few keys collide with a hot key and get replicated too.
BUCKETS_PER_PIECE = 16
# Streaming keys cannot be counted in advance, so salt each key as if it held this fraction of all rows.
STREAM_KEY_FRACTION = 1 / 3


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics, for joining to larger tables.

    It is broadcast if its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both
    sides are shuffled, and hot keys are salted in proportion to their row counts.
    """

    rows: DataFrame
    row_count: int
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize ``table``, counting its rows and estimating its size in bytes."""
        materialized_df, metrics = materialize_with_metrics(
            table, rows=F.count("*"), bytes=F.sum(_estimate_row_bytes(table.schema))
        )
        return cls(
            materialized_df,
            metrics["rows"],
            (metrics["bytes"] or 0) <= _get_broadcast_threshold(table.sparkSession),
        )

    def part(self, column: str, value: str) -> "Lookup":
        """Filter on ``column == value`` and drop that column. Size statistics carry over as upper bounds."""
        return replace(self, rows=self.rows.filter(F.col(column) == value).drop(column))

    def renamed(self, *columns: str) -> "Lookup":
        """Return the lookup with renamed columns, for use as a role-playing dimension."""
        return replace(self, rows=self.rows.toDF(*columns))

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str] | None,
        how: str = "left",
        match_nulls: bool = False,
        counted_on: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup's non-key columns onto ``facts``.

        ``spread_by`` lists the columns hashed for the salt, which should distinguish rows sharing a join key.
        Pass None if the keys are unique. Detecting hot keys requires a scan of ``facts``. If ``facts`` is the
        result of other joins, pass its source table as ``counted_on`` to avoid running those joins twice.
        """
        lookup_keys = [f"_lookup_{key}" for key in on]
        lookup_df = self.rows.withColumnsRenamed(dict(zip(on, lookup_keys)))
        equality_op = "<=>" if match_nulls else "="
        join_condition = " AND ".join(
            f"`{key}` {equality_op} `{lookup_key}`"
            for key, lookup_key in zip(on, lookup_keys)
        )
        if self.fits_broadcast:
            return facts.join(F.broadcast(lookup_df), F.expr(join_condition), how).drop(
                *lookup_keys
            )
        if spread_by is None:
            return facts.join(
                lookup_df.hint("merge"), F.expr(join_condition), how
            ).drop(*lookup_keys)

        key_source_df = facts if counted_on is None else counted_on
        with_salt_factor = (
            _with_uniform_salt_factor
            if facts.isStreaming
            else _spread_hot_keys(key_source_df, on)
        )
        salted_df = with_salt_factor(facts, on).withColumn(
            "_salt", F.pmod(F.hash(*spread_by), F.col("_ways"))
        )
        replicated_df = with_salt_factor(lookup_df, lookup_keys).withColumn(
            "_copy", F.expr("explode(sequence(0, _ways - 1))")
        )
        salted_condition = F.expr(f"{join_condition} AND _salt = _copy")
        return salted_df.join(replicated_df.hint("merge"), salted_condition, how).drop(
            *lookup_keys, "_ways", "_salt", "_copy"
        )


def _with_uniform_salt_factor(table: DataFrame, _keys: Sequence[str]) -> DataFrame:
    return table.withColumn(
        "_ways",
        F.lit(
            math.ceil(STREAM_KEY_FRACTION * get_shuffle_partitions(table.sparkSession))
        ),
    )


def _spread_hot_keys(
    facts: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Detect hot keys in ``facts`` and return a function that adds ``_ways``, the salt factor for each row's key."""
    num_splits = get_shuffle_partitions(facts.sparkSession) * PIECES_PER_PARTITION
    key_types = [facts.schema[key].dataType for key in on]

    def hash_bucket(keys: Sequence[str]) -> Column:
        key_cols = [
            F.col(key).cast(data_type) for key, data_type in zip(keys, key_types)
        ]
        return F.pmod(
            F.xxhash64(*key_cols), F.lit(num_splits * BUCKETS_PER_PIECE)
        ).alias("_bucket")

    bucket_counts_df, metrics = materialize_with_metrics(
        facts.groupBy(hash_bucket(on)).count(), rows=F.sum("count")
    )
    rows_per_split = max((metrics["rows"] or 0) / num_splits, 1.0)
    salt_factors_df = bucket_counts_df.select(
        "_bucket", F.ceil(F.col("count") / rows_per_split).cast("int").alias("_ways")
    )
    # Fewer than num_splits buckets can exceed rows_per_split, which bounds the size of this broadcast.
    hot_buckets_df = F.broadcast(salt_factors_df.filter("_ways > 1"))

    def with_salt_factor(table: DataFrame, keys: Sequence[str]) -> DataFrame:
        joined_df = table.select("*", hash_bucket(keys)).join(
            hot_buckets_df, "_bucket", "left"
        )
        return joined_df.drop("_bucket").fillna({"_ways": 1})

    return with_salt_factor


def _estimate_row_bytes(schema: StructType) -> Column:
    size_exprs = [f"{16 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json(`{field.name}`)), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
