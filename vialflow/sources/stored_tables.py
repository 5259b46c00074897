"""Versioned Parquet tables with atomic updates.

Each change is a regular Parquet write to a new directory and is committed only once Spark writes the success
marker. An interrupted job therefore leaves the previous version readable, and rewriting a version, as
a replayed micro-batch does, supersedes the earlier attempt. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vialflow.session import with_settings
from vialflow.sources.files import SUCCESS_MARKER, glob_paths
from vialflow.sources.sinks import SUCCESS_MARKER_OPTIONS
from vialflow.sources.workspace import materialize

# A keyed table is compacted into a full snapshot after this many change sets to keep reads cheap.
MAX_CHANGE_SETS = 16
# Number of directories an append table merges at each compaction level.
MERGE_WIDTH = 16
# A range-partitioned table assigns ranges of RANGE_KEYS keys round-robin to MAX_PARTITIONS partitions.
RANGE_KEYS = 1 << 20
MAX_PARTITIONS = 4096
# Writer tasks per partition, and the target number of shuffled rows per task.
PARTITION_WRITERS = 8
WRITER_ROWS = 1 << 17
# Number of bits (a prime) in the bitmap of upserted keys, which takes at most 16 MB.
MARK_PLACES = (1 << 27) - 39
# Let a join reuse a shuffle on a subset of its keys, and let a task write several partitions without sorting first.
UPSERT_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


class _Write(NamedTuple):
    version: int
    attempt: int
    kind: str

    @classmethod
    def parse(cls, dir_name: str) -> "_Write":
        version, attempt, kind = dir_name.removeprefix("v").split("-")
        return cls(int(version), int(attempt), kind)

    def __str__(self) -> str:
        return f"v{self.version:08d}-{self.attempt}-{self.kind}"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        return max((write.version + 1 for write in self._finished()), default=0)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.next_version() > 0

    def unused_folders(self) -> list[str]:
        """List directories for a retention job to delete: those not needed to read or replay the latest version."""
        latest = self.next_version() - 1
        retained = {*self._current(), *self._current(before=latest)}
        return [
            self._folder(write)
            for write in self._begun()
            if write not in retained and write.version < latest
        ]

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/{write}"

    def _begun(self, pattern: str = "v*") -> list[_Write]:
        return [
            _Write.parse(path.split("/")[-1])
            for path in glob_paths(self.spark, self.path, pattern)
        ]

    def _finished(self, before: int | None = None) -> list[_Write]:
        markers = glob_paths(self.spark, self.path, f"v*/{SUCCESS_MARKER}")
        writes = sorted(_Write.parse(path.split("/")[-2]) for path in markers)
        latest_attempts = {write.version: write for write in writes}
        return [
            write
            for write in latest_attempts.values()
            if before is None or write.version < before
        ]

    def _current(self, before: int | None = None) -> list[_Write]:
        """Return the active writes: 'whole' supersedes all earlier writes, and 'sinceN' those from version N on."""
        active = []
        for write in self._finished(before):
            if write.kind == "whole" or write.kind.startswith("since"):
                active = [
                    prior
                    for prior in active
                    if prior.version < int(write.kind.partition("since")[2] or 0)
                ]
            active.append(write)
        return active

    def _load(
        self, writes: Sequence[_Write], schema: StructType | None = None
    ) -> DataFrame:
        if not writes:
            return self.spark.range(0).select().to(self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(
            *map(self._folder, writes)
        )

    def _save(
        self, rows: DataFrame, kind: str, version: int | None, *partition_by: str
    ) -> None:
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self.path} is at version {next_version - 1}; {version} cannot be written again"
            )
        attempt = max(
            (write.attempt + 1 for write in self._begun(f"v{version:08d}-*")), default=0
        )
        writer = rows.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by)
        writer.parquet(self._folder(_Write(version, attempt, kind)))


class AppendTable(_VersionedTable):
    """An append-only table. Compaction keeps the active directory count logarithmic in the number of versions."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows of all versions, or only of versions earlier than ``before``."""
        return self._load(self._current(before))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` as ``version``, which defaults to the next version."""
        rows = rows.select(*self.schema.names).to(self.schema)
        version, span = self.next_version() if version is None else version, 1
        while (version + 1) % (span * MERGE_WIDTH) == 0:
            span *= MERGE_WIDTH
        if span == 1:
            self._save(rows, "added", version)
        else:
            recent_df = self._load(
                [
                    write
                    for write in self._current(before=version)
                    if write.version > version - span
                ]
            )
            compacted_df = recent_df.union(rows).sortWithinPartitions(
                self.schema.names[0]
            )
            self._save(compacted_df, f"since{version + 1 - span}", version)


class RangePartitionedTable(_VersionedTable):
    """A large table with a unique integer ``key``, partitioned by key range.

    Upserts are copy-on-write and rewrite only the affected partitions, so a read is a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, schema)
        self.key = key
        self._part = F.expr(f"pmod(`{key}` div {RANGE_KEYS}, {MAX_PARTITIONS})").alias(
            "part"
        )
        self._writer = F.pmod(key, F.lit(PARTITION_WRITERS)).alias("writer")

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally prior to version ``before`` and pruned to the partitions of keys in ``near``."""
        latest_writes = self._holders(before)
        selected = (
            latest_writes
            if near is None
            else {row.part for row in near.select(self._part).distinct().collect()}
        )
        paths = [
            f"{self._folder(write)}/part={part}"
            for part, write in latest_writes.items()
            if part in selected
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._load([])
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. The input is evaluated more than once."""
        rows = (
            rows.select(*self.schema.names)
            .to(self.schema)
            .select("*", self._part, self._writer)
        )
        if self._finished(before=version):
            rows = self._merged(
                self.read(version, near=rows).select("*", self._part, self._writer),
                rows,
            )
        elif self._is_scattered(rows):
            rows = rows.hint("rebalance", "part", "writer")
        with with_settings(rows.sparkSession, UPSERT_SETTINGS):
            self._save(
                rows.select(*self.schema.names, "part"), "parts", version, "part"
            )

    def _is_scattered(self, rows: DataFrame) -> bool:
        """Return whether writing ``rows`` without repartitioning would produce too many small files."""
        output_files = rows.groupBy("part", F.spark_partition_id()).count()
        max_files = (
            PARTITION_WRITERS * F.count_distinct("part") + F.sum("count") / WRITER_ROWS
        )
        return bool(output_files.agg(F.count("*") > max_files).first()[0])

    def _merged(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` into ``existing_df`` by key. The join and the write share one shuffle and need no sort.

        Existing rows ruled out by the key bitmap bypass the shuffle, unless they are fragmented and need compaction.
        """
        unaffected_df, candidate_df = existing_df.limit(0), existing_df
        if not self._is_scattered(existing_df):
            unaffected_df, candidate_df = self._parted_by_marks(existing_df, rows)
        # Use at least two partitions: Spark overestimates the join output size and would reshuffle a single one.
        num_partitions = max(
            (candidate_df.count() + rows.count()) // WRITER_ROWS + 1, 2
        )
        candidate_df, rows = (
            df.repartition(num_partitions, "part", "writer")
            for df in (candidate_df, rows)
        )
        join_keys = ["part", "writer", self.key]
        incoming_keys = rows.select(*join_keys, F.lit(True).alias("is_replaced")).hint(
            "shuffle_hash"
        )
        # Use a left join and filter: Spark would push an anti-join below the repartition and shuffle twice.
        unmatched_df = candidate_df.join(incoming_keys, join_keys, "left").filter(
            "is_replaced IS NULL"
        )
        return (
            unaffected_df.select(*rows.columns)
            .union(unmatched_df.select(*rows.columns))
            .union(rows)
        )

    def _parted_by_marks(
        self, existing_df: DataFrame, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``existing_df`` into non-matches and possible matches for ``rows``. Keys can collide in the bitmap."""
        bit_pos = f"pmod(coalesce(`{self.key}`, 0), {MARK_PLACES})"
        # Each bitmap block holds 64 words of 64 bits.
        block = F.expr(f"{bit_pos} div 4096").alias("_line")
        word = F.expr(f"int({bit_pos} div 64 % 64)").alias("word")
        words = rows.groupBy(block, word).agg(
            F.expr(f"bit_or(shiftleft(1L, int({bit_pos} % 64))) AS bits")
        )
        blocks = words.groupBy("_line").agg(
            F.expr("map_from_entries(collect_list((word, bits))) AS words")
        )
        bitmap = materialize(
            blocks.selectExpr(
                "_line", "transform(sequence(0, 63), at -> words[at]) AS _words"
            )
        )
        joined_df = existing_df.select("*", block).join(
            F.broadcast(bitmap), "_line", "left"
        )
        may_match = F.getbit(
            F.get("_words", word), F.expr(f"int({bit_pos} % 64)")
        ).eqNullSafe(1)
        return tuple(
            joined_df.filter(condition).select(*existing_df.columns)
            for condition in (~may_match, may_match)
        )

    def _holders(self, before: int | None) -> dict[int, _Write]:
        """Map each partition to the latest committed write that contains it."""
        commits = {str(write): write for write in self._finished(before)}
        dirs = (
            path.split("/")[-2:]
            for path in glob_paths(self.spark, self.path, "v*/part=*")
        )
        entries = sorted(
            (commits[name], int(part.removeprefix("part=")))
            for name, part in dirs
            if name in commits
        )
        return {part: write for write, part in entries}

    def _current(self, before: int | None = None) -> list[_Write]:
        return sorted(set(self._holders(before).values()))


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key. An upsert writes only the changed rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._change_schema = StructType(list(self.schema)).add("is_removed", "boolean")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        writes = self._current(before)
        return self._apply(self._load(writes[:1]), self._change_sets(writes))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows`` as a full snapshot."""
        self._save(rows.select(*self.schema.names).to(self.schema), "whole", version)

    def upsert(
        self, rows: DataFrame, removed: Column | None = None, version: int | None = None
    ) -> None:
        """Upsert ``rows``, which must have unique keys. Rows matching the ``removed`` condition are deleted."""
        is_removed = F.lit(False) if removed is None else removed
        changes = rows.select(*self.schema.names, is_removed.alias("is_removed")).to(
            self._change_schema
        )
        writes = self._current(before=version)
        if 0 < len(writes) <= MAX_CHANGE_SETS:
            self._save(changes, "changes", version)
        elif writes:
            self.replace(
                self._apply(
                    self._load(writes[:1]), [*self._change_sets(writes), changes]
                ),
                version,
            )
        else:
            self.replace(changes.filter("NOT is_removed"), version)

    def _change_sets(self, writes: Sequence[_Write]) -> list[DataFrame]:
        return [self._load([write], self._change_schema) for write in writes[1:]]

    def _apply(
        self, snapshot: DataFrame, change_sets: Sequence[DataFrame]
    ) -> DataFrame:
        if not change_sets:
            return snapshot
        latest_changes = change_sets[0]
        if len(change_sets) > 1:
            numbered_sets = [
                changes.withColumn("set_no", F.lit(index))
                for index, changes in enumerate(change_sets)
            ]
            key_window = Window.partitionBy(*self.keys).orderBy(F.desc("set_no"))
            latest_changes = reduce(DataFrame.union, numbered_sets).withColumn(
                "age", F.row_number().over(key_window)
            )
            latest_changes = latest_changes.filter("age = 1")
        unchanged_df = snapshot.join(latest_changes, self.keys, "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.union(
            latest_changes.filter("NOT is_removed").select(*self.schema.names)
        )
