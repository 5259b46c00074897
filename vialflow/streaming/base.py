"""Base class for streaming jobs: output and checkpoint locations, and the query lifecycle."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vialflow.sources.stored_tables import KeyedTable


class StreamJob(ABC):
    """Maintains tables in ``output_dir``. Restarting with the same directory resumes from its checkpoints."""

    def __init__(self, stream: DataFrame, output_dir: str):
        self.spark: SparkSession = stream.sparkSession
        self.stream = stream
        self.output_dir = output_dir

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the job's main output table."""

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries. They process available data and stop, unless given an interval such as '1 minute'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output_dir}/checkpoints/{name}"
            )
            for name, writer in self.writers().items()
        ]

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Start the queries, await termination and return ``result()``. If one query fails, stop the others."""
        queries = self.start(trigger_interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _append_to(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet append writer. Replays are idempotent because the file sink logs each batch's files."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/{name}"
        )

    @staticmethod
    def _upsert_into(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
        """Build an upsert writer. Replays are idempotent because each changed group emits its full aggregate."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
