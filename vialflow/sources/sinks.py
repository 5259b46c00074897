"""Parquet and CSV sinks for publishing results. Each write overwrites the previous output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# RFC 4180: quotes inside a quoted field are doubled, and whitespace is part of the value.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Restarts rely on the _SUCCESS marker, which may be disabled in the cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def publish(table: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``table`` as Parquet to ``output_dir/name`` and return a DataFrame that reads it back."""
    path = f"{output_dir}/{name}"
    table.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def publish_by_medicine(
    table: DataFrame, output_dir: str, name: str, *then_by: str
) -> DataFrame:
    """Publish ``table`` sorted by medicine to enable data skipping when reading a single medicine.

    Medicine names stay in a column rather than in partition paths, which avoids path collisions and a directory
    per medicine. ``then_by`` adds secondary sort keys and lets a high-volume medicine span several files.
    """
    return publish(table.orderBy("medicine_name", *then_by), output_dir, name)


def publish_range_partitioned(
    table: DataFrame, output_dir: str, name: str, *then_by: str
) -> DataFrame:
    """Publish like ``publish_by_medicine``, for a table that is already range-partitioned by medicine."""
    return publish(
        table.sortWithinPartitions("medicine_name", *then_by), output_dir, name
    )


def publish_csv(
    table: DataFrame, output_dir: str, name: str, headers: Mapping[str, str]
) -> None:
    """Write the columns listed in ``headers`` as CSV files, renaming each column to its header."""
    renamed_df = table.select(*headers).toDF(*headers.values())
    renamed_df.write.options(**CSV_DIALECT).mode("overwrite").csv(
        f"{output_dir}/{name}"
    )
