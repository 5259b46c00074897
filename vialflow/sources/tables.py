"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vialflow.schema import TABLE_SCHEMAS
from vialflow.sources.files import escape_glob, is_file


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed orders table."""
    return read_table(spark, data_dir, "drug_orders")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest file first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # By default the file source ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source accepts only directories and globs, so pass a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{escape_glob(parent_dir)}/{{{file_name}}}"
    return reader.parquet(path)
