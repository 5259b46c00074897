"""Helpers for tuning parallelism and running Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pre-aggregate sketches from scan tasks into this many groups so no single task has to merge them all.
MERGE_GROUPS = 256

Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_memory_mb(spark: SparkSession) -> int:
    """Estimate the Spark-managed memory available to each running task, in MiB."""
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    total_bytes = 0
    while memory_statuses.hasNext():
        total_bytes += memory_statuses.next()._1()
    return total_bytes // spark.sparkContext.defaultParallelism >> 20


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame if it has too few splits for the cores. Large inputs are unaffected."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def merge_group() -> Column:
    """Return an extra grouping key for two-stage aggregation of large sketches."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
