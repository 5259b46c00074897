"""Resumable full refresh that runs all publishing jobs in order, starting from the raw export."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.plans import jobs
from vialflow.schema import EXPORT_COLUMNS, require_columns
from vialflow.sources.csv_files import CITY_HEADERS, read_cities, read_export
from vialflow.sources.files import (
    describe_files,
    is_write_complete,
    read_text_file,
    write_text_file,
)

log = logging.getLogger(__name__)

# Maps each job name, which is also its output subdirectory, to its main table.
MAIN_TABLES = {
    "features": "features",
    "history": "historical_demand",
    "forecast": "demand_models",
    "spikes": "spike_models",
    "expiry": "expiry_predictions",
    "heat": "heat_points",
    "dashboard": "key_figures",
}


def refresh(
    spark: SparkSession,
    export_path: str,
    cities_path: str,
    output_dir: str,
    as_of: date,
    cutoff: date,
) -> DataFrame:
    """Run each unfinished job, writing to its subdirectory of ``output_dir``, and return main table row counts.

    A finished job is rerun if the input files or dates have changed since it ran.
    """
    cities = read_cities(spark, cities_path)
    require_columns(cities, CITY_HEADERS, "the city list")
    inputs = [
        describe_files(spark, export_path),
        describe_files(spark, cities_path),
        as_of,
        cutoff,
    ]
    run = _JobRun(spark, output_dir, hashlib.sha256(repr(inputs).encode()).hexdigest())

    if not run.has_finished("features"):
        export = read_export(spark, export_path)
        require_columns(export, EXPORT_COLUMNS, "the refresh")
        run.carry_out("features", partial(jobs.publish_features, export))

    orders = run.main_table("features").withColumnRenamed("export_id", "row_id")
    downstream_jobs = {
        "history": partial(jobs.publish_history, orders, cutoff=cutoff),
        "forecast": partial(
            jobs.publish_demand_forecast, orders, date_column="expiry_date", as_of=as_of
        ),
        "spikes": partial(jobs.publish_spike_analysis, orders),
        "expiry": partial(jobs.publish_expiry_predictions, orders),
        "heat": partial(jobs.publish_heat_points, orders, cities),
        "dashboard": partial(jobs.publish_dashboard, orders),
    }
    for job, publish in downstream_jobs.items():
        if not run.has_finished(job):
            run.carry_out(job, publish)

    row_counts = (
        run.main_table(job).agg(
            F.lit(table).alias("output_name"), F.count("*").alias("row_count")
        )
        for job, table in MAIN_TABLES.items()
    )
    return reduce(DataFrame.union, row_counts)


@dataclass(frozen=True)
class _JobRun:
    """Tracks completion in a per-job marker file, cleared before the job runs and set to the input signature after."""

    spark: SparkSession
    output_dir: str
    signature: str

    def has_finished(self, job: str) -> bool:
        return read_text_file(
            self.spark, self._note(job)
        ) == self.signature and is_write_complete(self.spark, self._table(job))

    def carry_out(self, job: str, publish: Callable[[str], DataFrame]) -> None:
        log.info("running the %s job", job)
        write_text_file(self.spark, self._note(job), "")
        publish(f"{self.output_dir}/{job}")
        write_text_file(self.spark, self._note(job), self.signature)

    def main_table(self, job: str) -> DataFrame:
        return self.spark.read.parquet(self._table(job))

    def _table(self, job: str) -> str:
        return f"{self.output_dir}/{job}/{MAIN_TABLES[job]}"

    def _note(self, job: str) -> str:
        return f"{self.output_dir}/{job}/_FINISHED_RUN"
