"""Load order CSV files whose headers vary between files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.functions.csv_text import split_fields, unescape
from vialflow.ingest.exports import STRICT_DATE_COLUMNS, cast_export
from vialflow.operators.columns import compute_once
from vialflow.operators.lookup import Lookup
from vialflow.operators.parallelism import ensure_min_parallelism, run_concurrently
from vialflow.schema import CSV_HEADERS, PARSED_RECORD_SCHEMA, RECORD_COLUMNS
from vialflow.sources.stored_tables import AppendTable
from vialflow.sources.workspace import materialize, materialize_with_metrics


def parse_file_headers(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per file with its line range, header ``names``, ``absent`` columns and ``status``.

    ``keep_columns`` lists additional columns to retain, which must be constant within a file.
    """
    expected_headers = F.lit(list(CSV_HEADERS.values()))
    required_headers = F.lit([CSV_HEADERS[column] for column in STRICT_DATE_COLUMNS])
    status = (
        F.when(F.isnull("names"), "malformed")
        .when(F.arrays_overlap("absent", required_headers), "rejected")
        .when(F.array_size("absent") > 0, "partial")
        .otherwise("complete")
    )
    return (
        lines.groupBy("file_id", *keep_columns)
        .agg(
            F.min("line_no").alias("header_line"),
            F.max("line_no").alias("last_line"),
            (F.count("*") - 1).alias("data_lines"),
            F.min_by("line_text", "line_no").alias("header"),
        )
        .withColumn(
            "names",
            F.transform(
                split_fields(F.col("header")), lambda name: F.trim(unescape(name))
            ),
        )
        .withColumn("absent", F.array_except(expected_headers, "names"))
        .withColumn(
            "positions",
            F.transform(
                expected_headers,
                lambda name: F.array_position("names", name).cast("int"),
            ),
        )
        .withColumns({"column_count": F.array_size("names"), "status": status})
    )


def build_header_report(lines: DataFrame) -> DataFrame:
    """Report each file's data line count, missing and extra columns, and whether it can be loaded."""
    return parse_file_headers(lines).selectExpr(
        "file_id",
        "data_lines",
        "column_count",
        "array_join(absent, '|') AS missing_columns",
        f"column_count - ({len(CSV_HEADERS)} - array_size(absent)) AS surplus_columns",
        "status",
    )


def build_rejection_report(lines: DataFrame) -> DataFrame:
    """Count the lines a load would quarantine, by file and reason, with the first affected line number."""
    headers = Lookup.of(
        parse_file_headers(lines).select(
            "file_id", "header_line", "status", "column_count", "positions"
        )
    )
    data_lines = headers.join(lines, ["file_id"], spread_by=["line_no"]).filter(
        "line_no > header_line"
    )
    rejected = (
        _validate_lines(data_lines)
        .filter("reason IS NOT NULL")
        .groupBy("file_id", "reason")
    )
    return rejected.agg(
        F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


class OrderLoader:
    """Incremental CSV loader that writes typed ``orders``, a ``quarantine`` table and ingestion logs.

    The ``files`` log is written last and acts as the commit marker, so an interrupted load is rerun in full.
    The ``lines`` log stores a hash of each line. A file is a continuation of an earlier file with the same name,
    from any directory, if all their overlapping lines match; only its new lines are then loaded, under the earlier
    ``file_id``. Otherwise it is treated as a replacement and loaded in full under a new ID.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        key_schema = "file_id bigint, line_no int"
        self.orders = AppendTable(
            spark, f"{output_dir}/orders", f"{key_schema}, {PARSED_RECORD_SCHEMA}"
        )
        self.quarantine = AppendTable(
            spark,
            f"{output_dir}/quarantine",
            f"{key_schema}, line_text string, reason string",
        )
        self.lines = AppendTable(
            spark, f"{output_dir}/lines", f"{key_schema}, line_hash bigint"
        )
        files_schema = "file_id bigint, name_key bigint, stamp bigint, last_line int, data_lines bigint, status string"
        self.files = AppendTable(spark, f"{output_dir}/files", files_schema)

    def load(self, lines: DataFrame) -> None:
        """Append each data line that has not been loaded yet to either ``orders`` or ``quarantine``."""
        if "name_key" not in lines.columns:
            lines = lines.withColumns(
                {"name_key": F.col("file_id"), "stamp": F.lit(None).cast("bigint")}
            )
        version = self.files.next_version()
        files = parse_file_headers(lines, "name_key", "stamp")
        continuations = self._continuations(files, lines, version) if version else None
        pending_files = Lookup.of(_resolve_load_targets(files, continuations))
        if not pending_files.row_count:
            return
        enriched_lines = pending_files.join(
            ensure_min_parallelism(lines.drop("name_key", "stamp")),
            ["file_id"],
            ["line_no"],
            "inner",
            counted_on=lines,
        )
        new_lines = enriched_lines.filter(
            "loaded_through IS NULL OR line_no > loaded_through"
        )
        validated_lines = materialize(
            _validate_lines(new_lines.withColumn("file_id", F.col("stored_id")))
        )
        data_lines = validated_lines.filter("NOT is_header")
        run_concurrently(
            lines.sparkSession,
            lambda: self.orders.append(
                _cast_records(data_lines.filter("reason IS NULL")), version
            ),
            lambda: self.quarantine.append(
                data_lines.filter("reason IS NOT NULL"), version
            ),
            lambda: self.lines.append(validated_lines, version),
        )
        self.files.append(
            pending_files.rows.withColumn("file_id", F.col("stored_id")), version
        )

    def _continuations(
        self, files: DataFrame, lines: DataFrame, version: int
    ) -> DataFrame | None:
        """For each file whose name is already logged, find the longest logged file with matching lines, if any."""
        logged_files = self.files.read().groupBy(
            "name_key", F.col("file_id").alias("stored_id")
        )
        high_water_marks = logged_files.agg(F.max("last_line").alias("loaded_through"))
        name_matches, metrics = materialize_with_metrics(
            files.select("file_id", "name_key").join(high_water_marks, "name_key"),
            rows=F.count("*"),
        )
        if not metrics["rows"]:
            return None
        stored_lines = (
            self.lines.read(version)
            .toDF("stored_id", "line_no", "stored_hash")
            .join(name_matches, "stored_id")
        )
        hash_pairs = stored_lines.join(
            lines.select("file_id", "line_no", _line_hash()), ["file_id", "line_no"]
        )
        match_results = hash_pairs.groupBy(
            "file_id", "stored_id", "loaded_through"
        ).agg(F.expr("every(line_hash = stored_hash) AS agrees"))
        return match_results.groupBy("file_id").agg(
            F.expr(
                "max(if(agrees, struct(loaded_through, stored_id), NULL)) AS continued"
            ),
            F.xxhash64("file_id", F.count("*")).alias("fresh_id"),
        )


def _resolve_load_targets(
    files: DataFrame, continuations: DataFrame | None
) -> DataFrame:
    """Add each file's target ID (``stored_id``) and last loaded line number (``loaded_through``), if any."""
    files = files.drop("header", "names", "absent")
    if continuations is None:
        return files.selectExpr(
            "*", "file_id AS stored_id", "int(NULL) AS loaded_through"
        )
    return files.join(continuations, "file_id", "left").selectExpr(
        *files.columns,
        "coalesce(continued.stored_id, fresh_id, file_id) AS stored_id",
        "continued.loaded_through",
    )


def _line_hash() -> Column:
    return F.xxhash64("line_text").alias("line_hash")


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Split and validate lines. Valid lines keep their fields; invalid ones keep the raw text and a ``reason``."""
    reason = F.expr("""CASE
            WHEN status = 'malformed' THEN 'malformed_header'
            WHEN status = 'rejected' THEN 'required_column_absent'
            WHEN fields IS NULL THEN 'malformed_line'
            WHEN array_size(fields) < column_count THEN 'too_few_fields'
            WHEN array_size(fields) > column_count THEN 'too_many_fields'
        END""")
    return (
        compute_once(lines, "fields", split_fields(F.col("line_text")))
        .withColumns({"reason": reason, "line_hash": _line_hash()})
        .selectExpr(
            "file_id",
            "line_no",
            "line_no = header_line AS is_header",
            "line_hash",
            "reason",
            "positions",
            "if(reason IS NULL, fields, NULL) AS fields",
            "if(reason IS NULL, NULL, line_text) AS line_text",
        )
    )


def _cast_records(lines: DataFrame) -> DataFrame:
    string_columns = (
        unescape(F.expr(f"nullif(get(fields, positions[{index}] - 1), '')")).alias(
            column
        )
        for index, column in enumerate(RECORD_COLUMNS)
    )
    return cast_export(lines.select("file_id", "line_no", *string_columns))
