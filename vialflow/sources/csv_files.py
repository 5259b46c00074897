"""CSV readers for order exports, raw lines and the city list."""

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.functions.parsing import parse_number
from vialflow.operators.columns import compute_once
from vialflow.operators.lookup import Lookup
from vialflow.operators.running import with_running_totals
from vialflow.schema import CSV_HEADERS, require_columns
from vialflow.sources.files import glob_paths
from vialflow.sources.sinks import CSV_DIALECT
from vialflow.sources.workspace import materialize

# Maps the city list's column names to their CSV headers.
CITY_HEADERS = {"city": "Location", "latitude": "Latitude", "longitude": "Longitude"}
_SPLIT_METADATA_EXPRS = {
    "file_path": "_metadata.file_path",
    "split_start": "_metadata.file_block_start AS split_start",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def normalize_column_names(
    df: DataFrame, headers: Mapping[str, str] = CSV_HEADERS
) -> DataFrame:
    """Trim column names and map CSV headers to canonical names, keeping the first of any duplicate columns."""
    header_to_column = {header: column for column, header in headers.items()}
    first_index = {}
    for index, name in enumerate(name.strip() for name in df.columns):
        first_index.setdefault(header_to_column.get(name, name), index)
    indexed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return indexed_df.select(
        *(F.col(f"_{index}").alias(name) for name, index in first_index.items())
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an order export from a Parquet table, a CSV file, or a directory of CSV files with the same header.

    CSV rows get their row number as ``export_id``, with files ordered by name. Quoted fields may contain line
    breaks, and whitespace around header names is ignored. Spark's reader may drop a NUL character from
    a quoted field.
    """
    if not _is_csv_source(spark, path):
        return normalize_column_names(spark.read.parquet(path))
    header, records = _read_as_text(spark, path)
    numbered_records = _with_position(records, [], "export_id").drop("file_path")
    return normalize_column_names(numbered_records.toDF(*header, "export_id"))


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read the city list from Parquet or CSV."""
    if not _is_csv_source(spark, path):
        return spark.read.parquet(path)
    header, records = _read_as_text(spark, path)
    cities = normalize_column_names(
        records.drop(*_SPLIT_METADATA_EXPRS).toDF(*header), CITY_HEADERS
    )
    require_columns(cities, CITY_HEADERS, "the city list")
    coordinates = (
        parse_number(F.col(name)).alias(name) for name in ("latitude", "longitude")
    )
    return cities.select("city", *coordinates)


def read_csv_lines(
    spark: SparkSession, path: str, processed_files: DataFrame | None = None
) -> DataFrame:
    """Read ``file_id``, ``line_no`` and ``line_text`` from a Parquet table of lines or from CSV files.

    ``file_id`` is a hash of the file path, so it is stable when files are added to the directory. CSV lines also
    have ``name_key``, a hash of the file name, and ``stamp``, a fingerprint of the path, size and modification time.
    Files whose fingerprint is in ``processed_files`` are not opened.
    """
    if not _is_csv_source(spark, path):
        return spark.read.parquet(path)
    fingerprint = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    text_df = spark.read.text(path)
    if processed_files is not None:
        source_files = (
            spark.read.format("binaryFile")
            .load(path)
            .selectExpr("_metadata.file_path", fingerprint)
        )
        text_df = _filter_by_files(
            text_df, source_files.join(processed_files, "stamp", "left_anti")
        )
    lines = text_df.selectExpr(
        "value",
        "xxhash64(_metadata.file_name) AS name_key",
        fingerprint,
        *_SPLIT_METADATA_EXPRS.values(),
    )
    return _with_position(lines, ["file_path"], "line_no").selectExpr(
        "xxhash64(file_path) AS file_id",
        "int(line_no) AS line_no",
        "value AS line_text",
        "name_key",
        "stamp",
    )


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    name = path.rstrip("/").rpartition("/")[2].lower()
    return ".csv" in name or (
        not name.endswith(".parquet") and bool(glob_paths(spark, path, "*.{csv,CSV}*"))
    )


def _filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Prune a file scan to ``files``. The collected paths are bounded by Spark's own file listing for the scan."""
    return df.filter(
        F.col("_metadata.file_path").isin(
            [row.file_path for row in files.select("file_path").collect()]
        )
    )


def _read_as_text(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header names and the records, with one string column per name followed by the split metadata.

    A first pass validates the headers and finds files with multiline quoted fields, whose lines are then
    reassembled into records. Only multiline files that also violate RFC 4180 fall back to one task per file,
    because counting quotes would misplace their record boundaries.
    """
    is_header_candidate = F.expr("_metadata.file_block_start = 0 AND trim(value) != ''")
    lines = spark.read.text(path).select(
        "value",
        "_metadata.file_path",
        F.when(is_header_candidate, F.monotonically_increasing_id()).alias(
            "opening_no"
        ),
    )
    files = materialize(
        lines.groupBy("file_path").agg(
            F.min_by("value", "opening_no").alias("header"),
            F.bool_or(_count_quotes() % 2 == 1).alias("multi_line"),
        )
    )
    layouts = (
        files.dropna()
        .groupBy("header", "multi_line")
        .agg(F.min("file_path").alias("example"))
        .collect()
    )
    headers = {_parse_header(layout.header): layout.example for layout in layouts}
    if len(headers) != 1:
        reason = (
            f"differs between {' and '.join(sorted(headers.values())[:2])}"
            if headers
            else "is absent"
        )
        raise ValueError(f"the CSV header does not conform in {path}: it {reason}")

    (header,) = headers
    fields = [f"_{index}" for index in range(len(header))]
    schema = ", ".join(f"{field} string" for field in fields)

    def read_files(selected_files: DataFrame, multi_line: bool) -> DataFrame:
        df = spark.read.options(**CSV_DIALECT).csv(path, schema, multiLine=multi_line)
        return _filter_by_files(df, selected_files).selectExpr(
            *fields, *_SPLIT_METADATA_EXPRS.values()
        )

    dfs = [read_files(files.filter("NOT multi_line"), False)]
    if any(layout.multi_line for layout in layouts):
        quote_state_df = _with_quote_state(
            _filter_by_files(
                spark.read.text(path, lineSep="\n"), files.filter("multi_line")
            )
        )
        malformed_files = materialize(_find_malformed_files(quote_state_df))
        dfs += [
            _assemble_multiline_records(
                quote_state_df.join(malformed_files, "file_path", "left_anti"), schema
            ),
            read_files(malformed_files, True),
        ]
    return list(header), reduce(DataFrame.union, dfs)


def _count_quotes() -> Column:
    return F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))


def _with_quote_state(text_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and flag lines that start or end inside quotes (``starts_inside``, ``ends_inside``)."""
    lines = _with_position(
        text_df.selectExpr("value", *_SPLIT_METADATA_EXPRS.values()),
        ["file_path"],
        "line_no",
    )
    quote_counts = with_running_totals(
        lines, ["file_path"], ["line_no"], {"quotes": _count_quotes()}
    )
    flags = {
        "starts_inside": (F.col("quotes") - _count_quotes()) % 2 == 1,
        "ends_inside": F.col("quotes") % 2 == 1,
    }
    return quote_counts.withColumns(flags)


def _find_malformed_files(quote_state_df: DataFrame) -> DataFrame:
    """Return the files with a stray or unclosed quote, or a bare carriage return outside quotes."""
    balanced_line = F.expr(
        """concat(if(starts_inside, '"', ''), value, if(ends_inside, '"', ''))"""
    )
    is_well_formed = F.bool_and(balanced_line.rlike(_VALID_RECORD_PATTERN)) & (
        F.max("quotes") % 2 == 0
    )
    return (
        quote_state_df.groupBy("file_path")
        .agg(is_well_formed.alias("is_regular"))
        .filter("NOT is_regular")
    )


def _assemble_multiline_records(quote_state_df: DataFrame, schema: str) -> DataFrame:
    """Reassemble and parse the records after each file's header. Sorted range partitions act as file splits."""
    lines = quote_state_df.filter(
        F.col("starts_inside") | ~F.col("value").isin("", "\r")
    )
    numbered = with_running_totals(
        lines,
        ["file_path"],
        ["line_no"],
        {"record_no": F.expr("int(NOT starts_inside)")},
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    keys = ["file_path", "record_no"]
    records = (
        numbered.filter("record_no > 1")
        .groupBy(*keys)
        .agg(F.regexp_replace(text, r"\r\z", "").alias("text"))
    )
    sorted_records = records.repartitionByRange(*keys).sortWithinPartitions(*keys)
    sorted_records = materialize(
        sorted_records.withColumn("split_start", F.spark_partition_id().cast("long"))
    )
    parsed = F.from_csv(
        "text",
        schema,
        {name: str(value) for name, value in CSV_DIALECT.items() if name != "header"},
    )
    return compute_once(sorted_records, "record", parsed).select(
        "record.*", *_SPLIT_METADATA_EXPRS
    )


def _parse_header(header: str) -> tuple[str, ...]:
    return tuple(
        name.strip() for name in next(csv.reader([header], skipinitialspace=True))
    )


def _with_position(
    df: DataFrame, partition_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers in file order, sorting only one summary row per file split."""
    split_keys = list(_SPLIT_METADATA_EXPRS)
    rows = materialize(df.withColumn("scan_no", F.monotonically_increasing_id()))
    split_stats = rows.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("scan_no").alias("last_scan_no")
    )
    split_ends = with_running_totals(
        split_stats, partition_by, split_keys, {"last_position": F.col("size")}
    )
    offsets = Lookup.of(
        split_ends.selectExpr(*split_keys, "last_position - last_scan_no AS shift")
    )
    joined_df = offsets.join(rows, split_keys, spread_by=["scan_no"])
    return joined_df.withColumn(output_col, F.expr("scan_no + shift")).drop(
        "split_start", "scan_no", "shift"
    )
