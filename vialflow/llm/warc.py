"""Read and write web pages as WARC archives.

Tasks stream archives record by record through PyArrow filesystems, so archives can be stored on a shared mount,
HDFS or an object store, and can be larger than a task's memory.
"""

import io
import itertools
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.tasks import map_partitions, map_rows, text_bytes
from vialflow.llm.warc_format import encode_record, iter_spans
from vialflow.sources.files import escape_glob, glob_paths, qualify_path
from vialflow.sources.workspace import materialize, materialize_with_metrics

# Archive size recommended by the WARC standard.
ARCHIVE_BYTES = 10**9
TASK_BYTES = 1 << 28
BUFFER_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    compress: bool = True,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row (``url``, ``html``) as a resource record; return ``archive``, ``n_records`` and ``n_bytes``.

    ``directory`` must not already contain archives, and ``captured_at`` must be in UTC. Archives roll over at
    ``archive_bytes`` and are renamed to their final name only when complete, so task retries leave no partial
    archives. Null html is written as an empty block, and a null url omits ``WARC-Target-URI``. Spaces and control
    characters in URLs are percent-encoded. Duplicate rows are kept, other columns are ignored, and empty input
    writes nothing.
    """
    directory = qualify_path(pages.sparkSession, directory)
    if glob_paths(pages.sparkSession, directory, "*.warc*"):
        raise FileExistsError(f"{directory} already holds archives")

    def encode_page(
        partition_id: int, row_index: int, url: str | None, html: bytes
    ) -> bytes:
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{url}#{captured_at}/{partition_id}/{row_index}"
        )
        target_header = (
            {}
            if url is None
            else {"WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: quote(m[0]), url)}
        )
        fields = {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            **target_header,
            "Content-Type": "text/html; charset=utf-8",
        }
        return encode_record(fields, html, compress)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        records = (
            encode_page(partition_id, row_index, *row)
            for row_index, row in enumerate(rows)
        )
        for file_index, first_record in enumerate(records):
            name = f"part-{partition_id:05}-{file_index:05}.warc{'.gz' * compress}"
            record_sizes = []
            write_file(
                directory,
                name,
                _take_until_byte_limit(
                    archive_bytes,
                    itertools.chain([first_record], records),
                    record_sizes,
                ),
            )
            yield name, len(record_sizes), sum(record_sizes)

    schema = "archive string, n_records long, n_bytes long"
    return materialize(
        map_partitions(pages.select("url", text_bytes("html")), write_partition, schema)
    )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read each record in ``directory`` as a row of ``archive``, ``offset``, ``length``, ``fields`` and ``block``.

    Field names are lowercased. A corrupt byte range produces one row with null ``fields`` and ``block``, and
    reading resumes after it.
    """

    def read_records(archive: BinaryIO) -> Iterator[tuple]:
        return (
            (offset, length, *(record or (None, None)))
            for offset, length, record in iter_spans(archive)
        )

    return scan_archives(
        spark,
        directory,
        read_records,
        "offset long, length long, fields map<string, string>, block binary",
    )


def scan_archives(
    spark: SparkSession,
    directory: str,
    func: Callable[[BinaryIO], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each opened archive and return the rows it yields, with an ``archive`` column prepended."""
    directory = qualify_path(spark, directory)

    def scan_archive(name: str) -> Iterator[tuple]:
        with open_file(directory, name) as archive:
            yield from ((name, *row) for row in func(archive))

    return map_rows(
        _list_archives(spark, directory), scan_archive, f"archive string, {schema}"
    )


def _list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List non-empty ``.warc`` and ``.warc.gz`` files as an ``archive`` column of paths relative to ``directory``."""
    if not glob_paths(spark, directory, ""):
        return spark.createDataFrame([], "archive string")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(escape_glob(directory)).selectExpr(
        f"substr(path, {len(directory) + 2}) AS archive", "length"
    )
    archives, metrics = materialize_with_metrics(
        files.filter("length > 0"), n_bytes=F.sum("length")
    )
    n_partitions = max(
        (metrics.get("n_bytes") or 0) // TASK_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return archives.select("archive").repartition(n_partitions)


def open_file(directory: str, name: str) -> BinaryIO:
    """Open a file as a buffered, seekable stream. ``directory`` must include a URI scheme."""
    fs, base_path = _resolve_filesystem(directory)
    return io.BufferedReader(fs.open_input_file(f"{base_path}/{name}"), BUFFER_BYTES)


def write_file(directory: str, name: str, chunks: Iterator[bytes]) -> None:
    """Write ``chunks`` to a hidden temporary file, then rename it. ``directory`` must include a URI scheme."""
    fs, base_path = _resolve_filesystem(directory)
    fs.create_dir(base_path)
    temp_path = f"{base_path}/.unfinished-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, f"{base_path}/{name}")


def _take_until_byte_limit(
    limit: int, records: Iterator[bytes], record_sizes: list[int]
) -> Iterator[bytes]:
    """Yield records until their total size reaches ``limit`` bytes, appending each size to ``record_sizes``."""
    total_bytes = 0
    while total_bytes < limit and (record := next(records, None)):
        record_sizes.append(len(record))
        total_bytes += len(record)
        yield record


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    scheme, _, location = directory.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
