"""Path and file utilities backed by the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_GLOB_CHARACTERS = "\\*?[]{}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in path
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the success marker of a completed write."""
    return is_file(spark, f"{directory}/{SUCCESS_MARKER}")


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def describe_files(spark: SparkSession, path: str) -> tuple[str, int, int, int]:
    """Return the qualified path, file count, total bytes and modification time, used to detect new input."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    summary = file_system.getContentSummary(hadoop_path)
    return (
        status.getPath().toString(),
        summary.getFileCount(),
        summary.getLength(),
        status.getModificationTime(),
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small file, or None if the file does not exist."""
    if not is_file(spark, path):
        return None
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
