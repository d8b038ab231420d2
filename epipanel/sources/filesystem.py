"""Helpers for small metadata files on the Hadoop file system that stores the tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if there is no match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative one against the warehouse directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_path_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the file count, size and modification time of a file or directory, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_ms = fs.getFileStatus(hadoop_path).getModificationTime()
    return {
        "path": path,
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
        "modified_ms": modified_ms,
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by renaming a temporary file. Fails if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, _write_temp_sibling(spark, path, text)
    )
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically overwrite a small UTF-8 file."""
    overwrite_file(spark, _write_temp_sibling(spark, path, text), path)


def overwrite_file(spark: SparkSession, finished: str, path: str) -> None:
    """Atomically replace ``path`` with the file at ``finished``. Both must be on the same file system."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, finished
    ), _get_filesystem_and_path(spark, path)
    sc = spark.sparkContext
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    fs.mkdirs(target.getParent())
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` and delete it when the context exits."""
    path = create_temporary_folder(spark, parent, label)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on uniquely named directories the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _write_temp_sibling(spark: SparkSession, path: str, text: str) -> str:
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    return temp_path


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
