"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join parts of a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` with ``description`` in the message if the path is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description} at {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or folder is rewritten or appended to."""
    # Object stores have no modification times for folders, so use that of the _SUCCESS marker.
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    _, mtime_path = _get_filesystem_and_path(
        spark, path if status.isFile() else join(path, "_SUCCESS")
    )
    mtime = (
        fs.getFileStatus(mtime_path).getModificationTime()
        if fs.exists(mtime_path)
        else None
    )
    n_files, n_bytes = size(spark, path)
    return f"{status.getPath().toString()} ({n_files} files, {n_bytes} bytes, modified {mtime})"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Atomically create a small UTF-8 file and return its path. The file must not exist yet."""
    path = join(folder, name)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, join(folder, f".{name}.{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")
    return path


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
