"""Hadoop FileSystem helpers for listing paths and for reading and writing small marker files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Concatenate the paths in the JVM, since fetching them individually takes three Py4J calls each.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_entries(spark: SparkSession, path: str) -> list[FileInfo]:
    """List a directory's entries sorted by path, or just the file if `path` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{path}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")
