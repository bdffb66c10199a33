"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

import json
import re
from functools import lru_cache

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_SCHEME_AND_HOST = re.compile(r"([^:/]+:)?(//[^/]*)?")


@lru_cache
def _jvm_lookup(spark: SparkSession, name: str, member: str | None = None):
    """Return a Java class or static member. Cached because the lookup is slower than most file operations."""
    return (
        getattr(_jvm_lookup(spark, name), member)
        if member
        else getattr(spark._jvm, name)
    )


@lru_cache
def _get_file_system(spark: SparkSession, root: str):
    return _jvm_lookup(spark, _HADOOP_PATH_CLASS)(root).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )


@lru_cache
def _glob_filter(spark: SparkSession, pattern: str):
    return _jvm_lookup(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    return _get_file_system(spark, f"{_SCHEME_AND_HOST.match(path)[0]}/"), _jvm_lookup(
        spark, _HADOOP_PATH_CLASS
    )(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at a path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    statuses = file_system.listStatus(jvm_path, _glob_filter(spark, pattern))
    # Fetch all paths from the JVM as one string to avoid several Py4J calls per entry.
    paths = _jvm_lookup(spark, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(statuses)
    listing = _jvm_lookup(
        spark, "scala.collection.immutable.ArraySeq", "unsafeWrapArray"
    )(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    file_system, target_path = hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning None if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
