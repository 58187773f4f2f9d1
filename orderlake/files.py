"""Path utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import json
import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

#: Compression codec for stored tables and intermediate results.
PARQUET_CODEC = "zstd"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob."""
    fs, jvm_path = hadoop_path(spark, pattern)
    statuses = fs.globStatus(jvm_path)
    if not statuses:
        return []
    # Concatenate in the JVM, because fetching thousands of paths one by one takes seconds.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a Hadoop glob, without fetching paths from the JVM."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON metadata file, or return an empty dict if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return {}
    stream = fs.open(jvm_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON file. New files appear atomically, so they can act as commit markers."""
    fs, jvm_path = hadoop_path(spark, path)
    write_path = jvm_path if fs.exists(jvm_path) else jvm_path.suffix(".draft")
    stream = fs.create(write_path)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()
    if write_path is not jvm_path and not fs.rename(write_path, jvm_path):
        raise OSError(f"Could not write {path}")
