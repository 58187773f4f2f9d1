"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each shared directory to the scratch subdirectory this process created in it.
_app_scratch_dirs: dict[str, str] = {}


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="orderlake-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{Path(_get_local_temp_dir().name).as_posix()}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is cleaned up when the application exits."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _app_scratch_dirs:
        app_dir = f"{shared_dir}/orderlake_{uuid.uuid4().hex}"
        fs, hadoop_path = files.hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_dirs[shared_dir] = files.qualify_path(spark, app_dir)
    return f"{_app_scratch_dirs[shared_dir]}/{prefix}_{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression=files.PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, truncating the lineage."""
    return _write_and_read(rows, new_scratch_dir(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staged files when the context exits."""
    staging_dir = new_scratch_dir(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, staging_dir)
    finally:
        fs, hadoop_path = files.hadoop_path(rows.sparkSession, staging_dir)
        fs.delete(hadoop_path, True)
