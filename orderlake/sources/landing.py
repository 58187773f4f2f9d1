"""Landing zone for raw JSON Lines files from the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake import files
from orderlake.functions.text import is_blank

ORDER_FILE_PATTERN = "orders_batch_*.jsonl"

_PARTITION_PREFIX = "source_file="


def restore_files(messages_df: DataFrame, landing_dir: str) -> None:
    """Append archived messages to ``landing_dir`` as text lines, partitioned by ``source_file``.

    Each source file becomes a directory of gzip part files, so large files are written in parallel.
    """
    lines_df = messages_df.filter(col("body").isNotNull()).select("source_file", "body")
    lines_df.write.mode("append").partitionBy("source_file").text(
        landing_dir, compression="gzip"
    )


def read_lines(
    spark: SparkSession, landing_dir: str, pattern: str = ORDER_FILE_PATTERN
) -> DataFrame:
    """Read non-blank lines into ``body`` from plain or restored files matching ``pattern``."""
    path_glob = f"{landing_dir}/{{,{_PARTITION_PREFIX}}}{pattern}"
    paths = [path_glob] if files.glob_exists(spark, path_glob) else []
    return _drop_blank_lines(spark.read.text(paths, recursiveFileLookup=True))


def read_lines_stream(
    spark: SparkSession, landing_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream non-blank lines from existing and new files, processing each file once."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _drop_blank_lines(reader.text(landing_dir))


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(col("value").alias("body")).filter(~is_blank("body"))
