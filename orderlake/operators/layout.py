"""File layout and clustering. Each output partition is written as one file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_extract,
    sequence,
    when,
    zeroifnull,
)

from orderlake.operators.joins import lookup_join, row_salt
from orderlake.operators.ranking import with_global_row_number

_SAMPLED_ROWS_PER_RANK = 200
_MAX_RANK_BITS = 8


def get_file_sizes(scan_df: DataFrame) -> DataFrame:
    """Return the row count and size in bytes of each non-empty file in a scan."""
    return scan_df.groupBy(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_size").alias("file_bytes"),
    ).agg(count("*").alias("file_rows"))


def compute_file_stats(scan_df: DataFrame) -> DataFrame:
    """Return one row with ``file_count``, ``total_bytes`` and ``largest_file_rows`` for a scan."""
    return get_file_sizes(scan_df).agg(
        count("*").alias("file_count"),
        zeroifnull(F.sum("file_bytes")).alias("total_bytes"),
        zeroifnull(F.max("file_rows")).alias("largest_file_rows"),
    )


def file_number() -> Column:
    """Extract the zero-based Spark part number from each row's source file name."""
    return regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")


def cluster_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by ``columns`` into sorted, evenly sized files. Hot values span several."""
    return df.hint("rebalance", *columns).sortWithinPartitions(*columns)


def repartition_by_day(
    df: DataFrame, day: Column, file_rows: int = 20_000
) -> DataFrame:
    """Repartition by day to mimic daily loads. Days exceeding ``file_rows`` span multiple files."""
    dated_df = df.withColumn("_day", day)
    file_counts_df = dated_df.groupBy("_day").agg(
        ceil(count("*") / file_rows).alias("_files")
    )
    slots_df = file_counts_df.withColumn("_slot", explode(sequence(lit(1), "_files")))
    files_df = with_global_row_number(slots_df, ["_day", "_slot"], "_file")
    first_files_df = files_df.filter(col("_slot") == 1)
    partition_id = col("_file") - 1 + pmod(row_salt(df), col("_files"))
    joined_df = lookup_join(dated_df, first_files_df, ["_day"], match_nulls=True)
    assigned_df = joined_df.select(*df.columns, partition_id.cast("int").alias("_file"))
    return assigned_df.repartitionById(max(files_df.count(), 1), "_file").drop("_file")


def z_order(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Z-order ``df`` into ``num_files`` even partitions for data skipping on any of ``columns``.

    Values are first mapped to quantile ranks, so every column has equal weight regardless of type
    or skew. A row salt spreads a single hot combination of values across multiple files.
    """
    rank_bits = min(
        _MAX_RANK_BITS, 63 // len(columns), num_files.bit_length() // len(columns) + 2
    )
    sample = _sample(df.select(*columns), _SAMPLED_ROWS_PER_RANK << rank_bits)
    z_value = lit(0).cast("long")
    for bit_offset, name in enumerate(reversed(columns)):
        ranks = _compute_quantile_ranks(
            sorted(row[name] for row in sample if row[name] is not None), rank_bits
        )
        steps = [
            (value, _spread_bits(rank, len(columns)) << bit_offset)
            for value, rank in ranks
        ]
        z_value += _step_function(col(name), steps)
    keyed_df = df.withColumns({"_curve": z_value, "_salt": row_salt(df)})
    partitioned_df = keyed_df.repartitionByRange(num_files, "_curve", "_salt")
    return partitioned_df.sortWithinPartitions("_curve").drop("_curve", "_salt")


def _sample(df: DataFrame, sample_size: int) -> list:
    """Collect approximately ``sample_size`` random rows, regardless of table size."""
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0).collect()


def _compute_quantile_ranks(
    sorted_values: list, rank_bits: int
) -> list[tuple[object, int]]:
    """Return distinct quantile values in ascending order, each paired with its middle rank."""
    ranks_by_value: dict[object, list[int]] = {}
    for rank in range(1 << rank_bits if sorted_values else 0):
        ranks_by_value.setdefault(
            sorted_values[rank * len(sorted_values) >> rank_bits], []
        ).append(rank)
    return [(value, ranks[len(ranks) // 2]) for value, ranks in ranks_by_value.items()]


def _spread_bits(rank: int, stride: int) -> int:
    """Space the bits of ``rank`` ``stride`` positions apart to interleave with other columns."""
    return sum((rank >> bit & 1) << (bit * stride) for bit in range(rank.bit_length()))


def _step_function(value: Column, steps: list[tuple[object, int]]) -> Column:
    """Build a binary search expression for the code of the last step at or below ``value``."""
    if len(steps) <= 1:
        return lit(steps[0][1] if steps else 0)
    middle = len(steps) // 2
    return when(
        value >= steps[middle][0], _step_function(value, steps[middle:])
    ).otherwise(_step_function(value, steps[:middle]))
