"""Ranking and row numbering without moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from orderlake.operators.joins import null_safe_join
from orderlake.operators.sieve import (
    build_bloom_filter,
    key_hash,
    split_by_bloom_filter,
)
from orderlake.scratch import materialize

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key. Each task deduplicates locally before the shuffle."""
    # Ids often share long prefixes, so sorting by their hash first is much cheaper.
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def first_per_key_sifted(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Deduplicate a large stored table like :func:`first_per_key`, scanning it three times.

    A Bloom filter on key hashes identifies possible duplicates. Other rows are not shuffled.
    """
    duplicate_hashes = rows.groupBy(key_hash(keys)).count().filter(col("count") > 1)
    candidates, unique = split_by_bloom_filter(
        rows, build_bloom_filter(duplicate_hashes), keys
    )
    return unique.union(first_per_key(candidates, keys, order))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1,000, each task keeps only its local top ``n`` before the shuffle.
    """
    ranked = rows.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(name) <= n).withColumn(name, col(name).cast("long"))


def top(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Only these move to one partition."""
    position = row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")


def with_global_row_number(
    rows: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number, offsetting each sorted partition by the sizes of earlier ones."""
    partitioned = _range_partition_and_sort(rows, order)
    sizes = dict(partitioned.groupBy("_block").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{n}L' for n in offsets)})")[col("_block")]
    return partitioned.withColumn(name, offset + col("_row")).drop("_block", "_row")


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_so_far`` (inclusive running sum) and ``<weight>_total`` within each group.

    A large group spans many range partitions. Running sums are computed within each partition,
    then offset by the subtotals of the preceding partitions.
    """
    df = _range_partition_and_sort(rows, [*keys, *order])
    join_keys = [*keys, "_block"]
    group_window = Window.partitionBy(*keys)
    offset_frame = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(*join_keys)
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *join_keys,
            *(
                zeroifnull(F.sum(w).over(offset_frame)).alias(f"{w}_so_far")
                for w in weights
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
        )
    )
    frame = (
        Window.partitionBy(*join_keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{w}_so_far": col(f"{w}_so_far") + F.sum(w).over(frame) for w in weights
    }
    return (
        null_safe_join(df, offsets, join_keys, "inner")
        .withColumns(running_totals)
        .drop("_block", "_row")
    )


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding each row's partition id and index within it.

    Range boundaries are sampled, so the result is materialized to ensure that later reads and
    task retries see the same partitioning.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        ordered.withColumns({"_block": spark_partition_id(), "_row": row_index})
    )
