"""Joins that handle data skew with broadcasting and key salting."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from orderlake.scratch import materialize

#: Broadcast join threshold, in uncompressed bytes.
BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_SHARES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SHARE = 100
_LEVELS_PER_DOUBLING = 8


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of ``df`` in bytes in a single distributed pass."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def _row_bytes(df: DataFrame) -> Column:
    size = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size


def row_salt(df: DataFrame) -> Column:
    """Return a uniformly distributed salt that is deterministic across task retries.

    The hash includes the input partition ID so that exact duplicates are spread out as well.
    """
    hashable_cols = [
        f.name for f in df.schema if "map<" not in f.dataType.simpleString()
    ]
    return xxhash64(*hashable_cols, spark_partition_id())


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts_df`` to ``lookup_df``; ``how`` is left, inner, semi or anti.

    A lookup within ``broadcast_bytes`` is broadcast to avoid shuffling the facts. Otherwise hot
    keys are salted across tasks, and only the lookup rows for those keys are replicated.
    Both inputs may be scanned more than once, so materialize them if they are costly to compute.
    When reusing a lookup, pass its :func:`measure_size_bytes` result as ``lookup_bytes``.
    """
    can_broadcast = (lookup_bytes or measure_size_bytes(lookup_df)) <= broadcast_bytes
    if not can_broadcast:
        facts_df, lookup_df = _salt_join_inputs(facts_df, lookup_df, keys)
        keys = [*keys, "_salt"]
    joined_df = _join(
        facts_df,
        broadcast(lookup_df) if can_broadcast else lookup_df,
        keys,
        how,
        match_nulls,
    )
    return joined_df.drop("_salt")


def tiered_lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run a left :func:`lookup_join` on a wide, materialized fact table, scanning it repeatedly.

    If the lookup is too large to broadcast in full, its most frequently referenced rows are
    broadcast, up to ``broadcast_bytes``. Only fact rows that do not match those are shuffled.
    """
    size_kwargs = {
        "broadcast_bytes": broadcast_bytes,
        "lookup_bytes": measure_size_bytes(lookup_df),
    }
    if size_kwargs["lookup_bytes"] <= broadcast_bytes:
        return lookup_join(facts_df, lookup_df, keys, **size_kwargs)

    frequency_level = floor(_LEVELS_PER_DOUBLING * log2(count("*"))).alias("_level")
    referenced_df = materialize(
        lookup_df.join(facts_df.groupBy(*keys).agg(frequency_level), list(keys))
    )
    level_sizes = sorted(
        referenced_df.groupBy("_level").agg(F.sum(_row_bytes(lookup_df))).collect(),
        reverse=True,
    )
    num_hot_levels = sum(
        total <= broadcast_bytes
        for total in accumulate(size for _, size in level_sizes)
    )
    is_hot = col("_level").isin([level for level, _ in level_sizes[:num_hot_levels]])
    hot_df, cold_df = (
        referenced_df.filter(condition).drop("_level")
        for condition in (is_hot, ~is_hot)
    )

    matched_df = _join(facts_df, broadcast(hot_df), keys, "inner", match_nulls=False)
    unmatched_df = _join(
        facts_df, broadcast(hot_df.select(*keys)), keys, "anti", match_nulls=False
    )
    return matched_df.union(lookup_join(unmatched_df, cold_df, keys, **size_kwargs))


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe left semi join. Intended for keys without skew."""
    return _join(left_df, right_df.select(*keys), keys, "semi", match_nulls=True)


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe left anti join. Intended for keys without skew."""
    return _join(left_df, right_df.select(*keys), keys, "anti", match_nulls=True)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe left or inner join. Intended for keys without skew."""
    return _join(left_df, right_df, keys, how, match_nulls=True)


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}

    def build_key_condition(key: str) -> Column:
        left_key = col(key)
        right_key = col(right_aliases[key])
        return left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key

    condition = functools.reduce(operator.and_, map(build_key_condition, keys))
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def _find_hot_keys(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    A key is hot if it exceeds one bucket, or ``1 / _SHARES_PER_PARTITION`` of a shuffle partition.
    The result has at most one row per bucket, regardless of input size. Sampling affects only
    load balancing. The result is collected so that both sides of the join use the same hot keys.
    """
    num_partitions = int(facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = _SHARES_PER_PARTITION * num_partitions
    hashes_df = facts_df.select(xxhash64(*keys).alias("_key_hash"))
    fraction = min(
        1.0, num_buckets * _SAMPLED_ROWS_PER_SHARE / max(hashes_df.count(), 1)
    )
    counts_df = hashes_df.sample(fraction, seed=0).groupBy("_key_hash").count()
    hot_keys_df = counts_df.filter(col("count") > _SAMPLED_ROWS_PER_SHARE)
    top_keys_df = hot_keys_df.orderBy(desc("count")).limit(num_buckets)
    num_salts = ceil(col("count") / _SAMPLED_ROWS_PER_SHARE).alias("_salts")
    return facts_df.sparkSession.createDataFrame(
        top_keys_df.select("_key_hash", num_salts).toArrow()
    )


def _salt_join_inputs(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    hot_keys_df = broadcast(_find_hot_keys(facts_df, keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, xxhash64(*keys) == col("_key_hash"), "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    typed_lookup_df = lookup_df.withColumns(
        {k: col(k).cast(facts_df.schema[k].dataType) for k in keys}
    )
    return (
        with_salt(facts_df, pmod(row_salt(facts_df), num_salts)),
        with_salt(typed_lookup_df, explode(sequence(lit(0), num_salts - 1))),
    )
