"""Bloom filters that separate out, at scan time, rows that do not need to be shuffled.

A filter is stored as a small table of 64-bit words. Its size is bounded, so it can always be
broadcast. More keys only add false positives, which a later exact step handles.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

SIEVE_WORDS = 1 << 20


class BloomFilterSplit(NamedTuple):
    """Two disjoint subsets of a table. Rows with the same key are always in the same subset."""

    candidates: DataFrame
    others: DataFrame


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns for a Bloom filter. Keys must have the same types to match; nulls match."""
    return xxhash64(*keys).alias("key_hash")


def build_bloom_filter(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter containing every :func:`key_hash` in ``hashes``."""
    word_index, mask = _word_index_and_mask(col("key_hash"))
    return hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
    word_index, mask = _word_index_and_mask(xxhash64(*keys))
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomFilterSplit(
        *(
            joined.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )
    )


def bloom_split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key is not."""
    cast_keys = lookup.select(
        *(col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    return split_by_bloom_filter(
        df, build_bloom_filter(cast_keys.select(key_hash(keys))), keys
    )


def _word_index_and_mask(hash_value: Column) -> tuple[Column, Column]:
    """Return a hash's word index and the mask of its three bits within that word."""
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", one, shiftright(hash_value, n).bitwiseAND(63).cast("int")
        )
        for n in (40, 46, 52)
    )
    return pmod(hash_value, lit(SIEVE_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
