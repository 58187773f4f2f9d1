"""Shingle sets and prefix-filter signatures for Jaccard similarity joins.

Each shingle is represented by a 64-bit hash. Under any global token ordering, two sets with a
similarity of at least ``t`` share a token among their first ``size - ceil(t * size) + 1`` tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame

from orderlake.llm import fingerprints

#: Size of a set's parity bitmap in 64-bit words. Each bit is the parity of a bucket's token count.
PARITY_WORDS = 4

# Count shingles by hash slot to keep the table size independent of the corpus size. Any ordering
# gives the same result, so collisions only make the filters less selective.
_TABLE_BITS = 23
_SLOTS_PER_PART = 1 << 17
_CLASS_BITS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for matching texts."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Need at least one word per shingle, and 1 to 100 percent")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles. A text with too few words is one shingle."""
        words = fingerprints.words(texts, fingerprints.LOWERCASE_TABLE)
        shingles = fingerprints.hash_ngrams(words.hashes, self.words)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.words:
                shingle_sets.append(
                    fingerprints.hash_ngrams(
                        words.hashes[start:end], max(end - start, 1)
                    )
                )
            else:
                sorted_shingles = np.sort(shingles[start : end - self.words + 1])
                shingle_sets.append(
                    sorted_shingles[fingerprints.find_run_starts(sorted_shingles)]
                )
        return shingle_sets

    def holds(self, intersection_size: Column, union_size: Column) -> Column:
        """Check the inclusive similarity threshold, using integers to avoid rounding errors."""
        return (intersection_size > 0) & (
            100 * intersection_size >= self.percent * union_size
        )

    def prefix_size(self, size: int) -> int:
        """Return the prefix length that guarantees a shared token with every similar set."""
        return min(size, size * (100 - self.percent) // 100 + 1)


def build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the shingle set profile used to filter candidate pairs for each text.

    A profile contains the set's ``size``, ``digest`` and ``parity``, and its sorted prefix under
    three orderings: ``rare_first``, ``common_first`` and ``shuffled``.
    """
    classes_bc = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_classes(texts, similarity)
    )

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.split_batches(batches):
            shingle_sets = similarity.sets(batch["text"])
            sizes = [len(tokens) for tokens in shingle_sets]
            ranges = list(pairwise(accumulate(sizes, initial=0)))

            def get_prefixes(keys: np.ndarray) -> list[np.ndarray]:
                return [
                    np.sort(keys[start:end])[: similarity.prefix_size(end - start)]
                    for start, end in ranges
                ]

            tokens = np.concatenate(shingle_sets)
            rare_first, common_first, shuffled = _compute_sort_keys(
                tokens, classes_bc.value
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "parity": list(_compute_parities(tokens, sizes)),
                    "rare_first": get_prefixes(rare_first),
                    "common_first": get_prefixes(common_first),
                    "shuffled": get_prefixes(shuffled),
                }
            )

    return texts.mapInArrow(
        profile_batches,
        "doc_id long, size long, digest binary, parity array<long>, rare_first array<long>,"
        " common_first array<int>, shuffled array<int>",
    )


def _compute_sort_keys(
    tokens: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return keys per ordering. Only the first generates candidates; the rest need just 32 bits."""
    frequency_bits = classes[_hash_slots(tokens)].astype(np.int64) << 63 - _CLASS_BITS
    first_hash = fingerprints.mix64(tokens)
    second_hash = fingerprints.mix64(first_hash)
    hash_shift = np.uint64(_CLASS_BITS + 1)
    rare_first = frequency_bits | (first_hash >> hash_shift).view(np.int64)
    common_first = ~(frequency_bits | (second_hash >> hash_shift).view(np.int64)) >> 32
    return rare_first, common_first.astype(np.int32), second_hash.astype(np.int32)


def _hash_slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


def _compute_parities(tokens: np.ndarray, sizes: list[int]) -> np.ndarray:
    num_bits = 64 * PARITY_WORDS
    bit_indices = (
        np.repeat(np.arange(len(sizes)) * num_bits, sizes)
        + tokens.view(np.int64) % num_bits
    )
    parity_bits = np.bincount(bit_indices, minlength=len(sizes) * num_bits) & 1
    return np.packbits(parity_bits).view(np.int64).reshape(len(sizes), PARITY_WORDS)


def _compute_frequency_classes(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Return each hash slot's frequency class: the bit length of its total count above the median.

    Subtracting the median removes the noise from unique shingles, which fill every slot in a large
    corpus and would otherwise mask the repeated ones.
    """

    def classify_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_SLOTS_PER_PART, np.int64))
        for batch in batches:
            for part, compressed in zip(batch["part"].to_pylist(), batch["counts"]):
                counts = zstandard.decompress(compressed.as_py())
                totals[part] += np.frombuffer(
                    counts, f"u{len(counts) // _SLOTS_PER_PART}"
                )
        for part, total in totals.items():
            _, bit_lengths = np.frexp(np.maximum(total - int(np.median(total)), 0))
            classes = bit_lengths.astype(np.uint8).tobytes()
            yield pa.record_batch({"part": [part], "classes": [classes]})

    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    slot_counts = _count_by_slot(texts, similarity).repartition(num_partitions, "part")
    table = np.zeros(1 << _TABLE_BITS, np.uint8).reshape(-1, _SLOTS_PER_PART)
    for part, classes in slot_counts.mapInArrow(
        classify_slots, "part long, classes binary"
    ).collect():
        table[part] = np.frombuffer(classes, np.uint8)
    return table.ravel()


def _count_by_slot(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each task's compressed ``counts`` per table ``part``, using the smallest dtype."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << _TABLE_BITS, np.uint32)
        for batch in fingerprints.split_batches(batches):
            np.add.at(
                table,
                _hash_slots(np.concatenate(similarity.sets(batch["text"]))),
                np.uint32(1),
            )
        for part, counts in enumerate(table.reshape(-1, _SLOTS_PER_PART)):
            if max_count := counts.max():
                compressed = zstandard.compress(
                    counts.astype(np.min_scalar_type(max_count)).tobytes(), 1
                )
                yield pa.record_batch({"part": [part], "counts": [compressed]})

    return texts.select("text").mapInArrow(count_shingles, "part long, counts binary")
