"""Vectorized hashing of words, bytes and their n-grams over blocks of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: Target bytes of text per block, small enough for intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 17

#: Translation tables for :func:`words`. Any byte mapped to a space is a word delimiter.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_LONG_WORD_BYTES = 32
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Multipliers taken from the SplitMix64 generator.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_HASH_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class HashedUnits(NamedTuple):
    """Flattened word or byte hashes. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Positions are relative to each text."""

    text: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    position: np.ndarray
    fingerprint: np.ndarray


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``BLOCK_BYTES`` of ``text`` each."""
    for batch in batches:
        if batch.num_rows:
            block_ids = _get_bytes_and_offsets(batch["text"])[1][:-1] // BLOCK_BYTES
            for start, end in pairwise([*find_run_starts(block_ids), batch.num_rows]):
                yield batch.slice(start, end - start)


def encoded(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def utf8_bytes(texts: pa.Array) -> HashedUnits:
    """Return one unit per UTF-8 byte, using the byte value as its hash."""
    data, offsets = _get_bytes_and_offsets(texts)
    return HashedUnits(data.astype(np.uint64), offsets)


def words(texts: pa.Array, spelling: bytes = CASE_SENSITIVE_TABLE) -> HashedUnits:
    """Normalize texts with the ``spelling`` translation table and hash each word."""
    data, offsets = _get_bytes_and_offsets(texts)
    normalized = np.insert(data, offsets[1:], 32).tobytes().translate(spelling)
    starts, ends = find_true_runs(np.frombuffer(normalized, np.uint8) != 32)
    lengths = ends - starts
    chunks = sliding_uint64_view(normalized)
    hashes = mix64(
        chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    for chunk_offset in range(8, _LONG_WORD_BYTES, 8):
        indices = np.flatnonzero(lengths > chunk_offset)
        next_chunks = (
            chunks[starts[indices] + chunk_offset]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[indices] - chunk_offset, 8)]
        )
        hashes[indices] = mix64(hashes[indices]) ^ next_chunks
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            normalized[starts[word_idx] : ends[word_idx]]
        )
    return HashedUnits(
        mix64(hashes), np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram by repeatedly doubling the hashed length."""
    if len(hashes) < ngram_size:
        return hashes[:0]
    ngram_hashes, length = hashes, 1
    for bit in f"{ngram_size:b}"[1:]:
        ngram_hashes = (
            ngram_hashes[:-length] * np.uint64(pow(_GOLDEN_RATIO, length, 1 << 64))
            + ngram_hashes[length:]
        )
        length *= 2
        if bit == "1":
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(_GOLDEN_RATIO) + hashes[length:]
            )
            length += 1
    return mix64(ngram_hashes)


def winnow(units: HashedUnits, ngram_size: int, window: int) -> MinimizerRuns:
    """Select the minimum-hash n-gram in each sliding window of ``window`` units.

    Ties go to the leftmost n-gram. The selection depends only on the window's contents, so
    identical windows produce the same fingerprint at any position.
    """
    if len(units.hashes) < window:
        return MinimizerRuns(*[np.empty(0, np.int64)] * 5)
    ngram_hashes = hash_ngrams(units.hashes, ngram_size)
    minimizers = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = window - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    # Also split runs at the first window that crosses a text boundary and at the start of each text.
    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[
        np.concatenate([units.bounds - window + 1, units.bounds]).clip(
            0, len(minimizers)
        )
    ] = True
    run_bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(units.bounds, run_bounds[:-1], "right") - 1
    within_text = run_bounds[:-1] + window <= units.bounds[text_idx + 1]
    text_idx = text_idx[within_text]
    run_starts = run_bounds[:-1][within_text]
    positions = (minimizers[run_starts] & _LOW_32_BITS_MASK).view(np.int64)
    text_starts = units.bounds[text_idx]
    fingerprints = ngram_hashes[positions].view(np.int64)
    return MinimizerRuns(
        text_idx,
        run_starts - text_starts,
        np.diff(run_bounds)[within_text],
        positions - text_starts,
        fingerprints,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    for multiplier in _HASH_MIX_CONSTANTS:
        values = values * np.uint64(multiplier)
        values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 at each byte offset from 0 through ``len(data)``, zero-padding the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return run_bounds[::2], run_bounds[1::2]


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the text offsets into it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)
