"""A run-length Burrows-Wheeler index of one shard of passages (Gagie, Navarro and Prezza, 2018).

The index stores neither the text nor its suffix array, only a few integers per run of equal symbols
in the Burrows-Wheeler transform (BWT). More repetitive text produces fewer runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from orderlake.llm.fingerprints import sliding_uint64_view, find_run_starts

# Symbols take nine bits: 0 is padding, 1 is the text terminator, and byte values start at 2.
_SYMBOL_BITS = 9
_END_OF_TEXT = 1
_SYMBOLS_PER_KEY = 7


class Matches(NamedTuple):
    """Parallel arrays holding each match's ``position`` and common prefix ``length``."""

    position: np.ndarray
    length: np.ndarray


class RunLengthIndex:
    """An index over concatenated texts, each ending in a terminator that matches never include."""

    def __init__(self, texts: Sequence[bytes]):
        sizes = np.array([len(text) for text in texts])
        ends = np.cumsum(sizes + 1) - 1
        data = b"\0".join(texts) + b"\0"
        symbols = np.frombuffer(data, np.uint8).astype(np.uint16) + _END_OF_TEXT + 1
        symbols[ends] = _END_OF_TEXT
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]

        #: The start offset of each text.
        self.text_starts = ends - sizes
        self._size = len(data)
        # The first rows are the terminators. Traversal starts there, so each gets its own run.
        self._first_rows = find_run_starts(
            bwt, np.arange(len(data)).clip(max=len(texts))
        )
        self._last_rows = np.append(self._first_rows[1:], len(data)) - 1
        self._ends = suffixes[: len(texts)].copy()
        self._sizes = sizes[np.searchsorted(ends, self._ends)]

        # LF mapping (one step back in the text) maps runs, ordered by symbol, to consecutive rows.
        run_order = np.argsort(bwt[self._first_rows], kind="stable")
        rank = np.empty_like(run_order)
        rank[run_order] = np.arange(self.runs)
        run_sizes = (self._last_rows - self._first_rows + 1)[run_order]
        self._step_back = (np.cumsum(run_sizes) - run_sizes)[rank] - self._first_rows

        # After LF mapping, one run's end sample is therefore adjacent to the next run's start sample.
        successors = (suffixes[self._first_rows][run_order][1:] - 1) % len(data)
        predecessors = (suffixes[self._last_rows][run_order][:-1] - 1) % len(data)
        remaining = np.repeat(ends, sizes + 1) - np.arange(len(data))
        lcp = _common_prefix_lengths(
            data,
            predecessors,
            successors,
            np.minimum(remaining[predecessors], remaining[successors]),
        )
        self._above_run = Matches(
            np.append(0, predecessors)[rank], np.append(0, lcp)[rank]
        )
        self._below_run = Matches(
            np.append(successors, 0)[rank], np.append(lcp, 0)[rank]
        )

    @property
    def runs(self) -> int:
        """The number of BWT runs. Index size is proportional to this count."""
        return len(self._first_rows)

    def matching_statistics(self) -> tuple[Matches, Matches]:
        """Return each position's longest match among lexicographically smaller and larger suffixes.

        All texts are traversed backwards in lockstep. Within a run, the adjacent suffix is preceded
        by the same symbol, so the match grows by one. At a run boundary, the match restarts from
        the sample of the nearest run of that symbol.
        """
        matches = tuple(Matches(*np.zeros((2, self._size), np.int32)) for _ in range(2))
        boundaries = (self._first_rows, self._above_run), (
            self._last_rows,
            self._below_run,
        )
        rows = np.argsort(-self._sizes)
        sizes = self._sizes[rows]
        positions = self._ends[rows]
        for active_count in np.searchsorted(-sizes, -np.arange(sizes[0])):
            rows = rows[:active_count]
            positions = positions[:active_count]
            run_ids = np.searchsorted(self._first_rows, rows, "right") - 1
            prev_positions = positions - 1
            for (position, length), (boundary_rows, samples) in zip(
                matches, boundaries
            ):
                at_boundary = rows == boundary_rows[run_ids]
                position[prev_positions] = np.where(
                    at_boundary, samples.position[run_ids], position[positions] - 1
                )
                length[prev_positions] = np.where(
                    at_boundary, samples.length[run_ids], length[positions] + 1
                )
            rows = rows + self._step_back[run_ids]
            positions = prev_positions
        return matches

    def occurs_earlier(self, length: int) -> np.ndarray:
        """Return a mask of positions whose next ``length`` bytes also occur at an earlier position.

        Matches of at least ``length`` bytes link all occurrences of a substring into a chain. The
        chains are traversed in both directions by pointer jumping.
        """
        positions = np.arange(self._size)
        has_earlier_match = np.zeros(self._size, bool)
        for matches in self.matching_statistics():
            pointers = np.where(matches.length >= length, matches.position, positions)
            min_positions = np.minimum(positions, pointers)
            active = np.flatnonzero(pointers != positions)
            while len(active):
                targets = pointers[active]
                min_positions[active] = np.minimum(
                    min_positions[active], min_positions[targets]
                )
                pointers[active] = pointers[targets]
                active = active[pointers[active] != targets]
            has_earlier_match |= min_positions < positions
        return has_earlier_match


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for i in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[i : i + size]
    suffix_order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    rows = np.arange(size)
    suffixes = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(rows):
        key_order = np.argsort(keys)
        suffix_order[rows] = suffixes = suffixes[key_order]
        group_starts = find_run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=len(rows))
        ranks[suffixes] = group_ranks = np.repeat(rows[group_starts] + 1, group_sizes)
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            group_ranks[tied] << 32 | ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_order


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return each position pair's common prefix length in bytes, capped at ``max_lengths``."""
    chunks = sliding_uint64_view(data)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while len(active):
        diff_bits = chunks[left[active] + offset] ^ chunks[right[active] + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
