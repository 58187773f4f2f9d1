"""Pack documents, in id order, into fixed-length training sequences.

The corpus is partitioned into blocks of consecutive documents. Within each, dynamic programming
picks the split points that minimize total padding and truncation penalties. Blocks depend only on
the documents, so the result is deterministic across clusters and retries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
)

from orderlake.llm.corpus import select_doc_texts
from orderlake.llm.tokenizing import TextEncoder
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import with_running_totals
from orderlake.scratch import materialize

#: Text bytes per block. Only a block's last sequence may be heavily padded: about 1 in 700.
BLOCK_BYTES = 8 << 20

#: Data type of the token ids stored in the binary ``ids`` columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_ROW = 64
_FORCED_SPLITS_PER_SEQUENCE = 256
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the penalties, in padding tokens, for splitting a document."""

    capacity: int = 4096
    between_sentences: int = 16
    inside_sentence: int = 128

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.between_sentences <= self.inside_sentence:
            raise ValueError(
                "Need a positive capacity and penalties that rise from zero"
            )


def pack(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    costs: PackingCosts = PackingCosts(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece within a sequence.

    A document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece
    stores ``length`` tokens from ``start`` in the binary ``ids`` column, at ``offset`` in its
    sequence. ``sequence_id`` increases with document id, with gaps between blocks.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. See
    :mod:`~orderlake.llm.corpus` for how irregular rows are handled.
    """
    texts = select_doc_texts(docs)
    # Broadcast the encoder so that it and its word cache are reused across tasks.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack_block(block: pa.Table) -> pa.Table:
        return _pieces(block.sort_by("doc_id"), broadcast_encoder.value, eos_id, costs)

    with_blocks = lookup_join(
        texts, _assign_blocks(texts, block_bytes), ["doc_id"], "inner"
    )
    return with_blocks.groupBy("block").applyInArrow(pack_block, _PIECES_SCHEMA)


def build_padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Assemble pieces into one row per sequence: ``ids``, ``n_tokens`` and ``piece_offsets``.

    ``ids`` is padded to ``capacity``, unless the number of tokens is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = rpad(
        concatenated, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", padded.alias("ids"), "n_tokens", offsets)


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the split positions, including both endpoints, that minimize padding plus penalties.

    A sequence from ``i`` to ``j`` costs ``capacity - (positions[j] - positions[i]) + penalties[j]``.
    The best ``i`` minimizes ``cost[i] + positions[i]`` within ``capacity`` tokens. A monotonic
    queue tracks this sliding-window minimum, so the algorithm runs in linear time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for j in range(1, len(positions)):
        position = positions[j]
        while queue[0][1] < position - capacity:
            queue.popleft()
        window_min, _, predecessors[j] = queue[0]
        cost_plus_position = window_min + capacity + penalties[j]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, j))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[j] for j in reversed(path)]


def _assign_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    size = octet_length("text").cast("long") + _BYTES_PER_ROW
    sizes = materialize(
        texts.select("doc_id", size.alias("size"), lit(0).alias("corpus"))
    )
    running_totals = with_running_totals(sizes, ["corpus"], ["doc_id"], ["size"])
    block = expr(f"(size_so_far - size) div {block_bytes}")
    return materialize(running_totals.select("doc_id", block.alias("block")))


def _pieces(
    block: pa.Table, encoder: TextEncoder, eos_id: int, costs: PackingCosts
) -> pa.Table:
    encoded = encoder.encode_in_slices(block["text"].combine_chunks())
    # Arrow's pool would otherwise withhold memory freed by encoding from the rest of the executor.
    pa.default_memory_pool().release_unused()
    ids = np.insert(encoded.ids, encoded.bounds[1:], eos_id).astype(
        TOKEN_ID_DTYPE, copy=False
    )
    doc_bounds = encoded.bounds + np.arange(len(encoded.bounds))
    # Shift past the inserted EOS tokens so that each stays with its document's last sentence.
    sentence_ends = encoded.breaks + np.searchsorted(
        encoded.bounds[1:], encoded.breaks, "right"
    )
    positions, penalties = _find_candidate_splits(doc_bounds, sentence_ends, costs)
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), costs.capacity)
    )

    piece_bounds = np.union1d(splits, doc_bounds)
    doc_idx = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    sequence_idx = np.searchsorted(splits, piece_bounds[:-1], "right") - 1
    buffers = [
        None,
        pa.py_buffer(piece_bounds * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"].take(doc_idx),
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": (block["block"][0].as_py() << 32) + sequence_idx,
            "offset": piece_bounds[:-1] - splits[sequence_idx],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def _find_candidate_splits(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split positions and their penalties.

    Candidates are all document and sentence boundaries, plus grid points inside sentences that
    exceed the capacity or could cost more to move to the next sequence than to split.
    """
    is_candidate = np.zeros(doc_bounds[-1] + 1, bool)
    is_candidate[sentence_ends] = is_candidate[doc_bounds] = True
    boundaries = np.flatnonzero(is_candidate)
    grid = np.arange(
        0, doc_bounds[-1], max(costs.capacity // _FORCED_SPLITS_PER_SEQUENCE, 1)
    )
    sentence_lengths = np.diff(boundaries)[
        np.searchsorted(boundaries, grid, "right") - 1
    ]
    is_candidate[
        grid[sentence_lengths > min(costs.inside_sentence, costs.capacity)]
    ] = True
    positions = np.flatnonzero(is_candidate)
    penalties = np.full(len(positions), costs.inside_sentence)
    penalties[np.searchsorted(positions, boundaries)] = costs.between_sentences
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties
