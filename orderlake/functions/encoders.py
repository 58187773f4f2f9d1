"""Text encoders. An encoder maps a text column to a column of fixed-dimension float vectors.

The final step of each encoder runs in Python workers as a vectorized Arrow UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    upper,
    xxhash64,
)

from orderlake.functions.text import null_to_empty
from orderlake.functions.vectors import from_matrix, normalize_rows

Encoder = Callable[[Column], Column]

_TERM_BITS = 40

# Odd multipliers that hash each term to three independent vector indices and signs.
_HASH_MIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def terms(text: Column | str) -> Column:
    """Tokenize text into uppercased alphanumeric terms."""
    return regexp_extract_all(upper(null_to_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)


def term_hashes(text: Column | str) -> Column:
    """Return a non-negative hash for each of the text's :func:`terms`."""
    return transform(
        terms(text), lambda t: shiftrightunsigned(xxhash64(t), 64 - _TERM_BITS)
    )


def hashing_encoder(dimensions: int = 256) -> Encoder:
    """Create a model-free encoder that applies signed feature hashing to log-scaled term counts.

    Vectors are L2-normalized. Text with no terms produces a zero vector.
    """

    def vectorize(hashes: pa.Array) -> pa.Array:
        row_indices, term_ids, weights = _compute_term_weights(hashes)
        vectors = np.zeros((len(hashes), dimensions))
        for multiplier in _HASH_MIX_CONSTANTS:
            mixed = (
                term_ids.astype(np.uint64) * np.uint64(multiplier) >> np.uint64(32)
            ).astype(np.int64)
            signed_weights = np.where(mixed & 1, weights, -weights)
            np.add.at(vectors, (row_indices, (mixed >> 1) % dimensions), signed_weights)
        return _to_unit_vectors(vectors)

    return lambda text: arrow_udf(vectorize, "array<float>")(term_hashes(text))


def model_encoder(
    load_model: Callable[[], Callable[[list[str]], np.ndarray]],
) -> Encoder:
    """Wrap an embedding model. Each task loads it once and passes it batches of texts."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield _to_unit_vectors(
                np.asarray(model(texts.to_pylist()), dtype=np.float64)
            )

    return lambda text: arrow_udf(encode, "array<float>")(null_to_empty(text))


def _compute_term_weights(hashes: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, term hash and log-scaled count of each distinct (row, term) pair."""
    rows = np.repeat(np.arange(len(hashes)), hashes.value_lengths().to_numpy())
    pairs, counts = np.unique(
        rows << _TERM_BITS | hashes.flatten().to_numpy(), return_counts=True
    )
    row_indices, term_ids = np.divmod(pairs, 1 << _TERM_BITS)
    return row_indices, term_ids, 1 + np.log(counts)


def _to_unit_vectors(matrix: np.ndarray) -> pa.Array:
    return from_matrix(normalize_rows(matrix).astype(np.float32))
