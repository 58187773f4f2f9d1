"""Inverted-file (IVF) index that clusters passages into cells with spherical k-means.

A search compares each question only with the passages in the cells with the nearest centroids.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode

from orderlake.functions.vectors import from_matrix, to_matrix, normalize_rows
from orderlake.operators.joins import BROADCAST_BYTES
from orderlake.operators.search import (
    EMBEDDING_DIMENSIONS,
    find_nearest_in_cells,
    filter_valid_vectors,
)

log = logging.getLogger(__name__)


class VectorIndex(NamedTuple):
    """Cell assignments and centroids of an IVF index.

    ``members``: passage_id, cell_id, similarity, embedding. ``centres``: cell_id, centre.
    """

    members: DataFrame
    centres: DataFrame


class _CellCentroids(NamedTuple):
    """Result of one k-means iteration.

    ``anchors`` are the centroids used for assignment. ``centres`` and ``sizes`` are the mean and
    count of the unit vectors assigned to each cell.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    cells: int = 64,
    convergence_threshold: float = 0.97,
    max_passes: int = 100,
) -> VectorIndex:
    """Cluster valid ``vectors`` (passage_id, embedding) into at most ``cells`` cells.

    Iterates until the fraction of passages nearest to their own centroid reaches
    ``convergence_threshold``. Stopping at ``max_passes`` without converging reduces recall, but
    every passage is still indexed.
    """
    fitted = _fit_kmeans(
        vectors.select("embedding"), cells, convergence_threshold, max_passes
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = normalize_rows(fitted.centres)
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            cell_ids = _find_nearest_centroids(unit_vectors, fitted.anchors)
            similarity = (unit_vectors * centroids[cell_ids]).sum(axis=1)
            yield batch.append_column("cell_id", cell_ids).append_column(
                "similarity", similarity
            )

    members = vectors.select(
        col("passage_id").cast("long"), col("embedding").cast("array<float>")
    ).mapInArrow(
        assign_cells,
        "passage_id long, embedding array<float>, cell_id int, similarity double",
    )
    nonempty_ids = np.flatnonzero(fitted.sizes).astype(np.int32)
    centroid_table = pa.table(
        {"cell_id": nonempty_ids, "centre": from_matrix(fitted.centres[nonempty_ids])}
    )
    return VectorIndex(members, vectors.sparkSession.createDataFrame(centroid_table))


def search_index(
    index: VectorIndex,
    questions: DataFrame,
    k: int = 5,
    probes: int = 8,
    dimensions: int = EMBEDDING_DIMENSIONS,
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the top ``k`` passages from each question's ``probes`` nearest cells.

    Cosine similarities are exact. More probes improve recall at a higher cost; probing every
    cell is an exact search.
    """
    centroid_table = index.centres.toArrow()
    cell_ids = centroid_table["cell_id"].to_numpy()
    centroids = normalize_rows(
        np.array(centroid_table["centre"].to_pylist()).reshape(-1, dimensions)
    )

    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        similarity = (normalize_rows(to_matrix(embeddings)) @ centroids.T).round(9)
        # No stored cell is empty, so k cells hold at least k passages.
        return from_matrix(
            cell_ids[np.argsort(-similarity, kind="stable")[:, : max(probes, k)]]
        )

    probed_cell = explode(arrow_udf(find_nearest_cells, "array<int>")("embedding"))
    queries = filter_valid_vectors(questions, "question_id", dimensions).withColumn(
        "cell_id", probed_cell
    )
    return find_nearest_in_cells(
        queries, index.members.drop("similarity"), k, dimensions, block_bytes
    )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of each vector's nearest centroid.

    Rounding removes floating-point noise, so equal unit vectors get the same assignment.
    """
    return (unit_vectors @ centroids.T).round(9).argmax(axis=1).astype(np.int32)


def _fit_kmeans(
    embeddings: DataFrame, cells: int, convergence_threshold: float, max_passes: int
) -> _CellCentroids:
    if embeddings.isEmpty():
        return _CellCentroids(np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    return _refine_centroids(
        embeddings,
        _init_centroids(embeddings, cells),
        convergence_threshold,
        max_passes,
    )


def _init_centroids(embeddings: DataFrame, cells: int) -> np.ndarray:
    """Seed the centroids deterministically from the distinct unit vectors with the smallest hashes."""

    def sample_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            hash_weights = np.random.default_rng(0).integers(
                1 << 63, size=unit_vectors.shape[1]
            )
            hashes = (unit_vectors * 1e4).round().astype(np.int64) @ hash_weights
            unique_hashes, first_indices = np.unique(hashes, return_index=True)
            seeds = from_matrix(unit_vectors[first_indices[:cells]])
            yield pa.record_batch({"lot": unique_hashes[:cells], "seed": seeds})

    candidates = embeddings.mapInArrow(sample_seeds, "lot long, seed array<double>")
    seeds = (
        candidates.groupBy("lot")
        .agg(F.min("seed").alias("seed"))
        .orderBy("lot")
        .limit(cells)
    )
    return to_matrix(seeds.toArrow()["seed"])


def _refine_centroids(
    embeddings: DataFrame,
    initial_centroids: np.ndarray,
    convergence_threshold: float,
    max_passes: int,
) -> _CellCentroids:
    """Run Lloyd's algorithm. Each iteration also measures convergence of the previous one."""
    state, _ = _run_lloyd_iteration(embeddings, initial_centroids, initial_centroids)
    for _ in range(max_passes):
        centroids = np.where(
            state.sizes[:, None] > 0, normalize_rows(state.centres), state.anchors
        )
        next_state, unchanged_fraction = _run_lloyd_iteration(
            embeddings, state.anchors, centroids
        )
        if unchanged_fraction >= convergence_threshold:
            return state
        state = next_state
    log.warning("The cells did not settle in %d passes", max_passes)
    return state


def _run_lloyd_iteration(
    embeddings: DataFrame, previous_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[_CellCentroids, float]:
    """Assign vectors to ``centroids`` and compute the mean of each cell.

    Also returns the fraction of vectors assigned to the same cell as under ``previous_centroids``.
    Each task emits partial sums per cell; only the totals are collected to the driver.
    """
    cells, dimensions = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((cells, dimensions + 2))
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            cell_ids = _find_nearest_centroids(unit_vectors, centroids)
            is_unchanged = cell_ids == _find_nearest_centroids(
                unit_vectors, previous_centroids
            )
            membership = cell_ids == np.arange(cells)[:, None]
            sums += membership @ np.column_stack(
                [unit_vectors, np.ones(len(cell_ids)), is_unchanged]
            )
        yield pa.record_batch({"slot": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = embeddings.mapInArrow(
        compute_partial_sums, "slot long, amount double"
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("slot")
    )
    sums = totals["amount"].to_numpy().reshape(cells, dimensions + 2)
    sizes, unchanged_counts = sums[:, -2], sums[:, -1]
    means = sums[:, :dimensions] / np.maximum(sizes, 1)[:, None]
    return _CellCentroids(centroids, means, sizes), unchanged_counts.sum() / sizes.sum()
