"""Top-k search by cosine similarity.

To avoid a cross join, each task multiplies a batch of passage vectors by a block of question
vectors and emits only the local top ``k`` per question. A final top-k merges these candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, lit, pmod, sequence

from orderlake.functions.vectors import is_valid_vector, to_matrix, normalize_rows
from orderlake.operators.joins import BROADCAST_BYTES, lookup_join, measure_size_bytes
from orderlake.operators.ranking import top_n_per_group
from orderlake.scratch import materialize

EMBEDDING_DIMENSIONS = 64

_HITS_SCHEMA = "question_id long, passage_id long, similarity double"
_HITS_ARROW_SCHEMA = pa.schema(
    {"question_id": pa.int64(), "passage_id": pa.int64(), "similarity": pa.float64()}
)
_MAX_SCORES_PER_BATCH = 4_000_000
_MATMUL_TOLERANCE = 1e-9


class _VectorBlock(NamedTuple):
    ids: np.ndarray
    directions: np.ndarray


def filter_valid_vectors(df: DataFrame, id_column: str, dimensions: int) -> DataFrame:
    """Return the id and ``embedding`` of rows with a valid, nonzero vector of the given size."""
    return df.filter(is_valid_vector("embedding", dimensions)).select(
        id_column, "embedding"
    )


def find_nearest_neighbors(
    questions: DataFrame,
    passages: DataFrame,
    k: int = 3,
    dimensions: int = EMBEDDING_DIMENSIONS,
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the exact ``k`` most similar passages per question, breaking ties by smaller id.

    Rows without a valid ``embedding`` are excluded.
    """
    return find_nearest_in_cells(
        filter_valid_vectors(questions, "question_id", dimensions).withColumn(
            "cell_id", lit(0)
        ),
        filter_valid_vectors(passages, "passage_id", dimensions).withColumn(
            "cell_id", lit(0)
        ),
        k,
        dimensions,
        block_bytes,
    )


def find_nearest_in_cells(
    questions: DataFrame,
    passages: DataFrame,
    k: int,
    dimensions: int,
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each question's top ``k`` passages among those with the same ``cell_id``.

    If the questions fit in ``block_bytes``, they are broadcast and passages are scanned once with
    no shuffle. Otherwise, both sides are split into blocks of that size and cogrouped pairwise.
    """
    block_rows = max(1, block_bytes // (8 * (dimensions + 2)))
    question_counts = _count_vectors_by_cell(questions)
    passages = passages.filter(col("cell_id").isin(list(question_counts)))
    if sum(question_counts.values()) <= block_rows:
        candidates = _search_broadcast(questions, passages, k)
    else:
        candidates = _search_tiles(questions, passages, k, question_counts, block_rows)
    order = [desc("similarity"), "passage_id"]
    return top_n_per_group(candidates, ["question_id"], order, k, "hit_rank").select(
        "question_id", col("hit_rank").cast("int"), "passage_id", "similarity"
    )


def with_passage_text(
    hits: DataFrame, passages: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join ``title``, ``content`` and ``extra_columns`` after ranking, for the final hits only."""
    hits = materialize(hits)
    texts = passages.select("passage_id", "title", "content", *extra_columns)
    if measure_size_bytes(hits) <= BROADCAST_BYTES:
        joined = texts.join(broadcast(hits), "passage_id")
    else:
        joined = lookup_join(hits, texts, ["passage_id"], "inner")
    return joined.select(*hits.columns, "title", "content", *extra_columns)


def _count_vectors_by_cell(vectors: DataFrame) -> dict[int, int]:
    return dict(vectors.groupBy("cell_id").count().collect())


def _search_broadcast(questions: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    by_cell = {
        cell: tuple(block)
        for cell, block in _iter_cell_blocks(questions.toArrow(), "question_id")
    }
    broadcast_questions = passages.sparkSession.sparkContext.broadcast(by_cell)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, block in _iter_cell_blocks(batch, "passage_id"):
                yield from _find_top_k_pairs(
                    _VectorBlock(*broadcast_questions.value[cell]), block, k
                )

    return passages.mapInArrow(search_partition, _HITS_SCHEMA)


def _search_tiles(
    questions: DataFrame,
    passages: DataFrame,
    k: int,
    question_counts: dict[int, int],
    block_rows: int,
) -> DataFrame:
    def count_blocks(sizes: dict[int, int]) -> Column:
        cells = range(max(question_counts) + 1)
        return lit([sizes.get(cell, 0) // block_rows + 1 for cell in cells])[
            col("cell_id")
        ]

    num_blocks = {
        "question": count_blocks(question_counts),
        "passage": count_blocks(_count_vectors_by_cell(passages)),
    }

    def group_by_tile(df: DataFrame, side: str, other: str) -> GroupedData:
        return (
            df.withColumn(f"{side}_block", pmod(F.hash(f"{side}_id"), num_blocks[side]))
            .withColumn(
                f"{other}_block", explode(sequence(lit(0), num_blocks[other] - 1))
            )
            .groupBy("cell_id", "question_block", "passage_block")
        )

    def search_tile(question_table: pa.Table, passage_table: pa.Table) -> pa.Table:
        pairs = zip(
            _iter_cell_blocks(question_table, "question_id"),
            _iter_cell_blocks(passage_table, "passage_id"),
            strict=False,
        )
        hits = [
            batch
            for (_, q_block), (_, p_block) in pairs
            for batch in _find_top_k_pairs(q_block, p_block, k)
        ]
        return pa.Table.from_batches(hits, _HITS_ARROW_SCHEMA)

    tiles = group_by_tile(questions, "question", "passage").cogroup(
        group_by_tile(passages, "passage", "question")
    )
    return tiles.applyInArrow(search_tile, _HITS_SCHEMA)


def _iter_cell_blocks(
    batch: pa.Table | pa.RecordBatch, id_column: str
) -> Iterator[tuple[int, _VectorBlock]]:
    """Yield each cell id with its block of normalized vectors, sorted by ``id_column``."""
    if batch.num_rows:
        batch = batch.sort_by(id_column)
        ids = batch[id_column].to_numpy()
        cells = batch["cell_id"].to_numpy()
        unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
        for cell in np.unique(cells):
            yield int(cell), _VectorBlock(
                ids[cells == cell], unit_vectors[cells == cell]
            )


def _find_top_k_pairs(
    questions: _VectorBlock, passages: _VectorBlock, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each question's top ``k`` passages within a block.

    Matrix multiplication is fast, but its rounding depends on a vector's position in the batch.
    It only selects candidates, which are rescored in a fixed order so that equal vectors tie.
    """
    k = min(k, len(passages.ids))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(passages.ids))
    for start in range(0, len(questions.ids), batch_size):
        question_vectors = questions.directions[start : start + batch_size]
        approx_scores = question_vectors @ passages.directions.T
        kth_score = np.partition(approx_scores, -k, axis=1)[:, [-k]]
        # Among passages tied at the k-th score, only the k smallest ids can be in the top k.
        tied = approx_scores == kth_score
        excess_ties = tied & (tied.cumsum(axis=1, dtype=np.int32) > k)
        q_idx, p_idx = np.nonzero(
            (approx_scores >= kth_score - _MATMUL_TOLERANCE) & ~excess_ties
        )
        scores = np.zeros(len(q_idx))
        for q_component, p_component in zip(
            question_vectors.T, passages.directions.T, strict=True
        ):
            scores += q_component[q_idx] * p_component[p_idx]
        ranked = np.lexsort((passages.ids[p_idx], -scores, q_idx))
        top_k = ranked[np.arange(len(ranked)) - np.searchsorted(q_idx, q_idx) < k]
        columns = [
            questions.ids[start + q_idx[top_k]],
            passages.ids[p_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, schema=_HITS_ARROW_SCHEMA)
