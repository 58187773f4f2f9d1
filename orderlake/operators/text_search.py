"""Passage retrieval by query text.

The default vectors are sparse TF-IDF, fitted on the passages only. They are joined on term, so
cosine similarity is exact for any vocabulary and each question's hits are independent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    log1p,
    rint,
    size,
    sqrt,
    struct,
    transform,
)

from orderlake.functions.encoders import Encoder, terms
from orderlake.functions.json_fields import bind_once
from orderlake.operators.joins import null_safe_join, lookup_join
from orderlake.operators.ranking import top_n_per_group
from orderlake.operators.search import find_nearest_in_cells
from orderlake.scratch import materialize

#: Number of most frequent terms to broadcast. The remaining terms are looked up with a join.
COMMON_TERMS = 100_000

#: Target number of query term matches per task, used to choose the partition count.
MATCHES_PER_TASK = 1_000_000

_TERM_COUNTS_SCHEMA = "array<struct<term: string, count: long, rarity: double>>"

# Products are summed in fixed point at this resolution, so equal vectors tie in any row order.
_RESOLUTION = 2.0**-50


def search_by_text(
    questions: DataFrame,
    passages: DataFrame,
    k: int = 5,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the top ``k`` passages per ``query`` by similarity to ``title`` and ``content``.

    Queries with no terms return no hits. Ties are broken by the smaller ``passage_id``.
    """
    texts = passages.select(
        "passage_id", concat_ws(" ", "title", "content").alias("text")
    )
    if encoder:
        vectors = texts.select("passage_id", encoder(col("text")).alias("embedding"))
        return search_dense(questions, vectors, encoder, k)
    weights = materialize(term_weights(texts, "text"))
    vectors = materialize(build_sparse_vectors(texts, "passage_id", "text", weights))
    return search_sparse(questions, vectors, weights, k)


def term_weights(df: DataFrame, text: str) -> DataFrame:
    """Compute the inverse document frequency (``rarity``) of each ``term`` in ``text``."""
    by_term = df.select(explode(array_distinct(terms(text))).alias("term")).groupBy(
        "term"
    )
    idf = log1p((df.count() - count("*") + 0.5) / (count("*") + 0.5))
    return by_term.agg(idf.alias("rarity"))


def build_sparse_vectors(
    df: DataFrame, key: str, text: str, weights: DataFrame
) -> DataFrame:
    """Build an L2-normalized TF-IDF ``embedding`` per ``key``; empty if no terms are known."""
    texts = df.groupBy(key).agg(concat_ws(" ", collect_list(text)).alias(text))
    return with_sparse_vectors(texts, key, text, weights).select(key, "embedding")


def with_sparse_vectors(
    df: DataFrame, key: str, text: str, weights: DataFrame
) -> DataFrame:
    """Add an ``embedding`` as in :func:`build_sparse_vectors`. ``key`` must be unique per row.

    Term frequencies are computed within each row. Only terms outside the top :data:`COMMON_TERMS`
    are shuffled, and none of them is frequent enough to cause skew.
    """
    spark = df.sparkSession
    common_terms = weights.orderBy("rarity", "term").limit(COMMON_TERMS)
    broadcast_terms = spark.sparkContext.broadcast(
        common_terms.select("term", "rarity").toArrow()
    )
    if broadcast_terms.value.num_rows < COMMON_TERMS:
        null_terms = lit(None).cast("array<struct<term: string, rarity: double>>")
        with_rare = df.withColumn("_rare", null_terms)
    else:
        doc_terms = df.select(key, explode(array_distinct(terms(text))).alias("term"))
        rare = doc_terms.join(broadcast(common_terms), "term", "anti").join(
            weights, "term"
        )
        rare_by_key = rare.groupBy(key).agg(
            collect_list(struct("term", "rarity")).alias("_rare")
        )
        with_rare = null_safe_join(df, rare_by_key, [key], "left")

    def count_terms(tokens: pa.Array, rare_terms: pa.Array) -> pa.Array:
        return _count_batch_terms(tokens, rare_terms, broadcast_terms.value)

    def compute_tfidf(entry: Column) -> Column:
        weight = (1 + log(entry["count"])) * entry["rarity"]
        return struct(entry["term"].alias("term"), weight.alias("weight"))

    entries = transform(
        arrow_udf(count_terms, _TERM_COUNTS_SCHEMA)(terms(text), "_rare"), compute_tfidf
    )
    return with_rare.withColumn("embedding", bind_once(entries, _l2_normalize)).drop(
        "_rare"
    )


def search_sparse(
    questions: DataFrame, passages: DataFrame, weights: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` passages per ``query`` from stored :func:`build_sparse_vectors` output.

    If too few passages share a term with a query, pad with the smallest ids at zero similarity.
    """
    queries = materialize(
        build_sparse_vectors(
            _drop_empty_queries(questions), "question_id", "query", weights
        )
    )
    query_terms = queries.select(
        "question_id", inline("embedding").alias("term", "wanted")
    )
    postings = passages.select("passage_id", inline("embedding"))
    query_counts = query_terms.groupBy("term").agg(count("*").alias("askers"))
    postings = lookup_join(postings, query_counts, ["term"], "inner")
    num_matches = postings.agg(F.sum("askers")).first()[0] or 0
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_matches / MATCHES_PER_TASK))
    # Partition by passage so pairs are scored and pruned to the top k before they are shuffled.
    by_passage = postings.drop("askers").repartition(num_partitions, "passage_id")
    matches = lookup_join(by_passage, query_terms, ["term"], "inner")
    product = rint(col("weight") * col("wanted") / _RESOLUTION).cast("long")
    pair_keys = ["question_id", "passage_id"]
    order = [desc("similarity"), "passage_id"]
    scored = matches.groupBy(*pair_keys).agg(
        (F.sum(product) * _RESOLUTION).alias("similarity")
    )
    top_k = top_n_per_group(scored, ["question_id"], order, k).drop("position")

    pad_ids = [
        row[0] for row in passages.select("passage_id").orderBy("passage_id").take(k)
    ]
    padding = queries.select(
        "question_id", explode(lit(pad_ids).cast("array<long>")), lit(0.0)
    )
    padded = (
        top_k.union(padding)
        .groupBy(*pair_keys)
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_group(padded, ["question_id"], order, k, "hit_rank").select(
        "question_id", col("hit_rank").cast("int"), "passage_id", "similarity"
    )


def search_dense(
    questions: DataFrame, passages: DataFrame, encoder: Encoder, k: int
) -> DataFrame:
    """Return the top ``k`` passages per ``query``. Passages must be embedded with ``encoder``."""
    cell_id = lit(0).alias("cell_id")
    vector = encoder(col("query")).alias("embedding")
    query_vectors = materialize(
        _drop_empty_queries(questions).select("question_id", vector, cell_id)
    )
    dimensions = query_vectors.agg(F.max(size("embedding"))).first()[0] or 0
    passage_vectors = passages.select("passage_id", "embedding", cell_id)
    return find_nearest_in_cells(query_vectors, passage_vectors, k, dimensions)


def _drop_empty_queries(questions: DataFrame) -> DataFrame:
    return questions.filter(size(terms("query")) > 0)


def _count_batch_terms(
    tokens: pa.Array, rare_terms: pa.Array, common_terms: pa.Table
) -> pa.Array:
    """Return each document's sorted in-vocabulary terms with their count and IDF."""
    rare_terms = pa.Table.from_struct_array(rare_terms.flatten())
    vocab = pa.concat_tables([common_terms.cast(rare_terms.schema), rare_terms])
    flat_tokens = tokens.flatten()
    vocab = vocab.filter(pc.is_in(vocab["term"], flat_tokens.unique())).sort_by("term")
    term_idx = pc.index_in(flat_tokens, vocab["term"]).fill_null(-1).to_numpy()
    row_idx = np.repeat(np.arange(len(tokens)), tokens.value_lengths().to_numpy())
    pairs, counts = np.unique(
        (row_idx << 32 | term_idx)[term_idx >= 0], return_counts=True
    )
    term, idf = (
        column.combine_chunks() for column in vocab.take(pairs & 0xFFFFFFFF).columns
    )
    entries = pa.StructArray.from_arrays(
        [term, counts, idf], ["term", "count", "rarity"]
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(tokens) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _l2_normalize(entries: Column) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return transform(
            entries, lambda entry: entry.withField("weight", entry["weight"] / norm)
        )

    norm = sqrt(aggregate(entries["weight"], lit(0.0), lambda acc, w: acc + w * w))
    return bind_once(norm, divide_by_norm)
