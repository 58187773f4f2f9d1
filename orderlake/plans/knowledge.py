"""RAG jobs for the assistant: knowledge base, embeddings, indexing, responses and evaluation."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)

from orderlake.functions.encoders import Encoder
from orderlake.functions.times import as_utc, timestamp_literal
from orderlake.operators import answering, documents, search, serving, text_search
from orderlake.operators.generation import LanguageModel, generate_responses
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import top_n_per_group, with_global_row_number
from orderlake.operators.sieve import (
    build_bloom_filter,
    key_hash,
    split_by_bloom_filter,
    bloom_split_by_keys,
)
from orderlake.operators.vector_index import VectorIndex, build_index
from orderlake.scratch import materialize, staged
from orderlake.sources.inputs import read_records
from orderlake.sources.lake import Lake

log = logging.getLogger(__name__)


def build_summary_documents(
    lake: Lake, products: int | None = None, customers: int | None = None
) -> list[DataFrame]:
    """Build summary documents from gold, optionally limited to the top products and customers.

    Missing gold tables are skipped.
    """
    summaries = []
    if lake.top_products.exists():
        df = lake.top_products.read()
        selected = df if products is None else serving.best_product_days(df, products)
        summaries.append(documents.build_product_documents(selected))
    if lake.customer_ltv.exists():
        df = lake.customer_ltv.read()
        selected = df if customers is None else serving.best_customers(df, customers)
        summaries.append(documents.build_customer_documents(selected))
    return summaries


def build_knowledge_base(lake: Lake, authored_docs: DataFrame) -> DataFrame:
    """Chunk authored documents and gold summaries, then write and publish ``document_chunks``."""
    chunks = documents.build_knowledge_chunks(
        [authored_docs, *build_summary_documents(lake)]
    )
    stored = lake.document_chunks.overwrite(chunks)
    lake.document_chunks.publish(lake.catalog_name("document_chunks"))
    return stored


def index_knowledge_base(lake: Lake, encoder: Encoder | None = None) -> None:
    """Write deduplicated chunks with their search vectors (sparse TF-IDF by default).

    Passage ids are assigned in title and content order, which is the search tie-breaker.
    """
    dedup_keys = ["title", "content"]
    copy_count = count("*").alias("copies")
    if encoder:
        refresh_chunk_vectors(lake, encoder)
        vector = first("embedding").alias("embedding")
        encoded = with_global_row_number(
            lake.chunk_vectors.read().groupBy(*dedup_keys).agg(copy_count, vector),
            dedup_keys,
        )
    else:
        chunks = with_global_row_number(
            lake.document_chunks.read().groupBy(*dedup_keys).agg(copy_count), dedup_keys
        )
        weights = lake.term_weights.overwrite(
            text_search.term_weights(chunks, "content")
        )
        encoded = text_search.with_sparse_vectors(
            chunks, "position", "content", weights
        )
    lake.searchable_chunks.overwrite(
        encoded.withColumnRenamed("position", "passage_id")
    )


def search_knowledge_base(
    lake: Lake, questions: DataFrame, k: int = 3, encoder: Encoder | None = None
) -> DataFrame:
    """Return the ``k`` chunks most similar to each question's ``query``, including duplicates.

    Only the questions are encoded, so ``encoder`` must match the one passed to
    :func:`index_knowledge_base`.
    """
    chunks = lake.searchable_chunks.read()
    if encoder:
        hits = text_search.search_dense(questions, chunks, encoder, k)
    else:
        hits = text_search.search_sparse(questions, chunks, lake.term_weights.read(), k)
    copy_index = explode(sequence(lit(1), least("copies", lit(k))))
    exploded_hits = search.with_passage_text(hits, chunks, "copies").withColumn(
        "copy", copy_index
    )
    return top_n_per_group(exploded_hits, ["question_id"], ["hit_rank"], k).selectExpr(
        "question_id", "int(position) AS hit_rank", "title", "content", "similarity"
    )


def refresh_chunk_vectors(lake: Lake, encoder: Encoder) -> DataFrame:
    """Sync ``chunk_vectors`` with ``document_chunks`` and return the newly encoded contents.

    Each distinct new content is encoded once. Existing embeddings are reused, so ``encoder``
    must not change between runs. Unchanged chunks are copied without a shuffle.
    """
    digest = _digest(col("content"))
    chunks = lake.document_chunks.read()
    cached_vectors = None
    unchanged = None
    if lake.chunk_vectors.exists():
        stored = lake.chunk_vectors.read()
        if stored.drop("embedding").dtypes == chunks.dtypes:
            change_filter = materialize(
                build_bloom_filter(_find_changed_content_hashes(stored, chunks))
            )
            chunks = split_by_bloom_filter(
                chunks, change_filter, ["content"]
            ).candidates
            unchanged = split_by_bloom_filter(stored, change_filter, ["content"]).others
        reusable = bloom_split_by_keys(stored, chunks, ["content"]).candidates
        cached_vectors = materialize(
            reusable.select(digest, "embedding").dropDuplicates(["digest"])
        )
    chunks = chunks.select("*", digest)
    new_contents = chunks.select("digest", "content")
    if cached_vectors is not None:
        new_contents = new_contents.join(cached_vectors, "digest", "anti")
    encoded = materialize(
        new_contents.distinct().withColumn("embedding", encoder(col("content")))
    )
    vectors = (
        encoded.drop("content")
        if cached_vectors is None
        else cached_vectors.union(encoded.drop("content"))
    )
    updated = lookup_join(chunks, vectors, ["digest"]).drop("digest")
    lake.chunk_vectors.overwrite(
        updated if unchanged is None else updated.unionByName(unchanged)
    )
    return encoded.select("content")


def _find_changed_content_hashes(stored: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the content hashes of added or removed chunks. Duplicate rows count separately."""
    row_digest = _digest(to_json(struct(*chunks.columns)))
    old_rows, new_rows = (
        df.select(key_hash(["content"]), row_digest, lit(sign).alias("sign"))
        for df, sign in ((stored, -1), (chunks, 1))
    )
    net_changes = (
        old_rows.union(new_rows)
        .groupBy("key_hash", "digest")
        .agg(F.sum("sign").alias("change"))
    )
    return net_changes.filter(col("change") != 0)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def embed_chunks(lake: Lake, chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute an ``embedding`` of each chunk's content and overwrite ``chunk_vectors``."""
    return lake.chunk_vectors.overwrite(
        chunks.withColumn("embedding", encoder(col("content")))
    )


def build_passage_index(
    lake: Lake,
    passages: DataFrame,
    cells: int = 64,
    dimensions: int = search.EMBEDDING_DIMENSIONS,
) -> VectorIndex:
    """Build and write the vector index, range-partitioned by cell so searches can skip files."""
    with staged(
        search.filter_valid_vectors(passages, "passage_id", dimensions)
    ) as vectors:
        skipped_count = passages.count() - vectors.count()
        log.info("%d passages have no usable vector and are skipped", skipped_count)
        index = build_index(vectors, cells)
        partitioned = index.members.repartitionByRange("cell_id", "passage_id")
        members = lake.passage_index.overwrite(
            partitioned.sortWithinPartitions("cell_id")
        )
    return VectorIndex(
        members, lake.passage_centres.overwrite(index.centres.coalesce(1))
    )


def load_passage_index(lake: Lake) -> VectorIndex:
    """Load the index written by :func:`build_passage_index`."""
    return VectorIndex(lake.passage_index.read(), lake.passage_centres.read())


def retrieve(questions: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    """Return each question's ``k`` nearest passages, with their text."""
    return search.with_passage_text(
        search.find_nearest_neighbors(questions, passages, k), passages
    )


def generate_and_store_responses(
    lake: Lake,
    prompts: DataFrame,
    model: LanguageModel,
    max_tokens: int = 500,
    calls_per_task: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Send each ``prompt`` to the model and write the results, so reads do not call it again.

    Model calls are expensive relative to the data size, so the prompts are repartitioned evenly
    into ``num_partitions`` partitions, by default one per core.
    """
    repartitioned = prompts.repartition(
        num_partitions or lake.spark.sparkContext.defaultParallelism
    )
    responses = generate_responses(
        repartitioned, model, max_tokens, calls_per_task=calls_per_task
    )
    return lake.responses.overwrite(responses.drop("prompt"))


def answer_questions(
    lake: Lake, questions: DataFrame, passages: DataFrame, model: LanguageModel
) -> DataFrame:
    """Retrieve passages for every question, prompt the model with them and store its answers."""
    style = answering.PROMPT_STYLES["answer"]
    hits = retrieve(questions, passages, style.hits)
    prompts = answering.build_prompts(questions, hits, {"answer": style})
    return generate_and_store_responses(lake, prompts.drop("style"), model)


def evaluate_assistant(
    lake: Lake,
    questions: DataFrame,
    model: LanguageModel,
    encoder: Encoder | None = None,
    run_at: datetime | None = None,
    max_tokens: int = 500,
    calls_per_task: int = 1,
) -> DataFrame:
    """Answer every question from the indexed knowledge base, and return the scored answers.

    Also writes the responses, the JSON export and the run's metrics and parameters.
    """
    run_at = as_utc(run_at)
    style = answering.PROMPT_STYLES["evaluation"]
    hits = materialize(search_knowledge_base(lake, questions, style.hits, encoder))
    prompts = answering.build_prompts(questions, hits, {"evaluation": style})
    responses = generate_and_store_responses(
        lake, prompts, model, max_tokens, calls_per_task
    )
    answered = questions.drop("response").join(responses, "question_id")
    contents = col("hits.content").alias("retrieved_contents")
    scored = materialize(answering.score_answers(answered, hits, contents, "failed"))
    export_evaluation(lake, scored)
    parameters = {
        "k": style.hits,
        "max_tokens": max_tokens,
        "model": getattr(model, "__name__", type(model).__name__),
        "vectors": "dense" if encoder else "TF-IDF",
    }
    metrics = answering.summarize_evaluation(scored).first().asDict()
    run_summary = read_records(
        lake.spark, [{"run_timestamp": run_at, **metrics, "parameters": parameters}]
    )
    lake.answer_evaluations.append(run_summary, f"{run_at:%Y%m%d_%H%M%S}")
    return scored


def export_evaluation(lake: Lake, scored: DataFrame) -> DataFrame:
    """Overwrite the JSON export of the scored questions, then read it back and return it."""
    return lake.evaluation_dataset.overwrite(answering.evaluation_dataset(scored))


def run_evaluation(
    lake: Lake,
    questions: DataFrame,
    passages: DataFrame,
    run_at: datetime | None = None,
    k: int = 5,
) -> DataFrame:
    """Run retrieval, scoring and export for all questions; append and return the run's metrics."""
    run_at = as_utc(run_at)
    with staged(
        answering.score_answers(questions, retrieve(questions, passages, k))
    ) as scored:
        export_evaluation(lake, scored)
        parameters = struct(
            lit(k).alias("k"),
            lit("exact cosine").alias("search"),
            lit(search.EMBEDDING_DIMENSIONS).alias("dimensions"),
        )
        run_summary = answering.summarize_evaluation(scored).withColumns(
            {"run_timestamp": timestamp_literal(run_at), "parameters": parameters}
        )
        return lake.evaluation_runs.append(run_summary, f"{run_at:%Y%m%d_%H%M%S}_k{k}")
