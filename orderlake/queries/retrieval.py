"""Queries that build the knowledge base, search it and evaluate the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit

from orderlake.functions.encoders import Encoder, hashing_encoder
from orderlake.operators import answering, documents, gold, text_search
from orderlake.operators.generation import LanguageModel, echo_model, quoting_model
from orderlake.operators.ranking import first_per_key_sifted
from orderlake.operators.vector_index import search_index
from orderlake.plans import knowledge
from orderlake.plans.bronze import load_order_files
from orderlake.plans.gold import refresh_gold
from orderlake.plans.silver import refresh_silver
from orderlake.queries.common import (
    RUN_AT,
    create_lake_with_gold,
    stage_order_feed,
    silver_orders,
)
from orderlake.queries.gold import CUSTOMER_LTV_SQL, TOP_PRODUCTS_SQL
from orderlake.sources.inputs import ensure_parallelism, read_input
from orderlake.sources.lake import Lake

_SUMMARISED_GOLD_TABLES = ("top_products", "customer_ltv")


def _read_questions_and_passages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "eval_questions"), read_input(
        spark, data_dir, "kb_passages"
    )


def _retrieve_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    questions, passages = _read_questions_and_passages(spark, data_dir)
    return answering.score_answers(
        questions, knowledge.retrieve(questions, passages, 5)
    )


SUMMARY_DOCUMENTS_SQL = f"""
SELECT 'product' AS doc_type, 'Product: ' || product_name AS title,
       printf('Product: %s, Revenue: $%.2f, Units Sold: %d, Order Count: %d, Region: All, Date: %s',
              product_name, CAST(round(revenue * 100) AS BIGINT) / 100, units_sold, order_count,
              coalesce(CAST(event_date AS VARCHAR), 'N/A')) AS content
FROM ({TOP_PRODUCTS_SQL})
UNION ALL
SELECT 'customer', 'Customer: ' || customer_id,
       printf('Customer ID: %s, Lifetime Value: $%.2f, Total Orders: %d, Avg Order Value: $%.2f',
              customer_id, cents / 100, total_orders,
              sign(cents) * ((2 * abs(cents) + total_orders) // (2 * total_orders)) / 100)
FROM (SELECT *, CAST(round(lifetime_value * 100) AS BIGINT) AS cents FROM ({CUSTOMER_LTV_SQL}))
"""


def gold_summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a summary document for each row of the gold top products and customer LTV tables."""
    silver = silver_orders(spark, data_dir)
    product_docs = documents.build_product_documents(gold.top_products(silver))
    return product_docs.unionByName(
        documents.build_customer_documents(gold.customer_ltv(silver))
    )


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source documents into overlapping chunks of at most 1,000 characters."""
    source_docs = read_input(spark, data_dir, "kb_documents").select(
        "doc_id", "content"
    )
    return documents.chunk_documents(ensure_parallelism(source_docs))


def embed_chunks(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Write each chunk with its embedding, using the offline hashing encoder by default."""
    chunks = chunk_documents(spark, data_dir)
    return knowledge.embed_chunks(
        Lake.scratch(spark), chunks, encoder or hashing_encoder()
    )


def _build_knowledge_base_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_lake_with_gold(spark, data_dir, *_SUMMARISED_GOLD_TABLES)
    knowledge.build_knowledge_base(
        lake, ensure_parallelism(read_input(spark, data_dir, "kb_documents"))
    )
    return lake


def knowledge_base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the source documents and gold summaries and write them to the knowledge base."""
    return _build_knowledge_base_lake(spark, data_dir).document_chunks.read()


def knowledge_base_search(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Build the knowledge base and return the top-k chunks for each question's text."""
    lake = _build_knowledge_base_lake(spark, data_dir)
    knowledge.index_knowledge_base(lake)
    return knowledge.search_knowledge_base(
        lake, read_input(spark, data_dir, "eval_questions"), k
    )


def _build_indexed_lake(
    spark: SparkSession, data_dir: str, encoder: Encoder | None
) -> Lake:
    lake = create_lake_with_gold(spark, data_dir, *_SUMMARISED_GOLD_TABLES)
    source_docs = read_input(spark, data_dir, "kb_documents").unionByName(
        read_input(spark, data_dir, "kb_passages").select("title", "content"),
        allowMissingColumns=True,
    )
    knowledge.build_knowledge_base(lake, ensure_parallelism(source_docs))
    knowledge.index_knowledge_base(lake, encoder)
    return lake


def search_stored_chunks(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None, k: int = 3
) -> DataFrame:
    """Write vectors for the knowledge base and passages, then search them by question text."""
    lake = _build_indexed_lake(spark, data_dir, encoder)
    questions = read_input(spark, data_dir, "eval_questions")
    return knowledge.search_knowledge_base(lake, questions, k, encoder)


def evaluate_generated_answers(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    model: LanguageModel = quoting_model,
) -> DataFrame:
    """Retrieve indexed chunks, generate an answer to each question and score the answers."""
    lake = _build_indexed_lake(spark, data_dir, encoder)
    questions = read_input(spark, data_dir, "eval_questions")
    return knowledge.evaluate_assistant(lake, questions, model, encoder, RUN_AT).select(
        *[
            "question_id",
            "retrieved_docs",
            "retrieved_titles",
            "retrieved_contents",
            "failed",
        ],
        *["response", "relevant_retrieval", "faithfulness", "answer_relevance"],
    )


def refresh_chunk_vectors(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Merge new orders, rebuild the knowledge base and report which texts needed new embeddings."""
    lake = _build_knowledge_base_lake(spark, data_dir)
    encoder = encoder or hashing_encoder()
    old_df = knowledge.embed_chunks(lake, lake.document_chunks.read(), encoder)
    refresh_silver(
        lake, load_order_files(lake, stage_order_feed(spark, data_dir), RUN_AT), RUN_AT
    )
    refresh_gold(lake, only=_SUMMARISED_GOLD_TABLES)
    knowledge.build_knowledge_base(
        lake, ensure_parallelism(read_input(spark, data_dir, "kb_documents"))
    )
    encoded_df = knowledge.refresh_chunk_vectors(lake, encoder)

    def tag_rows(df: DataFrame, role: str) -> DataFrame:
        return df.select("content", lit(role).alias("role"))

    new_df = lake.chunk_vectors.read()
    tagged_df = (
        tag_rows(new_df, "new")
        .union(tag_rows(old_df, "old"))
        .union(tag_rows(encoded_df, "encoded"))
    )
    counts = tagged_df.groupBy("content").agg(
        count_if(col("role") == "old").alias("old_chunks"),
        count_if(col("role") == "new").alias("new_chunks"),
        bool_or(col("role") == "encoded").alias("encoded"),
    )
    # Selecting the embedding in the aggregation would force each task to sort all input vectors.
    vectors = first_per_key_sifted(
        new_df.select("content", "embedding"), ["content"], ["content"]
    )
    return counts.join(vectors, "content", "left")


def vector_index_build(
    spark: SparkSession, data_dir: str, num_cells: int = 64
) -> DataFrame:
    """Write the index and return each passage's cell and cosine similarity to its centroid."""
    passages = read_input(spark, data_dir, "kb_passages")
    index = knowledge.build_passage_index(Lake.scratch(spark), passages, num_cells)
    return index.members.select("passage_id", "cell_id", "similarity")


USABLE_VECTOR_SQL = """
len(embedding) = 64 AND list_count(embedding) = 64
AND isfinite(list_sum(embedding)) AND (list_min(embedding) <> 0 OR list_max(embedding) <> 0)
"""

TOP_FIVE_PASSAGES_SQL = f"""
SELECT question_id,
       CAST(row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, passage_id)
            AS INTEGER) AS hit_rank, hit.*
FROM (SELECT * FROM eval_questions WHERE {USABLE_VECTOR_SQL}) AS q, LATERAL (
    SELECT passage_id,
           list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[]))
               AS similarity, title, content
    FROM (SELECT * FROM kb_passages WHERE {USABLE_VECTOR_SQL}) AS p
    ORDER BY similarity DESC, passage_id LIMIT 5
) AS hit
"""

NEAREST_PASSAGES_SQL = f"SELECT * FROM ({TOP_FIVE_PASSAGES_SQL}) WHERE hit_rank <= 3"


def nearest_passages(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top-k passages for each question by exact cosine similarity."""
    return knowledge.retrieve(*_read_questions_and_passages(spark, data_dir), k)


def nearest_passages_indexed(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    num_cells: int = 64,
    num_probes: int = 8,
) -> DataFrame:
    """Search the passage index for each question's approximate nearest neighbors."""
    questions, passages = _read_questions_and_passages(spark, data_dir)
    index = knowledge.build_passage_index(Lake.scratch(spark), passages, num_cells)
    return search_index(index, questions, k, num_probes)


def search_passages_by_text(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Retrieve passages for each question by text alone, ignoring the precomputed embeddings."""
    questions, passages = _read_questions_and_passages(spark, data_dir)
    return text_search.search_by_text(
        questions, ensure_parallelism(passages.drop("embedding")), k
    )


RETRIEVAL_PROMPTS_SQL = rf"""
WITH styles (style, hits, layout, opening) AS (VALUES
    ('answer', 3, E'Document: %s\n%s', E'Based on the following context, answer the question. \n'),
    ('evaluation', 5, '[%s]: %s',
     E'Based on the following context from our knowledge base, answer the question.\n')
), asked AS (
    SELECT question_id, coalesce(query, '') AS query, unnest(['answer', 'evaluation']) AS style
    FROM eval_questions
)
SELECT asked.question_id, style, CAST(count(hit_rank) AS INTEGER) AS hit_count,
       opening || E'If the context doesn''t contain enough information, say so.\n\nContext:\n'
           || coalesce(string_agg(printf(layout, coalesce(title, ''), coalesce(content, '')),
                                  E'\n\n' ORDER BY hit_rank) FILTER (hit_rank IS NOT NULL), '')
           || E'\n\nQuestion: ' || query || E'\n\nAnswer:' AS prompt
FROM asked JOIN styles USING (style)
LEFT JOIN ({TOP_FIVE_PASSAGES_SQL}) AS hit ON hit.question_id = asked.question_id AND hit_rank <= hits
GROUP BY asked.question_id, style, opening, query
"""


def retrieval_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the answer and evaluation prompts for each question from its retrieved passages."""
    questions, passages = _read_questions_and_passages(spark, data_dir)
    max_hits = max(style.hits for style in answering.PROMPT_STYLES.values())
    return answering.build_prompts(
        questions, knowledge.retrieve(questions, passages, max_hits)
    )


def generate_responses(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = echo_model,
    max_tokens: int = 500,
    calls_per_task: int = 1,
) -> DataFrame:
    """Send each logged request's prompt to a model (default: echo) and write the responses."""
    requests = read_input(spark, data_dir, "model_calls").dropDuplicates(["request_id"])
    prompts = requests.selectExpr("request_id", "input_prompt AS prompt")
    lake = Lake.scratch(spark)
    return knowledge.generate_and_store_responses(
        lake, prompts, model, max_tokens, calls_per_task
    )


def answer_questions(
    spark: SparkSession, data_dir: str, model: LanguageModel = echo_model
) -> DataFrame:
    """Answer each question from its retrieved passages, using the echo model by default."""
    questions, passages = _read_questions_and_passages(spark, data_dir)
    return knowledge.answer_questions(Lake.scratch(spark), questions, passages, model)


SCORED_ANSWERS_SQL = rf"""
WITH questions AS (
    SELECT *, coalesce(response, '') AS reply,
           regexp_extract_all(lower(coalesce(expected, '')), '[^\s\p{{Z}}]+')[:3] AS expected_words,
           regexp_extract_all(lower(coalesce(query, '')), '[^\s\p{{Z}}]+')[1] AS first_word
    FROM eval_questions
), retrieved AS (
    SELECT question_id, list(coalesce(title, 'Unknown') ORDER BY hit_rank) AS titles,
           bool_or(contains(lower(title), lower(context_needed))
                   OR contains(lower(content), lower(expected))) AS relevant
    FROM ({TOP_FIVE_PASSAGES_SQL}) JOIN questions USING (question_id) GROUP BY question_id
)
SELECT question_id, CAST(coalesce(len(titles), 0) AS INTEGER) AS retrieved_docs,
       coalesce(titles, []) AS retrieved_titles, coalesce(relevant, false) AS relevant_retrieval,
       NOT contains(reply, '[Error')
           AND len(list_filter(expected_words, lambda w: contains(lower(reply), w))) > 0
           AS faithfulness,
       coalesce(contains(lower(reply), first_word), false) OR length(reply) > 20
           AS answer_relevance,
       if(reply = '', 'No response', left(reply, 200)) AS response
FROM questions LEFT JOIN retrieved USING (question_id)
"""


def score_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score retrieval relevance, faithfulness and answer relevance for each question."""
    return _retrieve_and_score(spark, data_dir).drop("query", "expected")


EVALUATION_DATASET_SQL = rf"""
SELECT question_id, query AS question,
       coalesce(array_to_string(retrieved_titles, E'\n\n'), '') AS context,
       expected AS ground_truth, scored.response
FROM ({SCORED_ANSWERS_SQL}) AS scored JOIN eval_questions USING (question_id)
"""


def evaluation_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored questions as JSON for external evaluators and read them back."""
    return knowledge.export_evaluation(
        Lake.scratch(spark), _retrieve_and_score(spark, data_dir)
    )


EVALUATION_SUMMARY_SQL = f"""
SELECT count(*) AS questions,
       coalesce(avg(CAST(relevant_retrieval AS INTEGER)), 0) AS retrieval_recall,
       coalesce(avg(CAST(faithfulness AS INTEGER)), 0) AS faithfulness,
       coalesce(avg(CAST(answer_relevance AS INTEGER)), 0) AS answer_relevance,
       retrieval_recall AS context_recall, coalesce(avg(retrieved_docs), 0) AS avg_retrieved_docs
FROM ({SCORED_ANSWERS_SQL})
"""


def retrieval_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate question answering end to end and return the saved run metrics."""
    questions, passages = _read_questions_and_passages(spark, data_dir)
    run_metrics = knowledge.run_evaluation(
        Lake.scratch(spark), questions, passages, RUN_AT
    )
    return run_metrics.drop("run_timestamp", "parameters")
