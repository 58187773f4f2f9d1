import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlake.functions.encoders import hashing_encoder, model_encoder
from orderlake.operators import documents, gold
from orderlake.plans import knowledge
from orderlake.plans.gold import refresh_gold
from orderlake.queries import retrieval
from orderlake.schemas import DOCUMENT
from orderlake.sources.inputs import read_input
from tests.compare import run_sql
from tests.rows import order, orders, collect_records, table, values


def reference_chunks(text, size=1000, overlap=200):
    splits = [text or ""]
    for pattern in (r".*?\n\n|.+", r".*?\n|.+", r".*? |.+", r"."):
        splits = [
            part
            for s in splits
            for part in (re.findall(pattern, s, re.S) if len(s) > size else [s])
        ]
    chunks, current = [], []
    for split in splits:
        if len("".join(current) + split) > size:
            chunks.append("".join(current))
            while len("".join(current)) > min(overlap, size - len(split)):
                current.pop(0)
        current.append(split)
    trimmed = (chunk.strip(" \t\r\n") for chunk in [*chunks, "".join(current)])
    return [chunk for chunk in trimmed if chunk]


def reference_numbered_chunks(texts, **limits):
    return [
        (doc_id, i, chunk)
        for doc_id, text in texts
        for i, chunk in enumerate(reference_chunks(text, **limits))
    ]


@pytest.mark.parametrize(("size", "overlap"), [(20, 5), (7, 6), (12, 0), (1, 0)])
def test_chunking_matches_reference_on_random_texts(spark, size, overlap):
    rng = random.Random(size)
    parts = ["\n", "\n\n", "\r\n", " ", " ", "\t", "\u00a0", "📦", "word", "x" * 25]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    rows = list(enumerate([None, "", " " * 50, "y" * size, *texts]))
    chunks_df = documents.chunk_documents(
        table(spark, "doc_id long, content string", rows), size, overlap
    )
    assert values(chunks_df, *chunks_df.columns) == reference_numbered_chunks(
        rows, size=size, overlap=overlap
    )


def test_chunking_matches_reference_on_authored_documents(spark, data_dir):
    texts = values(read_input(spark, data_dir, "kb_documents"), "doc_id", "content")
    chunks_df = retrieval.chunk_documents(spark, data_dir)
    assert values(chunks_df, *chunks_df.columns) == reference_numbered_chunks(texts)


def test_fixed_width_chunks(spark):
    docs_df = table(spark, "content string", [("ab cdefghi",)])
    chunks_df = documents.chunk_documents(docs_df, size=5, overlap=2, separators=())
    assert values(chunks_df, "chunk_index", "content") == [
        (0, "ab cd"),
        (1, "cdefg"),
        (2, "fghi"),
    ]
    with pytest.raises(ValueError, match="overlap"):
        documents.chunk_documents(docs_df, size=5, overlap=5)


def test_currency_formatting_in_summaries(spark):
    amounts = {
        "half": (0.02, 0.03),
        "minus": (-0.02, -0.03),
        "zero": (-0.004, 0.0),
        "vast": (1e12, 0.0),
    }
    silver_df = orders(
        spark,
        *(order(customer_id=c, unit_price=p) for c in amounts for p in amounts[c]),
    )
    contents = values(
        documents.build_customer_documents(gold.customer_ltv(silver_df)), "content"
    )
    assert [re.findall(r"\$([^,]+)", content) for content in contents] == [
        ["0.05", "0.03"],
        ["-0.05", "-0.03"],
        ["1000000000000.00", "500000000000.00"],
        ["0.00", "0.00"],
    ]


def test_knowledge_base_includes_gold_summaries_when_available(spark, lake):
    authored_df = table(
        spark,
        DOCUMENT,
        [(1, None, "one", None), (2, "A b", "two", ""), (3, "", " ", "")],
    )
    columns = ("chunk_id", "title", "doc_type")
    chunks_without_gold = values(
        knowledge.build_knowledge_base(lake, authored_df), *columns
    )
    assert chunks_without_gold == [
        ("A_b_0", "A b", ""),
        ("doc_0", "Unknown", "general"),
    ]

    lake.silver.overwrite(
        orders(
            spark, order(event_date=None), order("B", customer_id="best", quantity=2)
        )
    )
    refresh_gold(lake)
    knowledge.build_knowledge_base(lake, authored_df)
    summaries_df = lake.view("document_chunks").filter("doc_id IS NULL")
    assert values(summaries_df, "doc_type") == [
        "customer",
        "customer",
        "product",
        "product",
    ]
    assert summaries_df.filter(col("content").endswith("Date: N/A")).count() == 1
    top_summary_dfs = knowledge.build_summary_documents(lake, products=1, customers=1)
    assert [values(df, "title") for df in top_summary_dfs] == [
        ["Product: Lamp"],
        ["Customer: best"],
    ]


def test_full_knowledge_base_build_matches_reference(spark, small_data_dir):
    texts = run_sql(
        f"""SELECT content FROM kb_documents
            UNION ALL SELECT content FROM ({retrieval.SUMMARY_DOCUMENTS_SQL})""",
        small_data_dir,
    )
    expected = [
        chunk
        for text in texts["content"].to_pylist()
        for chunk in reference_chunks(text)
    ]
    actual = values(retrieval.knowledge_base_build(spark, small_data_dir), "content")
    assert actual == sorted(expected)


def test_search_retrieves_authored_chunks_and_gold_summaries(spark, lake):
    lake.silver.overwrite(orders(spark, order(), order("B", product_name="Kettle")))
    refresh_gold(lake)
    guides = [(n, "Returns", "Refunds take five days.", None) for n in (1, 2)]
    knowledge.build_knowledge_base(lake, table(spark, DOCUMENT, guides))
    questions = enumerate(
        ["How long do refunds take?", "What revenue did the kettle bring?"]
    )
    questions_df = table(spark, "question_id long, query string", questions)
    knowledge.index_knowledge_base(lake)
    hits_df = knowledge.search_knowledge_base(lake, questions_df, k=2)
    assert values(hits_df, "question_id", "hit_rank", "title") == [
        (0, 1, "Returns"),
        (0, 2, "Returns"),
        (1, 1, "Product: Kettle"),
        (1, 2, "Product: Lamp"),
    ]


def test_search_returns_three_chunks_per_question_with_alphanumeric_text(
    spark, small_data_dir
):
    questions = values(
        read_input(spark, small_data_dir, "eval_questions"), "question_id", "query"
    )
    searchable_ids = [n for n, query in questions if any(map(str.isalnum, query or ""))]
    hits = values(
        retrieval.knowledge_base_search(spark, small_data_dir),
        "question_id",
        "hit_rank",
    )
    assert hits == [(n, rank) for n in searchable_ids for rank in (1, 2, 3)]


def test_chunk_vectors_have_unit_norm_and_few_collisions(spark, data_dir):
    rows = collect_records(retrieval.embed_chunks(spark, data_dir))
    vectors = {(row["content"], tuple(row["embedding"])) for row in rows}
    assert len(vectors) == len({content for content, _ in vectors})
    assert len({vector for _, vector in vectors}) >= 0.97 * len(vectors)
    for content, vector in vectors:
        expected_norm = 1 if any(map(str.isalnum, content)) else 0
        assert np.linalg.norm(vector) == pytest.approx(expected_norm, abs=1e-5)


def test_hashing_encoder_ignores_case_and_reflects_word_overlap(spark):
    texts = [
        "Straße lamp price",
        "STRASSE Lamp, price!",
        "lamp price",
        "other words",
        "…",
        None,
    ]
    df = table(spark, "n int, text string", enumerate(texts))
    encoded = collect_records(
        df.withColumn("v", hashing_encoder(128)(col("text"))), "n"
    )
    baseline, case_variant, overlapping, unrelated, *empty = np.array(
        [row["v"] for row in encoded]
    )
    assert (baseline == case_variant).all() and not np.any(empty)
    assert baseline @ overlapping > 0.6 > 0.3 > baseline @ unrelated


def test_model_encoder_accepts_custom_embedding_model(spark, lake):
    encoder = model_encoder(lambda: lambda texts: [[len(text), 4] for text in texts])
    chunks_df = table(spark, "content string", [("abc",), (None,)])
    embeddings = values(knowledge.embed_chunks(lake, chunks_df, encoder), "embedding")
    assert embeddings == [[0, 1], pytest.approx([0.6, 0.8])]
