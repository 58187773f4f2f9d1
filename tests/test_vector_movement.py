"""Test shuffle behaviour in vector indexing and search. The texts are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, sequence, transform

from orderlake.operators import text_search
from orderlake.plans import knowledge
from orderlake.scratch import materialize
from tests.rows import get_physical_plan, collect_records, table, values


def make_shared_vocabulary_chunks(spark, num_chunks):
    """Build chunks that each contain one unique term and 100 terms shared by all chunks."""
    shared_terms = " ".join(f"w{n}" for n in range(100))
    content = format_string(f"own%d {shared_terms}", "id").alias("content")
    return materialize(
        spark.range(num_chunks).select(col("id").cast("string").alias("title"), content)
    )


@pytest.mark.parametrize("common_terms", [2, 1000])
def test_sparse_vectors_are_exact_regardless_of_common_term_limit(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr(text_search, "COMMON_TERMS", common_terms)
    texts = [
        (1, "b a é a"),
        (1, "a c"),
        (2, "a b d new"),
        (3, None),
        (4, "?"),
        (None, "é d d"),
    ]
    idf = {"A": 0.5, "B": 1.0, "C": 3.0, "D": 2.0, "É": 2.0}
    weights_df = table(spark, "term string, rarity double", idf.items())
    texts_df = table(spark, "id long, text string", texts)
    vectors = collect_records(
        text_search.build_sparse_vectors(texts_df, "id", "text", weights_df), "id"
    )
    assert [row["id"] for row in vectors] == [1, 2, 3, 4, None]
    for row in vectors:
        document_text = " ".join(text or "" for key, text in texts if key == row["id"])
        term_counts = sorted(Counter(document_text.upper().split()).items())
        expected_tfidf = {
            term: (1 + math.log(n)) * idf[term]
            for term, n in term_counts
            if term in idf
        }
        l2_norm = math.hypot(*expected_tfidf.values())
        assert row["embedding"] == [
            {"term": term, "weight": pytest.approx(w / l2_norm)}
            for term, w in expected_tfidf.items()
        ]


def test_encoded_chunks_are_written_without_shuffle(spark, lake, monkeypatch):
    lake.document_chunks.overwrite(make_shared_vocabulary_chunks(spark, 20))
    written_dfs = []
    monkeypatch.setattr(lake.searchable_chunks, "overwrite", written_dfs.append)
    knowledge.index_knowledge_base(lake)
    assert "Exchange" not in get_physical_plan(written_dfs[0])
    assert [len(row["embedding"]) for row in collect_records(written_dfs[0])] == [
        101
    ] * 20


def pseudorandom_encoder(text):
    return transform(
        sequence(lit(1), lit(128)), lambda n: F.hash(text, n).cast("float")
    )


def test_search_partition_count_scales_with_match_count(spark, lake, monkeypatch):
    lake.document_chunks.overwrite(make_shared_vocabulary_chunks(spark, 200))
    knowledge.index_knowledge_base(lake)
    questions_df = table(
        spark, "question_id long, query string", [(1, "w1 w2"), (2, "w1 own7")]
    )
    index_dfs = lake.searchable_chunks.read(), lake.term_weights.read()
    expected = collect_records(
        text_search.search_sparse(questions_df, *index_dfs, 3),
        "question_id",
        "hit_rank",
    )

    monkeypatch.setattr(text_search, "MATCHES_PER_TASK", 6, raising=False)
    hits_df = text_search.search_sparse(questions_df, *index_dfs, 3)
    num_partitions = max(spark.sparkContext.defaultParallelism, math.ceil(601 / 6))
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(hits_df)
    assert collect_records(hits_df, "question_id", "hit_rank") == expected
