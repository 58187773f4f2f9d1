import math

import numpy as np
import pytest

from orderlake.operators import search, text_search, vector_index
from orderlake.plans import knowledge
from orderlake.queries import retrieval
from orderlake.schemas import PASSAGE, QUESTION
from orderlake.sources.inputs import read_input
from tests.compare import run_sql
from tests.rows import get_physical_plan, collect_records, table, values

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [1.0] * 32,
    *([bad] + [1.0] * 63 for bad in (None, math.nan, -math.inf)),
]


def random_vectors(seed, count):
    return np.random.default_rng(seed).normal(size=(count, 64)).astype(np.float32)


def make_vector_df(spark, schema, vectors):
    embeddings = [*np.asarray(vectors).tolist(), *INVALID_VECTORS]
    return table(
        spark,
        schema,
        [{schema.names[0]: n, "embedding": v} for n, v in enumerate(embeddings)],
    )


def normalize(vectors):
    vectors = np.asarray(vectors, dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_top_k(questions, passages, k):
    hits = []
    for question_id, question in enumerate(normalize(questions)):
        scores = [math.fsum(question * passage) for passage in normalize(passages)]
        top_ids = sorted(range(len(scores)), key=lambda n: -scores[n])[:k]
        hits += [
            (question_id, rank, n, pytest.approx(scores[n]))
            for rank, n in enumerate(top_ids, 1)
        ]
    return hits


@pytest.fixture
def corpus():
    """Return question and passage vectors with cosine similarity ties.

    One question and a third of the passages share the same direction.
    """
    passages = random_vectors(5, 300)
    passages[::3] = passages[0]
    passages[::6] *= 4
    return np.vstack([random_vectors(6, 20), passages[0]]), passages


@pytest.mark.parametrize("block_bytes", [10**7, 5000])
def test_exact_search_matches_brute_force(spark, corpus, block_bytes):
    questions, passages = corpus
    input_dfs = make_vector_df(spark, QUESTION, questions), make_vector_df(
        spark, PASSAGE, passages
    )
    hits = search.find_nearest_neighbors(*input_dfs, k=4, block_bytes=block_bytes)
    assert ("CoGroup" in get_physical_plan(hits)) == (block_bytes == 5000)
    assert values(hits, *hits.columns) == brute_force_top_k(questions, passages, 4)


def test_retrieval_handles_fewer_than_k_passages(spark):
    questions = make_vector_df(spark, QUESTION, random_vectors(7, 1))
    for count in (2, 0):
        passages = make_vector_df(spark, PASSAGE, random_vectors(8, count))
        assert (
            values(knowledge.retrieve(questions, passages, 5), "hit_rank")
            == [1, 2][:count]
        )


def test_joins_passage_text_when_hits_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(search, "BROADCAST_BYTES", 0)
    hits = table(spark, "question_id long, passage_id long", [(1, 7), (2, 7)])
    passages = table(spark, PASSAGE, [(7, "t", None, None), (8, "other", "", None)])
    joined = search.with_passage_text(hits, passages)
    assert values(joined, *joined.columns) == [(1, 7, "t", None), (2, 7, "t", None)]


@pytest.mark.parametrize("block_bytes", [10**7, 5000])
def test_probing_all_cells_matches_exact_search(spark, lake, corpus, block_bytes):
    questions, passages = corpus
    knowledge.build_passage_index(
        lake, make_vector_df(spark, PASSAGE, passages), cells=6
    )
    index = knowledge.load_passage_index(lake)
    questions_df = make_vector_df(spark, QUESTION, questions)
    hits = vector_index.search_index(
        index, questions_df, k=4, probes=6, block_bytes=block_bytes
    )
    assert values(hits, *hits.columns) == brute_force_top_k(questions, passages, 4)
    assert (
        index.members.filter("passage_id % 3 = 0").select("cell_id").distinct().count()
        == 1
    )


def test_all_invalid_vectors_yield_empty_index_and_log_count(spark, lake, caplog):
    with caplog.at_level("INFO", "orderlake"):
        index = knowledge.build_passage_index(lake, make_vector_df(spark, PASSAGE, []))
    assert f"{len(INVALID_VECTORS)} passages have no usable vector" in caplog.text
    questions = make_vector_df(spark, QUESTION, random_vectors(7, 1))
    assert vector_index.search_index(index, questions).count() == 0


def assert_converged(members, vectors, fewest_cells):
    unit_vectors = normalize([vectors[row["passage_id"]] for row in members])
    cell_ids, labels = np.unique(
        [row["cell_id"] for row in members], return_inverse=True
    )
    similarities = (
        unit_vectors
        @ normalize(
            [unit_vectors[labels == n].mean(axis=0) for n in range(len(cell_ids))]
        ).T
    )
    assigned_similarities = similarities[np.arange(len(labels)), labels]
    assert [row["similarity"] for row in members] == pytest.approx(
        assigned_similarities, abs=1e-9
    )
    assert np.mean(assigned_similarities >= similarities.max(axis=1)) >= 0.95
    assert len(cell_ids) >= fewest_cells


def test_passage_index_clustering_converges(spark, data_dir):
    valid_rows = run_sql(
        f"FROM kb_passages WHERE {retrieval.USABLE_VECTOR_SQL}", data_dir
    ).to_pylist()
    vectors = {row["passage_id"]: row["embedding"] for row in valid_rows}
    members = collect_records(
        retrieval.vector_index_build(spark, data_dir), "passage_id"
    )
    assert [row["passage_id"] for row in members] == sorted(vectors)
    assert_converged(members, vectors, fewest_cells=32)


def test_clustering_converges_and_keeps_all_passages_at_iteration_limit(spark):
    vectors = random_vectors(9, 600) + 2 * np.tile(random_vectors(10, 6), (100, 1))
    valid_df = search.filter_valid_vectors(
        make_vector_df(spark, PASSAGE, vectors), "passage_id", 64
    )
    assert_converged(
        collect_records(vector_index.build_index(valid_df, cells=4).members),
        vectors,
        fewest_cells=3,
    )
    assert (
        vector_index.build_index(valid_df, cells=4, max_passes=0).members.count() == 600
    )


def test_indexed_search_has_high_recall(spark, data_dir):
    exact = run_sql(retrieval.TOP_FIVE_PASSAGES_SQL, data_dir).to_pylist()
    top5_cutoffs = {
        hit["question_id"]: hit["similarity"] for hit in exact if hit["hit_rank"] == 5
    }
    hits = collect_records(retrieval.nearest_passages_indexed(spark, data_dir))
    assert len({(hit["question_id"], hit["passage_id"]) for hit in hits}) == len(exact)
    assert (
        np.mean(
            [
                hit["similarity"] >= top5_cutoffs[hit["question_id"]] - 1e-6
                for hit in hits
            ]
        )
        >= 0.95
    )


def test_text_search_handles_case_punctuation_and_nulls(spark):
    query_texts = ["Lamp warranty?", "LAMP WARRANTY", "?!", None]
    questions = table(spark, "question_id long, query string", enumerate(query_texts))
    passages = table(
        spark,
        PASSAGE,
        [(3, None, None, None), (2, "", "…", None), (9, "Lamp", "warranty", None)],
    )
    hits = text_search.search_by_text(questions, passages)
    expected_hits = [(1, 9, pytest.approx(1)), (2, 2, 0), (3, 3, 0)]
    assert values(hits, *hits.columns) == [
        (n, *hit) for n in (0, 1) for hit in expected_hits
    ]


def test_text_search_returns_exact_tf_idf_cosine_similarity(spark):
    questions = table(spark, "question_id long, query string", [(1, "a")])
    passages = table(spark, PASSAGE, [(1, "a", "b b c", None), (2, "c", None, None)])
    rare_idf, common_idf = math.log(2), math.log(1.2)
    cosine = rare_idf / math.hypot(rare_idf, (1 + math.log(2)) * rare_idf, common_idf)
    hits = text_search.search_by_text(questions, passages)
    assert values(hits, "passage_id", "similarity") == [
        (1, pytest.approx(cosine)),
        (2, 0),
    ]


def test_text_search_hits_are_unaffected_by_large_query_in_same_batch(spark):
    texts = [(n, f"item{n} colour{n % 7} size{n % 3}") for n in range(40)]
    passages = table(spark, PASSAGE, [(n, "Guide", text, None) for n, text in texts])
    large_query = (99, " ".join(f"item{n}" for n in range(5000)))

    def collect_hits(question_rows):
        questions = table(spark, "question_id long, query string", question_rows)
        hits = text_search.search_by_text(questions, passages).filter(
            "question_id < 99"
        )
        return values(hits, *hits.columns)

    baseline_hits = collect_hits(texts)
    assert [hit[:3] for hit in baseline_hits[::5]] == [(n, 1, n) for n in range(40)]
    assert collect_hits([*texts, large_query]) == baseline_hits


def test_text_search_finds_a_relevant_passage_for_most_questions(spark, data_dir):
    passages = collect_records(read_input(spark, data_dir, "kb_passages"))
    hits = set(
        values(
            retrieval.search_passages_by_text(spark, data_dir),
            "question_id",
            "passage_id",
        )
    )

    def contains(text, substring):
        return bool(substring) and substring.lower() in (text or "").lower()

    has_relevant_hit = []
    for q in collect_records(read_input(spark, data_dir, "eval_questions")):
        relevant = [
            (q["question_id"], p["passage_id"])
            for p in passages
            if contains(p["title"], q["context_needed"])
            or contains(p["content"], q["expected"])
        ]
        if relevant and (q["query"] or "").strip():
            has_relevant_hit.append(not hits.isdisjoint(relevant))
    assert np.mean(has_relevant_hit) >= 0.7
