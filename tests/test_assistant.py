"""Tests for chunk vector refresh, search and answer evaluation. All texts are synthetic."""

from statistics import mean

from orderlake.functions.encoders import hashing_encoder
from orderlake.operators.generation import quoting_model
from orderlake.plans import knowledge
from orderlake.queries import retrieval
from orderlake.schemas import DOCUMENT, QUESTION
from orderlake.sources.inputs import read_input
from tests.rows import noon_plus, collect_records, table, values


def test_worse_model_gets_lower_faithfulness_score(spark, lake):
    guides = [
        (n, f"Guide {n}", f"Refunds for item{n} take days{n}.", None) for n in range(8)
    ]
    questions = [
        {"question_id": n, "query": f"Item{n}?", "expected": f"days{n}"}
        for n in range(8)
    ]
    encoder = hashing_encoder()
    knowledge.build_knowledge_base(lake, table(spark, DOCUMENT, guides))
    knowledge.index_knowledge_base(lake, encoder)
    assert knowledge.refresh_chunk_vectors(lake, encoder).isEmpty()

    for n, model in enumerate([quoting_model, lambda prompt, max_tokens: "No idea."]):
        knowledge.evaluate_assistant(
            lake, table(spark, QUESTION, questions), model, encoder, noon_plus(days=n)
        )
    runs = collect_records(lake.answer_evaluations.read(), "run_timestamp")
    assert [run["faithfulness"] for run in runs] == [1, 0]
    assert runs[0]["parameters"]["model"] == "quoting_model"
    assert len(lake.responses.read().inputFiles()) > 1


def test_answers_quote_top_hit_and_hit_rate_meets_threshold(spark, data_dir):
    def any_contains(texts, substring):
        return bool(substring) and any(
            substring.lower() in (text or "").lower() for text in texts
        )

    def is_relevant(question, titles, contents):
        return any_contains(titles, question["context_needed"]) or any_contains(
            contents, question["expected"]
        )

    questions = collect_records(
        read_input(spark, data_dir, "eval_questions"), "question_id"
    )
    passages = list(
        zip(*values(read_input(spark, data_dir, "kb_passages"), "title", "content"))
    )
    answers = collect_records(
        retrieval.evaluate_generated_answers(spark, data_dir), "question_id"
    )
    relevance_flags = []
    for question, answer in zip(questions, answers, strict=True):
        titles, contents = answer["retrieved_titles"], answer["retrieved_contents"]
        if answer["failed"]:
            assert (titles, answer["response"]) == ([], "[Error: no context]")
            continue
        assert len(contents) == answer["retrieved_docs"] == 5
        assert (
            answer["response"] == f"[{titles[0]}]: {contents[0]}".split("\n")[0][:200]
        )
        if is_relevant(question, *passages):
            relevance_flags.append(is_relevant(question, titles, contents))
    assert mean(relevance_flags) >= 0.5


def test_stored_chunks_are_ranked_by_similarity_then_by_text(spark, small_data_dir):
    hits = collect_records(
        retrieval.search_stored_chunks(spark, small_data_dir), "question_id", "hit_rank"
    )
    sort_keys = [
        (hit["question_id"], -hit["similarity"], hit["title"], hit["content"])
        for hit in hits
    ]
    assert hits and sort_keys == sorted(sort_keys)
    assert [hit["hit_rank"] for hit in hits] == [1, 2, 3] * (len(hits) // 3)


def test_refresh_encodes_only_new_text_and_drops_stale_chunks(spark, small_data_dir):
    rows = collect_records(retrieval.refresh_chunk_vectors(spark, small_data_dir))
    cases = {
        (
            row["old_chunks"] > 0,
            row["new_chunks"] > 0,
            row["encoded"],
            bool(row["embedding"]),
        )
        for row in rows
    }
    unchanged = (True, True, False, True)
    added = (False, True, True, True)
    assert cases == {unchanged, added, (True, False, False, False)}
