"""End-to-end pipeline tests on synthetic documents, each designed to exercise one stage."""

import corpus_pipeline
from orderlake.scratch import materialize
from tests.llm import corpora

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_article(name: str, n_lines: int = 30) -> str:
    return "\n".join(
        f"The {name}{i} of the list{name}{i} is part{name}{i}." for i in range(n_lines)
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = "which of the nine planets has the most moons and the widest rings"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {
        1: make_article("long", 5000),
        2: None,
        3: "",
        4: make_article("twin"),
        5: make_article("twin") + " again",
        6: f"{make_article('leak')} {question}",
        7: make_article("mail") + " jo@example.org",
        None: make_article("nameless"),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    conflicting_cols = (f"'x' AS `{name}`" for name in corpora.CONFLICTING_COLUMNS)
    docs = spark.createDataFrame(rows + rows[3:4], DOCUMENT_SCHEMA).selectExpr(
        "*", *conflicting_cols
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, (results or [docs])[-1], str(tmp_path)))
        )
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    ids_by_stage = [
        [row.doc_id for row in result.orderBy("doc_id").collect()] for result in results
    ]
    assert ids_by_stage[:4] == [
        [None, 1, 4, 4, 5, 6, 7],
        [1, 4, 6, 7],
        [1, 4, 7],
        [1, 4, 7],
    ]
    assert set(ids_by_stage[4]) == {1, 4, 7}
    redacted = corpora.collect_by_doc_id(results[3])
    assert (redacted[1].text, redacted[7].text) == (
        texts[1],
        make_article("mail") + " [EMAIL]",
    )
    assert redacted[7].n_chars == len(redacted[7].text)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
