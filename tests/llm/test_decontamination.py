import random
import re

import pytest

from orderlake.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm import corpora

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items, window=10):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((key, words(item)) for key, item in items):
        size = min(window, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1)} - {()}
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + size] in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(doc_words),
        sorted(matched_ids),
        corpora.find_contiguous_ranges(matched_positions),
    )


@pytest.mark.parametrize("gram", [2, 6])
def test_detect_contamination_matches_brute_force(spark, gram):
    rng = random.Random(4)

    def make_text(size, vocab_size=900):
        return " ".join(f"wÉ{rng.randrange(vocab_size)}" for _ in range(size))

    items = [(size, make_text(size)) for size in (1, 3, 6, 7, 9, 10, 11, 40, 100)]
    items += [
        items[-1],
        (100, make_text(30)),
        (None, make_text(12)),
        (200, None),
        (201, "?!"),
    ]
    items += [(202, "ha " * 500), (203, make_text(60, vocab_size=2))]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "HA, " * 30_000,
        *(make_text(200, vocab_size=2) for _ in range(5)),
    ]
    for _, item in items * 12:
        start, size = rng.choice([0, 0, 1, 7]), rng.choice([9, 10, 11, 25])
        excerpt = rng.choice([" ", "_", "; "]).join(
            (item or "").split()[start : start + size]
        )
        texts.append(
            f"{make_text(rng.choice([0, 9]))} {excerpt.replace('w', 'W')} {make_text(size % 2)}"
        )
    texts, docs = corpora.make_edge_case_corpus(spark, texts)
    actual = corpora.collect_by_doc_id(
        detect_contamination(docs, spark.createDataFrame(items, ITEM_SCHEMA), gram=gram)
    )
    assert actual == {
        doc_id: (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in texts.items()
    }


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    _, docs = corpora.make_edge_case_corpus(
        spark, ["What is two plus two?", "two plus three", None]
    )
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, "two plus two")], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row[:2] for row in clean_docs.collect()) == [
        (-7, "two plus three"),
        (-4, None),
    ]


def test_handles_empty_benchmark_or_documents(spark):
    docs, items = (
        spark.createDataFrame([(1, "a b")], schema)
        for schema in (corpora.DOCUMENT_SCHEMA, ITEM_SCHEMA)
    )
    assert detect_contamination(docs, items.limit(0)).collect() == [(1, 2, [], [])]
    assert (
        detect_contamination(corpora.make_empty_documents(spark), items).collect() == []
    )
