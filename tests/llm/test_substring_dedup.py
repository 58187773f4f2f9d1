from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.llm import passages
from orderlake.llm.substring_dedup import remove_repeated_spans
from orderlake.llm.suffix_automaton import RepeatAutomaton
from tests.llm import corpora


def find_duplicate_word_positions(texts: dict, length: int) -> dict:
    words = {doc_id: tuple(text.encode().split()) for doc_id, text in texts.items()}
    windows = {
        k: [w[i : i + length] for i in range(len(w) - length + 1)]
        for k, w in words.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    return {
        doc_id: {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(length)
        }
        for doc_id, doc_windows in windows.items()
    }


@given(
    st.lists(st.tuples(st.text("abc", max_size=15), st.integers(1, 2))), st.text("abcd")
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(reference, query):
    def count_occurrences(substring):
        return sum(
            n * text.startswith(substring, i)
            for text, n in reference
            for i in range(len(text))
        )

    expected = [
        max([0, *(end - i for i in range(end) if count_occurrences(query[i:end]) > 1)])
        for end in range(1, len(query) + 1)
    ]
    assert RepeatAutomaton(reference).matching_statistics(query) == expected


@pytest.mark.parametrize(
    "length, settings",
    [(35, {}), (9, {"broadcast_words": 0, "shard_words": 300})],
    ids=["broadcast", "in small shards"],
)
def test_remove_repeated_spans_matches_brute_force(spark, length, settings):
    texts, docs_df = corpora.make_edge_case_corpus(
        spark, corpora.generate_repetitive_texts()
    )
    actual = corpora.collect_by_doc_id(
        remove_repeated_spans(docs_df, length, **settings)
    )
    assert actual.keys() == texts.keys()
    for doc_id, duplicate_positions in find_duplicate_word_positions(
        texts, length
    ).items():
        words, row = texts[doc_id].encode().split(), actual[doc_id]
        assert (row.n_words, row.spans) == (
            len(words),
            corpora.find_contiguous_ranges(duplicate_positions),
        )
        assert row.text.encode().split() == [
            w for i, w in enumerate(words) if i not in duplicate_positions
        ]
        assert duplicate_positions or row.text == texts[doc_id]


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "concat(id, ' a b c d e f g ', -id) text"
    )
    windows = passages.Windows(passages.WORDS, 8)
    shards = passages.assign_shards(
        passages.find_candidate_passages(docs_df, windows), windows, 1000
    )
    shard_sizes_df = shards.distinct.groupBy("shard").agg(
        F.sum(col("windows") + 7).alias("words")
    )
    assert 500 < shard_sizes_df.agg(F.max("words")).first()[0] < 1500


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(corpora.make_empty_documents(spark)).collect() == []
