import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.byte_dedup import remove_repeated_bytes
from orderlake.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm import corpora

small_texts = st.lists(
    st.text("\0ab", max_size=30).map(str.encode), min_size=1, max_size=5
)


def find_duplicate_bytes(texts: dict, length: int) -> dict:
    seen = set()
    duplicates = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicates[doc_id].update(range(start, start + length))
            seen.add(data[start : start + length])
    return duplicates


@given(st.lists(st.sampled_from([1, 2, 2, 2, 257]), min_size=1, max_size=200))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@given(small_texts)
def test_matching_statistics_find_longest_match_at_another_position(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]

    def match_length(i, j):
        return len(os.path.commonprefix([suffixes[i], suffixes[j]])) * (i != j)

    statistics = RunLengthIndex(texts).matching_statistics()
    for pos in range(len(suffixes)):
        best = max(statistics, key=lambda matches: matches.length[pos])
        assert best.length[pos] == max(
            match_length(pos, other) for other in range(len(suffixes))
        )
        assert best.length[pos] == match_length(pos, best.position[pos])


@given(small_texts, st.integers(1, 6))
def test_only_later_occurrences_are_marked(texts, length):
    windows = [
        text[pos : pos + length] for text in texts for pos in range(len(text) + 1)
    ]
    expected = [
        len(window) == length and window in windows[:i]
        for i, window in enumerate(windows)
    ]
    assert RunLengthIndex(texts).occurs_earlier(length).tolist() == expected


def test_run_count_is_nearly_constant_for_repeated_text():
    text = np.random.default_rng(0).bytes(2000)
    assert RunLengthIndex([text] * 50).runs < 1.1 * RunLengthIndex([text]).runs


@pytest.mark.parametrize("length, shard_bytes", [(100, 1 << 19), (60, 3000)])
def test_byte_deduplication_matches_brute_force(spark, length, shard_bytes):
    texts, docs = corpora.make_edge_case_corpus(
        spark, corpora.generate_repetitive_texts()
    )
    actual = corpora.collect_by_doc_id(remove_repeated_bytes(docs, length, shard_bytes))
    assert actual.keys() == texts.keys()
    for doc_id, removed in find_duplicate_bytes(texts, length).items():
        data, row = texts[doc_id].encode(), actual[doc_id]
        assert (row.n_bytes, row.spans) == (
            len(data),
            corpora.find_contiguous_ranges(removed),
        )
        assert row.kept == bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(corpora.make_empty_documents(spark)).collect() == []
