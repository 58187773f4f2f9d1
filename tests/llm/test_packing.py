import random
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingCosts,
    find_optimal_splits,
    pack,
    build_padded_sequences,
)
from orderlake.llm.tokenizing import TextEncoder, CachingWordEncoder
from tests.llm import corpora

END_ID = 2
FRAGMENTS = [*" \n\r.,!'sAzÉß1Σ́̌ \x1c\0JİǅΟ😀", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def encoder():
    return CachingWordEncoder(corpora.get_vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(corpora.get_vocabulary_path("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts))
    assert [encoded.ids[a:b].tolist() for a, b in pairwise(encoded.bounds)] == list(
        map(ids_of, texts)
    )


@settings(deadline=None)
@given(st.lists(st.text("ab .\né"), min_size=1), st.integers(1, 30))
def test_token_ids_and_boundaries_are_independent_of_slice_size(
    encoder, texts, slice_bytes
):
    expected = encoder.encode(pa.array(texts))
    sliced = encoder.encode_in_slices(pa.array(texts), slice_bytes)
    assert np.array_equal(sliced.ids, expected.ids) and np.array_equal(
        sliced.bounds, expected.bounds
    )
    assert set(sliced.breaks) == set(expected.breaks)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    vocab_path = corpora.get_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        CachingWordEncoder(vocab_path)
    encoded = TextEncoder(vocab_path).encode(pa.array(["", "One two. Three"]))
    assert (encoded.bounds.tolist(), encoded.breaks.tolist()) == ([0, 0, 4], [3])


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_minimum(segments):
    positions = list(accumulate((size for size, _ in segments), initial=0))
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(splits):
        padding = [10 - (end - start) for start, end in pairwise(splits)]
        total = sum(padding) + sum(
            penalties[positions.index(split)] for split in splits
        )
        return total if min(padding) >= 0 else float("inf")

    candidates = (
        subset
        for n in range(len(positions))
        for subset in combinations(positions[1:-1], n)
    )
    splits = find_optimal_splits(positions, penalties, 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in candidates
    )


def test_packing_preserves_tokens_in_order_with_low_padding(spark, encoder, ids_of):
    rng = random.Random(6)
    texts = [
        ". ".join(corpora.generate_text(rng, 2) for _ in range(n)) for n in range(60)
    ]
    texts += [
        *corpora.EDGE_CASE_TEXTS * 2,
        corpora.generate_text(rng, 8000),
        "x" * 9000,
    ]
    texts, docs = corpora.make_edge_case_corpus(spark, texts)
    chunks = pack(
        docs, encoder, END_ID, PackingCosts(1024), block_bytes=30_000
    ).collect()
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))

    ids_by_doc = {}
    for chunk in chunks:
        assert chunk.start == len(ids_by_doc.setdefault(chunk.doc_id, []))
        ids_by_doc[chunk.doc_id] += np.frombuffer(
            chunk.ids, TOKEN_ID_DTYPE, chunk.length
        ).tolist()
    assert list(ids_by_doc.items()) == [
        (doc_id, [*ids_of(text), END_ID]) for doc_id, text in texts.items()
    ]
    assert all(chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) for chunk in chunks)

    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= 1024
    assert sum(map(len, ids_by_doc.values())) > 0.96 * 1024 * len(sequences)


def test_packing_prefers_document_over_sentence_boundaries_and_pads_sequences(
    spark, encoder
):
    rows = [(1, "a b."), (2, "a. b c."), (3, "a b c d e. f g h i j.")]
    docs = spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA)
    sequences = build_padded_sequences(
        pack(docs, encoder, END_ID, PackingCosts(8)), 8, pad_id=0
    )
    actual = [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in sorted(sequences.collect())
    ]
    assert [(len(ids), ids.count(0)) for ids in actual] == [
        (4, 0),
        (8, 2),
        (8, 2),
        (8, 1),
    ]
    assert [ids.count(END_ID) for ids in actual] == [1, 1, 0, 1]


def test_empty_input_returns_no_chunks(spark, encoder):
    assert pack(corpora.make_empty_documents(spark), encoder, END_ID).collect() == []
