import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import fingerprints


@given(st.lists(st.text("ab\0é \n", max_size=90), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_match(texts):
    hashed = fingerprints.words(pa.array(["skipped", *texts])[1:])
    words = [text.encode().split() for text in texts]
    assert (hashed.bounds[1:] - hashed.bounds[:-1]).tolist() == list(map(len, words))
    all_words = [word for doc_words in words for word in doc_words]
    assert (
        len(set(zip(all_words, hashed.hashes)))
        == len(set(all_words))
        == len(set(hashed.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * i + "b" + "a" * (size - i) for size in range(70) for i in range(size + 1)
    ]
    assert len(set(fingerprints.words(pa.array([" ".join(words)])).hashes)) == len(
        words
    )


@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 5),
    st.integers(0, 7),
)
def test_winnowing_selects_one_consistent_fingerprint_per_window(
    texts, ngram_size, max_offset
):
    window = ngram_size + max_offset
    minimizers = fingerprints.winnow(
        fingerprints.utf8_bytes(pa.array(texts)), ngram_size, window
    )
    covered, selections = [], {}
    for text_idx, first, count, position, fingerprint in zip(*minimizers):
        for start in range(first, first + count):
            covered.append((text_idx, start))
            selected = position - start, fingerprint
            assert (
                selections.setdefault(texts[text_idx][start : start + window], selected)
                == selected
            )
            assert 0 <= position - start <= max_offset
    assert covered == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
