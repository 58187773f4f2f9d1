"""Encode texts into token ids and sentence boundaries using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
import string
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlake.llm.fingerprints import find_run_starts

_SENTENCE_END = re.compile(r"[.!?](?=\s)|\n")
_SLICE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 512
_ID_LIST_TYPE = pa.large_list(pa.uint32())

# Latin-1 letters, whose lowercasing and normalization do not depend on adjacent characters.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


class EncodedBatch(NamedTuple):
    """Token ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``.

    ``breaks`` holds the token offsets at which sentences or lines end.
    """

    ids: np.ndarray
    bounds: np.ndarray
    breaks: np.ndarray


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode one or more texts, without special tokens."""
        ids, bounds, breaks = [], [0], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_ends = [match.end() for match in _SENTENCE_END.finditer(text)]
            breaks.append(
                bounds[-1]
                + np.searchsorted(
                    [start for start, _ in encoding.offsets], sentence_ends
                )
            )
            ids.append(np.array(encoding.ids, np.uint32))
            bounds.append(bounds[-1] + len(encoding))
        return EncodedBatch(
            np.concatenate(ids), np.array(bounds), np.concatenate(breaks)
        )

    def encode_in_slices(
        self, texts: pa.Array, slice_bytes: int = _SLICE_BYTES
    ) -> EncodedBatch:
        """Run :meth:`encode` on slices of whole texts, as it uses many times their size in memory."""
        sizes = pc.binary_length(texts).to_numpy()
        slice_starts = find_run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
        batches = [
            self.encode(texts[start:end])
            for start, end in pairwise([*slice_starts, len(texts)])
        ]
        batches_with_offsets = list(
            zip(batches, accumulate((len(batch.ids) for batch in batches), initial=0))
        )
        return EncodedBatch(
            np.concatenate([batch.ids for batch in batches]),
            np.concatenate(
                [
                    [0],
                    *(
                        offset + batch.bounds[1:]
                        for batch, offset in batches_with_offsets
                    ),
                ]
            ),
            np.concatenate(
                [offset + batch.breaks for batch, offset in batches_with_offsets]
            ),
        )


class CachingWordEncoder(TextEncoder):
    """Encodes each distinct word once and caches up to 64 MB of words and their token ids.

    Produces the same ids as :class:`TextEncoder` several times faster, but requires a tokenizer
    that ignores case and whitespace and splits punctuation from letters. Others are rejected.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        probe = pa.array([" One  TWO,\nÉté...\t4 "])
        if not np.array_equal(self.encode(probe).ids, super().encode(probe).ids):
            raise ValueError(
                f"{tokenizer_file} does not encode word by word; use TextEncoder"
            )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode one or more texts, without special tokens."""
        lines = pc.split_pattern(texts.cast(pa.large_string()), "\n")
        line_words = pc.ascii_split_whitespace(lines.values)
        words = line_words.values.dictionary_encode()
        ids = self._ids_of_forms(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()
        line_bounds = token_offsets[line_words.offsets.to_numpy()]
        is_sentence_end = np.logical_or.reduce(
            [pc.ends_with(words.dictionary, mark) for mark in ".!?"]
        )
        sentence_ends = token_offsets[1:][is_sentence_end[words.indices]]
        bounds = line_bounds[lines.offsets.to_numpy()]
        return EncodedBatch(
            ids.values.to_numpy(), bounds, np.append(sentence_ends, line_bounds)
        )

    def _ids_of_forms(self, forms: pa.Array) -> pa.Array:
        """Look up "Word," as "word" and ",", so a word's surface forms share one cache entry."""
        stems = pc.ascii_rtrim(forms, ".,")
        suffixes = pc.utf8_ltrim(forms, _PLAIN_LETTERS)
        can_normalize = pc.equal(pc.binary_length(pc.ascii_rtrim(suffixes, ".,")), 0)
        normalized = pc.binary_join_element_wise(
            pc.utf8_lower(stems), suffixes, pa.scalar(" ", forms.type)
        )
        parts = pc.ascii_split_whitespace(
            pc.if_else(can_normalize, pc.ascii_rtrim(normalized, " "), forms)
        )
        words = parts.values.dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(parts.offsets), ids.values
        )

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(input_indices) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._word_ids, *map(self._tokenize, batches)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
