"""Tests that vectorised word hashing matches pure-Python tokenization."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.tasks import chunk_slices
from shelfline.llm.words import tokenize_casefolded, tokenize_on_whitespace
from tests.llm.support import get_shingles, split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    " ",
    " ",
    "\n",
    "\x0b",
    "\0",
    "\xa0",
    "😀",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    words = tokenize_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashes, offsets = tokenize_on_whitespace(pa.array(texts, pa.string())).shingle_sets(
        width
    )
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = [get_shingles(text, width) for text in texts]
    assert offsets[-1] == sum(map(len, expected))
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_tokenize_casefolded_ignores_case_and_punctuation():
    words = tokenize_casefolded(
        pa.array(["Größe, «Été» — it’s\xa0ÑU!", "GRÖSSE été it s ñu", None])
    )
    assert words.counts.tolist() == [5, 5, 0]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()


def test_chunk_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 6, None, "b" * 6, "c" * 50, "", "d"])
    assert chunk_slices(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert chunk_slices(texts[:0]) == []
