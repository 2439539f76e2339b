"""Tests that packed sequences contain each document's tokens exactly once, with little padding."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import tokenizing
from shelfline.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_documents,
    pack_documents,
    place_pieces,
)
from shelfline.llm.tokenizing import Encoder, default_tokenizer
from tests.llm.support import create_documents_df, prose
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　",
    "  ",
    "a",
    "the",
    "é",
    "à",
    "'s",
    "'",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, file):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 30)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_token_ids_match()


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_assigns_each_piece_to_fullest_bin_that_fits(case):
    window, lengths = case
    bin_loads = []
    for length, (bin_index, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= window), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += length


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(1)
    rows = [(n, prose(rng, rng.randint(1, 40))) for n in range(600)]
    rows += [
        (600, None),
        (601, ""),
        (602, prose(rng, 20_000)),
        (603, " a" * 63),
        (None, "no id"),
    ]
    rows += [(604, "again")] * 300
    placed_df = place_pieces(
        split_documents(create_documents_df(spark, rows), window=64),
        window=64,
        pieces_per_shard=1000,
    )

    actual, n_slots = Counter(), 0
    for sequence in assemble_sequences(placed_df, window=64, pad_id=-1).collect():
        bounds = [*(piece.offset for piece in sequence.pieces), sequence.n_tokens]
        assert bounds[0] == 0 and set(sequence.input_ids[sequence.n_tokens :]) <= {-1}
        assert len(sequence.input_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 64
        )
        n_slots += 64
        for piece, (start, end) in zip(sequence.pieces, pairwise(bounds)):
            actual[piece.doc_id, piece.start, tuple(sequence.input_ids[start:end])] += 1

    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start, ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    assert actual == expected
    assert sum(len(ids) for _, _, ids in actual.elements()) > 0.99 * n_slots


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_written_pieces_compress_to_under_half_of_raw_size(spark):
    # Synthetic token IDs, skewed towards low values as with a real vocabulary.
    ids = (50_000 ** np.random.default_rng(1).random((400, 1024))).astype("<u4")
    columns = {
        "doc_id": range(400),
        "start": [0] * 400,
        "length": [1024] * 400,
        "ids": [row.tobytes() for row in ids],
    }
    placed_df = place_pieces(spark.createDataFrame(pa.table(columns)).coalesce(1))
    assert (
        sum(os.path.getsize(urlparse(file).path) for file in placed_df.inputFiles())
        < ids.nbytes / 2
    )
    assert collect_sorted_rows(placed_df, "doc_id", "ids") == list(
        enumerate(columns["ids"])
    )
