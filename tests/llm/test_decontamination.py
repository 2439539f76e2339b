"""Tests that retrieval returns every match above the threshold and that only true leaks are reported."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfline.llm import decontamination
from shelfline.llm.bm25 import BlockMaxIndex
from shelfline.llm.decontamination import drop_leaks, find_leaks
from tests.llm.support import create_documents_df, apply_random_edits, prose
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("n_entries", "threshold"), [(1, 0.5), (7, 0.2), (150, 0.3), (150, 0.6), (150, 1.0)]
)
def test_block_max_wand_matches_exhaustive_scoring(n_entries, threshold):
    rng = np.random.default_rng(n_entries)
    word_probs = 0.9 / np.arange(1, 301) ** 0.6
    entry_mask = rng.random((n_entries, 300)) < word_probs
    query_mask = rng.random((400, 300)) < 2 * word_probs
    query_mask[::2] |= entry_mask[rng.integers(n_entries, size=200)] & (
        rng.random((200, 300)) < 1.3 * rng.random((200, 1))
    )
    weights = entry_mask * -np.log(word_probs) * rng.uniform(0.5, 1.5, entry_mask.shape)
    weights /= weights.sum(axis=1, keepdims=True)

    entries, words = np.nonzero(entry_mask)
    index = BlockMaxIndex(
        entries, words.astype(np.uint64), weights[entry_mask], threshold
    )
    queries, words = np.nonzero(query_mask)
    terms = index.terms_of(words.astype(np.uint64))
    queries, entries, scores = index.search(queries[terms >= 0], terms[terms >= 0])

    expected = query_mask @ weights.T
    assert len(queries) and sorted(zip(queries, entries)) == list(
        zip(*np.nonzero(expected >= threshold - 1e-9))
    )
    assert scores == pytest.approx(expected[queries, entries])


@pytest.mark.parametrize("words_per_shard", [10**6, 400])
def test_detects_leaks_at_any_document_offset(spark, monkeypatch, words_per_shard):
    monkeypatch.setattr(decontamination, "WORDS_PER_SHARD", words_per_shard)
    rng = random.Random(1)
    items = [prose(rng, length) for length in [12, 40, 64, 300, *[30] * 20]]
    shuffled_item = " ".join(rng.sample(items[1].split(), 40))
    leaks = [
        (2, f"{prose(rng, offset)} {items[2]} {prose(rng, offset % 7)}")
        for offset in range(0, 200, 9)
    ]
    leaks += [
        (0, items[0].upper().replace(" ", "!! ")),
        (1, f"{prose(rng, 50)} {apply_random_edits(rng, items[1], 2)}"),
        (3, f"{prose(rng, 50)} {items[3]} {prose(rng, 50)}"),
        (3, " ".join(items[3].split()[:70])),
        (4, f"{prose(rng, 200_000)} {items[4]}"),
    ]
    clean_texts = [
        None,
        "",
        "Yes",
        shuffled_item,
        *(prose(rng, 300) for _ in range(50)),
    ]
    rows = [*enumerate(text for _, text in leaks), *enumerate(clean_texts, start=100)]
    rows += [rows[0], (None, items[5]), (None, "harmless"), (101, items[6])]
    docs_df = create_documents_df(spark, rows)
    edge_case_items = [(1, items[1]), (90, None), (91, "Yes")]
    benchmark_df = create_documents_df(
        spark, [*enumerate(items), *edge_case_items], "item_id long, text string"
    )

    expected = [
        (None, 5),
        (0, 2),
        *((doc_id, item_id) for doc_id, (item_id, _) in enumerate(leaks)),
        (101, 6),
    ]
    if words_per_shard > 400:
        assert (
            collect_sorted_rows(find_leaks(docs_df, benchmark_df), "doc_id", "item_id")
            == expected
        )
    else:
        clean_df = drop_leaks(docs_df, benchmark_df)
        assert clean_df.columns == docs_df.columns
        assert collect_sorted_rows(clean_df, "doc_id", "text") == [
            (None, "harmless"),
            *enumerate(clean_texts, start=100),
        ]


def test_verifies_question_and_answer_separately(spark):
    question = [f"q{n}" for n in range(20)]
    answer = "forty two exactly"
    benchmark_df = create_documents_df(
        spark,
        [(1, " ".join(question), answer)],
        "item_id long, ask string, reply string",
    )
    texts = [
        [*question, answer],
        question,
        [*question[:12], answer],
        question[:12],
        [answer],
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        benchmark_df,
        question="ask",
        answer="reply",
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "question_overlap", "answer_overlap"
    ) == [(0, 1, 1), (1, 1, 0), (2, 0.6, 1)]


def test_detects_long_verbatim_match_at_any_item_offset(spark):
    rng = random.Random(2)
    short_item = [f"s{n}" for n in range(40)]
    long_item = [f"w{n}" for n in range(300)]
    benchmark_df = create_documents_df(
        spark,
        [(1, " ".join(short_item)), (2, " ".join(long_item))],
        "item_id long, text string",
    )
    quotes = [
        (1, short_item[20:]),
        (2, long_item[:150]),
        *((2, long_item[start : start + 13]) for start in range(288)),
    ]
    texts = [[prose(rng, offset), *words] for offset, (_, words) in enumerate(quotes)]
    # A verbatim match must not span adjacent documents or a gap within a document.
    texts += [
        long_item[:12],
        long_item[12:24],
        [*long_item[:12], "gap", *long_item[12:24]],
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))).sort(
            "doc_id"
        ),
        benchmark_df,
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(quotes)
    ]
    partial_match = collect_sorted_rows(
        leaks_df.filter("doc_id = 0"),
        "passage_start",
        "bm25_share",
        "question_overlap",
        "answer_overlap",
    )
    assert partial_match == [pytest.approx((0, 0.5, 1 / 3, 1))]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = create_documents_df(spark, [(1, "some text of five words")])
    assert (
        drop_leaks(
            docs_df, create_documents_df(spark, [], "item_id long, text string")
        ).count()
        == 1
    )
