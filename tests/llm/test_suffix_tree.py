"""Tests that the suffix tree is a valid probability distribution and retains informative contexts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfline.llm import counting, key_filter, suffix_tree
from shelfline.llm.arrays import mix64
from shelfline.llm.suffix_tree import hash_tokens, train_suffix_tree
from tests.llm.support import create_documents_df, sort_rows, split_words
from tests.support import collect_sorted_rows

FILLER_WORDS = "p q r s t u".split()


def sample(rng, count):
    """Generate random text from filler words and two phrases whose last word depends on their first."""
    return " ".join(
        rng.choice([*FILLER_WORDS, "a x y one", "b x y two"]) for _ in range(count)
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [*(sample(rng, 40) for _ in range(300)), None, "", "Rare rare once"]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_suffix_tree(create_documents_df(spark, list(enumerate(training))))


def test_base_score_uses_add_one_smoothing(spark, training, model):
    counts = Counter(token for text in training for token in [*split_words(text), None])
    total = counts.total() + len(counts) + 1
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    rows = [
        (1, None),
        (2, ""),
        *[(3, "RARE once\tnever p")] * 2,
        (None, "never"),
        (4, "p q " * 100_000),
    ]
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_words(text), None]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 1) / total) for n in freqs),
            )
        )
    actual = collect_sorted_rows(
        model.score(create_documents_df(spark, rows)),
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
    )
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in sort_rows(expected)]


@pytest.mark.parametrize(
    "context", ["", "p", "a", "a x", "q b x y", "never x y", "one"]
)
def test_next_token_probabilities_sum_to_one(training, model, context):
    counts = Counter(token for text in training for token in [*split_words(text), ""])
    next_tokens = [*counts, "unseen"]
    tokens, offsets = hash_tokens(
        pa.array([f"{context} {next_token}" for next_token in next_tokens])
    )
    gains = model.tree.walk(model.tree.lookup.get_indexer(tokens), offsets)[0][
        offsets[:-1] + len(context.split())
    ]
    unigram_probs = np.array([counts[next_token] + 1 for next_token in next_tokens]) / (
        model.n_tokens + model.n_distinct + 1
    )
    assert (unigram_probs * 10**gains).sum() == pytest.approx(1)


def test_held_out_text_scores_near_entropy_with_few_states(spark, model):
    rows = [(1, sample(random.Random(2), 3000)), (2, "a x y one"), (3, "a x y two")]
    held_out, valid_phrase, invalid_phrase = (
        model.score(create_documents_df(spark, rows)).sort("doc_id").collect()
    )
    assert held_out.base_score < 1.5 * held_out.score
    assert held_out.score == pytest.approx(3000 * math.log10(1 / 8), rel=0.03)
    assert valid_phrase.score > invalid_phrase.score + 2
    # Only "a x y" and "b x y" predict much better than their suffixes.
    assert [level.n_states for level in model.tree.levels[1:]] == [0, 2]


def test_learns_rare_phrase_in_large_corpus(spark):
    texts = [*["p q " * 10_000] * 100, *["a x y one", "b x y two"] * 8]
    model = train_suffix_tree(create_documents_df(spark, list(enumerate(texts))))
    phrase, reordered = (
        model.score(create_documents_df(spark, [(1, "a x y one"), (2, "one y x a")]))
        .sort("doc_id")
        .collect()
    )
    assert phrase.base_score == pytest.approx(reordered.base_score)
    assert phrase.score > reordered.score + 10


@pytest.mark.parametrize(("share", "max_bits"), [(0.1, key_filter.MAX_BITS), (1.0, 64)])
def test_joined_and_broadcast_states_give_same_scores(
    spark, monkeypatch, training, model, share, max_bits
):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", share)
    monkeypatch.setattr(key_filter, "MAX_BITS", max_bits)
    joined_model = train_suffix_tree(
        create_documents_df(spark, list(enumerate(training)))
    )
    assert model.rare_gains.isEmpty() and not joined_model.rare_gains.isEmpty()
    docs_df = create_documents_df(
        spark,
        list(
            enumerate([*training[-20:], "a x y two", "x y one", "a x", "never x y one"])
        ),
    )
    assert collect_sorted_rows(joined_model.score(docs_df)) == [
        pytest.approx(row) for row in collect_sorted_rows(model.score(docs_df))
    ]


def test_empty_training_set_gives_zero_scores(spark):
    model = train_suffix_tree(create_documents_df(spark, []))
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0, 0)]
    assert model.score(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("n_common", [0, 3])
def test_pair_counts_are_exact_with_null_texts_and_duplicate_ids(
    spark, training, n_common
):
    def extract_pairs(texts):
        tokens = hash_tokens(texts)[0]
        return np.column_stack([np.roll(tokens, 1), tokens])

    texts = [*training, None, *["only twice"] * 2, *["just three times"] * 3]
    tokens = hash_tokens(pa.array(texts))[0]
    common_counts = spark.sparkContext.broadcast(
        pd.Series(tokens).value_counts().head(n_common)
    )
    docs_df = create_documents_df(
        spark, [(i % 2 or None, text) for i, text in enumerate(texts)]
    )
    expected = Counter(pairwise([0, *tokens.view(np.int64).tolist()]))
    counts_df = counting.count_pairs(
        docs_df, extract_pairs, len(tokens), 3, common_counts
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= 3
    )


def test_contexts_are_shuffled_once_per_bucket_and_hot_keys_are_split():
    contexts = mix64(np.arange(201, dtype=np.uint64))
    pair_contexts = np.repeat(contexts, [20_000, *[100] * 200])
    pairs = np.column_stack(
        [pair_contexts, mix64(np.arange(len(pair_contexts), dtype=np.uint64))]
    )
    bucketed_counts = counting._in_buckets(
        [pairs], pd.Series([20_000], contexts[:1]), 10
    )
    assert len(bucketed_counts["firsts"].flatten()) == 200 + 10
    assert max(map(len, bucketed_counts["seconds"])) < 1.5 * len(pairs) / 10


def test_candidate_totals_reuse_the_grouping_shuffle(spark):
    previous_level_df = spark.createDataFrame(
        [(1, 30, 0.75), (2, 10, 0.25)], "key long, n long, probability double"
    )
    counts_df = spark.createDataFrame(
        [(1, 2, 7), (2, 1, 8), (9, 1, 3), (1, 9, 3)], "first long, second long, n long"
    )
    level_df = suffix_tree._build_level_table(counts_df, 6, previous_level_df, 5.0, 8.0)
    assert (
        level_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 3
    )
    assert collect_sorted_rows(level_df, "context", "n", "total") == [
        (1, 7, 30),
        (2, 8, 10),
    ]
