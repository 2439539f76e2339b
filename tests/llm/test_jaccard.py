"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import comparison, sieve
from shelfline.llm.arrays import mix64, sizes_to_offsets
from shelfline.llm.jaccard import drop_near_duplicates, jaccard_join
from shelfline.llm.partenum import PartEnum
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    prose,
    get_shingles,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard(rows, threshold=Fraction(3, 4), width=5):
    shingles = {
        doc_id: get_shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    pairs = combinations(filter(shingles.get, shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    component_ids = {doc_id: doc_id for doc_id in shingles}
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    null_id_rows = [
        (None, len(get_shingles(text, width)), None, 0)
        for doc_id, text in set(rows)
        if doc_id is None
    ]
    return sort_rows(
        [
            *null_id_rows,
            *(
                (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
                for doc_id in shingles
            ),
        ]
    )


def generate_near_duplicate_corpus():
    """Generate rows of near-duplicate clusters around the similarity threshold.

    Also includes one large cluster (skew), a chain of overlapping texts, shared boilerplate and edge cases.
    """
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    for length in (12, 20, 45, 70, 130, 260, 600, 30_000):
        base_text = prose(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, length // 30 + 1))
            for _ in range(3 if length > 600 else 8)
        ]
    hot_text = prose(rng, 120)
    chain_words = prose(rng, 400).split()
    boilerplate = prose(rng, 60)
    texts += [apply_random_edits(rng, hot_text, rng.randint(0, 5)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 80))}" for _ in range(80)]
    rows = list(zip(rng.sample(range(-200, 2000), len(texts)), texts))
    return [*rows, *rows[:40], (None, hot_text), (None, None), (2**62, hot_text)]


@pytest.fixture
def small_tasks(monkeypatch):
    """Reduce the bucket and tile sizes so that the small test corpus spans many of each."""
    monkeypatch.setattr(sieve, "SIGNATURES_PER_BUCKET", 20_000)
    monkeypatch.setattr(comparison, "MIN_TILE", 4)


@pytest.mark.usefixtures("small_tasks")
def test_components_and_degrees_match_brute_force(spark):
    rows = generate_near_duplicate_corpus()
    expected = brute_force_jaccard(rows)
    assert 100 < len({component for _, _, component, _ in expected}) < 200
    assert (
        collect_sorted_rows(jaccard_join(create_documents_df(spark, rows))) == expected
    )


@pytest.mark.usefixtures("small_tasks")
def test_keeps_one_row_per_component_with_custom_threshold(spark):
    rows = generate_near_duplicate_corpus()
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, threshold=0.85, width=3)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        row[:1]
        for row in brute_force_jaccard(rows, Fraction(17, 20), 3)
        if row[0] == row[2]
    ]


def test_texts_with_same_id_form_one_node(spark):
    rng = random.Random(2)
    text_a, text_b = prose(rng, 90), prose(rng, 50)
    rows = [
        (5, text_a),
        (5, text_b),
        (1, f"{text_a} more"),
        (9, text_b),
        (7, prose(rng, 9)),
    ]
    actual = collect_sorted_rows(
        jaccard_join(create_documents_df(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [(1, 1), (5, 1), (5, 1), (7, 7), (9, 1)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(Fraction(3, 4)),
        PartEnum(Fraction(3, 10), 4, 1),
        PartEnum(Fraction(9, 10), 2),
    ],
)
def test_sets_at_threshold_meet_guaranteed_signature_overlap(scheme):
    rng = np.random.default_rng(3)
    for intersection_size in [*range(1, 60)] * 20 + [*range(60, 1500, 7)]:
        union_size = int(intersection_size / scheme.threshold)
        elements = rng.integers(1, 2**64, union_size, np.uint64)
        n_left_only = rng.integers(0, union_size - intersection_size + 1)
        left = elements[: n_left_only + intersection_size]
        right = elements[n_left_only:]
        signatures, set_ids, parities, overlaps = scheme.sign(
            np.append(left, right), sizes_to_offsets([len(left), len(right)])
        )
        shared_counts = np.bincount(
            parities[(set_ids == 0) & np.isin(signatures, signatures[set_ids == 1])],
            minlength=2,
        )
        assert (
            union_size == intersection_size
            or (shared_counts >= overlaps.max(axis=0)).any()
        )


def test_candidate_filter_balances_skewed_signature_and_emits_each_document_once(
    monkeypatch,
):
    monkeypatch.setattr(sieve, "PILE_BYTES", 2000)
    rng = np.random.default_rng(4)
    signatures = np.where(rng.random(6000) < 1 / 3, 7, rng.integers(0, 9000, 6000))
    doc_ids = np.arange(6000)
    hashes = mix64(signatures.astype(np.uint64))
    partitioned_blocks = [
        pa.table(sieve.partition_hashes(hashes[batch_ids], batch_ids, 16))
        for batch_ids in np.split(doc_ids, 12)
    ]
    buckets = [
        [
            block.filter(block["bucket"].to_numpy() == bucket)
            for block in partitioned_blocks
        ]
        for bucket in range(16)
    ]
    candidates_per_bucket = [
        np.concatenate(
            [
                rows["doc_id"]
                for rows in sieve.sift(iter(pa.concat_tables(blocks).to_batches()))
            ]
        )
        for blocks in buckets
    ]
    assert (
        sorted(np.concatenate(candidates_per_bucket))
        == doc_ids[np.bincount(signatures)[signatures] > 1].tolist()
    )
    assert max(map(len, candidates_per_bucket)) < 2 * min(
        map(len, candidates_per_bucket)
    )
