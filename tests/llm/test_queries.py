"""Tests that validate operators on the generated corpus against reference SQL, the tokenizer and held-out labels."""

from __future__ import annotations

import html
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfline.expected import expected_sql
from shelfline.llm import queries
from shelfline.llm.__main__ import main
from shelfline.llm.packing import place_pieces
from shelfline.llm.queries import read_table
from shelfline.llm.tokenizing import default_tokenizer
from tests.llm.support import create_documents_df, run_corpus_sql
from tests.support import assert_same_rows, data_folder, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [queries.near_copy_groups, queries.exact_copies],
    ids=lambda query: query.__name__,
)
def test_deduplication_matches_reference_sql(spark, medium, query):
    assert_same_rows(
        query(spark, medium).toArrow(), run_corpus_sql(medium, expected_sql(query))
    )


def test_license_names_match_reference_sql(spark, medium):
    actual = queries.license_findings(spark, medium).toArrow()
    assert_same_rows(
        actual.drop_columns(["labels", "score"]),
        run_corpus_sql(medium, "from {{llm/license_names}}"),
    )
    assert {"mit", "cc-by-nc", "all-rights-reserved"} <= set(
        actual["labels"].to_pylist()
    )


def test_tree_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium):
    actual = queries.language_model_scores(spark, medium).toArrow().sort_by("doc_id")
    expected = run_corpus_sql(medium, "from {{llm/unigram_scores}} order by doc_id")
    assert_same_rows(
        actual.drop_columns(["base_score", "score"]),
        expected.drop_columns("base_score"),
    )
    assert actual["base_score"].to_pylist() == pytest.approx(
        expected["base_score"].to_pylist(), rel=1e-10
    )
    held_out = actual.filter(actual["held_out"])
    assert sum(held_out["score"].to_pylist()) > 0.98 * sum(
        held_out["base_score"].to_pylist()
    )


def test_benchmark_leaks_match_substring_search(spark, medium):
    def read_normalized_texts(table_name, id_column):
        rows = collect_sorted_rows(
            read_table(spark, medium, table_name), id_column, "text"
        )
        return [
            (key, " ".join(re.findall(r"\w+", text.casefold()))) for key, text in rows
        ]

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert (
        expected
        and collect_sorted_rows(
            queries.benchmark_leaks(spark, medium), "doc_id", "item_id"
        )
        == expected
    )


def test_piece_checksums_match_reference_tokenizer(spark, small):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, small, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = collect_sorted_rows(queries.packed_pieces(spark, small))
    assert [piece[:5] for piece in pieces] == expected
    assert sum(piece[2] for piece in pieces) > 0.97 * 1024 * len(
        {piece[5] for piece in pieces}
    )


def test_packing_plan_checksums_match_placed_token_ids(spark, monkeypatch):
    placed_dfs = []

    def spy_place_pieces(pieces_df):
        placed_dfs.append(place_pieces(pieces_df))
        return placed_dfs[-1]

    monkeypatch.setattr(queries, "place_pieces", spy_place_pieces)
    plan_df = queries.build_packing_plan(
        create_documents_df(spark, [(1, "a few words"), (2, None), (3, " a" * 1500)])
    )
    expected = [
        (*position, zlib.crc32(ids))
        for *position, ids in collect_sorted_rows(
            placed_dfs[0], "sequence_id", "offset", "ids"
        )
    ]
    assert (
        len(expected) == 4
        and collect_sorted_rows(plan_df, "sequence_id", "offset", "ids_crc32")
        == expected
    )


def test_cli_writes_article_as_main_text(spark, medium, output):
    expected = []
    for page_id, page_html in collect_sorted_rows(
        read_table(spark, medium, "pages"), "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, text, len(text)))
    main(["main_texts", "--input", medium, "--save", output])
    assert (
        collect_sorted_rows(spark.read.parquet(output), "page_id", "text", "n_chars")
        == expected
    )


@pytest.mark.parametrize(
    ("query", "flagged", "bad"),
    [
        (queries.toxicity_scores, "predicted = 1", "toxic = 1"),
        (queries.quality_scores, "NOT kept", "quality = 0"),
    ],
    ids=["toxicity", "quality"],
)
def test_precision_and_recall_on_held_out_labels(spark, query, flagged, bad):
    data_dir = data_folder("sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    count_exprs = (
        f"count_if({condition})" for condition in (flagged, bad, f"{flagged} AND {bad}")
    )
    n_predicted_positives, n_actual_positives, n_true_positives = (
        held_out_df.selectExpr(*count_exprs).first()
    )
    assert n_actual_positives > 50 and n_true_positives >= 0.9 * max(
        n_predicted_positives, n_actual_positives
    )
