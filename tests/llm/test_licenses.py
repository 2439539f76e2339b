"""Tests for exact matching of license names and fuzzy matching of license notices."""

from __future__ import annotations

import random

import pytest

from shelfline.llm.license_texts import LICENSE_NOTICES
from shelfline.llm.licenses import find_license_spans, scan_licenses
from tests.llm.support import create_documents_df, prose
from tests.support import collect_sorted_rows

MIT_NOTICE = max((text for label, text in LICENSE_NOTICES if label == "mit"), key=len)


def test_counts_every_license_name_occurrence(spark, capsys):
    long_text = f"{prose(random.Random(1), 100_000)} Apache_License"
    rows = [
        (None, "mit license"),
        (1, None),
        (2, "MIT-License mit\nLICENSE, the General  Public License."),
        (
            3,
            "summit license, mit licenses, MİT license, mit\xa0license, general public",
        ),
        (4, f"Header. {MIT_NOTICE} All rights reserved."),
        (5, "general public license"),
        (5, "general public license"),
        (5, ""),
        (6, long_text),
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows))
    assert collect_sorted_rows(scanned_df) == [
        (None, 2, 1, 0, 0, ["mit"], ["mit"], 1),
        (1, 0, 0, None, None, [], [], 0),
        (2, 8, 3, 0, 5, ["gpl", "mit"], ["gpl", "mit"], 1),
        (3, 9, 0, None, None, [], [], 0),
        (4, 33, 0, None, None, [], ["all-rights-reserved", "mit"], 1),
        (5, 0, 0, None, None, [], [], 0),
        (5, 3, 1, 0, 0, ["gpl"], ["gpl"], 1),
        (5, 3, 1, 0, 0, ["gpl"], ["gpl"], 1),
        (6, 100_002, 1, 100_000, 100_000, ["apache"], ["apache"], 1),
    ]
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_merges_matches_only_on_nearby_alignment_diagonals(spark):
    words = [f"w{n}" for n in range(40)]
    texts = [
        ["lead", *words[:20], "added", "twice", *words[20:]],
        [*words[:10], *words[11:30], "swapped", *words[31:]],
        words * 2,
        [*words[:20], *["filler"] * 30, *words[20:]],
        [*words[20:], *words[:20]],
        words[:30],
    ]
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    templates_df = create_documents_df(
        spark,
        [("own", " ".join(words))] * 2 + [("blank", None)],
        "label string, text string",
    )
    assert collect_sorted_rows(find_license_spans(docs_df, templates_df, k=4)) == [
        (0, "own", 1, 42, pytest.approx(40 / 42)),
        (1, "own", 0, 38, pytest.approx(38 / 40)),
        (2, "own", 0, 39, 1),
        (2, "own", 40, 79, 1),
    ]


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, [(1, "mit license")]), (), ()),
        "n_words",
        "labels",
    ) == [(2, [])]
