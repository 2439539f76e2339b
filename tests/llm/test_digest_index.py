"""Tests that the digest index deduplicates across batches, survives crashes and is not shuffled in joins."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfline.llm.digest_index import DigestIndex
from shelfline.sources.files import Folder
from tests.llm.support import create_documents_df
from tests.support import Stopped, collect_sorted_rows

LONG_TEXT = "word " * 300_000
ROWS = [
    (7, "a  b"),
    (3, "a\t\r\n\x0b\x0cb"),
    (3, "a\t\r\n\x0b\x0cb"),
    (4, "a b "),
    (5, "a\xa0b"),
    (6, "A b"),
]
ROWS += [(9, None), (8, ""), (None, "a b"), (None, "alone"), (7, "other")]
ROWS += [(10, LONG_TEXT), (11, f"{LONG_TEXT} "), (12, f"{LONG_TEXT}.")]


def test_keeps_lowest_id_among_duplicates(spark, output):
    result_df = DigestIndex(spark, output, 4).add(
        create_documents_df(spark, ROWS), "first"
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (3, 3, 4, True),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 3, 4, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 1, True),
    ]
    assert (
        result_df.filter("doc_id = 3").first().text_sha256 == sha256(b"a b").hexdigest()
    )


def test_keep_new_deduplicates_and_preserves_columns(spark, output):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = DigestIndex(spark, output, 2).keep_new(docs_df, "first")
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        12,
    ]


def test_incremental_add_is_idempotent_after_crash(spark, output, monkeypatch, capsys):
    DigestIndex(spark, output, 4).add(
        create_documents_df(spark, [(n, f"text {n}") for n in range(50, 90)]), "monday"
    )
    batch_df = create_documents_df(spark, [(1, "text  50"), (2, "new"), (3, "new")])
    index = DigestIndex(spark, output, 99)

    def simulate_crash(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "rename", simulate_crash)
        index.add(batch_df, "tuesday")
    assert index.entries().count() == 40
    for _ in range(2):
        result_df = index.add(batch_df, "tuesday")
        assert collect_sorted_rows(result_df, "doc_id", "keep_id", "kept") == [
            (1, 50, False),
            (2, 2, True),
            (3, 2, False),
        ]
    assert index.entries().count() == 41
    with pytest.raises(ValueError, match="other texts"):
        index.add(create_documents_df(spark, [(4, "newer")]), "tuesday")

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(output).glob("deliveries/monday/*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_results(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), 2)
    tuesday_df = create_documents_df(spark, [(1, "text 50"), (2, "new")])
    index.add(
        create_documents_df(spark, [(n, f"text {n}") for n in range(50, 90)]), "monday"
    )
    expected = collect_sorted_rows(index.add(tuesday_df, "tuesday"))

    compacted_index = index.compacted(str(tmp_path / "new"), n_buckets=3)
    assert (
        compacted_index.n_buckets
        == len(list(tmp_path.glob("new/deliveries/*/*.parquet")))
        == 3
    )
    assert collect_sorted_rows(compacted_index.entries()) == collect_sorted_rows(
        index.entries()
    )
    assert collect_sorted_rows(compacted_index.add(tuesday_df, "tuesday")) == expected
    with pytest.raises(ValueError, match="other texts"):
        compacted_index.add(create_documents_df(spark, [(4, "newer")]), "monday")
    with pytest.raises(FileExistsError):
        compacted_index.compacted(str(tmp_path / "old"))


def test_rejects_index_from_interrupted_compaction(spark, tmp_path, stop_at_commit):
    index = DigestIndex(spark, str(tmp_path / "old"), 2)
    index.add(create_documents_df(spark, [(1, "text")]), "monday")
    stop_at_commit()
    with pytest.raises(Stopped):
        index.compacted(str(tmp_path / "new"))
    with pytest.raises(ValueError, match="unfinished"):
        DigestIndex(spark, str(tmp_path / "new"))


def test_empty_batch_adds_no_entries(spark, output):
    index = DigestIndex(spark, output, 2)
    assert (
        index.add(create_documents_df(spark, []), "nothing").isEmpty()
        and index.entries().isEmpty()
    )
