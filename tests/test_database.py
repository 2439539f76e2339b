"""Tests that versions are committed atomically and existing data is never modified."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfline import Database, temporary_results
from shelfline.jobs.migrations import add_column, compact
from shelfline.plans.sales import books_bought_together
from shelfline.session import SETTINGS, get_shared_folder, warn_on_missing_settings
from shelfline.shop import STORED_TABLES
from shelfline.sources.database import ID_RANGE_BITS, Append, Replace, open_for_write
from shelfline.sources.scratch import ScratchSpace
from tests.support import collect_sorted_rows, write_shop


def test_output_overlays_changes_without_modifying_source(spark, shop, output):
    folder = shop(books=[{}, {}], reviews=[{}])
    source_files = sorted(Path(folder).rglob("*"))
    db = open_for_write(spark, folder, output)
    db.commit({"books": Append(db["books"].selectExpr("id + 10 AS id"))})

    reopened_db = Database(spark, output)
    assert collect_sorted_rows(reopened_db["books"], "id") == [(1,), (2,), (11,), (12,)]
    assert reopened_db["reviews"].count() == 1
    assert reopened_db.at(0)["books"].count() == 2
    assert sorted(Path(folder).rglob("*")) == source_files
    with pytest.raises(ValueError, match="laid over"):
        open_for_write(spark, output, folder)


def test_source_folder_can_change_for_feeds_but_not_stored_tables(
    spark, shop, tmp_path, output
):
    folder = shop(books=[{}])
    other_folder = write_shop(tmp_path / "other", change_requests=[{}])
    db = open_for_write(spark, folder, output)
    db.commit({"books": Replace(db["books"])})
    with pytest.raises(ValueError, match="takes tables from"):
        open_for_write(spark, other_folder, output)

    db.commit({spec.name: Replace(db[spec.name]) for spec in STORED_TABLES})
    reopened_db = open_for_write(spark, other_folder, output)
    assert reopened_db["books"].count() == reopened_db["change_requests"].count() == 1


def test_failed_and_staged_writes_are_not_published(spark, shop):
    folder = shop(books=[{}], reviews=[{}])
    db = open_for_write(spark, folder, folder)
    truncate_books = Replace(db["books"].limit(0))
    with pytest.raises(PySparkException):
        db.commit(
            {
                "books": truncate_books,
                "reviews": Replace(db["reviews"].selectExpr("id / (rating - 1) AS id")),
            }
        )
    assert db.stage({"books": truncate_books})["books"].isEmpty()
    assert db["books"].count() == Database(spark, folder)["books"].count() == 1


def test_concurrent_commit_is_rejected(spark, output):
    first_writer = Database(spark, output)
    second_writer = Database(spark, output)
    first_writer.commit({}, {"writer": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"writer": "second"})
    assert Database(spark, output).progress == {"writer": "first"}


def test_opens_latest_version(spark, output):
    for version in range(20):
        db = Database(spark, output)
        assert db.version == version
        db.commit({})


def test_rewrites_only_affected_buckets(spark, output):
    db = Database(spark, output)
    bucket_width = 2**ID_RANGE_BITS
    db.commit({"t": Replace(spark.range(0, 3 * bucket_width, bucket_width // 2))})
    db.commit({"t": db.buckets_of("t", "id", spark.range(1))})
    first_path, second_path, third_path = db.paths("t")

    buckets = db.buckets_of("t", "id", spark.range(0, 2 * bucket_width, bucket_width))
    assert buckets.rows.count() == 4
    db.commit({"t": buckets.replaced_by(buckets.rows.filter("id = 0"))})
    assert collect_sorted_rows(db["t"]) == [
        (0,),
        (2 * bucket_width,),
        (2 * bucket_width + bucket_width // 2,),
    ]
    assert {first_path, second_path, third_path} & set(db.paths("t")) == {third_path}

    db.commit({"t": Append(spark.range(1, 2))})
    assert collect_sorted_rows(db.buckets_of("t", "id", spark.range(0)).rows) == [
        (0,),
        (1,),
    ]


def test_added_column_is_null_in_existing_rows_without_rewrite(spark, shop):
    db = Database(spark, shop(reviews=[{}]))
    (original_path,) = db.paths("reviews")
    add_column(db, "reviews", "helpful", "int")
    db.commit({"reviews": Append(db["reviews"].selectExpr("2L AS id", "7 AS helpful"))})
    assert collect_sorted_rows(db["reviews"], "id", "helpful") == [(1, None), (2, 7)]
    assert original_path in db.paths("reviews")
    with pytest.raises(ValueError, match="already"):
        add_column(db, "reviews", "helpful", "int")


def test_compaction_leaves_old_folders_unused_but_readable(spark, output):
    db = Database(spark, output)
    for i in range(3):
        db.commit({"t": Append(spark.range(i, i + 1))})
    original_paths = db.paths("t")
    assert db.unused_folders() == []
    compact(db, "t")
    assert db.unused_folders() == sorted(original_paths)
    assert (
        collect_sorted_rows(db["t"])
        == collect_sorted_rows(db.at(3)["t"])
        == [(0,), (1,), (2,)]
    )


def test_scratch_space_removes_only_its_own_tables(spark):
    shared_dir = Path(get_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        scratch.table(spark.range(2))
        retained_df = scratch.keep(scratch.table(spark.range(3)))
    assert retained_df.count() == 3
    assert (
        initial_paths < set(shared_dir.iterdir())
        and len(set(shared_dir.iterdir()) - initial_paths) == 1
    )


def test_temporary_results_removes_backing_tables_on_exit(spark, shop):
    folder = shop(
        order_details=[
            {"order_id": order_id, "book_id": book_id}
            for order_id in (1, 2)
            for book_id in (1, 2)
        ]
    )
    shared_dir = Path(get_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with temporary_results(spark):
        assert books_bought_together(spark, folder).count() == 1
        assert set(shared_dir.iterdir()) > initial_paths
    assert set(shared_dir.iterdir()) == initial_paths


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.filterwarnings("error")
def test_warns_when_cluster_session_lacks_skew_settings():
    context = SimpleNamespace(master="yarn")
    warn_on_missing_settings(SimpleNamespace(conf=SETTINGS, sparkContext=context))
    with pytest.warns(
        UserWarning,
        match="without spark.sql.adaptive.forceOptimizeSkewedJoin, spark.shuffle",
    ):
        warn_on_missing_settings(SimpleNamespace(conf={}, sparkContext=context))
