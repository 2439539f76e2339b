"""Test that full-table jobs scale parallelism with row count and restore the session config."""

from __future__ import annotations

import uuid

import pytest

from shelfline.jobs.loading import table_profile
from shelfline.jobs.repair import repair_database
from shelfline.operators import sizing
from shelfline.plans.sales import publisher_sales_rollup
from shelfline.quality import stored
from tests.support import Stopped, collect_sorted_rows, settings

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def spread(spark, shop, monkeypatch):
    """Yield a runner that executes a job on data sized for 31 partitions, with shuffle partitions set to 1.

    The runner returns the job's result and the maximum task count across its stages.
    """
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 10)
    folder = shop(
        publishers=[{"name": "A"}, {"name": "B"}],
        books=[{"publisher": "A", "isbn": "1"}, {"publisher": "B", "isbn": "2"}],
        shop_customers=[{}],
        book_orders=[{}] * 100,
        order_details=[
            {"order_id": order_id, "book_id": book_id}
            for order_id in range(1, 102)
            for book_id in (1, 2)
        ],
    )
    single_partition_conf = {
        PARTITIONS: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    job_group = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()

    def run_job(job):
        with settings(spark, single_partition_conf):
            result_df = job(spark, folder)
            result_df.collect()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return result_df, max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield run_job
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_bounded_tasks_keeps_finer_partitioning_and_restores_config_after_crash(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 10)
    with settings(spark, {SPLIT: "64k"}):
        original_conf = spark.conf.getAll
        with pytest.raises(Stopped), sizing.bounded_tasks(
            [spark.range(100), spark.range(95)]
        ):
            with sizing.bounded_tasks([spark.range(0)]):
                assert spark.conf.get(PARTITIONS) == "20"
            assert (spark.conf.get(PARTITIONS), spark.conf.get(SPLIT)) == ("20", "64k")
            raise Stopped
        assert spark.conf.getAll == original_conf


def test_profile_parallelism_scales_with_row_count(spread):
    profile_df, max_tasks = spread(table_profile)
    assert collect_sorted_rows(profile_df.filter("n_orphans > 0")) == [
        ("order_details", 202, 5, 0, 2)
    ]
    assert max_tasks >= 31


def test_audit_parallelism_scales_with_row_count(spread):
    audit_df, max_tasks = spread(stored.integrity_audit)
    assert collect_sorted_rows(audit_df.filter("n_rows > 0")) == [
        ("order_details", "foreign_key", "order_id", 2)
    ]
    assert max_tasks >= 31


def test_repair_parallelism_scales_with_row_count(spread):
    outcomes_df, max_tasks = spread(repair_database)
    assert collect_sorted_rows(outcomes_df.filter("outcome <> 'kept'"), "row_key") == [
        ("201",),
        ("202",),
    ]
    assert max_tasks >= 31


def test_rollup_parallelism_scales_with_row_count_and_shared_orders_count_once(spread):
    rollup_df, max_tasks = spread(publisher_sales_rollup)
    all_time_totals = collect_sorted_rows(
        rollup_df.filter("sale_year IS NULL"), "publisher", "orders_count", "units"
    )
    assert all_time_totals == [(None, 100, 200), ("A", 100, 100), ("B", 100, 100)]
    assert max_tasks >= 31


def test_foreign_key_check_parallelism_scales_with_row_count(spread):
    violations_df, max_tasks = spread(stored.check_foreign_key)
    assert collect_sorted_rows(violations_df) == [
        ("order_details", "order_id", "book_orders", "101", 2)
    ]
    assert max_tasks >= 31
