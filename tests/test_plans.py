"""Test that physical plans scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from shelfline.jobs.analyses import ANALYSES
from shelfline.operators.joins import attach, with_children
from shelfline.operators.running import add_running_aggregates
from shelfline.plans import catalogue, customers, payments, sales
from shelfline.plans.views import TIME_DEPENDENT_VIEWS, VIEWS
from shelfline.quality import incoming, stored
from shelfline.sources.colocation import bucket_tables_by_order
from tests.support import assert_matches_expected_sql, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Scale the AQE skew join defaults down from hundreds of megabytes to fit the test data.
SMALL_CLUSTER = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
REPORTS = [
    *VIEWS,
    *TIME_DEPENDENT_VIEWS,
    *ANALYSES,
    catalogue.book_scorecard,
    catalogue.restock_list,
    customers.customer_overview,
    customers.customer_cohort_retention,
    payments.order_payment_reconciliation,
    sales.bestsellers_by_genre,
    sales.publisher_sales_rollup,
    incoming.check_unique,
    stored.check_foreign_key,
    stored.restrict_parent_change,
]


@pytest.fixture
def plan_of(spark, small, capsys, monkeypatch):
    # Materializing a result truncates its lineage, which would hide the plan under test.
    monkeypatch.setattr(sales, "materialize", lambda df: df)
    monkeypatch.setattr(stored, "materialize", lambda df: df)

    def explain(report):
        with settings(spark, NO_BROADCAST):
            report(spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_no_forced_broadcast_cross_join_python_udf_or_single_partition(plan_of, report):
    plan = plan_of(report)
    assert not re.search("Broadcast|Cartesian|Python", plan)
    # Scalar subqueries are exempt: their single final task receives only one partial aggregate per input task.
    assert "SinglePartition" not in plan.partition("===== Subqueries")[0]


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (catalogue.review_by_id, "EqualTo(id,1)"),
        (catalogue.low_stock_books, "LessThan(stock,10)"),
        (catalogue.genre_books_under_price, "LessThan(price,20.00)"),
        (sales.recent_orders, "GreaterThanOrEqual(order_date,2025-08-01T12:00)"),
        (customers.small_or_no_orders, "LessThan(total_amount,20)"),
        (incoming.check_unique, "EqualTo(table_name,books)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(plan_of, report, pushed):
    assert pushed in plan_of(report)


def test_daily_sales_prunes_unused_columns(plan_of):
    assert set(
        re.findall("ReadSchema: struct<(.*)>", plan_of(sales.daily_sales_summary))
    ) == {
        "order_id:bigint,subtotal:int",
        "id:bigint,order_date:timestamp_ntz",
    }


def test_bucketed_orders_lines_and_payments_join_without_shuffle(spark, small, plan_of):
    tables = bucket_tables_by_order(spark, small, buckets=4)
    report = payments.order_payment_reconciliation
    assert "Exchange" not in plan_of(lambda spark, _: report(spark, tables))
    assert_matches_expected_sql(report(spark, tables), report, small)


def test_bestsellers_applies_partial_top_n_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(sales.bestsellers_by_genre)


def test_feed_is_scanned_and_parsed_once_for_all_tables(plan_of):
    plan = plan_of(incoming.check_not_null)
    assert plan.count("ReadSchema") == plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "operate",
    [
        lambda df, keys_df: attach(df, df.groupBy("key").count(), ["key"]),
        lambda df, keys_df: with_children(keys_df, df, "key", keep_orphans=True),
        lambda df, keys_df: add_running_aggregates(
            df, ["key"], expr("id div 1000"), ["id"], {"total": ("sum", "id")}
        ),
    ],
    ids=["attach", "with_children", "running"],
)
def test_skewed_key_is_distributed_across_partitions(spark, operate):
    ids_df = spark.range(0, 120_000, 1, 16)
    skewed_df = ids_df.selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text"
    )
    with settings(spark, SMALL_CLUSTER):
        result_df = operate(
            skewed_df, spark.range(0, 120_000, 2).selectExpr("id AS key")
        )
        partition_ids = result_df.withColumn("task", spark_partition_id()).toArrow()[
            "task"
        ]
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < len(partition_ids) / 10
    )


def test_backorders_distributes_one_hour_order_spike_across_partitions(spark):
    ids_df = spark.range(0, 120_000, 1, 16)
    order_date_expr = "timestampadd(SECOND, IF(id % 3 = 0, id % 3600, id * 60), TIMESTAMP_NTZ '2025-01-01') AS order_date"
    tables = {
        "book_orders": ids_df.selectExpr("id", "'Pending' AS status", order_date_expr),
        "order_details": ids_df.selectExpr(
            "id AS order_id", "IF(id % 3 = 0, 0, id % 5000) AS book_id", "1 AS quantity"
        ),
        "books": spark.range(5000).selectExpr("id", "0 AS stock"),
    }
    with settings(spark, SMALL_CLUSTER):
        partition_ids = (
            sales.backorders(spark, tables)
            .withColumn("task", spark_partition_id())
            .toArrow()["task"]
        )
    assert (
        len(partition_ids) == 120_000
        and max(partition_ids.value_counts().field("counts").to_pylist())
        < len(partition_ids) / 10
    )
