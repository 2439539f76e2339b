"""Tests that streaming results are independent of arrival order, interruptions and restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfline import Database
from shelfline.jobs import intake
from shelfline.streaming import orders, runner, screening, summaries
from tests.support import make_import_row, collect_sorted_rows, write_rows

STREAMS = [
    (summaries.stream_daily_sales, ["order_details"]),
    (summaries.stream_payment_summary, ["payments"]),
    (summaries.stream_stock_levels, ["order_details"]),
    (orders.stream_unpaid_orders, ["book_orders", "payments"]),
    (orders.stream_order_status_merge, ["change_requests"]),
    (screening.stream_import, ["import_rows"]),
    (screening.stream_duplicate_reviews, ["reviews"]),
]


def test_late_arriving_lower_id_replaces_retained_review(spark, shop, output):
    input_dir = shop(reviews=[{"id": 5, "review_text": "early"}, {"id": 6}])
    screening.stream_duplicate_reviews(spark, input_dir, output)
    write_rows(
        Path(input_dir) / "reviews.parquet" / "late.parquet",
        "reviews",
        [{"id": 2}, {"id": 3}],
    )
    assert collect_sorted_rows(
        screening.stream_duplicate_reviews(spark, input_dir, output),
        "id",
        "n_duplicates",
    ) == [(2, 3)]
    duplicates_df = Database(spark, output)["repeated_reviews"]
    assert collect_sorted_rows(duplicates_df, "id", "review_text") == [
        (3, None),
        (5, "early"),
        (6, None),
    ]


def test_redelivered_unmatched_request_is_quarantined_once(spark, shop, output):
    requests = [
        {"op": "update_order", "order_id": order_id, "status": "Lost"}
        for order_id in (1, 9, None)
    ]
    input_dir = shop(book_orders=[{}], change_requests=requests)
    orders.stream_order_status_merge(spark, input_dir, output)
    write_rows(
        Path(input_dir) / "change_requests.parquet" / "again.parquet",
        "change_requests",
        requests,
    )
    assert collect_sorted_rows(
        orders.stream_order_status_merge(spark, input_dir, output), "id", "status"
    ) == [(1, "Lost")]
    assert collect_sorted_rows(
        Database(spark, output)["unmatched_status_changes"], "order_id"
    ) == [(None,), (9,)]


def test_compaction_merges_only_newest_table_directories(
    spark, shop, output, monkeypatch
):
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(runner, "FOLDERS_PER_MERGE", 2)
    input_dir = shop(
        books=[{"stock": 20}, {"stock": 20}], order_details=[{"book_id": 2}]
    )
    for detail_id in range(2, 10):
        write_rows(
            Path(input_dir) / "order_details.parquet" / f"{detail_id}.parquet",
            "order_details",
            [{"id": detail_id}],
        )
    assert collect_sorted_rows(
        summaries.stream_stock_levels(spark, input_dir, output), "book_id", "stock"
    ) == [(1, 12), (2, 19)]
    table_paths = Database(spark, output).paths("stock_totals")
    assert [path.partition("-merged-")[2] for path in table_paths] == ["2", "2", ""]
    assert [spark.read.parquet(path).count() for path in table_paths] == [2, 1, 1]


@pytest.mark.parametrize(
    ("job", "streamed", "looked_up"),
    [
        (
            summaries.stream_daily_sales,
            ["order_details", "book_orders"],
            ["live_daily_sales_orders", "book_orders"],
        ),
        (
            summaries.stream_stock_levels,
            ["order_details"],
            ["opening_stock", "stock_totals"],
        ),
        (
            orders.stream_unpaid_orders,
            ["book_orders", "payments"],
            ["paid_orders", "live_unpaid_orders"],
        ),
        (screening.stream_import, ["import_rows"], ["staging_log"]),
        (
            screening.stream_duplicate_reviews,
            ["reviews"],
            ["first_review_ids", "first_reviews"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_micro_batch_does_not_read_or_rewrite_unrelated_key_ranges(
    spark, shop, output, job, streamed, looked_up
):
    def make_table_rows(start_id):
        return {
            "books": [{"id": start_id}],
            "book_orders": [{"id": start_id}, {"id": start_id + 1}],
            "order_details": [
                {"id": start_id, "order_id": start_id, "book_id": start_id}
            ],
            "payments": [{"id": start_id, "order_id": start_id}],
            "reviews": [{"id": start_id, "customer_id": start_id}],
            "import_rows": [{"row_id": start_id}],
        }

    input_dir = shop(**make_table_rows(1))
    job(spark, input_dir, output)
    db_before = Database(spark, output)
    # Corrupt the Parquet data pages but keep the footers, so existing files can be pruned but not read.
    for file in (
        Path(uri.removeprefix("file:"))
        for table in looked_up
        for uri in db_before[table].inputFiles()
    ):
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(b"PAR1" + b"\xff" * (len(content) - len(footer) - 4) + footer)
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    for table in streamed:
        write_rows(
            Path(input_dir) / f"{table}.parquet" / "far.parquet",
            table,
            make_table_rows(10**9)[table],
        )

    job(spark, input_dir, output)
    db_after = Database(spark, output)
    assert db_after.version == db_before.version + 1
    assert all(
        set(db_before.paths(table)) <= set(db_after.paths(table)) for table in looked_up
    )


def test_stream_rejects_source_table_with_committed_changes(spark, shop, output):
    import_rows = [make_import_row("payments", None, "2,1,1,Cash,,50")]
    input_dir = shop(
        books=[{}],
        book_orders=[{}],
        order_details=[{}],
        payments=[{}],
        import_rows=import_rows,
    )
    intake.payment_intake(spark, input_dir, output)
    with pytest.raises(ValueError, match="committed changes to payments"):
        summaries.stream_payment_summary(spark, output)
    assert collect_sorted_rows(
        summaries.stream_daily_sales(spark, output), "orders_count"
    ) == [(1,)]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, shop, output
):
    input_dir = shop(payments=[{"payment_amount": 5}])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Database(spark, output).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            summaries.stream_payment_summary,
            spark,
            input_dir,
            output,
            interval="200 milliseconds",
        )
        try:
            wait_for_version(1)
            staging_path = Path(input_dir) / "payments.parquet" / "_arriving"
            write_rows(staging_path, "payments", [{"id": 2, "payment_amount": -2}])
            staging_path.rename(staging_path.with_name("second.parquet"))
            wait_for_version(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        future.result(), "number_of_payments", "total_amount"
    ) == [(2, 3)]


def test_missing_landing_directory_raises_file_not_found(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        summaries.stream_payment_summary(spark, str(tmp_path), output)
