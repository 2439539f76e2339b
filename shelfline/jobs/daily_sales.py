"""Incrementally maintained daily sales summary, with a refresh cost proportional to the new data.

In addition to ``daily_sales``, the job tracks the ids of processed import rows, the order lines ingested from
them, and pending lines (stored or imported) whose order has not arrived yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfline.jobs.admission import unseen
from shelfline.operators.frames import first_per_key, union_all
from shelfline.operators.joins import filter_by_id_ranges, filter_by_keys
from shelfline.plans.sales import (
    aggregate_new_sales,
    aggregate_sales_per_order,
    merge_new_sales,
)
from shelfline.shop import ORDER_LINES
from shelfline.sources.database import Append, Database, Replace, open_for_write
from shelfline.sources.feeds import (
    is_valid_record,
    parse_records,
    filter_rows_for_tables,
)
from shelfline.sources.files import fingerprint_files
from shelfline.sources.scratch import ScratchSpace

_SUMMARY = "daily_sales"
_SEEN = "daily_sales_log"
_TAKEN = "daily_sales_lines"
_WAITING = "daily_sales_waiting"
_SOURCE_TABLES = ("order_details", "book_orders")
_ORDER_LINE_SCHEMA = "id bigint, order_id bigint, subtotal int"


def refresh_daily_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``daily_sales`` table as order lines and their orders arrive.

    The table is fully rebuilt from the stored lines on the first run and whenever previously read files change.
    Every run then merges in uncounted lines, both valid import rows and appended lines, once their order
    exists. Each line is attributed to its order's date, and that date is marked as ``refreshed``.
    """
    db = open_for_write(spark, source, output)
    if not _can_update_incrementally(db):
        _rebuild_summary(db)
    with ScratchSpace(spark) as scratch:
        new_rows = unseen(
            filter_rows_for_tables(db["import_rows"], ORDER_LINES), db, _SEEN, "row_id"
        ).distinct()
        records = scratch.table(parse_records(new_rows, [db.spec(ORDER_LINES.name)]))
        if (
            any(
                db.progress[_SUMMARY][table] != db.paths(table)
                for table in _SOURCE_TABLES
            )
            or not records.isEmpty()
        ):
            _apply_increment(db, records, scratch)
    return db[_SUMMARY]


def _can_update_incrementally(db: Database) -> bool:
    """Return whether all changes since the checkpoint are appends that do not conflict with imported lines."""
    checkpoint = db.progress.get(_SUMMARY)
    if not checkpoint or any(
        not set(checkpoint[table]) <= set(db.paths(table)) for table in _SOURCE_TABLES
    ):
        return False
    if checkpoint["files"] != fingerprint_files(
        db.spark, [folder for table in _SOURCE_TABLES for folder in checkpoint[table]]
    ):
        return False
    appended = _read_appended_lines(db)
    imported = filter_by_keys(
        filter_by_id_ranges(db[_TAKEN], "id", appended.select("id")), appended, ["id"]
    )
    return imported.subtract(appended).isEmpty()


def _rebuild_summary(db: Database) -> None:
    lines = db["order_details"]
    empty_lines = _read_order_lines(db, [])
    with ScratchSpace(db.spark) as scratch:
        sales = scratch.table(
            aggregate_sales_per_order(lines, db["book_orders"], keep_unknown=True)
        )
        sales_by_date = sales.dropna(subset="sale_date").groupBy("sale_date")
        summary = sales_by_date.agg(
            count("*").alias("orders_count"), F.sum("sales").alias("total_sales")
        )
        db.commit(
            {
                _SUMMARY: Replace(summary.withColumn("refreshed", lit(False))),
                _WAITING: Replace(
                    sales.filter("sale_date IS NULL").selectExpr(
                        "order_id", "sales AS subtotal"
                    )
                ),
                _SEEN: Replace(empty_lines.selectExpr("id AS row_id")),
                _TAKEN: Replace(empty_lines),
            },
            {_SUMMARY: _build_checkpoint(db)},
        )


def _apply_increment(db: Database, records: DataFrame, scratch: ScratchSpace) -> None:
    valid = records.filter(is_valid_record()).select(
        "row_id", "id", "order_id", "subtotal"
    )
    deduplicated = first_per_key(valid, ["id"], ["row_id"]).drop("row_id")
    existing_ids = db["order_details"].select("id").union(db[_TAKEN].select("id"))
    imported = scratch.table(
        _exclude_existing_lines(deduplicated, existing_ids, records)
    )
    appended = _read_appended_lines(db)
    lines = scratch.table(
        union_all(
            [
                imported,
                _exclude_existing_lines(appended, db[_TAKEN], appended),
                db[_WAITING],
            ]
        ).drop("id")
    )

    # Exclude pending orders from the prior lines, since none of their lines have been counted yet.
    prior_lines = _read_order_lines(db, db.progress[_SUMMARY]["order_details"]).union(
        db[_TAKEN]
    )
    sales = scratch.table(
        aggregate_new_sales(
            lines,
            db["book_orders"],
            prior_lines.join(db[_WAITING], "order_id", "left_anti"),
        )
    )
    pending = (
        lines.join(sales, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("subtotal"))
    )
    db.commit(
        {
            _SUMMARY: Replace(merge_new_sales(db[_SUMMARY], sales)),
            _WAITING: Replace(pending),
            _SEEN: Append(records.select("row_id").sortWithinPartitions("row_id")),
            _TAKEN: Append(imported.sortWithinPartitions("id")),
        },
        {_SUMMARY: _build_checkpoint(db)},
    )


def _exclude_existing_lines(
    lines: DataFrame, existing: DataFrame, materialized: DataFrame
) -> DataFrame:
    """Return the lines whose id is not in ``existing``.

    ``materialized`` contains the ids of ``lines`` and is used to prefilter the large side of the anti join.
    """
    ids = materialized.select("id")
    return lines.join(
        filter_by_keys(
            filter_by_id_ranges(existing.select("id"), "id", ids), ids, ["id"]
        ),
        "id",
        "left_anti",
    )


def _read_appended_lines(db: Database) -> DataFrame:
    processed_folders = db.progress[_SUMMARY]["order_details"]
    return _read_order_lines(
        db,
        [
            folder
            for folder in db.paths("order_details")
            if folder not in processed_folders
        ],
    )


def _read_order_lines(db: Database, folders: Sequence[str]) -> DataFrame:
    return db.spark.read.schema(_ORDER_LINE_SCHEMA).parquet(*folders)


def _build_checkpoint(db: Database) -> dict[str, object]:
    fingerprint = fingerprint_files(
        db.spark, [folder for table in _SOURCE_TABLES for folder in db.paths(table)]
    )
    return {
        "files": fingerprint,
        **{table: db.paths(table) for table in _SOURCE_TABLES},
    }
