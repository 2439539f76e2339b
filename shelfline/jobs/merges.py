"""Jobs that merge a feed into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, zeroifnull

from shelfline.jobs.admission import should_skip_run, unseen
from shelfline.operators.changes import merge_records
from shelfline.operators.constraints import find_duplicate_keys
from shelfline.operators.frames import last_per_key, union_all
from shelfline.operators.joins import attach, filter_by_keys
from shelfline.operators.stock import downcast_stock
from shelfline.shop import EDITIONS, IMPORT_ROWS
from shelfline.sources.database import Append, Database, Replace, Write, open_for_write
from shelfline.sources.feeds import (
    is_valid_record,
    parse_distinct_records,
    select_requests,
)
from shelfline.sources.scratch import ScratchSpace

_BOOK_UPDATES_LOG = "book_updates_log"


def upsert_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid import row for each customer id.

    An update sets the listed columns and leaves omitted ones unchanged. Invalid rows are written to
    ``customer_upsert_quarantine``. Returns every customer as ``inserted``, ``updated`` or ``kept``.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        records = scratch.table(
            parse_distinct_records(db["import_rows"], db.spec("shop_customers"))
        )
        existing = db["shop_customers"]
        valid = records.filter(is_valid_record()).select(
            "received_at", "row_id", "listed", *existing.columns
        )
        latest = last_per_key(valid, ["id"], ["received_at", "row_id"])
        customers = merge_records(existing, latest, ["id"], insert=True).selectExpr(
            *existing.columns,
            "CASE WHEN NOT was_stored THEN 'inserted' WHEN row_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome",
        )
        invalid = records.filter(~is_valid_record()).selectExpr(
            *IMPORT_ROWS.column_names, "fault AS outcome", "bad_column"
        )
        db.commit(
            {
                "shop_customers": Replace(customers, notes=["outcome"]),
                "customer_upsert_quarantine": Replace(invalid),
            }
        )
    return db.with_notes("shop_customers")


def update_from_join(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update existing editions from valid import rows, joining on edition and book.

    An edition with multiple matching rows is left unchanged, and those rows go to ``ambiguous_edition_updates``.
    Nothing is inserted. Returns every edition as ``updated``, ``ambiguous`` or ``unmatched``.
    """
    db = open_for_write(spark, source, output)
    join_keys = list(EDITIONS.primary_key)
    with ScratchSpace(spark) as scratch:
        existing = db["book_editions"]
        updates = scratch.table(
            parse_distinct_records(db["import_rows"], db.spec("book_editions")).filter(
                is_valid_record()
            )
        )
        duplicate_keys = find_duplicate_keys(updates, join_keys).selectExpr(
            *join_keys, "'ambiguous' AS outcome"
        )
        unique_updates = attach(updates, duplicate_keys, join_keys, "left_anti")
        merge_source = union_all(
            [
                unique_updates.selectExpr(
                    "listed", *existing.columns, "'updated' AS outcome"
                ),
                duplicate_keys,
            ]
        )
        editions = (
            merge_records(existing, merge_source, join_keys)
            .select(*existing.columns, "outcome")
            .fillna({"outcome": "unmatched"})
        )
        ambiguous = attach(
            updates,
            duplicate_keys.join(existing, join_keys, "left_semi"),
            join_keys,
            "left_semi",
        )
        db.commit(
            {
                "book_editions": Replace(editions, notes=["outcome"]),
                "ambiguous_edition_updates": Replace(
                    ambiguous.select(*IMPORT_ROWS.column_names, *join_keys)
                ),
            }
        )
    return db.with_notes("book_editions")


def apply_book_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply ``update_book`` requests, taking the latest price by event time and summing the stock deltas.

    Requests for unknown books go to ``unmatched_book_updates``, and ``book_updates_log`` prevents any
    request from being applied twice. Returns every book with the ``n_requests`` applied to it so far.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        requests = select_requests(
            db["change_requests"],
            ["update_book"],
            "changed_at",
            "book_id",
            "price",
            "stock_delta",
        )
        requests = scratch.table(unseen(requests, db, _BOOK_UPDATES_LOG, "change_id"))
        if not should_skip_run(requests, db, _BOOK_UPDATES_LOG):
            db.commit(_plan_book_updates(db, requests, scratch))
    applied_counts = (
        db[_BOOK_UPDATES_LOG]
        .filter("applied")
        .groupBy(col("book_id").alias("id"))
        .count()
    )
    books = db["books"].join(applied_counts, "id", "left")
    return books.selectExpr(
        "id",
        "title",
        "price",
        "bigint(stock) AS stock",
        "coalesce(count, 0) AS n_requests",
    )


def _plan_book_updates(
    db: Database, requests: DataFrame, scratch: ScratchSpace
) -> dict[str, Write]:
    existing = db["books"]
    matched_books = filter_by_keys(
        existing.selectExpr("id AS book_id", "true AS applied"), requests, ["book_id"]
    )
    flagged_requests = requests.join(matched_books, "book_id", "left")
    db.declare(_BOOK_UPDATES_LOG, flagged_requests.drop("stock_delta").schema)
    price_history = filter_by_keys(
        db[_BOOK_UPDATES_LOG].filter("applied AND price IS NOT NULL"),
        requests,
        ["book_id"],
    )
    # If a previously applied request is still the latest, the current price stays unchanged.
    net_changes = (
        union_all(
            [flagged_requests.withColumn("new_price", col("price")), price_history]
        )
        .groupBy(col("book_id").alias("id"))
        .agg(
            expr(
                "max_by(new_price, struct(changed_at, change_id)) FILTER (WHERE price IS NOT NULL) AS new_price"
            ),
            F.sum("stock_delta").alias("stock_delta"),
        )
    )
    books = existing.join(scratch.table(net_changes), "id", "left").withColumns(
        {
            "price": coalesce("new_price", "price"),
            "stock": col("stock") + zeroifnull("stock_delta"),
        }
    )
    return {
        "books": Replace(downcast_stock(books.select(existing.columns))),
        "unmatched_book_updates": Append(
            flagged_requests.filter("applied IS NULL").select(requests.columns)
        ),
        _BOOK_UPDATES_LOG: Append(flagged_requests.drop("stock_delta")),
    }
