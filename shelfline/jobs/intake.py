"""Jobs that insert rows from the import feed, enforcing the shop's constraints.

Each job commits the valid rows, ``<job>_quarantine`` (raw text and reason for each rejected row) and
``<job>_log`` (every row's outcome) in a single version. Valid rows are appended as new files; existing rows
aren't rewritten. A run with no new rows commits nothing and returns the previous run's result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, when

from shelfline.jobs.admission import IncrementalImport, with_generated_key
from shelfline.jobs.migrations import upgrade
from shelfline.operators.changes import apply_assignments, without
from shelfline.operators.constraints import find_later_duplicates
from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach, filter_by_keys
from shelfline.operators.stock import deduct_ordered_stock, downcast_stock
from shelfline.shop import (
    DEFAULT_LOYALTY_POINTS,
    IMPORT_ROWS,
    ONE_REVIEW_PER_BOOK,
    ORDER_LINES,
    PAYMENT_METHODS,
    PROMOTION_KEY,
    STORED_TABLES,
    payment_method_rule,
)
from shelfline.sources.database import Append, Replace, open_for_write
from shelfline.sources.feeds import (
    is_parseable,
    parse_distinct_records,
    filter_rows_for_tables,
)
from shelfline.sources.scratch import ScratchSpace

_OUTCOME_EXPR = "coalesce(refusal, 'loaded') AS outcome"
_BRIEF_OUTCOME_EXPR = (
    "IF(fault IS NULL, coalesce(refusal, 'accepted'), 'invalid') AS outcome"
)


def conform_schema(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "book_orders",
) -> DataFrame:
    """Cast the import rows for ``table`` to its column types, without enforcing other constraints.

    Writes parsed rows to ``<table>_typed`` and rejected rows, with their raw text, to ``<table>_rejects``.
    Returns the union of both: ``outcome`` is ``readable``, ``malformed``, or ``mistyped`` with the ``bad_column``.
    """
    db = open_for_write(spark, source, output)
    spec = db.spec(table)
    with ScratchSpace(spark) as scratch:
        records = scratch.table(parse_distinct_records(db["import_rows"], spec))
        typed = records.filter(is_parseable()).select("row_id", *spec.column_names)
        rejects = records.filter(~is_parseable()).selectExpr(
            *IMPORT_ROWS.column_names, "fault AS outcome", "bad_column"
        )
        db.commit(
            {f"{table}_typed": Replace(typed), f"{table}_rejects": Replace(rejects)}
        )
    parsed = db[f"{table}_typed"].withColumn("outcome", lit("readable"))
    return union_all(
        [db[f"{table}_rejects"].select("row_id", "outcome", "bad_column"), parsed]
    )


def import_with_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import rows into all ten tables, accepting or rejecting each row individually under the declared constraints.

    Returns every row's ``outcome``, in order of precedence: ``malformed``, ``mistyped``, ``not_null``,
    ``length``, ``check``, ``primary_key``, ``unique``, ``foreign_key`` or ``loaded``.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        run = IncrementalImport(
            db, "import", [spec.name for spec in STORED_TABLES], scratch, all_rows=True
        )
        if run.has_work():
            run.publish(run.judge().selectExpr("*", _OUTCOME_EXPR))
    return db[run.log]


def import_after_upgrade(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Permanently upgrade the review and promotion schemas, then import rows into both tables.

    The import reopens the database and reads the upgraded constraints from it. Returns the stored values of the
    two added columns and each row's ``outcome``, in order of precedence: ``unreadable``, ``not_null``,
    ``length``, ``check``, ``primary_key``, ``foreign_key`` or ``inserted``.
    """
    upgraded_db = open_for_write(spark, source, output)
    upgrade(upgraded_db)
    db = open_for_write(spark, source, upgraded_db.folder.uri)
    with ScratchSpace(spark) as scratch:
        run = IncrementalImport(
            db, "upgraded_import", ["reviews", "book_promotions"], scratch, feed=feed
        )
        if run.has_work():
            outcome = when(
                is_parseable(), coalesce("refusal", lit("inserted"))
            ).otherwise("unreadable")
            key = expr(f"IF(refusal IS NULL, coalesce(id, {PROMOTION_KEY}), NULL)")
            validated, is_valid_promotion = (
                scratch.table(run.judge()),
                "table_name = 'book_promotions' AND refusal IS NULL",
            )
            promotions = with_generated_key(
                db,
                db.spec("book_promotions"),
                validated.filter(is_valid_promotion),
                scratch,
            )
            validated = without(validated, is_valid_promotion).unionByName(promotions)
            run.publish(
                validated.withColumns({"outcome": outcome, "key": key}),
                ["table_name", "key"],
            )
    columns_by_table = {
        "book_promotions": (PROMOTION_KEY, PROMOTION_KEY),
        "reviews": ("id", "review_date"),
    }
    stored_values = union_all(
        db[table].selectExpr(f"'{table}' AS table_name", f"{key} AS key", added_column)
        for table, (key, added_column) in columns_by_table.items()
    )
    enriched_log = db[run.log].join(
        filter_by_keys(stored_values, db[run.log], ["table_name", "key"]),
        ["table_name", "key"],
        "left",
    )
    return enriched_log.select(
        "row_id", "table_name", "outcome", PROMOTION_KEY, "review_date"
    )


def insert_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new books atomically per batch: one invalid row rejects the whole batch.

    Rows of a rejected batch that arrive in a later delivery are also rejected. Rows committed before the invalid
    row arrived are not rolled back. Returns the full catalogue, with the ``batch_id`` of each new book.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        run = IncrementalImport(db, "book_intake", ["books"], scratch)
        if run.has_work():
            validated = run.judge()
            rejected_batches = validated.filter("refusal IS NOT NULL").select(
                "batch_id"
            )
            if run.quarantine in db:
                rejected_batches = rejected_batches.union(
                    filter_by_keys(
                        db[run.quarantine].select("batch_id"), run.records, ["batch_id"]
                    )
                )
            rejected_batches = rejected_batches.selectExpr(
                "batch_id", "'batch_refused' AS with_batch"
            ).distinct()
            validated = attach(validated, rejected_batches, ["batch_id"]).withColumn(
                "refusal", coalesce("refusal", "with_batch")
            )
            inserted = validated.filter("refusal IS NULL").select(
                *db["books"].columns, "batch_id"
            )
            run.publish(
                validated.selectExpr("*", _OUTCOME_EXPR),
                writes={"books": Append(inserted, notes=["batch_id"])},
            )
    result_db = run.result()
    return result_db.with_notes("books").select(*result_db["books"].columns, "batch_id")


def review_intake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest new reviews, allowing one per customer and book; among new duplicates, the lowest id is kept.

    Returns each typed row with its ``outcome``: ``invalid``, ``primary_key``, ``foreign_key``,
    ``duplicate`` or ``accepted``.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        run = IncrementalImport(db, "review_intake", ["reviews"], scratch)
        if run.has_work():
            validated = run.judge()
            duplicates = find_later_duplicates(
                validated.filter("refusal IS NULL"),
                ONE_REVIEW_PER_BOOK,
                db["reviews"],
                "id",
            )
            duplicates = scratch.table(
                duplicates.selectExpr("row_id", "'duplicate' AS repeat")
            )
            validated = validated.join(duplicates, "row_id", "left").withColumn(
                "refusal", coalesce("refusal", "repeat")
            )
            run.publish(
                validated.selectExpr("*", _BRIEF_OUTCOME_EXPR), db["reviews"].columns
            )
    return db[run.log]


def payment_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    allowed: Sequence[str] = PAYMENT_METHODS,
) -> DataFrame:
    """Ingest new payments that reference existing orders and books and use an ``allowed`` payment method.

    Returns each typed row with its ``outcome``: ``invalid``, ``primary_key``, ``foreign_key``,
    ``payment_method`` or ``accepted``.
    """
    db = open_for_write(spark, source, output)
    rule = payment_method_rule(allowed)
    with ScratchSpace(spark) as scratch:
        run = IncrementalImport(db, "payment_intake", ["payments"], scratch)
        if run.has_work():
            validated = apply_assignments(
                run.judge(),
                f"refusal IS NULL AND {rule.broken}",
                {"refusal": lit(rule.name)},
            )
            run.publish(
                validated.selectExpr("*", _BRIEF_OUTCOME_EXPR), db["payments"].columns
            )
    return db[run.log]


def customer_onboarding(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    default_points: int = DEFAULT_LOYALTY_POINTS,
) -> DataFrame:
    """Ingest new customers and profiles, filling null loyalty points with ``default_points``.

    Returns each customer who is new, has a new profile, or both.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        run = IncrementalImport(
            db, "customer_onboarding", ["shop_customers", "customer_profiles"], scratch
        )
        if run.has_work():
            needs_default_points = "table_name = 'customer_profiles' AND refusal IS NULL AND loyalty_points IS NULL"
            validated = apply_assignments(
                run.judge(),
                needs_default_points,
                {"loyalty_points": lit(default_points)},
            )
            run.publish(
                validated.selectExpr("*", _OUTCOME_EXPR),
                ["id", "customer_id", "preferred_genre", "loyalty_points"],
            )
    onboarded = (
        db[run.log]
        .filter("outcome = 'loaded'")
        .groupBy(coalesce("id", "customer_id").alias("customer_id"))
        .agg(
            (count("id") > 0).alias("new_customer"),
            (count("customer_id") > 0).alias("new_profile"),
            F.max("preferred_genre").alias("preferred_genre"),
            F.max("loyalty_points").alias("loyalty_points"),
        )
    )
    return (
        db["shop_customers"]
        .selectExpr("id AS customer_id", "name")
        .join(onboarded, "customer_id")
    )


def apply_orders_to_stock(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest new orders and order lines, and deduct the ordered quantities from stock in the same version.

    Insufficient stock never causes a rejection. Returns every book's stock before and after this run, and
    whether it is ``oversold``.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        run = IncrementalImport(
            db, "order_intake", ["book_orders", "order_details"], scratch
        )
        if run.has_work():
            validated = run.judge().selectExpr("*", _OUTCOME_EXPR)
            books = downcast_stock(
                deduct_ordered_stock(
                    db["books"],
                    filter_rows_for_tables(validated, ORDER_LINES).filter(
                        "refusal IS NULL"
                    ),
                )
            )
            run.publish(
                validated,
                writes={"books": Replace(books, notes=["old_stock", "units_ordered"])},
            )
    books = run.result().with_notes("books")
    return books.selectExpr(
        "id AS book_id",
        "old_stock",
        "units_ordered",
        "bigint(stock) AS new_stock",
        "(stock < 0) IS TRUE AS oversold",
    )
