"""Jobs that delete or re-key rows while enforcing foreign keys and the rule that reviews cannot be updated.

Cascading changes to a review's ``book_id`` are not direct updates, so they are exempt from that rule.
A run with no pending work commits nothing and returns the previous run's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfline.jobs.admission import should_skip_run, unseen
from shelfline.operators.constraints import (
    find_missing_parent_keys,
    raise_on_violations,
    find_duplicate_keys,
)
from shelfline.operators.frames import first_per_key
from shelfline.operators.joins import filter_by_keys
from shelfline.operators.referential import (
    validate_book_deletes,
    validate_book_rekeys,
    remap_ids,
)
from shelfline.shop import DEFAULT_BOOK_ID, REVIEW_BOOK_FK
from shelfline.sources.database import Append, Database, Replace, Write, open_for_write
from shelfline.sources.feeds import select_requests
from shelfline.sources.scratch import ScratchSpace

_MOVED_REVIEW_COLUMNS = ["id", "customer_id", "rating", "old_book_id", "book_id"]


def purge_out_of_stock_books(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete books with a stock of exactly 0 where constraints allow; reassign their reviews to the default book.

    Deleted books are recorded in ``purged_books``. Returns them with outcome ``deleted`` and a
    ``reviews_moved`` count, plus every remaining book with outcome ``kept`` or ``blocked``.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        candidates = scratch.table(
            db["books"].filter("stock = 0").select("id", "title", "stock")
        )
        deletable = validate_book_deletes(db, candidates.select("id")).filter(
            "refusal IS NULL"
        )
        deleted = scratch.table(
            candidates.join(
                deletable.selectExpr("id", "n_reviews AS reviews_moved"), "id"
            )
        )
        if not should_skip_run(deleted, db, "purged_books"):
            db.commit(
                {**plan_book_deletion(db, deleted), "purged_books": Append(deleted)}
            )
    remaining = db["books"].selectExpr(
        "id", "title", "stock", "IF(stock = 0, 'blocked', 'kept') AS outcome"
    )
    purged = db["purged_books"].withColumn("outcome", lit("deleted"))
    return remaining.withColumn("reviews_moved", lit(0)).unionByName(purged)


def on_delete_set_default(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply ``delete_book`` requests and reassign the deleted books' reviews to the default book.

    Rejected requests are written to ``refused_book_deletes``. Returns every review with its old and new book id.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        requests = select_requests(
            db["change_requests"], ["delete_book"], "changed_at", "book_id"
        )
        requests = scratch.table(unseen(requests, db, "book_deletes_log", "change_id"))
        if not should_skip_run(requests, db, "book_deletes_log"):
            target_ids = scratch.table(requests.selectExpr("book_id AS id").distinct())
            validated = scratch.table(validate_book_deletes(db, target_ids))
            rejected = requests.join(
                validated.filter("refusal IS NOT NULL"), expr("book_id <=> id")
            )
            staged = db.stage(
                {
                    **plan_book_deletion(db, validated.filter("refusal IS NULL")),
                    "refused_book_deletes": Append(
                        rejected.select(*requests.columns, "refusal")
                    ),
                    "book_deletes_log": Append(requests.select("change_id")),
                }
            )
            raise_on_violations(
                _find_missing_books(staged).subtract(_find_missing_books(db)),
                "reviews would lose their book",
            )
            db.publish(staged, db.signed_by("book_deletes"))
    return (
        db.as_left_by("book_deletes")
        .with_notes("reviews")
        .select(_MOVED_REVIEW_COLUMNS)
    )


def on_update_cascade(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the earliest ``rekey_book`` request for each existing book and cascade the new id to its reviews.

    All id changes are applied simultaneously, so chains are not resolved transitively. A request is rejected
    and written to ``refused_book_moves`` if the new id is already in use, another request targets the same id,
    or another table references the book. Returns every review with its old and new book id.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        requests = select_requests(
            db["change_requests"],
            ["rekey_book"],
            "changed_at",
            "book_id",
            "new_book_id",
        )
        requests = scratch.table(unseen(requests, db, "book_moves_log", "change_id"))
        if not should_skip_run(requests, db, "book_moves_log"):
            rekeys = requests.dropna().withColumnsRenamed(
                {"book_id": "id", "new_book_id": "new_id"}
            )
            existing_ids = filter_by_keys(db["books"].select("id"), rekeys, ["id"])
            earliest = scratch.table(
                first_per_key(rekeys, ["id"], ["changed_at", "change_id"]).join(
                    existing_ids, "id"
                )
            )
            validated = scratch.table(validate_book_rekeys(db, earliest))
            id_mapping = validated.filter("refusal IS NULL")
            staged = db.stage(
                {
                    "books": Replace(
                        remap_ids(db["books"], "id", id_mapping), notes=["old_id"]
                    ),
                    "reviews": Replace(
                        remap_ids(db["reviews"], "book_id", id_mapping),
                        notes=["old_book_id"],
                    ),
                    "refused_book_moves": Append(
                        validated.filter("refusal IS NOT NULL")
                    ),
                    "book_moves_log": Append(requests.select("change_id")),
                }
            )
            raise_on_violations(
                find_duplicate_keys(staged["books"], ["id"]), "book ids would repeat"
            )
            db.publish(staged, db.signed_by("book_moves"))
    return (
        db.as_left_by("book_moves").with_notes("reviews").select(_MOVED_REVIEW_COLUMNS)
    )


def reject_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Process review change requests, applying deletes and rejecting all updates, including no-op updates.

    Each request is evaluated independently. Rejected requests are written to ``rejected_review_updates``.
    Returns every request with outcome ``deleted``, ``rejected`` or ``no_match``.
    """
    db = open_for_write(spark, source, output)
    outcome_sql = "CASE WHEN NOT stored THEN 'no_match' WHEN op = 'update_review' THEN 'rejected' ELSE 'deleted' END"
    with ScratchSpace(spark) as scratch:
        requests = select_requests(
            db["change_requests"],
            ["update_review", "delete_review"],
            "changed_at",
            "op",
            "review_id",
            "rating",
        )
        requests = scratch.table(
            unseen(requests, db, "review_changes_log", "change_id")
        )
        if not should_skip_run(requests, db, "review_changes_log"):
            reviews = db["reviews"].selectExpr(
                "id AS review_id", "rating AS stored_rating", "true AS stored"
            )
            validated = scratch.table(
                requests.join(
                    filter_by_keys(reviews, requests, ["review_id"]),
                    "review_id",
                    "left",
                )
                .fillna({"stored": False})
                .withColumn("outcome", expr(outcome_sql))
                .drop("stored")
            )
            deleted_ids = (
                validated.filter("outcome = 'deleted'")
                .selectExpr("review_id AS id")
                .distinct()
            )
            log_rows = validated.select(
                "change_id", "op", "review_id", "stored_rating", "outcome"
            )
            db.commit(
                {
                    "reviews": Replace(
                        db["reviews"].join(deleted_ids, "id", "left_anti")
                    ),
                    "rejected_review_updates": Append(
                        validated.filter("outcome = 'rejected'")
                    ),
                    "review_changes_log": Append(log_rows),
                }
            )
    return db["review_changes_log"]


def plan_book_deletion(db: Database, deleted: DataFrame) -> dict[str, Write]:
    """Build the writes that delete the given books by ``id`` and reassign their reviews to the default book."""
    id_mapping = deleted.select("id", lit(DEFAULT_BOOK_ID).alias("new_id"))
    return {
        "books": Replace(db["books"].join(deleted, "id", "left_anti")),
        "reviews": Replace(
            remap_ids(db["reviews"], "book_id", id_mapping), notes=["old_book_id"]
        ),
    }


def _find_missing_books(db: Database) -> DataFrame:
    return find_missing_parent_keys(db["reviews"], REVIEW_BOOK_FK, db["books"])
