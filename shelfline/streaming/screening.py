"""Streaming jobs that validate and deduplicate incoming rows, routing rejects to separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfline.jobs.admission import unseen
from shelfline.operators.frames import union_all
from shelfline.operators.joins import filter_by_id_ranges, filter_by_keys
from shelfline.shop import IMPORT_ROWS, ONE_REVIEW_PER_BOOK, REVIEWS
from shelfline.sources.database import Append, Write, open_for_write, get_stored_specs
from shelfline.sources.feeds import (
    is_parseable,
    is_valid_record,
    parse_records,
    filter_rows_for_tables,
)
from shelfline.sources.scratch import ScratchSpace
from shelfline.streaming.runner import LandingZone, TableLayout, run_stream

_REVIEW_KEY_COLUMNS = list(ONE_REVIEW_PER_BOOK.columns)


def stream_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse and validate incoming import rows exactly once, even if they are redelivered or arrive late.

    Valid rows go to ``staged_<table>`` and invalid rows, with their raw text, to ``staging_quarantine``.
    Uniqueness and foreign keys aren't checked. Returns row counts per table name and outcome.
    """
    db = open_for_write(spark, source, output)
    landing = LandingZone(spark, source)
    staging_tables = {spec: f"staged_{spec.name}" for spec in get_stored_specs(db)}
    for spec, name in staging_tables.items():
        db.declare(
            name,
            f"row_id bigint, batch_id bigint, received_at timestamp_ntz, {spec.ddl}",
        )
    db.declare("staging_quarantine", f"{IMPORT_ROWS.ddl}, outcome string")

    def process_batch(batch_df: DataFrame, scratch: ScratchSpace) -> dict[str, Write]:
        new_rows = unseen(batch_df, db, "staging_log", "row_id").distinct()
        records = scratch.table(
            parse_records(new_rows, list(staging_tables)), "table_name"
        )
        valid_df = records.filter(is_valid_record())
        outcome = when(is_parseable(), "unsound").otherwise(col("fault"))
        rejected_df = records.filter(~is_valid_record()).select(
            *IMPORT_ROWS.column_names, outcome.alias("outcome")
        )
        return {
            **{
                name: Append(
                    filter_rows_for_tables(valid_df, spec).select(
                        "row_id", "batch_id", "received_at", *spec.column_names
                    )
                )
                for spec, name in staging_tables.items()
            },
            "staging_quarantine": Append(rejected_df),
            "staging_log": Append(records.select("row_id")),
        }

    layouts = dict.fromkeys(
        [*staging_tables.values(), "staging_quarantine", "staging_log"],
        TableLayout("row_id"),
    )
    run_stream(
        db,
        "staging",
        landing,
        landing.arriving(IMPORT_ROWS),
        process_batch,
        interval,
        layouts,
    )
    staged_dfs = [
        db[name].selectExpr(
            f"'{spec.name}' AS table_name", "'sound' AS outcome", "received_at"
        )
        for spec, name in staging_tables.items()
    ]
    return (
        union_all(
            [
                *staged_dfs,
                db["staging_quarantine"].select("table_name", "outcome", "received_at"),
            ]
        )
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("n_rows"), F.max("received_at").alias("last_received_at"))
    )


def stream_duplicate_reviews(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate reviews into ``first_reviews``, keeping the lowest ID per customer and book in any arrival order.

    Duplicates, including stored reviews superseded by a lower ID, go to ``repeated_reviews``. Each batch looks up
    existing reviews in ``first_review_ids``, an index by customer of the IDs retained so far. Returns the
    deduplicated reviews with their ``n_duplicates``.
    """
    db = open_for_write(spark, source, output)
    landing = LandingZone(spark, source)
    db.declare("first_reviews", REVIEWS.ddl)
    db.declare("first_review_ids", "customer_id bigint, book_id bigint, id bigint")
    db.declare("repeated_reviews", REVIEWS.ddl)

    def process_batch(reviews: DataFrame, scratch: ScratchSpace) -> dict[str, Write]:
        pruned_index = filter_by_id_ranges(
            db["first_review_ids"], "customer_id", reviews.select("customer_id")
        )
        index_updates = scratch.table(
            _min_id_per_key(reviews, "challenger")
            .join(
                _min_id_per_key(
                    filter_by_keys(pruned_index, reviews, _REVIEW_KEY_COLUMNS), "holder"
                ),
                _REVIEW_KEY_COLUMNS,
                "left",
            )
            .filter("holder IS NULL OR challenger < holder")
        )
        new_ids = index_updates.selectExpr("challenger AS id")
        superseded_ids = index_updates.selectExpr("holder AS id").dropna()
        buckets = db.buckets_of("first_reviews", "id", new_ids.union(superseded_ids))
        deduplicated_df = buckets.rows.join(superseded_ids, "id", "left_anti").union(
            reviews.join(new_ids, "id", "left_semi")
        )
        duplicates_df = buckets.rows.join(superseded_ids, "id", "left_semi").union(
            reviews.join(new_ids, "id", "left_anti")
        )
        return {
            "first_reviews": buckets.replaced_by(deduplicated_df),
            "first_review_ids": Append(
                index_updates.selectExpr(*_REVIEW_KEY_COLUMNS, "challenger AS id")
            ),
            "repeated_reviews": Append(duplicates_df),
        }

    layouts = {
        "first_review_ids": TableLayout("customer_id", _min_id_per_key),
        "repeated_reviews": TableLayout("id"),
    }
    run_stream(
        db,
        "first_reviews",
        landing,
        landing.arriving(REVIEWS),
        process_batch,
        interval,
        layouts,
    )
    duplicate_counts = (
        db["repeated_reviews"]
        .groupBy(_REVIEW_KEY_COLUMNS)
        .agg(count("*").alias("n_duplicates"))
    )
    first_reviews = db["first_reviews"].select(
        *_REVIEW_KEY_COLUMNS, "id", "rating", "review_date"
    )
    return first_reviews.join(duplicate_counts, _REVIEW_KEY_COLUMNS, "left").fillna(
        0, ["n_duplicates"]
    )


def _min_id_per_key(reviews: DataFrame, name: str = "id") -> DataFrame:
    return reviews.groupBy(_REVIEW_KEY_COLUMNS).agg(F.min("id").alias(name))
