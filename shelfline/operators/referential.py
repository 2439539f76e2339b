"""Referential integrity checks and actions for deletes and primary key updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach, filter_by_keys
from shelfline.shop import DEFAULT_BOOK_ID, get_child_foreign_keys
from shelfline.sources.database import Tables, get_stored_specs


def get_restricting_references(tables: Tables, parent_table: str) -> DataFrame:
    """Return the parent ``id`` and ``child_table`` for each row with a restricting foreign key to ``parent_table``."""
    return union_all(
        tables[child.name]
        .selectExpr(f"{fk.column} AS id", f"'{child.name}' AS child_table")
        .dropna()
        for child, fk in get_child_foreign_keys(parent_table, get_stored_specs(tables))
        if fk.restricts
    )


def find_restricted_ids(
    tables: Tables, parent_table: str, ids_df: DataFrame
) -> DataFrame:
    """Return each ``id`` in a delete batch that a foreign key blocks, once per referencing ``child_table``.

    Reviews are reassigned to the default book, so they block a delete only if it is missing or also being deleted.
    """
    is_default_book = col("id") == DEFAULT_BOOK_ID
    restricted_dfs = [ids_df.limit(0).selectExpr("id", "'' AS child_table")]
    for child, fk in get_child_foreign_keys(parent_table, get_stored_specs(tables)):
        if (
            fk.restricts
            or tables[parent_table]
            .filter(is_default_book)
            .join(ids_df.filter(is_default_book), "id", "left_anti")
            .isEmpty()
        ):
            references_df = tables[child.name].selectExpr(
                f"{fk.column} AS id", f"'{child.name}' AS child_table"
            )
            restricted_dfs.append(references_df.join(ids_df, "id", "left_semi"))
    return union_all(restricted_dfs).distinct()


def validate_book_deletes(tables: Tables, ids_df: DataFrame) -> DataFrame:
    """Validate deletes of distinct book ids, returning ``id``, ``refusal`` (null if allowed) and ``n_reviews``.

    Reviews of a deleted book are reassigned to the default book. The default book therefore can't be deleted,
    and while it is missing, neither can any book with reviews. ``ids_df`` should be materialized, so that
    Spark can broadcast it if it is small, or otherwise split skewed partitions.
    """
    flags_df = union_all(
        [
            tables["books"].selectExpr("id", "true AS stored"),
            tables["reviews"].selectExpr("book_id AS id", "true AS review"),
            get_restricting_references(tables, "books").selectExpr(
                "id", "true AS blocked"
            ),
        ]
    )
    default_book_exists = (
        tables["books"]
        .filter(col("id") == DEFAULT_BOOK_ID)
        .agg(count("*") > 0)
        .scalar()
    )
    rejection_reason = (
        when(isnull("stored"), "no_match")
        .when(col("blocked"), "blocked")
        .when(col("id") == DEFAULT_BOOK_ID, "default_book")
        .when((col("n_reviews") > 0) & ~default_book_exists, "no_default_book")
    )
    return (
        union_all([ids_df, flags_df.join(ids_df, "id", "left_semi")])
        .groupBy("id")
        .agg(
            F.max("stored").alias("stored"),
            F.max("blocked").alias("blocked"),
            count("review").alias("n_reviews"),
        )
        .select("id", rejection_reason.alias("refusal"), "n_reviews")
    )


def validate_book_rekeys(tables: Tables, id_mapping_df: DataFrame) -> DataFrame:
    """Add ``refusal`` (null if allowed) to a mapping from ``id`` to ``new_id`` with one row per stored book.

    Updates are applied simultaneously: a new id must not already exist or be requested by another book.
    """
    new_id_counts_df = id_mapping_df.groupBy("new_id").agg(count("*").alias("claims"))
    existing_ids_df = filter_by_keys(
        tables["books"].selectExpr("id AS new_id", "true AS taken"),
        id_mapping_df,
        ["new_id"],
    )
    new_id_status_df = new_id_counts_df.join(existing_ids_df, "new_id", "left")
    rejection_reason = "CASE WHEN taken THEN 'id_taken' WHEN claims > 1 THEN 'id_contested' WHEN blocked THEN 'blocked' END"
    flagged_df = attach(
        id_mapping_df.join(_find_restricted_books(tables, id_mapping_df), "id", "left"),
        new_id_status_df,
        ["new_id"],
    )
    return flagged_df.selectExpr(
        *id_mapping_df.columns, f"{rejection_reason} AS refusal"
    )


def remap_ids(df: DataFrame, column: str, id_mapping_df: DataFrame) -> DataFrame:
    """Replace ``column`` with ``new_id`` where it matches a mapped ``id``, keeping the original as ``old_<column>``."""
    lookup_df = id_mapping_df.selectExpr(f"id AS {column}", "new_id AS _target")
    select_exprs = [
        f"coalesce(_target, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return df.join(lookup_df, column, "left").selectExpr(
        *select_exprs, f"{column} AS old_{column}"
    )


def _find_restricted_books(tables: Tables, ids_df: DataFrame) -> DataFrame:
    return (
        filter_by_keys(get_restricting_references(tables, "books"), ids_df, ["id"])
        .selectExpr("id", "true AS blocked")
        .distinct()
    )
