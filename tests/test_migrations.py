"""Tests that schema migrations and data repairs persist and remain enforced."""

from __future__ import annotations

from datetime import date

import pytest

from shelfline import Database
from shelfline.jobs import intake, loading, migrations
from shelfline.jobs.repair import repair_database
from shelfline.jobs.statements import delete, insert, update
from shelfline.operators.constraints import ConstraintViolation
from shelfline.quality import incoming, stored
from shelfline.sources.database import Append, Replace
from tests.support import Stopped, make_import_row, collect_sorted_rows, settings


def test_backfilled_key_is_enforced_auto_incremented_and_audited(spark, shop):
    folder = shop(book_promotions=[{}, {}])
    migrations.backfill_primary_key(spark, folder, folder)
    db = Database(spark, folder)
    for value, expected_error in (("NULL", "not_null"), ("2", "primary_key")):
        with pytest.raises(ConstraintViolation, match=expected_error):
            update(db, "book_promotions", "promotion_id = 1", {"promotion_id": value})
        with pytest.raises(ConstraintViolation, match=expected_error):
            insert(db, "book_promotions", spark.sql(f"SELECT {value} AS promotion_id"))
    insert(db, "book_promotions", spark.sql("SELECT 7 AS promotion_id"))
    insert(
        db,
        "book_promotions",
        spark.sql("VALUES (NULL, NULL, NULL, NULL)"),
        positional=True,
    )
    assert collect_sorted_rows(db["book_promotions"], "promotion_id") == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]

    db.commit(
        {
            "book_promotions": Append(
                spark.sql("VALUES (7L), (NULL) AS t (promotion_id)")
            )
        }
    )
    violations_df = stored.integrity_audit(spark, folder).filter(
        "n_rows > 0 AND column_names = 'promotion_id'"
    )
    assert collect_sorted_rows(violations_df, "rule_name", "n_rows") == [
        ("not_null", 1),
        ("primary_key", 2),
    ]


def test_export_preserves_added_columns_and_constraints(spark, shop, tmp_path, output):
    folder = shop(books=[{}], shop_customers=[{}], reviews=[{}])
    export_dir = str(tmp_path / "files")
    db = Database(spark, folder)
    migrations.apply_strict_review_schema(db)
    migrations.add_column(db, "reviews", "verified", "boolean")
    review_sql = "SELECT {} AS id, 9 AS customer_id, 1 AS book_id, repeat('x', {}) AS review_text, 'true' AS verified"
    with pytest.raises(ConstraintViolation, match="length"):
        insert(db, "reviews", spark.sql(review_sql.format(2, 51)))
    insert(db, "reviews", spark.sql(review_sql.format(2, 50)))
    delete(db, "shop_customers", "true")

    loading.export_tables(spark, folder, export_dir)
    loaded_df = loading.bulk_load(
        spark, f"{export_dir}/reviews", output, "reviews", "replace"
    )
    assert collect_sorted_rows(loaded_df, "id", "verified") == [(1, None), (2, True)]
    assert Database(spark, output).spec("reviews") == db.spec("reviews")


def test_imports_are_validated_against_upgraded_schema(spark, shop):
    import_rows = [
        make_import_row("reviews", None, "2,9,1,5,Fine,2023-12-2"),
        make_import_row("reviews", None, f"3,9,1,5,{'x' * 51},"),
        make_import_row("reviews", None, "1,9,1,5,,"),
        make_import_row("reviews", None, "4,9,1,5,"),
        make_import_row("book_promotions", "promotion_id", "1"),
        make_import_row("book_promotions", "promotion_id", ""),
        make_import_row("book_promotions", "promotion_id,book_id", "5,9"),
        make_import_row("book_promotions", "promotion_id,book_id", "6,1"),
        make_import_row("book_promotions", None, "1,,,"),
    ]
    folder = shop(
        books=[{}], reviews=[{}], book_promotions=[{}], import_rows=import_rows
    )
    db = Database(spark, folder)
    db.commit({"reviews": Replace(db["reviews"].drop("review_date"))})
    rejection_reasons = [
        "length",
        "primary_key",
        "unreadable",
        "primary_key",
        "not_null",
        "foreign_key",
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            intake.import_after_upgrade(spark, folder, folder)
        )
    ] == [
        ("inserted", None, date(2023, 12, 2)),
        *((outcome, None, None) for outcome in rejection_reasons),
        ("inserted", 6, None),
        ("inserted", 7, None),
    ]
    assert collect_sorted_rows(
        incoming.check_length(spark, folder), "row_id", "width"
    ) == [(2, 50)]
    assert collect_sorted_rows(
        incoming.check_not_null(spark, folder), "row_id", "column_name"
    ) == [(6, "promotion_id")]


def test_repair_atomically_removes_invalid_rows_and_their_children(
    spark, shop, stop_at_commit
):
    books = [
        ("A", "1", "Gone"),
        ("A", "2", "P"),
        ("A", "3", "P"),
        ("B", "3", "P"),
        ("C", None, "P"),
    ]
    folder = shop(
        publishers=[{"name": "P"}],
        books=[dict(zip(("title", "isbn", "publisher"), book)) for book in books],
        shop_customers=[{}, {"name": "x" * 256}],
        book_orders=[{}, {"customer_id": 2}],
        order_details=[
            {"book_id": 2},
            {"order_id": 2, "book_id": 2},
            {"order_id": 2, "book_id": 9},
        ],
        payments=[{"book_id": 9, "payment_method": "cash"}],
        reviews=[{"book_id": 2, "rating": 11}, {"book_id": 2}, {"book_id": 2}],
        book_promotions=[{}, {"book_id": 3}, {"book_id": 3}],
    )
    stop_at_commit()
    with pytest.raises(Stopped):
        repair_database(spark, folder, folder)
    assert Database(spark, folder)["books"].count() == 5

    assert collect_sorted_rows(
        repair_database(spark, folder, folder).filter("outcome <> 'kept'")
    ) == [
        ("book_orders", "parent_removed", "2", 1),
        ("book_promotions", "parent_removed", "", 2),
        ("books", "duplicate", "3", 1),
        ("books", "duplicate", "4", 1),
        ("books", "foreign_key", "1", 1),
        ("order_details", "foreign_key", "3", 1),
        ("order_details", "parent_removed", "2", 1),
        ("payments", "payment_method", "1", 1),
        ("reviews", "check", "1", 1),
        ("reviews", "duplicate", "3", 1),
        ("shop_customers", "length", "2", 1),
    ]
    db = Database(spark, folder)
    assert collect_sorted_rows(db["books"], "id") == [(2,), (5,)] and db.paths(
        "publishers"
    ) == db.at(0).paths("publishers")
    assert collect_sorted_rows(db["quarantined_shop_customers"], "name") == [
        ("x" * 256,)
    ]


def test_repair_shares_one_parent_scan_across_child_tables(spark, shop, passes_over):
    child_tables = (
        "book_editions",
        "order_details",
        "payments",
        "reviews",
        "book_promotions",
    )
    folder = shop(
        publishers=[{"name": "P"}],
        books=[{"isbn": "1", "publisher": "P"}, {"isbn": "2", "publisher": "Gone"}],
        **dict.fromkeys(child_tables, [{"book_id": 2}]),
    )
    assert ("books", "kept", "", 1) in collect_sorted_rows(
        repair_database(spark, folder)
    )
    # One scan each for the table size, the three keys, the removed rows, the retained rows and the lookup shared by all five child tables.
    assert len(passes_over("/books.parquet/")) == 7
    # One lookup shared by all five child tables, plus the two verification steps.
    assert len(passes_over("/tables/books/")) == 3


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_repair_counts_null_keys_duplicate_ids_and_emptied_tables(
    spark, shop, broadcast_bytes
):
    folder = shop(
        shop_customers=[{}, *[{"id": 2, "name": None}] * 2, {"id": None}],
        book_orders=[{"customer_id": None}, {"customer_id": 9}],
        book_promotions=[
            {},
            {},
            {"customer_id": 1},
            {"customer_id": 2},
            *[{"customer_id": 9, "book_id": 9}] * 2,
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        outcomes = collect_sorted_rows(repair_database(spark, folder))
    assert outcomes == [
        ("book_orders", "foreign_key", "2", 1),
        ("book_orders", "not_null", "1", 1),
        ("book_promotions", "foreign_key", "", 2),
        ("book_promotions", "kept", "", 3),
        # The child row is counted once per duplicate of its parent row.
        ("book_promotions", "parent_removed", "", 2),
        ("shop_customers", "kept", "", 1),
        ("shop_customers", "not_null", "", 1),
        ("shop_customers", "not_null", "2", 2),
    ]
