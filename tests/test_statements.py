"""Tests that each statement is applied or rejected atomically."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from shelfline import Database
from shelfline.cli import main
from shelfline.jobs.scripts import run_guarded_statements
from shelfline.jobs.statements import delete, insert, update, update_from
from shelfline.operators.constraints import ConstraintViolation
from tests.support import Stopped, collect_sorted_rows


@pytest.fixture
def db(spark, shop):
    input_dir = shop(
        publishers=[{"name": "P"}, {"name": "Idle"}],
        books=[
            {"publisher": "P", "stock": 5, "isbn": isbn} for isbn in ("1", "2", None)
        ],
        shop_customers=[{}, {}],
        book_orders=[{}],
        order_details=[{"book_id": 2}],
        reviews=[{"book_id": 1, "rating": 5}],
    )
    return Database(spark, input_dir)


def test_positional_insert_casts_strings_and_requires_all_columns(spark, db):
    insert(
        db,
        "reviews",
        spark.sql("VALUES (2, 2, 1, 10, 'Fine', '2023-12-2')"),
        positional=True,
    )
    assert collect_sorted_rows(db["reviews"].filter("id = 2")) == [
        (2, 2, 1, 10, "Fine", date(2023, 12, 2))
    ]
    with pytest.raises(ValueError, match="6 columns, but 5"):
        insert(
            db, "reviews", spark.sql("VALUES (3, 2, 1, 10, 'Fine')"), positional=True
        )


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, db):
    book_sql = "SELECT {0} AS id, 'T{0}' AS title, 'A' AS author, 18.995 AS price, 'I{0}' AS isbn, 'P' AS publisher"
    insert(db, "books", spark.sql(book_sql.format(4)))
    insert(db, "books", spark.sql(book_sql.format(5) + ", NULL AS stock"))
    inserted_rows = collect_sorted_rows(
        db["books"].filter("id > 3"), "id", "price", "stock"
    )
    assert inserted_rows == [(4, Decimal(19), 20), (5, Decimal(19), None)]


@pytest.mark.parametrize(
    ("bad_row", "complaint"),
    [
        ("3, 2, 1, '200'", "check"),
        ("3, 2, 9, '5'", "foreign_key"),
        ("1, 2, 1, '5'", "primary_key"),
        ("2, 2, 1, '5'", "primary_key"),
        ("3, 1, 1, '5'", "duplicate_review"),
        ("3, 2, 1, NULL", "not_null"),
        ("3, 2, 1, 'five'", "types"),
    ],
)
def test_one_invalid_review_rejects_entire_insert(spark, db, bad_row, complaint):
    reviews_df = spark.sql(
        f"VALUES (2, 2, 2, '0'), ({bad_row}) AS t (id, customer_id, book_id, rating)"
    )
    with pytest.raises(ConstraintViolation, match=complaint):
        insert(db, "reviews", reviews_df)
    assert db.version == 0


def test_inserts_decrement_stock_set_loyalty_points_and_validate_payment_methods(
    spark, db
):
    insert(
        db,
        "order_details",
        spark.sql("VALUES (2, 1, 1, 2, 20), (3, 1, 1, 4, 40)"),
        positional=True,
    )
    insert(db, "customer_profiles", spark.sql("SELECT 1 AS customer_id"))
    assert collect_sorted_rows(db["books"], "id", "stock") == [(1, -1), (2, 5), (3, 5)]
    assert collect_sorted_rows(db["customer_profiles"], "loyalty_points") == [(0,)]
    with pytest.raises(ConstraintViolation, match="payment_method"):
        insert(
            db,
            "payments",
            spark.sql("VALUES (1, 1, 1, 'Barter', NULL, 5)"),
            positional=True,
        )


@pytest.mark.parametrize(
    ("table", "condition", "assignments", "complaint"),
    [
        ("reviews", "id = 1", {"rating": "rating"}, "can't be updated"),
        ("books", "id = 1", {"isbn": "NULL"}, "unique"),
        ("books", "id = 1", {"publisher": "'p'"}, "foreign_key"),
        ("books", "id = 1", {"title": "repeat('x', 256)"}, "length"),
        ("books", "id = 1", {"id": "3"}, "primary_key"),
        ("books", "id = 2", {"id": "20"}, "referred to"),
        ("publishers", "name = 'P'", {"name": "'Q'"}, "referred to"),
    ],
)
def test_update_rejects_constraint_violations(
    db, table, condition, assignments, complaint
):
    with pytest.raises(ConstraintViolation, match=complaint):
        update(db, table, condition, assignments)
    assert db.version == 0


def test_update_from_preserves_unmatched_rows_and_rejects_ambiguous_matches(spark, db):
    update_from(
        db,
        "books",
        spark.sql("VALUES (1, 7), (2, NULL), (9, 1), (NULL, 1) AS t (id, stock)"),
        ["id"],
    )
    assert collect_sorted_rows(db["books"], "id", "stock") == [
        (1, 7),
        (2, None),
        (3, 5),
    ]
    with pytest.raises(ConstraintViolation, match="ambiguous"):
        update_from(
            db, "books", spark.sql("VALUES (1, 7), (1, 7) AS t (id, stock)"), ["id"]
        )
    with pytest.raises(ConstraintViolation, match="unique"):
        update_from(db, "books", spark.sql("VALUES (1, '2') AS t (id, isbn)"), ["id"])


def test_book_key_update_and_delete_propagate_to_reviews(db):
    update(db, "books", "id = 1", {"id": "id + 10", "stock": "0"})
    assert collect_sorted_rows(db["reviews"], "book_id") == [(11,)]
    delete(db, "books", "stock = 0")
    assert collect_sorted_rows(db["books"], "id") == [(2,), (3,)]
    assert collect_sorted_rows(db["reviews"], "book_id") == [(3,)]


@pytest.mark.parametrize(
    ("table", "condition"),
    [
        ("books", "id < 3"),
        ("books", "id <> 2"),
        ("book_orders", "true"),
        ("publishers", "true"),
    ],
)
def test_delete_rejects_referenced_rows(db, table, condition):
    with pytest.raises(ConstraintViolation, match="referred to"):
        delete(db, table, condition)
    assert db.version == 0


def test_delete_removes_unreferenced_rows(db):
    delete(db, "publishers", "name = 'Idle'")
    delete(db, "reviews", "rating = 5")
    assert (
        collect_sorted_rows(db["publishers"], "name") == [("P",)]
        and db["reviews"].isEmpty()
    )


def test_script_reports_violations_and_resumes_after_crash(
    spark, db, output, stop_at_commit
):
    script = [
        {"delete": "book_orders", "where": "true"},
        {
            "delete": "order_details",
            "where": "order_id IN (SELECT id FROM {book_orders})",
        },
        {
            "insert": "order_details",
            "rows": "SELECT * FROM {initial_order_details} UNION ALL VALUES (1, 9, 2, 1, 1)",
        },
        {"insert": "order_details", "rows": "SELECT * FROM {initial_order_details}"},
        {"delete": "book_promotions", "where": "book_id > 0"},
    ]
    stop_at_commit(4, after=True)
    with pytest.raises(Stopped):
        run_guarded_statements(spark, db.folder.uri, output, script)
    assert collect_sorted_rows(
        run_guarded_statements(spark, db.folder.uri, output, script)
    ) == [
        (1, "book_orders", 1, 1, False, 1),
        (2, "order_details", 1, 0, True, 0),
        (3, "order_details", 2, 2, False, 0),
        (4, "order_details", 1, 0, True, 1),
        (5, "book_promotions", 0, 0, True, 0),
    ]
    output_db = Database(spark, output)
    assert collect_sorted_rows(
        output_db["statement_offenders"], "seq", "rule_name", "column_names"
    ) == [
        (1, "referred to", "order_details"),
        (3, "foreign_key", "order_id"),
        (3, "primary_key", "id"),
        (3, "primary_key", "id"),
    ]
    assert collect_sorted_rows(output_db["books"], "id", "stock") == [
        (1, 5),
        (2, 4),
        (3, 5),
    ]


@pytest.mark.parametrize(("name", "status"), [("Idle", 0), ("P", 1)])
def test_cli_exit_code_reflects_script_outcome(db, tmp_path, name, status):
    (tmp_path / "script.json").write_text(
        json.dumps([{"delete": "publishers", "where": f"name = '{name}'"}])
    )
    assert (
        main(["statements", str(tmp_path / "script.json"), "--input", db.folder.uri])
        == status
    )
