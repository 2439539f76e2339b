"""Tests for the integrity checks, using hand-written inputs and expected results."""

from __future__ import annotations

from shelfline.jobs.loading import table_profile
from shelfline.quality import incoming, stored
from tests.support import make_import_row, collect_sorted_rows, settings


def reviews(*csv_lines):
    return [
        make_import_row("reviews", "id,customer_id,book_id,rating", line)
        for line in csv_lines
    ]


def test_not_null_check_reports_empty_and_omitted_required_columns(spark, shop):
    feed = [
        make_import_row("reviews", "id,rating", "1,"),
        *reviews("2,1,1,5", "x,,1,5"),
    ]
    assert collect_sorted_rows(
        incoming.check_not_null(spark, shop(import_rows=feed))
    ) == [
        (1, "reviews", "customer_id", True),
        (1, "reviews", "rating", False),
    ]


def test_length_check_counts_code_points_and_ignores_trailing_spaces(spark, shop):
    genders = ["😀" * 10, "x" * 10 + "   ", " " + "x" * 10, "x" * 10 + "\t"]
    feed = [
        make_import_row("customer_profiles", "customer_id,gender", f"1,{gender}")
        for gender in genders
    ]
    assert collect_sorted_rows(
        incoming.check_length(spark, shop(import_rows=feed))
    ) == [
        (3, "customer_profiles", "gender", 10, 11),
        (4, "customer_profiles", "gender", 10, 11),
    ]


def test_rating_check_allows_zero_to_ten_and_null(spark, shop):
    folder = shop(
        reviews=[{"rating": n} for n in (-1, 0, 10)],
        import_rows=reviews("9,1,1,", "9,1,1,200", "9,1,1,x"),
    )
    assert collect_sorted_rows(incoming.check_condition(spark, folder)) == [
        ("incoming", 2, 200),
        ("stored", 1, -1),
    ]


def test_primary_key_check_handles_composite_string_and_integer_keys(spark, shop):
    editions = [
        make_import_row("book_editions", "book_id,edition_id", text)
        for text in ("7,1", "7,1", "1,7", "7,")
    ]
    feed = [
        *editions,
        make_import_row("publishers", "name", "P"),
        make_import_row("publishers", "name", "p"),
        *reviews("1,1,1,5"),
    ]
    folder = shop(publishers=[{"name": "P"}], reviews=[{}], import_rows=feed)
    assert collect_sorted_rows(incoming.check_primary_key(spark, folder)) == [
        ("book_editions", None, 0, 1),
        ("book_editions", "1,7", 0, 2),
        ("publishers", "P", 1, 1),
        ("reviews", "1", 1, 1),
    ]


def test_unique_check_matches_exactly_and_treats_nulls_as_equal(spark, shop):
    feed = [
        make_import_row("books", "title,isbn", text)
        for text in ("Tides,1", "tides,1", "Tides ,")
    ]
    assert collect_sorted_rows(
        incoming.check_unique(spark, shop(books=[{"title": "Tides"}], import_rows=feed))
    ) == [
        ("isbn", None, 1, 1),
        ("isbn", "1", 0, 2),
        ("title", "Tides", 1, 1),
    ]


def test_foreign_key_check_and_table_profile_count_orphan_rows(spark, shop):
    promotions = [
        {},
        {"book_id": 9, "customer_id": 8},
        {"book_id": 9, "publisher_name": "P"},
    ]
    folder = shop(
        publishers=[{"name": "P"}],
        books=[{"publisher": "P "}],
        book_promotions=promotions,
    )
    assert collect_sorted_rows(stored.check_foreign_key(spark, folder)) == [
        ("book_promotions", "book_id", "books", "9", 2),
        ("book_promotions", "customer_id", "shop_customers", "8", 1),
        ("books", "publisher", "publishers", "P ", 1),
    ]
    assert collect_sorted_rows(table_profile(spark, folder).filter("n_rows > 0")) == [
        ("book_promotions", 3, 4, 8, 2),
        ("books", 1, 8, 3, 1),
        ("publishers", 1, 4, 0, 0),
    ]


def test_audit_joins_each_parent_once_and_reports_violations_per_child_table(
    spark, shop, passes_over
):
    folder = shop(
        book_editions=[{"book_id": 9}],
        book_promotions=[
            {},
            {"book_id": 8},
            {"book_id": 9},
            *[{"publisher_name": ""}] * 2,
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = stored.integrity_audit(spark, folder)
    assert collect_sorted_rows(report_df.filter("n_rows > 0")) == [
        ("book_editions", "foreign_key", "book_id", 1),
        ("book_promotions", "foreign_key", "book_id", 2),
        ("book_promotions", "foreign_key", "publisher_name", 2),
    ]
    assert sum(plan.count("LeftAnti") for plan in passes_over("/books.parquet/")) == 4


def test_payment_method_requires_exact_match(spark, shop):
    folder = shop(
        payments=[
            {"payment_method": method}
            for method in ("Cash", "cash", "Gift Card", "Cash ", "")
        ]
    )
    assert collect_sorted_rows(stored.validate_payment_method(spark, folder), "id") == [
        (2,),
        (4,),
        (5,),
    ]


def test_review_deduplication_prefers_stored_row_then_lowest_id(spark, shop):
    folder = shop(
        reviews=[{}],
        import_rows=reviews("5,1,1,5", "7,2,1,5", "6,2,1,5", "4,2,1,99", "8,1,2,5"),
    )
    result_df = incoming.reject_duplicate_reviews(spark, folder)
    assert collect_sorted_rows(result_df, "id", "accepted") == [
        (5, False),
        (6, True),
        (7, False),
        (8, True),
    ]
