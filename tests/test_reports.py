"""Test reports on hand-built data, covering boundary conditions and non-default parameters."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shelfline import Database
from shelfline.functions.numbers import greater_than_any, less_than_all
from shelfline.plans import (
    catalogue,
    customers,
    payments,
    promotions,
    sales,
    tables,
    views,
)
from shelfline.shop import REPORTING_TIME
from tests.support import NOON, collect_sorted_rows

ONE_SECOND = timedelta(seconds=1)


def test_average_rating_is_truncated_toward_zero_and_requires_four_reviews(spark, shop):
    ratings = {1: [4, 5, 5, 5], 2: [9, 9, 9], 3: [-1, -2, -2, -2], 99: [5, 5, 5, 5]}
    folder = shop(
        books=[{}, {}, {}],
        reviews=[{"book_id": b, "rating": r} for b, rs in ratings.items() for r in rs],
    )
    assert collect_sorted_rows(
        catalogue.top_rated_books(spark, folder), "book_id", "average_rating"
    ) == [(1, 4), (3, -1)]


@pytest.mark.parametrize(
    ("amounts", "average", "n_above"),
    [
        ([1, 2, 2], "1.666666", 2),
        ([-1, -2, -2], "-1.666666", 1),
        ([10**18 - 1, 10**18 - 1, 10**18 - 2], "999999999999999998.666666", 2),
    ],
)
def test_average_amount_is_truncated_to_six_decimal_places(
    spark, shop, amounts, average, n_above
):
    folder = shop(book_orders=[{"total_amount": Decimal(amount)} for amount in amounts])
    assert (
        collect_sorted_rows(sales.orders_above_average(spark, folder), "average")
        == [(Decimal(average),)] * n_above
    )


def test_order_is_counted_once_per_payment_unless_distinct_orders(spark, shop):
    folder = shop(
        shop_customers=[{}, {}, {}],
        book_orders=[{"customer_id": 1}, {"customer_id": 2}],
        payments=[
            {"order_id": 1, "payment_amount": 10},
            {"order_id": 1, "payment_amount": 15},
        ],
    )
    columns = ("customer_id", "total_orders", "total_spent")
    summary_df = customers.customer_purchase_summary(spark, folder)
    assert collect_sorted_rows(summary_df, *columns) == [
        (1, 2, 25),
        (2, 1, None),
        (3, 0, None),
    ]
    assert collect_sorted_rows(
        customers.customer_purchase_summary(spark, folder, distinct_orders=True),
        *columns,
    )[0] == (1, 1, 25)


def test_recent_orders_includes_cutoff_and_has_no_upper_bound(spark, shop):
    cutoff = REPORTING_TIME - timedelta(days=30)
    order_dates = [cutoff, cutoff - ONE_SECOND, datetime(9999, 1, 1)]
    folder = shop(
        shop_customers=[{}],
        book_orders=[{"order_date": order_date} for order_date in order_dates],
    )
    assert collect_sorted_rows(sales.recent_orders(spark, folder), "order_id") == [
        (1,),
        (3,),
    ]


def test_reports_use_current_time_when_as_of_is_none(spark, shop):
    order_dates = [datetime.now() - timedelta(days=days) for days in (25, 35)]
    folder = shop(
        shop_customers=[{}],
        book_orders=[{"order_date": order_date} for order_date in order_dates],
    )
    assert collect_sorted_rows(
        sales.recent_orders(spark, folder, as_of=None), "order_id"
    ) == [(1,)]


def test_six_month_inactivity_cutoff_clamps_to_end_of_february(spark, shop):
    cutoff = datetime(2025, 2, 28, 12)
    orders = [
        {"customer_id": 1, "order_date": cutoff},
        {"customer_id": 2, "order_date": cutoff - ONE_SECOND},
    ]
    folder = shop(shop_customers=[{}, {}, {}], book_orders=orders)
    assert collect_sorted_rows(customers.inactive_customers(spark, folder), "id") == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("peers", "above", "below"),
    [
        ("", [], [None, 1, 2, 3]),
        ("2, 3", [3], [1]),
        ("2, NULL", [3], []),
        ("NULL", [], []),
    ],
)
def test_quantified_comparisons_follow_three_valued_logic(spark, peers, above, below):
    values_df = spark.sql("SELECT explode(array(1, 2, 3, NULL)) AS value")
    peers_df = spark.sql(f"SELECT explode(CAST(array({peers}) AS array<int>)) AS peer")
    assert [
        value
        for (value,) in collect_sorted_rows(
            values_df.filter(greater_than_any(col("value"), peers_df))
        )
    ] == above
    assert [
        value
        for (value,) in collect_sorted_rows(
            values_df.filter(less_than_all(col("value"), peers_df))
        )
    ] == below


def test_customers_with_only_large_orders_are_excluded_and_only_full_join_keeps_orphans(
    spark, shop
):
    orders = [
        {"customer_id": 1, "total_amount": Decimal(50)},
        {"customer_id": 9, "total_amount": Decimal(5)},
    ]
    folder = shop(shop_customers=[{}, {}], book_orders=orders)
    assert collect_sorted_rows(
        customers.small_or_no_orders(spark, folder), "id", "total_amount"
    ) == [(2, None)]
    reconciled_df = customers.customer_order_reconciliation(spark, folder)
    assert collect_sorted_rows(reconciled_df, "id", "total_amount") == [
        (None, 5),
        (2, None),
    ]


def test_comparing_on_customer_id_matches_no_order_and_repeat_customer_reports(
    spark, small
):
    ids_without_orders = collect_sorted_rows(
        customers.customers_with_no_orders(spark, small), "id"
    )
    assert ids_without_orders
    assert (
        collect_sorted_rows(
            customers.customer_ids_except_order_ids(
                spark, small, order_column="customer_id"
            )
        )
        == ids_without_orders
    )
    repeat_customers_df = customers.repeat_customers_in_order_ids(
        spark, small, order_column="customer_id"
    )
    assert collect_sorted_rows(
        repeat_customers_df.drop("email")
    ) == collect_sorted_rows(customers.repeat_customers(spark, small))


def test_promotion_window_is_thirty_days_with_exclusive_end(spark, shop):
    offsets = [
        -ONE_SECOND,
        timedelta(days=30) - ONE_SECOND,
        timedelta(),
        timedelta(),
        timedelta(days=30),
    ]
    folder = shop(
        book_orders=[{"order_date": NOON + offset} for offset in offsets],
        order_details=[{"order_id": n, "quantity": 10**n} for n in range(1, 6)],
        book_promotions=[
            {
                "book_id": 1,
                "customer_id": 1,
                "publisher_name": "P",
                "promotion_date": NOON,
            }
        ]
        * 2,
    )
    assert collect_sorted_rows(
        promotions.promotion_conversion(spark, folder), "first_order_id", "units"
    ) == [(3, 11100)]


def test_string_comparison_is_exact_unless_tables_are_case_insensitive(spark, shop):
    folder = shop(
        books=[{"genre": "Romance"}, {"genre": "romance "}, {"genre": " Romance"}],
        payments=[{"payment_method": method} for method in ("Cash", "CASH ", " Cash")],
    )
    case_insensitive_tables = tables.get_case_insensitive_tables(spark, folder)
    assert catalogue.genre_books_under_price(spark, folder).count() == 1
    assert (
        catalogue.genre_books_under_price(spark, case_insensitive_tables).count() == 2
    )
    assert collect_sorted_rows(
        payments.payment_summary(spark, case_insensitive_tables), "number_of_payments"
    ) == [(1,), (2,)]


def test_reports_accept_dataframes_instead_of_folder(spark, small):
    db = Database(spark, small)
    table_dfs = {"books": db["books"], "book_editions": db["book_editions"]}
    multi_edition_df = catalogue.book_with_editions(spark, table_dfs, min_editions=2)
    assert collect_sorted_rows(multi_edition_df) == collect_sorted_rows(
        catalogue.book_with_editions(spark, small).filter("edition_count > 1")
    )


def test_republishing_points_views_at_new_tables(spark, shop, small):
    assert len(views.publish_views(spark, small)) == 18
    views.publish_views(
        spark, shop(books=[{"stock": stock} for stock in (None, 0, 9, 10)])
    )
    assert collect_sorted_rows(spark.sql("SELECT stock FROM low_stock_books")) == [
        (0,),
        (9,),
    ]


def test_published_views_use_as_of_time_and_fall_back_to_current_time(spark, shop):
    order_dates = [datetime(2020, 4, 30, 6), datetime.now() - timedelta(days=10)]
    views.publish_views(
        spark,
        shop(
            shop_customers=[{}],
            book_orders=[{"order_date": order_date} for order_date in order_dates],
        ),
    )
    for as_of, expected_ids in [
        (None, [2]),
        (datetime(2020, 5, 30, 6), [1, 2]),
        (datetime(3000, 1, 1), []),
        (None, [2]),
    ]:
        views.set_as_of_time(spark, as_of)
        assert [
            order_id
            for (order_id,) in collect_sorted_rows(
                spark.table("recent_orders"), "order_id"
            )
        ] == expected_ids
        assert spark.table("inactive_customers").count() == (not expected_ids)


def test_stock_is_allocated_to_oldest_pending_orders_first(spark, shop):
    days_and_statuses = [(3, "Pending"), (1, "Pending"), (1, "Pending"), (0, "Shipped")]
    order_lines = [
        (1, 1, 4),
        (2, 1, 3),
        (3, 1, 2),
        (3, 1, 1),
        (3, 1, -9),
        (4, 1, 9),
        (1, 2, 9),
        (1, 3, 1),
    ]
    folder = shop(
        books=[{"stock": 5}, {"stock": None}, {"stock": -2}],
        book_orders=[
            {"order_date": NOON + timedelta(days), "status": status}
            for days, status in days_and_statuses
        ],
        order_details=[
            dict(zip(("order_id", "book_id", "quantity"), line)) for line in order_lines
        ],
    )
    backorder_rows = collect_sorted_rows(
        sales.backorders(spark, folder), "order_id", "book_id", "copies", "short"
    )
    assert backorder_rows == [(1, 1, 4, 4), (1, 3, 1, 1), (3, 1, 3, 1)]


def test_receivables_age_by_whole_days_and_overpayments_do_not_offset_other_orders(
    spark, shop
):
    ages = [
        timedelta(30) - ONE_SECOND,
        timedelta(30),
        timedelta(90),
        timedelta(200),
        timedelta(300),
        -ONE_SECOND,
    ]
    orders = [{"order_date": REPORTING_TIME - age} for age in ages]
    orders[4]["status"] = "Cancelled"
    payment_rows = [
        {"order_id": 2, "payment_amount": 4},
        {"order_id": 4, "payment_amount": 99},
    ]
    folder = shop(book_orders=orders, payments=payment_rows)
    assert collect_sorted_rows(payments.receivables_aging(spark, folder)) == [
        (1, 3, REPORTING_TIME - ages[2], 10, 6, 10)
    ]


def test_ratings_are_split_by_verified_purchase(spark, shop):
    ratings = [(1, 1, 8), (1, 1, 5), (1, 1, 99), (2, 1, 10), (1, 2, 3)]
    reviews = [
        dict(zip(("customer_id", "book_id", "rating"), review)) for review in ratings
    ]
    folder = shop(book_orders=[{}], order_details=[{}, {}], reviews=reviews)
    assert collect_sorted_rows(sales.verified_ratings(spark, folder)) == [
        (1, 2, 6.5, 1, 10),
        (2, 0, None, 1, 3),
    ]


def test_rollup_counts_order_per_publisher_but_once_in_grand_total(spark, shop):
    order_lines = [
        (1, 1, 1, 10),
        (1, 1, 2, 20),
        (1, 2, 4, 40),
        (2, 1, 8, 80),
        (2, 9, 1, 1),
        (9, 1, 1, 1),
    ]
    folder = shop(
        books=[{"publisher": "A"}, {"publisher": "B"}],
        book_orders=[{"order_date": datetime(2024, month, 1)} for month in (1, 2)],
        order_details=[
            dict(zip(("order_id", "book_id", "quantity", "subtotal"), line))
            for line in order_lines
        ],
    )
    assert collect_sorted_rows(sales.publisher_sales_rollup(spark, folder)) == [
        ("all", None, None, None, 2, 15, 150),
        ("month", "A", 2024, 1, 1, 3, 30),
        ("month", "A", 2024, 2, 1, 8, 80),
        ("month", "B", 2024, 1, 1, 4, 40),
        ("publisher", "A", None, None, 2, 11, 110),
        ("publisher", "B", None, None, 1, 4, 40),
        ("year", "A", 2024, None, 2, 11, 110),
        ("year", "B", 2024, None, 1, 4, 40),
    ]


def test_cohort_retention_counts_distinct_customers_per_month(spark, shop):
    customer_months = [
        (1, 2024, 12),
        (1, 2024, 12),
        (2, 2024, 12),
        (1, 2025, 2),
        (3, 2025, 2),
        (9, 2024, 12),
    ]
    orders = [
        {"customer_id": customer_id, "order_date": datetime(year, month, 28)}
        for customer_id, year, month in customer_months
    ]
    assert collect_sorted_rows(
        customers.customer_cohort_retention(
            spark, shop(shop_customers=[{}] * 3, book_orders=orders)
        )
    ) == [
        (date(2024, 12, 1), 0, 2, 2, 1),
        (date(2024, 12, 1), 2, 1, 2, 0.5),
        (date(2025, 2, 1), 0, 1, 1, 1),
    ]


def test_books_need_restocking_when_recent_demand_exceeds_low_stock(spark, shop):
    order_lines = [(1, 1, 5), (2, 1, 50), (1, 2, 3), (1, 3, 50), (1, 5, 50)]
    folder = shop(
        publishers=[{"name": "P", "email": "p@example.test"}],
        books=[
            {"stock": stock, "publisher": "P" if stock == 2 else "Q"}
            for stock in (2, 3, 10, -1, None)
        ],
        book_orders=[
            {"order_date": REPORTING_TIME - timedelta(30) - n * ONE_SECOND}
            for n in (0, 1)
        ],
        order_details=[
            dict(zip(("order_id", "book_id", "quantity"), line)) for line in order_lines
        ],
    )
    restock_rows = collect_sorted_rows(
        catalogue.restock_list(spark, folder),
        "book_id",
        "publisher_email",
        "recent_units",
        "shortfall",
    )
    assert restock_rows == [(1, "p@example.test", 5, 3), (4, None, 0, 1)]
