"""Reports exposed as temporary views for analysts to query in Spark SQL."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.dates import timestamp_literal_sql
from shelfline.operators.frames import count_rows_per_frame, union_all
from shelfline.plans import catalogue, customers, payments, promotions, sales
from shelfline.shop import REPORTING_TIME, STORED_TABLES
from shelfline.sources.database import Source, Tables, open_tables

VIEWS = (
    catalogue.book_inventory,
    catalogue.low_stock_books,
    catalogue.book_edition_details,
    catalogue.book_with_editions,
    catalogue.books_never_reviewed,
    catalogue.top_rated_books,
    customers.customers_by_genre,
    customers.customer_order_history,
    customers.customer_purchase_summary,
    customers.customers_with_no_orders,
    payments.unpaid_orders,
    payments.payment_summary,
    payments.payment_method_stats,
    promotions.book_promotion_overview,
    sales.most_purchased_books,
    sales.daily_sales_summary,
)
TIME_DEPENDENT_VIEWS = (customers.inactive_customers, sales.recent_orders)

# Session variable that holds the as-of time. When it is null, the views use the current time.
AS_OF_VARIABLE = "session.shop_time"
LOOK_AHEAD_TIMES = (
    REPORTING_TIME.isoformat(),
    "2025-09-15T18:30:00",
    "2025-10-31T06:00:00",
)

# The variable is shared across threads, so a report holds this lock from setting it until its queries are resolved.
_as_of_lock = threading.Lock()


def publish_views(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> list[str]:
    """Create or replace the session's reporting views and return their names. The views are evaluated lazily.

    The views read the current version of the tables. The as-of time is resolved at query time: it is the
    value last passed to ``set_as_of_time`` (initially ``as_of``), or the current time if that is ``None``.
    """
    source_tables = open_tables(spark, source)
    tables = {spec.name: source_tables[spec.name] for spec in STORED_TABLES}
    for report in VIEWS:
        report(spark, tables).createOrReplaceTempView(report.__name__)
    set_as_of_time(spark, as_of)
    _publish_time_dependent_views(spark, tables)
    return [report.__name__ for report in (*VIEWS, *TIME_DEPENDENT_VIEWS)]


def set_as_of_time(spark: SparkSession, as_of: datetime | None) -> None:
    """Set the as-of time for subsequent queries on the views. Pass ``None`` to use the current time."""
    value_sql = "NULL" if as_of is None else timestamp_literal_sql(as_of)
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {AS_OF_VARIABLE} TIMESTAMP_NTZ DEFAULT {value_sql}"
    )


def register_views(
    spark: SparkSession, source: Source, as_of: datetime | None = REPORTING_TIME
) -> DataFrame:
    """Publish the reporting views and return the row count of each, queried by name."""
    with _as_of_lock:
        return count_rows_per_frame(
            {name: spark.table(name) for name in publish_views(spark, source, as_of)},
            "view_name",
        )


def views_follow_clock(
    spark: SparkSession, source: Source, times: Sequence[str] = LOOK_AHEAD_TIMES
) -> DataFrame:
    """Publish the two time-dependent views once, then query them as of each ISO timestamp in ``times``.

    Returns ``as_of``, ``view_name``, ``id`` and ``order_date`` for each recent order and inactive customer.
    For customers, ``order_date`` is their last order date. The views revert to the current time afterwards.
    """
    view_columns = {
        "recent_orders": "order_id AS id, order_date",
        "inactive_customers": "id, last_order_date AS order_date",
    }
    results = []
    with _as_of_lock:
        set_as_of_time(spark, None)
        _publish_time_dependent_views(spark, open_tables(spark, source))
        for as_of in map(datetime.fromisoformat, times):
            set_as_of_time(spark, as_of)
            for view, columns in view_columns.items():
                query = f"SELECT {timestamp_literal_sql(as_of)} AS as_of, '{view}' AS view_name, {columns} FROM {view}"
                results.append(spark.sql(query))
        set_as_of_time(spark, None)
    return union_all(results)


def _publish_time_dependent_views(spark: SparkSession, tables: Tables) -> None:
    """Create the views with their time filter in SQL, as a DataFrame-based view would freeze the variable's value."""
    as_of_sql = f"coalesce({AS_OF_VARIABLE}, {timestamp_literal_sql(None)})"
    for name, candidates, condition in (
        (
            "recent_orders",
            sales.join_orders_with_customers(tables),
            sales.is_recent_sql(as_of_sql),
        ),
        (
            "inactive_customers",
            customers.get_last_order_dates(tables),
            customers.is_inactive_sql(as_of_sql),
        ),
    ):
        candidates.createOrReplaceTempView(f"_candidates_for_{name}")
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM _candidates_for_{name} WHERE {condition}"
        )
