"""Customer reports covering orders, payments and inactivity.

Orders of every status are included. Unless a report says otherwise, orphaned orders (those with no
matching customer) are excluded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    months_between,
)

from shelfline.functions.dates import timestamp_literal_sql, truncate_to_month
from shelfline.functions.text import email_key, phone_key
from shelfline.operators.graphs import connected_components
from shelfline.operators.joins import (
    attach,
    find_parents_without_children,
    with_children,
)
from shelfline.plans.catalogue import select_books_by_id
from shelfline.plans.payments import join_orders_with_payments
from shelfline.shop import REPORTING_TIME
from shelfline.sources.database import Source, Tables, open_tables

INACTIVE_MONTHS = 6


def customers_by_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer profiles per preferred genre. Genre spellings are not normalized."""
    profiles = open_tables(spark, source)["customer_profiles"].filter(
        "preferred_genre IS NOT NULL"
    )
    return profiles.groupBy("preferred_genre").agg(count("*").alias("customer_count"))


def customer_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines that have a matching order, customer and book, with the customer name and book title."""
    tables = open_tables(spark, source)
    # Join customers before fanning out to order lines, and join the wide title column last.
    return (
        tables["book_orders"]
        .selectExpr("id AS order_id", "customer_id", "order_date")
        .join(
            tables["shop_customers"].selectExpr("id AS customer_id", "name"),
            "customer_id",
        )
        .join(tables["order_details"], "order_id")
        .join(select_books_by_id(tables, "title AS book_title"), "book_id")
        .select(
            "customer_id",
            "name",
            "order_id",
            "order_date",
            "book_title",
            "quantity",
            "subtotal",
        )
    )


def customer_purchase_summary(
    spark: SparkSession, source: Source, distinct_orders: bool = False
) -> DataFrame:
    """Return each customer's ``total_orders`` and ``total_spent`` (null if they have no payments).

    By the shop's convention, an order is counted once per payment, or once if it has no payments.
    Set ``distinct_orders`` to count each order exactly once.
    """
    tables = open_tables(spark, source)
    order_count = (
        count("*") if distinct_orders else F.sum(greatest("n_payments", lit(1)))
    )
    totals = (
        join_orders_with_payments(tables)
        .groupBy("customer_id")
        .agg(
            order_count.alias("total_orders"), F.sum("paid_total").alias("total_spent")
        )
    )
    customers = tables["shop_customers"].selectExpr("id AS customer_id", "name")
    return customers.join(totals, "customer_id", "left").fillna(0, ["total_orders"])


def customers_with_no_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who have never placed an order."""
    tables = open_tables(spark, source)
    return find_parents_without_children(
        _select_contacts(tables), _select_customer_orders(tables), "id"
    )


def get_last_order_dates(tables: Tables) -> DataFrame:
    """Return each customer's id, name and ``last_order_date`` (null if they have no orders)."""
    last_orders = (
        _select_customer_orders(tables)
        .groupBy("id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    return tables["shop_customers"].select("id", "name").join(last_orders, "id", "left")


def is_inactive_sql(as_of_sql: str, months: int = INACTIVE_MONTHS) -> str:
    """Build a SQL predicate that matches a ``last_order_date`` that is null or over ``months`` before ``as_of_sql``."""
    return f"coalesce(last_order_date < timestampadd(MONTH, {-months:d}, {as_of_sql}), true)"


def inactive_customers(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = REPORTING_TIME,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Return customers who have no orders or whose last order is more than ``months`` before ``as_of``."""
    return get_last_order_dates(open_tables(spark, source)).filter(
        is_inactive_sql(timestamp_literal_sql(as_of), months)
    )


def customers_by_order_status(
    spark: SparkSession, source: Source, status: str = "Delivered"
) -> DataFrame:
    """Return each order with the given ``status``, joined to its customer."""
    tables = open_tables(spark, source)
    orders = _select_customer_orders(tables).filter(col("status") == status)
    return (
        _select_contacts(tables)
        .join(orders, "id")
        .select("id", "name", "email", "order_date", "status")
    )


def small_or_no_orders(
    spark: SparkSession, source: Source, below: int = 20
) -> DataFrame:
    """Return orders totalling less than ``below`` with their customers, plus one row per customer with no orders."""
    return _find_small_orders(open_tables(spark, source), below, keep_orphans=False)


def customer_order_reconciliation(
    spark: SparkSession, source: Source, below: int = 20
) -> DataFrame:
    """Return ``small_or_no_orders`` plus orphaned small orders, whose customer columns are null."""
    return _find_small_orders(open_tables(spark, source), below, keep_orphans=True)


def customers_with_large_orders(
    spark: SparkSession, source: Source, above: int = 100
) -> DataFrame:
    """Return one row per customer who has at least one order totalling more than ``above``."""
    tables = open_tables(spark, source)
    customer_ids = (
        _select_customer_orders(tables)
        .filter(col("total_amount") > above)
        .select("id")
        .distinct()
    )
    return (
        _select_contacts(tables)
        .join(customer_ids, "id", "left_semi")
        .select("name", "email")
    )


def repeat_customers(
    spark: SparkSession, source: Source, min_orders: int = 2
) -> DataFrame:
    """Return customers with at least ``min_orders`` orders, along with their order counts."""
    return _find_repeat_customers(open_tables(spark, source), min_orders).drop("email")


def repeat_customers_in_order_ids(
    spark: SparkSession, source: Source, min_orders: int = 2, order_column: str = "id"
) -> DataFrame:
    """Return repeat customers whose id also appears in ``order_column`` of any order."""
    tables = open_tables(spark, source)
    return _find_repeat_customers(tables, min_orders).join(
        _select_order_values(tables, order_column), "id"
    )


def customer_ids_except_order_ids(
    spark: SparkSession, source: Source, order_column: str = "id"
) -> DataFrame:
    """Return customer ids that do not appear in ``order_column`` of any order.

    The default, ``id``, compares the two id ranges; use ``customer_id`` to find customers with no orders.
    """
    tables = open_tables(spark, source)
    return (
        tables["shop_customers"]
        .select("id")
        .join(_select_order_values(tables, order_column), "id", "left_anti")
    )


def customer_overview(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = REPORTING_TIME,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Return one row per customer with their profile, order, payment and review metrics, and an inactivity flag."""
    tables = open_tables(spark, source)
    purchases = (
        join_orders_with_payments(tables)
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            count_if(isnull("n_payments")).alias("n_unpaid_orders"),
            F.sum("paid_total").alias("total_paid"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    review_counts = (
        tables["reviews"].groupBy("customer_id").agg(count("*").alias("n_reviews"))
    )
    metric_columns = ["n_orders", "n_unpaid_orders", "total_paid", "n_reviews"]
    return (
        tables["shop_customers"]
        .selectExpr("id AS customer_id", "name")
        .join(tables["customer_profiles"], "customer_id", "left")
        .join(purchases, "customer_id", "left")
        .join(review_counts, "customer_id", "left")
        .fillna(0, metric_columns)
        .select(
            "customer_id",
            "name",
            "preferred_genre",
            "loyalty_points",
            *metric_columns,
            "last_order_date",
        )
        .withColumn(
            "inactive", expr(is_inactive_sql(timestamp_literal_sql(as_of), months))
        )
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into cohorts by first order month and compute the share of each that ordered in later months."""
    tables = open_tables(spark, source)
    active_months = (
        _select_customer_orders(tables)
        .select("id", truncate_to_month("order_date").alias("month"))
        .distinct()
        .join(tables["shop_customers"].select("id"), "id")
    )
    # In both windows, each partition has at most one row per calendar month.
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "active_customers / cohort_size AS retention"
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively.

    Every customer gets a ``group_id`` (the lowest id in the group) and a ``group_size``. Each account
    is linked only to the lowest id with the same contact key, so a phone number shared by millions of
    accounts adds just one edge per account.
    """
    customers = open_tables(spark, source)["shop_customers"]
    # Email and phone keys can't collide, because only email keys contain "@".
    contacts = customers.select(
        "id", explode(array(email_key("email"), phone_key("phone"))).alias("contact")
    )
    contacts = contacts.filter("contact IS NOT NULL")
    id_bounds = contacts.groupBy("contact").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    edges = attach(
        contacts, id_bounds.filter("first_id < last_id"), ["contact"], "inner"
    ).select("id", "first_id")

    members = connected_components(edges).selectExpr(
        "node AS customer_id", "root AS group_id"
    )
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = attach(members, sizes, ["group_id"]).unionByName(
        sizes.selectExpr("group_id AS customer_id", "*")
    )
    return (
        customers.selectExpr("id AS customer_id")
        .join(grouped, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def _select_contacts(tables: Tables) -> DataFrame:
    return tables["shop_customers"].select("id", "name", "email")


def _select_customer_orders(tables: Tables) -> DataFrame:
    return tables["book_orders"].selectExpr(
        "customer_id AS id", "order_date", "total_amount", "status"
    )


def _select_order_values(tables: Tables, column: str) -> DataFrame:
    values = tables["book_orders"].select(col(column).alias("id"))
    return values if column == "id" else values.distinct()


def _find_repeat_customers(tables: Tables, min_orders: int) -> DataFrame:
    order_counts = (
        _select_customer_orders(tables)
        .groupBy("id")
        .agg(count("*").alias("num_orders"))
    )
    return _select_contacts(tables).join(
        order_counts.filter(col("num_orders") >= min_orders), "id"
    )


def _find_small_orders(tables: Tables, below: int, keep_orphans: bool) -> DataFrame:
    is_small = col("total_amount") < below
    joined = with_children(
        _select_contacts(tables),
        _select_customer_orders(tables),
        "id",
        is_small,
        keep_orphans,
    )
    return joined.select("id", "name", "email", "order_date", "total_amount")
