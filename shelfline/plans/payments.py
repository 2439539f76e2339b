"""Payment reports. All payments are included, even refunds, duplicate charges and undated payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_diff, when, zeroifnull

from shelfline.functions.dates import timestamp_literal
from shelfline.functions.text import case_insensitive_key
from shelfline.operators.joins import find_parents_without_children
from shelfline.shop import REPORTING_TIME
from shelfline.sources.database import Source, Tables, open_tables


def select_orders_by_id(orders: DataFrame) -> DataFrame:
    """Select orders with ``id`` aliased to ``order_id``, the join key used by child tables."""
    return orders.selectExpr(
        "id AS order_id", "customer_id", "order_date", "total_amount", "status"
    )


def join_orders_with_payments(tables: Tables) -> DataFrame:
    """Return one row per order with ``n_payments`` and ``paid_total``, both null if it has no payments."""
    payment_totals = (
        tables["payments"]
        .groupBy("order_id")
        .agg(
            count("*").alias("n_payments"), F.sum("payment_amount").alias("paid_total")
        )
    )
    return select_orders_by_id(tables["book_orders"]).join(
        payment_totals, "order_id", "left"
    )


def aggregate_payments(payments: DataFrame, *group_by: str | Column) -> DataFrame:
    """Compute ``number_of_payments`` and ``total_amount`` per group for a batch or streaming DataFrame."""
    return payments.groupBy(*group_by).agg(
        count("*").alias("number_of_payments"),
        F.sum("payment_amount").alias("total_amount"),
    )


def payment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment count and total per payment method. Method spellings are not normalized."""
    return aggregate_payments(open_tables(spark, source)["payments"], "payment_method")


def payment_method_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``payment_summary`` with its columns renamed to match the usage view."""
    return payment_summary(spark, source).toDF(
        "payment_method", "payment_count", "total_paid"
    )


def payment_summary_caseless(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``payment_summary``, merging payment methods that differ only in case or trailing spaces."""
    return (
        payment_summary(spark, source)
        .groupBy(case_insensitive_key("payment_method").alias("method_key"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("number_of_payments").alias("number_of_payments"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def unpaid_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with no payments. Partially paid and refunded orders are excluded."""
    tables = open_tables(spark, source)
    return find_parents_without_children(
        select_orders_by_id(tables["book_orders"]), tables["payments"], "order_id"
    )


def order_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's total against its lines and payments to find incorrect totals and charges."""
    tables = open_tables(spark, source)
    line_totals = (
        tables["order_details"]
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("lines_total"))
    )
    metric_columns = ["lines_total", "n_payments", "paid_total"]
    return (
        join_orders_with_payments(tables)
        .join(line_totals, "order_id", "left")
        .fillna(0, metric_columns)
        .selectExpr(
            "order_id",
            "total_amount",
            *metric_columns,
            "CAST(total_amount - paid_total AS decimal(38,0)) AS balance",
            "lines_total = total_amount AS lines_match",
            """CASE WHEN n_payments = 0 THEN 'unpaid'
                    WHEN paid_total < total_amount THEN 'underpaid'
                    WHEN paid_total > total_amount THEN 'overpaid'
                    ELSE 'settled' END AS payment_state""",
        )
    )


def receivables_aging(
    spark: SparkSession, source: Source, as_of: datetime | None = REPORTING_TIME
) -> DataFrame:
    """Return each customer's outstanding balance for collections, bucketed by order age in whole days.

    Cancelled and returned orders are excluded, and an overpayment on one order does not offset another.
    Orders with no matching customer are included.
    """
    outstanding_orders = (
        join_orders_with_payments(open_tables(spark, source))
        .filter("status IS NULL OR status NOT IN ('Cancelled', 'Returned')")
        .filter(col("order_date") <= timestamp_literal(as_of))
        .withColumn("owed", col("total_amount") - zeroifnull("paid_total"))
        .filter("owed > 0")
    )
    age = timestamp_diff("DAY", "order_date", timestamp_literal(as_of))
    age_buckets = {
        "owed_under_30": age < 30,
        "owed_30_to_89": age.between(30, 89),
        "owed_90_or_more": age >= 90,
    }
    totals = {
        name: F.sum(when(in_bucket, col("owed")).otherwise(0))
        for name, in_bucket in age_buckets.items()
    }
    return outstanding_orders.groupBy("customer_id").agg(
        count("*").alias("n_orders"),
        F.min("order_date").alias("oldest_order_date"),
        *[total.cast("decimal(38,0)").alias(name) for name, total in totals.items()],
    )
