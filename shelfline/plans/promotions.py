"""Promotion reports. Each promotion links a publisher, a book and a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach
from shelfline.operators.running import add_running_aggregates
from shelfline.plans.catalogue import select_books_by_id
from shelfline.plans.sales import join_lines_with_orders
from shelfline.shop import PROMOTIONS
from shelfline.sources.database import Source, open_tables


def book_promotion_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return promotions that have a matching book, publisher and customer, with the details of each."""
    tables = open_tables(spark, source)
    publishers = tables["publishers"].selectExpr(
        "name AS publisher_name", "email AS publisher_email"
    )
    customers = tables["shop_customers"].selectExpr(
        "id AS customer_id", "name AS customer_name"
    )
    return (
        tables["book_promotions"]
        .join(customers, "customer_id")
        .join(select_books_by_id(tables, "title"), "book_id")
        .join(publishers, "publisher_name")
        .select(
            "book_id",
            "title",
            "publisher_name",
            "publisher_email",
            "customer_id",
            "customer_name",
            "promotion_date",
        )
    )


def promotion_conversion(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Summarize the customer's orders of the promoted book in the ``days`` starting at each promotion.

    Returns the first such order and the total ``units`` and ``revenue``. Promotions with null fields
    are dropped. Joining promotions to sales would be a many-to-many join that explodes on hot
    (customer, book) keys. Instead, both are unioned into one timeline and sales are summed cumulatively
    in reverse time order: a period's sales are the running total at its start minus that at its end.
    """
    tables = open_tables(spark, source)
    key_columns = ["customer_id", "book_id"]
    promotions = tables["book_promotions"].select(PROMOTIONS.column_names).dropna()
    period_bounds = promotions.distinct().selectExpr(
        "*",
        f"stack(2, promotion_date, 1, timestampadd(DAY, {days:d}, promotion_date), -1) AS (time, sign)",
    )
    sales = (
        attach(
            join_lines_with_orders(tables),
            promotions.select(key_columns).distinct(),
            key_columns,
            "inner",
        )
        .groupBy(*key_columns, col("order_date").alias("time"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
            F.min("order_id").alias("order_id"),
        )
        .withColumn("sale", struct("time", "order_id"))
    )
    running_totals = add_running_aggregates(
        union_all([period_bounds, sales]),
        key_columns,
        segment=None,
        order_by=[desc("time")],
        aggregates={
            "later_units": ("sum", "units"),
            "later_revenue": ("sum", "revenue"),
            "next": ("min", "sale"),
        },
    )
    first_order_sql = "min(next.order_id) FILTER (WHERE sign = 1)"
    return (
        running_totals.filter("sign IS NOT NULL")
        .groupBy(PROMOTIONS.column_names)
        .agg(
            expr(
                f"IF(min(next.time) < max(time), {first_order_sql}, NULL) AS first_order_id"
            ),
            expr("sum(sign * later_units) AS units"),
            expr("sum(sign * later_revenue) AS revenue"),
        )
    )
