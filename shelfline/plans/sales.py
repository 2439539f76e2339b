"""Reports on orders and order lines. All statuses are included, as are zero and negative quantities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
)

from shelfline.functions.dates import (
    truncate_to_day,
    timestamp_literal_sql,
    truncate_to_month,
)
from shelfline.functions.numbers import truncated_mean
from shelfline.operators.baskets import count_frequent_pairs
from shelfline.operators.joins import filter_by_id_ranges
from shelfline.operators.running import add_running_aggregates
from shelfline.operators.sizing import bounded_tasks
from shelfline.plans.catalogue import select_books_by_id
from shelfline.plans.payments import select_orders_by_id
from shelfline.shop import RATING_CHECK, REPORTING_TIME
from shelfline.sources.database import Source, Tables, open_tables
from shelfline.sources.scratch import materialize

RECENT_DAYS = 30


def join_lines_with_orders(tables: Tables) -> DataFrame:
    """Inner join order lines to their orders, adding ``customer_id`` and ``order_date``."""
    orders = tables["book_orders"].selectExpr(
        "id AS order_id", "customer_id", "order_date"
    )
    return tables["order_details"].join(orders, "order_id")


def aggregate_sales_per_order(
    lines: DataFrame, orders: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Aggregate ``lines`` into ``order_id``, ``sales`` and ``sale_date`` for each matching order.

    Set ``keep_unknown`` to also keep order ids that are missing from ``orders``, with a null date.
    """
    sale_dates = orders.select(
        col("id").alias("order_id"), truncate_to_day("order_date").alias("sale_date")
    )
    sales = lines.groupBy("order_id").agg(F.sum("subtotal").alias("sales"))
    return sales.join(sale_dates, "order_id", "left" if keep_unknown else "inner")


def daily_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily count of orders that have lines, and the revenue from those lines.

    Pre-aggregating lines per order shrinks the join and avoids a distinct count.
    """
    tables = open_tables(spark, source)
    return (
        aggregate_sales_per_order(tables["order_details"], tables["book_orders"])
        .groupBy("sale_date")
        .agg(count("*").alias("orders_count"), F.sum("sales").alias("total_sales"))
    )


def aggregate_new_sales(
    lines: DataFrame, orders: DataFrame, summarized_lines: DataFrame
) -> DataFrame:
    """Aggregate a materialized table of new lines per order, flagging orders already in the summary as ``known``.

    ``summarized_lines`` holds the ``order_id`` of each line in that summary. Reads of it and of ``orders``
    are pruned to the id ranges that ``lines`` references.
    """
    order_ids = lines.select("order_id")
    known = filter_by_id_ranges(summarized_lines, "order_id", order_ids).join(
        order_ids.distinct(), "order_id", "left_semi"
    )
    known = known.selectExpr("order_id", "true AS known").distinct()
    sales = aggregate_sales_per_order(
        lines, filter_by_id_ranges(orders, "id", order_ids)
    )
    return sales.join(known, "order_id", "left").fillna({"known": False})


def merge_new_sales(summary: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Merge the output of ``aggregate_new_sales`` into a daily summary and mark the affected days as ``refreshed``.

    Orders flagged as ``known`` add to the revenue but not to the order count.
    """
    increments = new_sales.selectExpr(
        "sale_date",
        "IF(known, 0, 1) AS orders_count",
        "sales AS total_sales",
        "true AS refreshed",
    )
    return (
        summary.unionByName(increments, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            F.sum("total_sales").alias("total_sales"),
            (count_if("refreshed") > 0).alias("refreshed"),
        )
    )


def join_orders_with_customers(tables: Tables) -> DataFrame:
    """Inner join orders to their customers, adding ``customer_name``."""
    return (
        select_orders_by_id(tables["book_orders"])
        .join(
            tables["shop_customers"].selectExpr(
                "id AS customer_id", "name AS customer_name"
            ),
            "customer_id",
        )
        .select(
            "order_id",
            "customer_id",
            "customer_name",
            "order_date",
            "total_amount",
            "status",
        )
    )


def is_recent_sql(as_of_sql: str, days: int = RECENT_DAYS) -> str:
    """Build a SQL predicate that matches an ``order_date`` no more than ``days`` before ``as_of_sql``."""
    return f"order_date >= timestampadd(DAY, {-days:d}, {as_of_sql})"


def recent_orders(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = REPORTING_TIME,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return orders with a matching customer from ``days`` before ``as_of`` onwards, including future-dated ones."""
    return join_orders_with_customers(open_tables(spark, source)).filter(
        is_recent_sql(timestamp_literal_sql(as_of), days)
    )


def orders_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose total exceeds the overall mean, along with that mean truncated to six decimal places."""
    orders = open_tables(spark, source)["book_orders"]
    average = orders.agg(truncated_mean("total_amount")).scalar()
    orders_with_average = orders.select(
        "customer_id", "status", "total_amount", average.alias("average")
    )
    return orders_with_average.filter("total_amount > average")


def most_purchased_books(spark: SparkSession, source: Source) -> DataFrame:
    """Return the units sold for each book that has been ordered. The result is not ranked."""
    tables = open_tables(spark, source)
    units_sold = (
        tables["order_details"]
        .groupBy("book_id")
        .agg(F.sum("quantity").alias("total_sold"))
    )
    return (
        select_books_by_id(tables, "title")
        .join(units_sold, "book_id")
        .withColumnRenamed("book_id", "id")
    )


def times_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines for each book, returning 0 for books that have none."""
    tables = open_tables(spark, source)
    line_counts = (
        tables["order_details"]
        .groupBy("book_id")
        .agg(count("*").alias("times_ordered"))
    )
    return (
        select_books_by_id(tables, "title")
        .join(line_counts, "book_id", "left")
        .drop("book_id")
        .fillna(0)
    )


def bestsellers_by_genre(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the ``top`` books by units sold per genre and month, breaking ties by lowest id.

    Spark applies the ``row_number`` limit in each task before the shuffle, so even a skewed genre sends
    at most ``top`` rows per task to its window partition.
    """
    tables = open_tables(spark, source)
    rank_window = Window.partitionBy("sale_month", "genre").orderBy(
        desc("units"), "book_id"
    )
    return (
        join_lines_with_orders(tables)
        .groupBy(truncate_to_month("order_date").alias("sale_month"), "book_id")
        .agg(F.sum("quantity").alias("units"))
        .join(select_books_by_id(tables, "title", "genre"), "book_id")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .select("sale_month", "genre", "sales_rank", "book_id", "title", "units")
    )


def publisher_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up orders, units and revenue by publisher and month, with yearly, publisher and grand totals.

    Each order falls in one month, so order counts are additive over time. They are not additive across
    publishers, so each order is also counted once under a null publisher. This avoids a distinct count
    at every level, and a single shuffle on ``order_id`` serves both totals and the join to orders.
    """
    tables = open_tables(spark, source)
    order_periods = tables["book_orders"].selectExpr(
        "id AS order_id",
        "year(order_date) AS sale_year",
        "month(order_date) AS sale_month",
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("orders_count", "units", "revenue")
    ]
    is_first_in_order = (
        row_number().over(Window.partitionBy("order_id").orderBy("publisher")) == 1
    )
    publisher_and_total_sql = (
        "stack(2, publisher, orders_count, NULL, n_first) AS (publisher, orders_count)"
    )
    monthly_sales = (
        tables["order_details"]
        .join(select_books_by_id(tables, "publisher"), "book_id")
        .repartition("order_id")
        .groupBy("order_id", "publisher")
        .agg(
            lit(1).alias("orders_count"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
        )
        .withColumn("first_of_order", is_first_in_order)
        .join(order_periods, "order_id")
        .groupBy("publisher", "sale_year", "sale_month")
        .agg(*sum_exprs, count_if("first_of_order").alias("n_first"))
        .selectExpr(
            publisher_and_total_sql, "sale_year", "sale_month", "units", "revenue"
        )
    )
    levels = ["publisher", "sale_year", "sale_month"]
    totals = (
        monthly_sales.groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(*sum_exprs)
        .filter("publisher IS NOT NULL OR sale_year IS NULL")
        .selectExpr(
            """CASE WHEN publisher IS NULL THEN 'all' WHEN sale_year IS NULL THEN 'publisher'
                    WHEN sale_month IS NULL THEN 'year' ELSE 'month' END AS grain""",
            "*",
        )
    )
    with bounded_tasks(
        tables[name] for name in ("order_details", "book_orders", "books")
    ):
        return materialize(totals)


def books_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return book pairs that co-occur in at least two orders, with their ``lift`` (observed / expected frequency).

    Orders of every size are included. See ``operators.baskets`` for how large orders are handled efficiently.
    """
    lines = open_tables(spark, source)["order_details"]
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "book_id AS item").distinct()
    )
    n_baskets = basket_items.agg(count_distinct("basket")).scalar()
    lift = (
        col("n_both").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    return (
        count_frequent_pairs(basket_items)
        .withColumn("lift", lift)
        .withColumnsRenamed({"item_a": "book_a", "item_b": "book_b"})
    )


def backorders(
    spark: SparkSession, source: Source, status: str = "Pending"
) -> DataFrame:
    """Allocate each book's stock to orders in ``status``, oldest first, and return those left ``short``.

    Lines with a non-positive quantity and books with null stock are excluded. Negative stock is treated as zero.
    """
    tables = open_tables(spark, source)
    open_orders = (
        tables["book_orders"]
        .filter(col("status") == status)
        .selectExpr("id AS order_id", "order_date")
    )
    demand = (
        tables["order_details"]
        .filter("quantity > 0")
        .groupBy("order_id", "book_id")
        .agg(F.sum("quantity").alias("copies"))
        .join(open_orders, "order_id")
        .join(select_books_by_id(tables, "stock").dropna(), "book_id")
    )
    running_demand = add_running_aggregates(
        demand,
        ["book_id"],
        None,
        ["order_date", "order_id"],
        {"due": ("sum", "copies")},
    )
    return running_demand.filter("due > stock").selectExpr(
        "order_id",
        "order_date",
        "book_id",
        "copies",
        "least(copies, due - stock) AS short",
    )


def verified_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each reviewed book's mean rating from customers who ordered it with that from those who didn't.

    Out-of-range ratings are excluded. A large gap between the two means may indicate fake reviews.
    """
    tables = open_tables(spark, source)
    key_columns = ["customer_id", "book_id"]
    ratings = (
        tables["reviews"]
        .filter(RATING_CHECK.condition)
        .groupBy(key_columns)
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    purchases = (
        join_lines_with_orders(tables)
        .select(key_columns)
        .distinct()
        .withColumn("bought", lit(True))
    )
    return (
        ratings.join(purchases, key_columns, "left")
        .groupBy("book_id")
        .agg(
            expr("sum(IF(bought, n, 0)) AS n_verified"),
            expr(
                "sum(IF(bought, total, NULL)) / sum(IF(bought, n, NULL)) AS verified_mean"
            ),
            expr("sum(IF(bought, 0, n)) AS n_unverified"),
            expr(
                "sum(IF(bought, NULL, total)) / sum(IF(bought, NULL, n)) AS unverified_mean"
            ),
        )
    )
