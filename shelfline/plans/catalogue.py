"""Reports on books: stock, prices, editions and reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from shelfline.functions.dates import days_before
from shelfline.functions.numbers import greater_than_any, less_than_all, integer_mean
from shelfline.operators.joins import find_parents_without_children, with_children
from shelfline.shop import LOW_STOCK_THRESHOLD, REPORTING_TIME
from shelfline.sources.database import Source, Tables, open_tables


def select_books_by_id(tables: Tables, *columns: str) -> DataFrame:
    """Select ``columns`` from books, with ``id`` aliased to ``book_id`` to match the child tables' join key."""
    return tables["books"].selectExpr("id AS book_id", *columns)


def book_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full catalogue with prices and stock levels."""
    return select_books_by_id(
        open_tables(spark, source), "title", "author", "genre", "price", "stock"
    )


def low_stock_books(
    spark: SparkSession, source: Source, below: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return books with fewer than ``below`` copies in stock. Books with null stock are excluded."""
    return (
        open_tables(spark, source)["books"]
        .filter(col("stock") < below)
        .select("id", "title", "stock")
    )


def genre_or_bargain_books(
    spark: SparkSession,
    source: Source,
    genre: str = "Dystopian",
    price_below: float = 15,
    stock_above: int = 5,
) -> DataFrame:
    """Return books in ``genre``, plus any others priced under ``price_below`` with stock over ``stock_above``."""
    is_bargain = (col("price") < price_below) & (col("stock") > stock_above)
    books_df = open_tables(spark, source)["books"]
    return books_df.filter((col("genre") == genre) | is_bargain).select(
        "title", "author", "price"
    )


def genre_books_under_price(
    spark: SparkSession, source: Source, genre: str = "Romance", below: float = 20
) -> DataFrame:
    """Return books in ``genre`` that cost less than ``below``."""
    books_df = open_tables(spark, source)["books"]
    return books_df.filter((col("genre") == genre) & (col("price") < below)).select(
        "title", "price"
    )


def pricier_than_any(
    spark: SparkSession, source: Source, genre: str = "Romance"
) -> DataFrame:
    """Return books that cost more than at least one book in ``genre``, or no rows if the genre is empty."""
    books_df = open_tables(spark, source)["books"]
    prices_df = books_df.filter(col("genre") == genre).select("price")
    return books_df.filter(greater_than_any(col("price"), prices_df)).select(
        "title", "price"
    )


def cheaper_than_all(
    spark: SparkSession, source: Source, genre: str = "Fiction"
) -> DataFrame:
    """Return books that cost less than every book in ``genre``, or all books if the genre is empty."""
    books_df = open_tables(spark, source)["books"]
    prices_df = books_df.filter(col("genre") == genre).select("price")
    return books_df.filter(less_than_all(col("price"), prices_df)).select("title")


def book_edition_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return every edition that has a matching book, with the book's title."""
    tables = open_tables(spark, source)
    editions_df = tables["book_editions"].join(
        select_books_by_id(tables, "title"), "book_id"
    )
    return editions_df.select(
        "book_id", "title", "edition_id", "published_year", "edition_info"
    )


def book_with_editions(
    spark: SparkSession, source: Source, min_editions: int = 1
) -> DataFrame:
    """Return the edition count of each book with at least ``min_editions`` editions."""
    tables = open_tables(spark, source)
    edition_counts_df = (
        tables["book_editions"]
        .groupBy("book_id")
        .agg(count("*").alias("edition_count"))
    )
    return select_books_by_id(tables, "title").join(
        edition_counts_df.filter(col("edition_count") >= min_editions), "book_id"
    )


def review_by_id(spark: SparkSession, source: Source, review_id: int = 1) -> DataFrame:
    """Return the review with ``review_id``, if any. Other row groups are pruned using Parquet statistics."""
    return open_tables(spark, source)["reviews"].filter(col("id") == review_id)


def books_never_reviewed(spark: SparkSession, source: Source) -> DataFrame:
    """Books without a single review."""
    tables = open_tables(spark, source)
    books_df = tables["books"].select("id", "title", "author")
    return find_parents_without_children(
        books_df, tables["reviews"].selectExpr("book_id AS id"), "id"
    )


def top_rated_books(
    spark: SparkSession, source: Source, min_reviews: int = 4
) -> DataFrame:
    """Return the mean rating, truncated to an integer, of each book with at least ``min_reviews`` reviews.

    All reviews are included, and the result is neither sorted nor filtered by rating.
    """
    tables = open_tables(spark, source)
    ratings_df = (
        tables["reviews"]
        .groupBy("book_id")
        .agg(
            integer_mean("rating").alias("average_rating"),
            count("*").alias("review_count"),
        )
    )
    return select_books_by_id(tables, "title").join(
        ratings_df.filter(col("review_count") >= min_reviews), "book_id"
    )


def cheap_books_with_reviews(
    spark: SparkSession, source: Source, below: float = 25
) -> DataFrame:
    """Left join books priced under ``below`` to their reviews. Unreviewed books get null review columns."""
    tables = open_tables(spark, source)
    books_df = (
        tables["books"].filter(col("price") < below).select("id", "title", "price")
    )
    reviews_df = tables["reviews"].selectExpr("book_id AS id", "rating", "review_text")
    return with_children(books_df, reviews_df, "id").select(
        "id", "title", "price", "rating", "review_text"
    )


def book_scorecard(
    spark: SparkSession, source: Source, low_stock: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return one row per book with sales, rating, edition and promotion metrics and a low-stock flag.

    Each table is aggregated to one row per book before it is joined, which avoids join fan-out and
    skew from bestsellers.
    """
    tables = open_tables(spark, source)
    metrics_by_table = {
        "order_details": [
            "count(*) AS n_lines",
            "sum(quantity) AS units_sold",
            "sum(subtotal) AS revenue",
        ],
        "reviews": ["count(*) AS n_reviews", "sum(rating) / count(*) AS mean_rating"],
        "book_editions": ["count(*) AS n_editions"],
        "book_promotions": ["count(*) AS n_promotions"],
    }
    scorecard_df = select_books_by_id(tables, "title", "stock")
    for table_name, aggregates in metrics_by_table.items():
        scorecard_df = scorecard_df.join(
            tables[table_name].groupBy("book_id").agg(*map(expr, aggregates)),
            "book_id",
            "left",
        )
    return (
        scorecard_df.fillna(
            0,
            [
                "n_lines",
                "units_sold",
                "revenue",
                "n_reviews",
                "n_editions",
                "n_promotions",
            ],
        )
        .withColumn("low_stock", coalesce(col("stock") < low_stock, lit(False)))
        .drop("stock")
    )


def restock_list(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = REPORTING_TIME,
    days: int = 30,
    low_stock: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Return low-stock books whose sales in the last ``days`` days exceed their stock, with the publisher's email.

    Negative stock counts as a shortfall even without recent sales.
    """
    tables = open_tables(spark, source)
    recent_orders_df = tables["book_orders"].filter(
        col("order_date") >= days_before(as_of, days)
    )
    demand_df = (
        tables["order_details"]
        .join(recent_orders_df.selectExpr("id AS order_id"), "order_id", "left_semi")
        .groupBy("book_id")
        .agg(F.sum("quantity").alias("recent_units"))
    )
    understocked_df = (
        select_books_by_id(tables, "title", "publisher", "stock")
        .filter(col("stock") < low_stock)
        .join(demand_df, "book_id", "left")
        .fillna(0, ["recent_units"])
        .filter("stock < recent_units")
    )
    contacts_df = tables["publishers"].selectExpr(
        "name AS publisher", "email AS publisher_email"
    )
    return understocked_df.join(contacts_df, "publisher", "left").selectExpr(
        "book_id",
        "title",
        "publisher",
        "publisher_email",
        "stock",
        "recent_units",
        "recent_units - stock AS shortfall",
    )
