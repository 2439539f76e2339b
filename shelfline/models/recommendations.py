"""Recommend books from each customer's genre distribution and each genre's most popular books.

The model assumes that a customer first picks a genre, then a book in proportion to its number of buyers.
A customer's genre distribution is smoothed with a shop-wide prior, whose weight is estimated from how often
customers buy within the same genre. A book's score is its probability of being the next purchase.

The ranking within a genre is the same for every customer. For a customer who owns ``n`` books in a segment,
the top ``k`` unpurchased books are therefore among its first ``n + k``. The results are exact, and the number
of candidates scales with purchases rather than with the cross join of customers and books.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    expr,
    grouping,
    least,
    row_number,
)

from shelfline.functions.dates import timestamp_literal
from shelfline.models.results import publish
from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach
from shelfline.operators.numbering import add_sorted_row_numbers
from shelfline.operators.sizing import bounded_tasks
from shelfline.plans.catalogue import select_books_by_id
from shelfline.sources.database import Tables, open_for_write
from shelfline.sources.scratch import ScratchSpace

# A segment ("shelf" in column names) is either a single genre, including null, or the whole shop.
_SEGMENT_COLUMNS = ["whole_shop", "genre"]
# Candidates are generated in chunks of this size to spread skewed customers across tasks.
_RUN = 1000
# Broadcast the first chunk of every segment if together they contain at most this many books.
_MAX_BROADCAST_BOOKS = 500_000
# Lower and upper bounds on the weight of the shop-wide prior, as a pseudo-count of purchases.
_PRIOR_RANGE = (0.1, 100.0)


def recommend_books(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2025, 6, 1),
    top: int = 10,
) -> DataFrame:
    """Recommend ``top`` unpurchased books to each customer, using only customers and purchases seen before ``cutoff``.

    The metrics count the customers with recommendations, and those who later bought a recommended book.
    """
    db = open_for_write(spark, source, output)
    input_tables = [
        db[name] for name in ("order_details", "book_orders", "shop_customers", "books")
    ]
    with bounded_tasks(input_tables), ScratchSpace(spark) as scratch:
        purchases = scratch.table(_get_purchases(db, cutoff))
        history = purchases.filter("earlier")
        popularity = _count_per_segment(history, "book_id", "buyers")
        ranked_books = add_sorted_row_numbers(
            popularity, [*_SEGMENT_COLUMNS, desc("buyers"), "book_id"], "place", scratch
        )
        segment_stats = scratch.table(
            ranked_books.groupBy(_SEGMENT_COLUMNS).agg(
                F.min("place").alias("first"),
                F.max("place").alias("last"),
                F.sum("buyers").alias("shelf_buyers"),
                F.max("buyers").alias("most_buyers"),
            )
        )
        profiles = scratch.table(_build_customer_profiles(history))
        recommendations = _rank_unpurchased(
            _generate_candidates(
                _compute_search_depths(profiles, segment_stats, top),
                ranked_books,
                segment_stats,
                scratch,
            ),
            history,
            top,
        )

        def evaluate(predictions: DataFrame) -> DataFrame:
            outcomes = predictions.join(
                purchases.filter("NOT earlier"), ["customer_id", "book_id"], "left"
            )
            hits = outcomes.groupBy("customer_id").agg(F.count("earlier").alias("hits"))
            return hits.agg(
                F.count("*").alias("n_customers"),
                expr("count_if(hits > 0) AS n_customers_with_hit"),
            )

        return publish(db, "recommendations", recommendations, evaluate)


def _get_purchases(tables: Tables, cutoff: date) -> DataFrame:
    """Return distinct purchases of existing books by existing customers, with genre and ``earlier`` (before ``cutoff``)."""
    is_before_cutoff = col("order_date") < timestamp_literal(cutoff)
    orders = tables["book_orders"].select(
        col("id").alias("order_id"), "customer_id", is_before_cutoff.alias("earlier")
    )
    return (
        tables["order_details"]
        .join(orders, "order_id")
        .groupBy("customer_id", "book_id")
        .agg(bool_or("earlier").alias("earlier"))
        .join(tables["shop_customers"].selectExpr("id AS customer_id"), "customer_id")
        .join(select_books_by_id(tables, "genre"), "book_id")
    )


def _count_per_segment(history: DataFrame, key: str, count: str) -> DataFrame:
    by_segment = history.groupingSets([[key, "genre"], [key]], key, "genre")
    return by_segment.agg(
        (grouping("genre") == 1).alias("whole_shop"), F.count("*").alias(count)
    )


def _build_customer_profiles(history: DataFrame) -> DataFrame:
    """Count each customer's books per segment and in total. Window partitions are small, with one row per segment."""
    total_owned = F.max("n_owned").over(Window.partitionBy("customer_id"))
    return _count_per_segment(history, "customer_id", "n_owned").withColumn(
        "n_total", total_owned
    )


def _fit_prior(profiles: DataFrame, segment_stats: DataFrame) -> tuple[float, float]:
    """Return the weight of the shop-wide genre prior, estimated by the method of moments, and the purchase count.

    With weight ``w``, two books bought by one customer share a genre with probability ``(1 + w * q) / (1 + w)``,
    where ``q`` is the same probability for any two purchases.
    """
    genres = segment_stats.filter("NOT whole_shop")
    sum_of_squares, n_purchases = genres.selectExpr(
        "sum(pow(shelf_buyers, 2))", "sum(shelf_buyers)"
    ).first()
    same_genre_sql = (
        "IF(whole_shop, 0, n_owned / n_total * (n_owned - 1) / (n_total - 1))"
    )
    (same_genre_rate,) = (
        profiles.filter("n_total > 1")
        .selectExpr(f"sum({same_genre_sql}) / count_if(whole_shop)")
        .first()
    )
    min_weight, max_weight = _PRIOR_RANGE
    if same_genre_rate is None or same_genre_rate <= sum_of_squares / n_purchases**2:
        return max_weight, n_purchases or 1
    weight = (1 - same_genre_rate) / (same_genre_rate - sum_of_squares / n_purchases**2)
    return round(min(max(weight, min_weight), max_weight), 4), n_purchases


def _compute_search_depths(
    profiles: DataFrame, segment_stats: DataFrame, top: int
) -> DataFrame:
    """Compute the rank range to search per customer and segment, and the ``weight`` that scales buyers to a score.

    The whole-shop segment is the fallback for genres that the customer hasn't bought from.
    """
    prior, n_purchases = _fit_prior(profiles, segment_stats)
    weight = (
        expr("IF(whole_shop, 0, n_owned / shelf_buyers)") + prior / n_purchases
    ) / (col("n_total") + prior)
    required_rank = col("first") + col("n_owned") + (top - 1)
    return attach(profiles, segment_stats, _SEGMENT_COLUMNS, "inner").withColumns(
        {
            "weight": weight,
            "fills_list": required_rank <= col("last"),
            "last": least("last", required_rank),
        }
    )


def _generate_candidates(
    search_ranges: DataFrame,
    ranked_books: DataFrame,
    segment_stats: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Score the books in ``search_ranges``, pruning those that can't be among the top recommendations.

    If one range has enough books to fill a customer's list, its last book's score is a lower bound for pruning.
    Most ranges end within their segment's first chunk (its head), which is broadcast, if small, to avoid a shuffle.
    """
    books = ranked_books.select("place", "book_id", "buyers")
    head_books = attach(ranked_books, segment_stats, _SEGMENT_COLUMNS, "inner").filter(
        f"place - first < {_RUN}"
    )
    head_books = scratch.table(head_books.select(books.columns))
    head_books = (
        broadcast(head_books)
        if head_books.count() <= _MAX_BROADCAST_BOOKS
        else head_books
    )

    def join_books(df: DataFrame) -> DataFrame:
        return (
            df.filter("in_head")
            .join(head_books, "place")
            .union(df.filter("NOT in_head").join(books, "place"))
        )

    range_ends = join_books(
        search_ranges.selectExpr(
            "*", "last AS place", f"last - first < {_RUN} AS in_head"
        )
    )
    min_score = F.max(expr("IF(fills_list, weight * buyers, 0)")).over(
        Window.partitionBy("customer_id")
    )
    passthrough_columns = ["customer_id", "weight", "floor"]
    chunks = scratch.table(
        range_ends.withColumn("floor", min_score)
        .filter("weight * most_buyers >= floor")
        .selectExpr(
            *passthrough_columns,
            "last",
            f"posexplode(sequence(first, last, {_RUN})) AS (run, start)",
        )
    )
    # Chunks are small when shuffled but large once exploded, so set the partition count to prevent AQE coalescing.
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_ranks = chunks.repartition(n_partitions, "customer_id", "run").selectExpr(
        *passthrough_columns,
        "run = 0 AS in_head",
        f"explode(sequence(start, least(start + {_RUN - 1}, last))) AS place",
    )
    return (
        join_books(candidate_ranks)
        .withColumn("score", expr("weight * buyers"))
        .filter("score >= floor")
    )


def _rank_unpurchased(candidates: DataFrame, history: DataFrame, top: int) -> DataFrame:
    key_columns = ["customer_id", "book_id"]
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "book_id")
    # A book can come from both its genre segment and the whole-shop segment. The max keeps its full, genre-based score.
    return (
        union_all(
            [
                candidates.select(*key_columns, "score"),
                history.select(*key_columns, "earlier"),
            ]
        )
        .groupBy(key_columns)
        .agg(F.max("score").alias("score"), F.max("earlier").alias("owned"))
        .filter("owned IS NULL")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("list_rank"),
            "book_id",
            "score",
        )
        .filter(col("list_rank") <= top)
    )
