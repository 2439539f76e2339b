"""Approximate reports that accept a bounded error in order to shuffle small sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    spark_partition_id,
)

from shelfline.functions.dates import truncate_to_month
from shelfline.plans.catalogue import select_books_by_id
from shelfline.plans.sales import join_lines_with_orders
from shelfline.sources.database import Source, open_tables

# 2^14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# Quantiles are exact up to this many values; beyond that, the rank error is about 0.04%.
KLL_SIZE = 8192
# Pre-aggregate sketches into this many salt buckets, so that no task receives a sketch from every input task.
MERGE_SALT_BUCKETS = 256


def approx_monthly_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact order line count and approximate distinct buyer count per month and genre."""
    tables = open_tables(spark, source)
    approx_buyers = hll_sketch_estimate(
        hll_sketch_agg("customer_id", HLL_REGISTER_BITS)
    )
    return (
        join_lines_with_orders(tables)
        .join(select_books_by_id(tables, "genre"), "book_id")
        .groupBy(truncate_to_month("order_date").alias("sale_month"), "genre")
        .agg(count("*").alias("n_lines"), approx_buyers.alias("buyers"))
    )


def approx_order_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amount per month, without interpolation."""
    orders = open_tables(spark, source)["book_orders"]
    monthly_sketches = (
        orders.groupBy(
            truncate_to_month("order_date").alias("sale_month"), _merge_salt()
        )
        .agg(
            count("*").alias("n"),
            expr(f"kll_sketch_agg_bigint(bigint(total_amount), {KLL_SIZE}) AS sketch"),
        )
        .groupBy("sale_month")
        .agg(
            F.sum("n").alias("n_orders"),
            expr(f"kll_merge_agg_bigint(sketch, {KLL_SIZE}) AS sketch"),
        )
    )
    quantiles = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS decimal(18,0)) AS p{percentile}"
        for percentile in (50, 90, 99)
    ]
    return monthly_sketches.selectExpr("sale_month", "n_orders", *quantiles)


def approx_most_ordered_books(
    spark: SparkSession, source: Source, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return books that appear on at least ``share`` of all order lines, with their estimated ``n_lines``.

    Each estimate is off by at most ``error`` times the total line count. Every book that reaches
    ``share`` is included, and every book below ``share - 2 * error`` is excluded.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    # The error of a frequent-items sketch is at most 3.5 / num_counters of its input row count.
    num_counters = math.ceil(3.5 / error)
    merged_sketch = (
        open_tables(spark, source)["order_details"]
        .groupBy(_merge_salt())
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(book_id, {num_counters}) AS sketch"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would yield an empty sketch.
        .groupBy(lit("all").alias("lines"))
        .agg(
            F.sum("n").alias("n"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "n",
            f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (book_id, n_lines)",
        )
        .filter(col("n_lines") >= col("n") * (share - error))
        .drop("n")
    )


def _merge_salt() -> Column:
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")
