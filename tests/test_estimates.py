"""Tests that estimates stay within their error bounds on inputs large enough for the sketches to approximate."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from shelfline.expected import expand_includes
from shelfline.plans import estimates
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, run_sql


def assert_buyer_estimates_close(result_df, exact):
    estimated = {
        (month, genre): (n_lines, n_buyers)
        for month, genre, n_lines, n_buyers in result_df.collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (n_lines, n_buyers) in exact.items():
        assert estimated[key][0] == n_lines
        assert abs(estimated[key][1] - n_buyers) <= max(3, 0.05 * n_buyers)


def test_buyer_estimates_with_edge_case_rows(spark, shop):
    folder = shop(**generate_edge_case_tables(seed=3))
    sql = "select sale_month, genre, count(*) n, count(distinct customer_id) d from {{plans/sold_books}} group by all"
    rows = run_sql(folder, expand_includes(sql)).to_pylist()
    exact = {(row["sale_month"], row["genre"]): (row["n"], row["d"]) for row in rows}
    assert_buyer_estimates_close(estimates.approx_monthly_buyers(spark, folder), exact)


def test_buyer_estimates_with_high_cardinality(spark):
    ids_df = spark.range(300_000)
    tables = {
        "books": spark.sql("SELECT 1L AS id, string(NULL) AS genre"),
        "book_orders": ids_df.selectExpr(
            "id",
            "id % 200000 AS customer_id",
            "TIMESTAMP_NTZ '2025-01-01' AS order_date",
        ),
        "order_details": ids_df.selectExpr("id AS order_id", "1L AS book_id"),
    }
    result_df = estimates.approx_monthly_buyers(spark, tables)
    assert_buyer_estimates_close(
        result_df, {(result_df.first().sale_month, None): (300_000, 200_000)}
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    # February has three orders whose amounts are too large to distinguish at double precision.
    orders_df = spark.range(200_003).selectExpr(
        "IF(id < 3, TIMESTAMP_NTZ '2025-02-01', TIMESTAMP_NTZ '2025-01-31 23:59:59') AS order_date",
        "CAST(IF(id < 3, 999999999999999997 + id, id * id % 1000003 - 50) AS decimal(18,0)) AS total_amount",
    )
    result = collect_sorted_rows(
        estimates.approx_order_amount_quantiles(spark, {"book_orders": orders_df})
    )
    assert len(result) == 2
    for month, n_orders, *quantiles in result:
        amounts = sorted(
            orders_df.filter(F.month("order_date") == month.month)
            .toArrow()["total_amount"]
            .to_pylist()
        )
        assert n_orders == len(amounts) and quantiles == sorted(quantiles)
        for fraction, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 1 + 0.005 * n_orders
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * n_orders <= max_rank + tolerance
            )


def test_finds_heavy_hitters_in_long_tail(spark):
    # Books -1, -2 and -3 account for a third, exactly 0.5% and just under 0.4% of order lines; all others appear once.
    position_expr = "id * 7919 % 600000"
    book_id_expr = f"CASE WHEN {position_expr} < 200000 THEN -1 WHEN {position_expr} < 203000 THEN -2 WHEN {position_expr} < 205399 THEN -3 ELSE id END"
    order_lines_df = spark.range(600_000).selectExpr(f"{book_id_expr} AS book_id")
    heavy_hitters = dict(
        estimates.approx_most_ordered_books(
            spark, {"order_details": order_lines_df}
        ).collect()
    )
    assert heavy_hitters.keys() == {-1, -2}
    assert (
        abs(heavy_hitters[-1] - 200_000) <= 600 and abs(heavy_hitters[-2] - 3000) <= 600
    )


def test_empty_input_returns_no_estimates(spark, shop):
    folder = shop()
    assert estimates.approx_most_ordered_books(spark, folder).isEmpty()
    assert estimates.approx_order_amount_quantiles(spark, folder).isEmpty()
