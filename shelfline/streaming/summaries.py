"""Streaming aggregations over incoming order lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfline.functions.dates import truncate_to_day
from shelfline.operators.frames import last_per_key
from shelfline.operators.stock import sum_units_per_book
from shelfline.plans.payments import aggregate_payments
from shelfline.plans.sales import aggregate_new_sales, merge_new_sales
from shelfline.shop import LOW_STOCK_THRESHOLD, ORDER_LINES, PAYMENTS
from shelfline.sources.database import Append, Database, Replace, Write, open_for_write
from shelfline.sources.scratch import ScratchSpace
from shelfline.streaming.runner import LandingZone, TableLayout, run_stream


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``live_daily_sales``, attributing each incoming order line to the date of its stored order.

    ``live_daily_sales_orders`` tracks the orders already counted, so an order whose lines span several
    batches is counted only once.
    """
    db = open_for_write(spark, source, output)
    landing = LandingZone(spark, source)
    db.declare(
        "live_daily_sales", "sale_date date, orders_count bigint, total_sales bigint"
    )
    db.declare("live_daily_sales_orders", "order_id bigint")

    def process_batch(
        order_lines: DataFrame, scratch: ScratchSpace
    ) -> dict[str, Write]:
        new_sales = scratch.table(
            aggregate_new_sales(
                order_lines, db["book_orders"], db["live_daily_sales_orders"]
            )
        )
        return {
            "live_daily_sales": Replace(
                merge_new_sales(db["live_daily_sales"], new_sales).drop("refreshed")
            ),
            "live_daily_sales_orders": Append(
                new_sales.filter("NOT known").select("order_id")
            ),
        }

    order_lines = landing.arriving(ORDER_LINES).select("order_id", "subtotal")
    run_stream(
        db,
        "live_daily_sales",
        landing,
        order_lines,
        process_batch,
        interval,
        {"live_daily_sales_orders": TableLayout("order_id")},
    )
    return db["live_daily_sales"]


def stream_payment_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain payment totals per day and payment method in ``daily_takings``. Undated payments have a null day."""
    db = open_for_write(spark, source, output)
    landing = LandingZone(spark, source)
    summary = aggregate_payments(
        landing.arriving(PAYMENTS),
        truncate_to_day("payment_date").alias("payment_day"),
        "payment_method",
    )
    db.declare("daily_takings", summary.schema)

    def process_batch(totals: DataFrame, _: ScratchSpace) -> dict[str, Write]:
        return {"daily_takings": Replace(totals)}

    run_stream(
        db,
        "daily_takings",
        landing,
        summary,
        process_batch,
        interval,
        output_mode="complete",
    )
    return db["daily_takings"]


def stream_stock_levels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    low_stock: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Maintain ``stock_levels``: each book's stock at the job's first run, minus the units ordered.

    Spark's state store holds the running total per book and emits the totals that each batch updates. These are
    appended to ``stock_totals``, so a batch neither reads nor rewrites the catalogue.
    """
    db = open_for_write(spark, source, output)
    landing = LandingZone(spark, source)
    totals = sum_units_per_book(landing.arriving(ORDER_LINES))
    db.declare("stock_totals", "book_id bigint, units_ordered bigint, version bigint")
    if "opening_stock" not in db:
        db.commit(
            {
                "opening_stock": Replace(
                    db["books"].selectExpr("id AS book_id", "bigint(stock) AS stock")
                )
            }
        )

    def process_batch(updated_totals: DataFrame, _: ScratchSpace) -> dict[str, Write]:
        return {
            "stock_totals": Append(
                updated_totals.withColumn("version", lit(db.version).cast("bigint"))
            )
        }

    layouts = {"stock_totals": TableLayout("book_id", _get_latest_totals)}
    run_stream(db, "stock_levels", landing, totals, process_batch, interval, layouts)
    return stock_levels(db, low_stock)


def stock_levels(db: Database, low_stock: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Return each book's ``units_ordered``, ``stock`` and ``low_stock`` flag as of the last committed batch."""
    books = (
        db["opening_stock"]
        .join(_get_latest_totals(db["stock_totals"]), "book_id", "left")
        .fillna(0, ["units_ordered"])
    )
    levels = books.selectExpr(
        "book_id", "units_ordered", "stock - units_ordered AS stock"
    )
    return levels.withColumn(
        "low_stock", coalesce(col("stock") < low_stock, lit(False))
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return last_per_key(totals, ["book_id"], ["version"])
