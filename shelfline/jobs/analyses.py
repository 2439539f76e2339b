"""The batch that runs the shop's standing analytical queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.frames import count_rows_per_frame
from shelfline.plans import catalogue, customers, sales
from shelfline.session import run_concurrently
from shelfline.sources.database import Database
from shelfline.sources.files import Folder, fingerprint_files
from shelfline.sources.scratch import new_temp_path

ANALYSES = (
    catalogue.genre_or_bargain_books,
    catalogue.genre_books_under_price,
    catalogue.cheap_books_with_reviews,
    catalogue.pricier_than_any,
    catalogue.cheaper_than_all,
    customers.customers_by_order_status,
    customers.small_or_no_orders,
    customers.customer_order_reconciliation,
    customers.customers_with_large_orders,
    customers.repeat_customers,
    customers.repeat_customers_in_order_ids,
    customers.customer_ids_except_order_ids,
    sales.times_ordered,
    sales.orders_above_average,
)
_INPUT_TABLES = ("books", "shop_customers", "book_orders", "order_details", "reviews")


def run_analytical_queries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each of ``ANALYSES`` as Parquet to ``output/<name>``, and return their row counts.

    A result gets its name only once it is complete, so a restart computes just the missing ones.
    All results in a folder come from the same data: after the tables change, choose a new folder.
    """
    db = Database(spark, source)
    results = Folder(spark, output or new_temp_path(spark, "analyses"))
    _register_inputs(
        results,
        fingerprint_files(
            spark, [path for name in _INPUT_TABLES for path in db.paths(name)]
        ),
    )
    tables = {name: db[name] for name in _INPUT_TABLES}
    plans = {analysis.__name__: analysis(spark, tables) for analysis in ANALYSES}

    def write(name: str) -> None:
        draft = f"_drafts/{name}-{uuid.uuid4().hex}"
        plans[name].write.parquet(results / draft)
        results.rename(draft, name)

    run_concurrently(spark, write, [name for name in plans if not results.exists(name)])
    written = {
        name: spark.read.schema(plan.schema).parquet(results / name)
        for name, plan in plans.items()
    }
    return count_rows_per_frame(written, "query_name")


def _register_inputs(results: Folder, inputs: str) -> None:
    if not results.exists("_inputs"):
        results.create_text("_inputs", inputs)
    elif results.read_text("_inputs") != inputs:
        raise FileExistsError(f"{results.uri} holds results of other data")
