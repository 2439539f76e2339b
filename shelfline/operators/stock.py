"""Deduct ordered quantities from book stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def sum_units_per_book(order_lines_df: DataFrame) -> DataFrame:
    """Return ``units_ordered`` per ``book_id`` for a batch or streaming DataFrame of order lines."""
    return order_lines_df.groupBy("book_id").agg(
        F.sum("quantity").alias("units_ordered")
    )


def deduct_ordered_stock(books_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
    """Subtract ordered quantities from each book's stock, adding ``old_stock`` and ``units_ordered``.

    Null stock stays null. The new stock is a bigint, so pass the result through ``downcast_stock``.
    """
    return (
        books_df.join(
            sum_units_per_book(order_lines_df).withColumnRenamed("book_id", "id"),
            "id",
            "left",
        )
        .fillna(0, ["units_ordered"])
        .withColumns(
            {"old_stock": col("stock"), "stock": expr("stock - units_ordered")}
        )
    )


def downcast_stock(books_df: DataFrame) -> DataFrame:
    """Cast ``stock`` to int, its declared type, if every value fits.

    Summed stock movements can overflow an int. While any book's stock does, the column is stored as bigint, so that
    no count is lost and no order is rejected because of overflow.
    """
    fits_in_int = books_df.filter(
        "stock IS NOT NULL AND try_cast(stock AS int) IS NULL"
    ).isEmpty()
    return books_df.withColumn(
        "stock", col("stock").cast("int" if fits_in_int else "bigint")
    )
