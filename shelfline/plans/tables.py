"""Generic query plans that work on any stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate

from shelfline.operators.numbering import add_sorted_row_numbers
from shelfline.shop import STORED_TABLES
from shelfline.sources.database import Source, open_tables


def scan_table(
    spark: SparkSession, source: Source, table: str = "book_promotions"
) -> DataFrame:
    """Read all rows of ``table`` using its declared schema."""
    return open_tables(spark, source)[table]


def number_rows(
    spark: SparkSession,
    source: Source,
    table: str = "book_orders",
    order_by: Sequence[str] = ("order_date", "id"),
    also_show: Sequence[str] = (),
) -> DataFrame:
    """Select the ``order_by`` and ``also_show`` columns and add each row's sort position as ``row_num``."""
    df = open_tables(spark, source)[table]
    return add_sorted_row_numbers(
        df.select([name for name in df.columns if name in (*order_by, *also_show)]),
        order_by,
    )


def get_case_insensitive_tables(
    spark: SparkSession, source: Source
) -> dict[str, DataFrame]:
    """Return the stored tables with string columns collated to ignore case and trailing spaces.

    The result can be passed to any report as its ``source``. Filters on string columns are then no
    longer pushed down to Parquet.
    """
    tables = open_tables(spark, source)
    return {
        spec.name: tables[spec.name].withColumns(
            {
                c.name: collate(c.name, "UTF8_LCASE_RTRIM")
                for c in spec.columns
                if c.type == "string"
            }
        )
        for spec in STORED_TABLES
    }
