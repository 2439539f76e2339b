"""Bucket the three largest tables by order ID to co-locate each order with its lines and payments.

Shuffling these tables by order is most of the cost of the sales and payment reports. Bucketing lets a batch
of reports shuffle only once. Spark never splits a bucket, so don't use this if one order has a large share
of all lines; the unbucketed tables handle that skew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import run_concurrently
from shelfline.shop import STORED_TABLES
from shelfline.sources.database import Source, open_tables
from shelfline.sources.scratch import new_temp_path

_ORDER_KEY_COLUMNS = {
    "book_orders": "id",
    "order_details": "order_id",
    "payments": "order_id",
}


def bucket_tables_by_order(
    spark: SparkSession, source: Source, buckets: int
) -> dict[str, DataFrame]:
    """Return the stored tables for use as a report's ``source``, with orders, lines and payments bucketed.

    The bucketed copies are written to the shared folder.
    """
    tables = open_tables(spark, source)
    folder = new_temp_path(spark, "by-order")

    def write_bucketed_copy(name: str) -> DataFrame:
        bucket_column = _ORDER_KEY_COLUMNS[name]
        copy_name = f"{name}_{uuid.uuid4().hex}"
        # Repartition to match the bucketing, so that each bucket is written as one sorted file.
        writer = (
            tables[name]
            .repartition(buckets, bucket_column)
            .write.bucketBy(buckets, bucket_column)
            .sortBy(bucket_column)
        )
        writer.saveAsTable(copy_name, format="parquet", path=f"{folder}/{name}")
        return spark.table(copy_name)

    bucketed_tables = dict(
        zip(
            _ORDER_KEY_COLUMNS,
            run_concurrently(spark, write_bucketed_copy, _ORDER_KEY_COLUMNS),
        )
    )
    return {spec.name: tables[spec.name] for spec in STORED_TABLES} | bucketed_tables
