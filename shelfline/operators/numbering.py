"""Assign consecutive row numbers without moving the table into a single partition.

Rows are grouped into blocks (files or partitions). A row's number is its position within its block
plus the row count of all preceding blocks. Only block sizes are collected to the driver: one row per
file or partition, which the driver already tracks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfline.operators.frames import create_literal_df
from shelfline.sources.scratch import ScratchSpace, materialize


def add_sorted_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str = "row_num",
    scratch: ScratchSpace | None = None,
    first: int = 1,
) -> DataFrame:
    """Add row numbers in ``order_by`` order, starting at ``first``. The remaining columns break ties.

    The sorted rows are materialized first. Range partitioning samples its boundaries, so recomputing the
    sort, on reuse or after an executor failure, could move rows between partitions.
    """
    tie_breakers = [column for column in df.columns if column not in map(str, order_by)]
    indexed_df = df.orderBy(*order_by, *tie_breakers).withColumns(
        {"_block": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    return _add_row_numbers(
        scratch.table(indexed_df) if scratch else materialize(indexed_df),
        output_column,
        first,
    )


def add_file_order_row_numbers(
    df: DataFrame, output_column: str, first: int = 1
) -> DataFrame:
    """Add row numbers, starting at ``first``, to an unfiltered DataFrame read directly from Parquet files.

    Numbers are derived from the file path and row index, so nothing is shuffled, duplicate rows get
    distinct numbers, and task retries are deterministic.
    """
    indexed_df = df.withColumns(
        {"_block": col("_metadata.file_path"), "_position": col("_metadata.row_index")}
    )
    return _add_row_numbers(indexed_df, output_column, first)


def _add_row_numbers(
    indexed_df: DataFrame, output_column: str, first: int
) -> DataFrame:
    offsets, next_number = [], first
    for block, min_position, n_rows in sorted(
        indexed_df.groupBy("_block").agg(F.min("_position"), count("*")).collect()
    ):
        offsets.append((block, next_number - min_position))
        next_number += n_rows
    offsets_df = create_literal_df(
        indexed_df.sparkSession,
        offsets,
        f"_block {dict(indexed_df.dtypes)['_block']}, _shift bigint",
    )
    joined_df = indexed_df.join(offsets_df, "_block")
    return joined_df.withColumn(output_column, col("_position") + col("_shift")).drop(
        "_block", "_position", "_shift"
    )
