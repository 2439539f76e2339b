"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the plan shallow; Spark re-analyses the whole plan at every step.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def count_rows_per_frame(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per DataFrame, with its name and its row count as ``n_rows``."""
    return union_all(
        df.agg(lit(name).alias(name_column), count("*").alias("n_rows"))
        for name, df in dfs.items()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation shuffles one row per key per task."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation shuffles one row per key per task."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_columns)).alias("_row")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
