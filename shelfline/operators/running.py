"""Running aggregates per key that avoid sending all rows of a skewed key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, shiftright, spark_partition_id

from shelfline.sources.scratch import materialize

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    segment: Column | None,
    order_by: Sequence[str | Column],
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add cumulative aggregates per key, up to and including the current row and its ties.

    ``aggregates`` maps each new column to ``("sum" | "min" | "max", input column)``. Windows are partitioned
    by key and segment; the aggregate of all preceding segments is carried in as one leading row.

    ``segment`` must be non-decreasing in ``order_by`` order and must bound the rows per key and segment. If no
    expression does, pass ``None``: rows are then range-partitioned and materialized, one segment per partition.
    """
    if segment is None:
        segmented_df = materialize(
            df.orderBy(*keys, *order_by).withColumn("_segment", spark_partition_id())
        )
    else:
        segmented_df = df.withColumn("_segment", segment)
    segmented_df = segmented_df.withColumns(
        {name: col(column) for name, (_, column) in aggregates.items()}
    )
    partition_columns = ["_segment", *keys] if segment is None else [*keys, "_segment"]
    agg_exprs = {
        name: _AGGREGATES[func_name](name)
        for name, (func_name, _) in aggregates.items()
    }

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        segmented_df.groupBy(*partition_columns)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {
                "_carried": count("*").over(preceding_window),
                **{
                    name: expr.over(preceding_window)
                    for name, expr in agg_exprs.items()
                },
            }
        )
        .filter("_carried > 0")
    )
    combined_df = segmented_df.unionByName(carryover_df, allowMissingColumns=True)
    if segment is None:
        combined_df = combined_df.repartitionByRange(*partition_columns)
    segment_window = Window.partitionBy(*partition_columns).orderBy(
        isnull("_carried"), *order_by
    )
    return (
        combined_df.withColumns(
            {name: expr.over(segment_window) for name, expr in agg_exprs.items()}
        )
        .filter("_carried IS NULL")
        .select(*df.columns, *aggregates)
        .fillna(
            0,
            [name for name, (func_name, _) in aggregates.items() if func_name == "sum"],
        )
    )


def lookup_max_as_of(
    history_df: DataFrame, probe_df: DataFrame, segment_bits: int = 16
) -> DataFrame:
    """As-of lookup: add to each probe row the maximum values in ``history_df`` for its ``key`` at a lower ``seq``.

    Every other column of ``history_df`` is a value column. ``seq`` is an integer, and each window partition
    covers ``2 ** segment_bits`` consecutive values of it.
    """
    value_aliases = {
        name: f"_marked_{name}"
        for name in history_df.columns
        if name not in ("key", "seq")
    }
    combined_df = probe_df.selectExpr("*", "false AS _is_mark").unionByName(
        history_df.withColumnsRenamed(value_aliases).selectExpr(
            "*", "true AS _is_mark"
        ),
        allowMissingColumns=True,
    )
    max_aggregates = {name: ("max", alias) for name, alias in value_aliases.items()}
    # Sort on a hash first: sorting is fast only if the first column's 8-byte prefix is selective, and a string's may not be.
    combined_df = combined_df.withColumn("_hash", F.hash("key"))
    running_max_df = add_running_aggregates(
        combined_df,
        ["_hash", "key"],
        shiftright("seq", segment_bits),
        ["seq", "_is_mark"],
        max_aggregates,
    )
    return running_max_df.filter("NOT _is_mark").select(
        *probe_df.columns, *value_aliases
    )
