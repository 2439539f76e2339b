"""Join helpers that let adaptive query execution (AQE) split a skewed key across tasks.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, and never on
the null-supplying side of an outer join. A plain join of a fact table to a stored parent table
meets both conditions. These helpers cover the joins that don't. None uses a broadcast hint: Spark
broadcasts a side when runtime statistics show it is small, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

# Ids are grouped into buckets of 2 ** 16, which are merged into at most MAX_RANGES filter ranges.
STRETCH_BITS = 16
MAX_RANGES = 64
# At this many buckets, the ids are scattered across the table and a range filter would prune nothing.
MAX_ID_RANGES = 10_000


def attach(
    rows: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregate with few rows per key, using null-safe equality.

    A plain equi-join would run in the same stage as the aggregate, where it can't be split, and send
    all rows for a key to one task. A null-safe join is partitioned differently, so each side gets its
    own shuffle.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(aggregate_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(
    stored: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose ``keys`` appear in ``keys_df``, using a null-safe semi join.

    Use this before aggregating or joining a large table when only the keys of a small materialized table
    are needed: Spark then broadcasts those keys and shuffles only the matching rows.
    """
    return attach(stored, keys_df.select(*keys).distinct(), keys, "left_semi")


def filter_by_id_ranges(stored: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the stored rows whose ``column`` is in one of a few ranges covering ``ids``, a single integer column.

    Unlike a join, this filter is pushed down to Parquet, which skips other ranges if the table is roughly sorted by ``column``.
    """
    ids = ids.toDF("id").dropna()
    buckets = (
        ids.groupBy(shiftright("id", STRETCH_BITS))
        .agg(F.min("id"), F.max("id"))
        .take(MAX_ID_RANGES)
    )
    if len(buckets) == MAX_ID_RANGES:
        return stored
    if not buckets:
        return stored.limit(0)
    _, min_ids, max_ids = zip(*sorted(buckets))
    widest_gap_indices = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )[: MAX_RANGES - 1]
    bounds = pairwise([0, *sorted(widest_gap_indices), len(min_ids)])
    return stored.filter(
        " OR ".join(
            f"{column} >= {min_ids[start]} AND {column} <= {max_ids[end - 1]}"
            for start, end in bounds
        )
    )


def find_parents_without_children(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Return the parents with no child matching on ``key``. Child keys are deduplicated before the shuffle."""
    return parents.join(children.select(key).distinct(), key, "left_anti")


def with_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_filter: Column | None = None,
    keep_orphans: bool = False,
) -> DataFrame:
    """Outer join parents to their children, tolerating skew where one parent has most of the children.

    A parent without children yields one row with null child columns. Children that fail ``child_filter``
    yield no row, but their parent is not treated as childless. ``keep_orphans`` makes this a full outer
    join, in which an orphaned child has null in ``key`` and in the parent's columns.
    """
    filtered_df = (
        children if child_filter is None else children.filter(child_filter)
    ).withColumnRenamed(key, "_parent")
    joined_df = filtered_df.join(
        parents, expr(f"_parent = {key}"), "left" if keep_orphans else "inner"
    )
    return joined_df.drop("_parent").unionByName(
        find_parents_without_children(parents, children, key), allowMissingColumns=True
    )
