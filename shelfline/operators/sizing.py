"""Tune partition sizes so that per-task memory stays bounded as tables grow.

Spark sizes tasks by compressed bytes. An id takes a few bytes compressed but about 80 in a hash table or sort, so a
default-sized task that reads only key columns needs a gigabyte. A shuffle also has a fixed number of
partitions, which adaptive query execution coalesces but doesn't split for an aggregation.
"""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.frames import union_all

ROWS_PER_PARTITION = 1_000_000
# A join partition is split once it exceeds this multiple of the median partition size.
MAX_SKEW = 2.0
MAX_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    # Rows of a skewed key compress especially well, so the threshold must be low.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8 * 2**20,
}

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_FORCE_SKEW_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"

_settings_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(
    tables: Iterable[DataFrame], n_rows: int | None = None
) -> Iterator[None]:
    """Temporarily configure Spark to scale the task count, rather than task size, with the rows in ``tables``.

    Existing settings that already give smaller tasks are kept. The settings are session-wide, so they also affect
    concurrent queries, and are restored when the session's last active context exits. The tables are counted
    unless the caller passes their total as ``n_rows``.
    """
    combined_df = union_all(table.select() for table in tables)
    spark = combined_df.sparkSession
    n_rows = combined_df.count() if n_rows is None else n_rows
    with _settings_lock:
        settings = _compute_settings(spark, n_rows)
        _original_settings[spark] = {
            key: spark.conf.get(key, None) for key in settings
        } | _original_settings.get(spark, {})
        _active_context_counts[spark] += 1
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _settings_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _compute_settings(spark: SparkSession, n_rows: int) -> dict[str, str]:
    skew_factor = min(float(spark.conf.get(_SKEW_FACTOR)), MAX_SKEW)
    settings = {_FORCE_SKEW_JOIN: "true", _SKEW_FACTOR: str(skew_factor)}
    for key, max_bytes in MAX_BYTES.items():
        current_value = spark.conf.get(key, None)
        settings[key] = (
            current_value
            if current_value and _parse_bytes(current_value) <= max_bytes
            else str(max_bytes)
        )
    key = (
        _INITIAL_PARTITIONS
        if spark.conf.get(_INITIAL_PARTITIONS, None)
        else _PARTITIONS
    )
    return settings | {
        key: str(max(int(spark.conf.get(key)), n_rows // ROWS_PER_PARTITION + 1))
    }


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
