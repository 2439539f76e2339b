"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

import atexit
import re
import tempfile
import threading
import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Joins that keep every row of a skewed key rely on these settings to split it across tasks.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition, such as a bestseller's, is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, tasks report only an average block size, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}
SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    # Prefer a shuffled hash join to a sort-merge join when the build side's partitions are this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A sketch per month and genre fits in memory. By default Spark falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterative jobs regenerate the same classes in each iteration, more than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-book streaming state does not fit on the heap for a large catalogue.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression takes longer than planning a report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPARK_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

MAX_CONCURRENT_ACTIONS = 8

_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``SETTINGS``, overridden by ``settings``.

    Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("shelfline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def warn_on_missing_settings(spark: SparkSession) -> None:
    """Warn if a cluster session was built without ``SKEW_JOIN_SETTINGS``."""
    if _is_local(spark):
        return
    if missing := [
        key
        for key in SKEW_JOIN_SETTINGS
        if spark.conf.get(key, _SPARK_DEFAULTS.get(key, "false")) == "false"
    ]:
        warnings.warn(
            f"a hot key may end up in one task without {', '.join(missing)}",
            stacklevel=2,
        )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor must be able to reach.

    Only a local session may leave it unset. That session is given a temporary one, which goes when Python exits.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        if (
            checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
            or context.getCheckpointDir()
        ):
            return checkpoint_dir.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="shelfline-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        context.setCheckpointDir(temp_dir.name)
        return context.getCheckpointDir()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on the items concurrently, so that one job's stragglers don't leave the cluster idle.

    The jobs inherit the caller's job group and scheduler pool. Results are in the order of ``items``.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap the action once per item: threads must not share one copy of the local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
