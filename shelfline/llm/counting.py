"""Corpus-wide frequency counts of 64-bit keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    to_list_array,
)
from shelfline.llm.tasks import (
    Chunks,
    Columns,
    map_chunks,
    map_groups,
    buffer_by_size,
    combine_batches,
)

_BUFFER_BYTES = 2**25
_ROWS_PER_BUCKET = 500_000
# First hashes are run-length encoded: sizes holds the number of seconds and counts that belong to each one.
_PARTIAL_COUNTS_SCHEMA = "bucket long, firsts array<long>, sizes array<int>, seconds array<long>, counts array<int>"


def count_keys(
    texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each ``key`` that ``keys_of`` extracts from the ``text`` column, with its count ``n``.

    Keys are pre-aggregated map-side, a few million at a time, so a frequent key reaches Spark as only a few rows.
    """
    partial_counts = map_chunks(
        texts.select("text"), partial(_partial_count_keys, keys_of), "key long, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def count_pairs(
    texts: DataFrame,
    pairs_of: Callable[[pa.Array], np.ndarray],
    n_pairs: int,
    at_least: int,
    common: Broadcast,
) -> DataFrame:
    """Return ``first``, ``second`` and count ``n`` for each hash pair that ``pairs_of`` emits ``at_least`` times.

    Most pairs occur once, so they are shuffled as bucketed arrays and only the returned pairs become rows. Pairs
    with the same first hash are grouped so that it is stored once. ``n_pairs`` is the estimated number of pairs, and
    ``common`` is a broadcast Series of counts for the most frequent first hashes. Both affect only the bucketing.
    """
    count_fn = partial(
        _partial_count_pairs,
        pairs_of,
        common,
        choose_bucket_count(texts.sparkSession, n_pairs),
    )
    partial_counts = map_chunks(texts.select("text"), count_fn, _PARTIAL_COUNTS_SCHEMA)
    return map_groups(
        partial_counts,
        ["bucket"],
        partial(_merge_pair_counts, at_least),
        "first long, second long, n long",
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * GOLDEN_GAMMA + second + np.uint64(1))


def choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Choose enough buckets that each fits in a worker's memory and every shuffle partition gets several."""
    return max(
        n_rows // _ROWS_PER_BUCKET + 1,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _partial_count_keys(
    keys_of: Callable[[pa.Array], np.ndarray], chunks: Chunks
) -> Iterator[Columns]:
    for buffer in buffer_by_size(
        (keys_of(chunk["text"]).view(np.int64) for chunk in chunks), _BUFFER_BYTES
    ):
        yield _count_and_clear_buffer(buffer)


def _count_and_clear_buffer(buffer: list[np.ndarray]) -> Columns:
    """Count the buffered keys, clearing the buffer to avoid keeping two copies in memory."""
    keys = np.concatenate(buffer)
    buffer.clear()
    keys.sort()
    starts = np.flatnonzero(run_start_mask(keys))
    return {"key": keys[starts], "n": np.diff(starts, append=len(keys))}


def _partial_count_pairs(
    pairs_of: Callable[[pa.Array], np.ndarray],
    common: Broadcast,
    n_buckets: int,
    chunks: Chunks,
) -> Iterator[Columns]:
    for buffer in buffer_by_size(
        (pairs_of(chunk["text"]) for chunk in chunks), _BUFFER_BYTES // 2
    ):
        yield _in_buckets(buffer, common.value, n_buckets)


def _in_buckets(buffer: list[np.ndarray], common: pd.Series, n_buckets: int) -> Columns:
    """Aggregate the buffered pairs into one row of partial counts per bucket, and clear the buffer."""
    first, second = np.concatenate(buffer).T
    buffer.clear()
    indices, counts = _sum_by_key(
        hash_pairs(first, second), np.ones(len(first), np.uint8)
    )
    first, second = first[indices], second[indices]
    buckets = _assign_buckets(first, second, common, n_buckets)
    indices = np.argsort(first)
    indices = indices[np.argsort(buckets[indices], kind="stable")]
    for column in (buckets, first, second, counts):
        column[:] = column[indices]
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(buckets) | run_start_mask(first)), len(first)
    )
    bucket_offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(first))
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    return {
        "bucket": buckets[bucket_offsets[:-1]],
        "firsts": to_list_array(
            first[run_offsets[:-1]].view(np.int64), bucket_run_offsets
        ),
        "sizes": to_list_array(
            np.diff(run_offsets).astype(np.int32), bucket_run_offsets
        ),
        "seconds": to_list_array(second.view(np.int64), bucket_offsets),
        "counts": to_list_array(counts.astype(np.int32), bucket_offsets),
    }


def _assign_buckets(
    first: np.ndarray, second: np.ndarray, common: pd.Series, n_buckets: int
) -> np.ndarray:
    """Assign each pair to a bucket by its first hash, salting hot keys to avoid skew.

    Each first hash in ``common`` gets a range of buckets proportional to its count, and the second hash acts as the
    salt within that range. This spreads a hot key over only as many buckets as it needs.
    """
    buckets = (first % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    hot_indices = common.index.get_indexer(first)
    is_hot = hot_indices >= 0
    hot_indices = hot_indices[is_hot]
    range_sizes = common.to_numpy()
    range_offsets = sizes_to_offsets(common.to_numpy())
    positions = (
        second[is_hot].view(np.int64) % range_sizes[hot_indices]
        + range_offsets[hot_indices]
    )
    buckets[is_hot] = positions // (range_offsets[-1] // n_buckets + 1)
    return buckets


def _merge_pair_counts(at_least: int, batches: Chunks) -> Iterator[Columns]:
    partial_counts = combine_batches(batches).select(
        ["firsts", "sizes", "seconds", "counts"]
    )
    firsts, sizes, second, counts = (
        column.flatten().to_numpy() for column in partial_counts.columns
    )
    first = np.repeat(firsts, sizes)
    indices, counts = _sum_by_key(
        hash_pairs(first.view(np.uint64), second.view(np.uint64)), counts
    )
    is_frequent = counts >= at_least
    yield {
        "first": first[indices[is_frequent]],
        "second": second[indices[is_frequent]],
        "n": counts[is_frequent],
    }


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each distinct key, the index of one occurrence and the sum of its counts."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)
