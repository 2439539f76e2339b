"""Find the signatures shared by multiple documents when the vast majority are unique.

Signatures are shuffled to their buckets in packed blocks, costing about six bytes each instead of a full row. The
bucket id forms the upper half of a signature, so the effective signature width grows with the corpus. Colliding
signatures are treated as equal, which can add a false-positive candidate pair but never drops a true one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    distinct,
    from_binary_array,
    mix64,
    run_start_mask,
    to_binary_array,
)
from shelfline.llm.tasks import Chunks, Columns, map_groups, buffer_by_size

SIGNATURES_PER_BUCKET = 500_000
BLOCK_SCHEMA = "bucket long, keys binary, doc_ids binary, homes binary"
# Bytes of a bucket that a task buffers and processes at a time.
PILE_BYTES = 2**24


def bucket_count_for_signatures(rows: DataFrame, count_column: str) -> int:
    """Return the number of buckets needed for the total signature count in ``count_column``."""
    return (rows.agg(F.sum(count_column)).first()[0] or 0) // SIGNATURES_PER_BUCKET + 1


def partition_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray, n_buckets: int
) -> Columns:
    """Pack 64-bit hashes into one block per bucket. The upper 32 bits select the bucket; the lower 32 are the key.

    A signature duplicated within ``hashes`` is already known to be shared. To avoid skew from hot signatures, only
    its first occurrence goes to its home bucket, and the rest are redistributed by a hash of the document id.
    ``homes`` stores the home bucket plus one for all of these occurrences, and 0 for other signatures.
    """
    buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    keys = hashes.astype(np.uint32)
    signatures = buckets << 32 | keys
    duplicate_indices = np.flatnonzero(_duplicate_mask(signatures))
    homes = np.zeros(len(keys), np.uint32)
    homes[duplicate_indices] = buckets[duplicate_indices] + 1
    rerouted_indices = duplicate_indices[
        pd.Index(signatures[duplicate_indices]).duplicated()
    ]
    target_buckets = buckets.astype(np.min_scalar_type(n_buckets))
    target_buckets[rerouted_indices] = (
        mix64(doc_ids[rerouted_indices].view(np.uint64)) % n_buckets
    )

    order = np.argsort(target_buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(target_buckets[order]))
    offsets = np.append(starts, len(order))
    columns = {"keys": keys, "doc_ids": doc_ids, "homes": homes}
    return {
        "bucket": target_buckets[order[starts]],
        **{
            name: to_binary_array(values[order], offsets)
            for name, values in columns.items()
        },
    }


def find_shared_signatures(blocks: DataFrame) -> DataFrame:
    """Return a (``doc_id``, ``signature``) row for every occurrence of a duplicated signature."""
    return map_groups(blocks, ["bucket"], sift, "doc_id long, signature long")


def sift(batches: Chunks) -> Iterator[Columns]:
    """Stream a bucket and emit its shared signatures, keeping one document and an emitted flag per signature."""
    signatures = np.empty(0, np.int64)
    doc_ids = np.empty(0, np.int64)
    is_emitted = np.empty(0, bool)
    for batch in map(pa.concat_batches, buffer_by_size(batches, PILE_BYTES)):
        _, first_indices = np.unique(signatures, return_index=True)
        signatures = signatures[first_indices]
        doc_ids = doc_ids[first_indices]
        is_emitted = is_emitted[first_indices]

        homes = from_binary_array(batch["homes"], np.uint32)[0].astype(np.int64)
        buckets = np.where(homes > 0, homes - 1, batch["bucket"][0].as_py())
        signatures = np.concatenate(
            [signatures, buckets << 32 | from_binary_array(batch["keys"], np.uint32)[0]]
        )
        doc_ids = np.concatenate(
            [doc_ids, from_binary_array(batch["doc_ids"], np.int64)[0]]
        )
        is_shared = np.concatenate([is_emitted, homes > 0]) | _duplicate_mask(
            signatures
        )
        should_emit = is_shared & ~np.pad(is_emitted, (0, len(homes)))
        yield {"doc_id": doc_ids[should_emit], "signature": signatures[should_emit]}
        is_emitted = is_shared


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return (
        pd.Index(distinct(sorted_values[~run_start_mask(sorted_values)])).get_indexer(
            values
        )
        >= 0
    )
