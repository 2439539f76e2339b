"""A single-hash Bloom filter that lets tasks skip keys that are definitely not in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

BITS_PER_KEY = 32
# 32 MB. An overloaded filter has more false positives, but never false negatives.
MAX_BITS = 2**28


class KeyFilter:
    """Bloom filter over the well-mixed 64-bit hashes in column ``key``. Counts ``table``, so it should be materialized."""

    def __init__(self, table: DataFrame) -> None:
        n_bits = min(64 << (table.count() * BITS_PER_KEY // 64).bit_length(), MAX_BITS)
        cell_index = shiftright("key", 6).bitwiseAND(n_bits // 64 - 1).alias("cell")
        nonzero_cells = (
            table.groupBy(cell_index)
            .agg(expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"))
            .toArrow()
        )
        self._cells = np.zeros(n_bits // 64, np.int64)
        self._cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is true for every key in the table, with occasional false positives."""
        keys = keys.view(np.int64)
        return (
            self._cells[(keys >> 6) & (len(self._cells) - 1)] >> (keys & 63) & 1
        ).astype(bool)
