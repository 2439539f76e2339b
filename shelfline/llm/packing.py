"""Best-fit packing of documents into training windows (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024).

A document is split only if it is longer than a window, into full windows and one remainder. The pieces are
randomly assigned to shards of bounded size, and each shard is packed with best-fit decreasing: longest piece
first, each into the open window with the least remaining capacity that fits it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfline.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    sizes_to_list_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from shelfline.llm.documents import select_keyed_texts
from shelfline.llm.tasks import (
    CHUNK_BYTES,
    Chunks,
    Columns,
    map_chunks,
    map_groups,
    combine_batches,
)
from shelfline.llm.tokenizing import default_tokenizer, encoder_for
from shelfline.sources.scratch import materialize

# 32 MB per shard, including token ids, at a window of 1,024. Each shard may leave about one window partly empty.
PIECES_PER_SHARD = 8192

_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack ``docs`` into training sequences. See ``assemble_sequences`` for the output schema."""
    return assemble_sequences(
        place_pieces(split_documents(docs, tokenizer, window, end_id), window),
        window,
        pad_id,
    )


def split_documents(
    docs: DataFrame, tokenizer: str | None = None, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and a remainder.

    Returns each piece's ``doc_id``, ``start`` and ``length``, the document's ``doc_tokens``, and ``ids`` encoded as
    little-endian uint32. ``tokenizer`` is a ``tokenizers`` file that must be readable from every executor.
    A null or empty text yields only the end id. Every row is packed, including rows with a null or duplicate id.
    """
    split_fn = partial(
        _tokenize_and_split, tokenizer or default_tokenizer(), window, end_id
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(
        select_keyed_texts(docs).drop("text_key"),
        split_fn,
        schema,
        chunk_bytes=2 * CHUNK_BYTES,
    )


def place_pieces(
    pieces: DataFrame, window: int = 1024, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. ``length`` must be 1 to ``window``.

    Sequence ids are unique but not consecutive. The pieces are materialized first and their shards are derived
    from the written data, so a retried task produces the same placement.
    """
    # Token ids go to disk twice, here and in the shuffle. The default codec barely exploits their skewed byte distribution.
    pieces = materialize(pieces.drop("sequence_id", "offset"), compression="zstd")
    n_shards = pieces.count() // pieces_per_shard + 1
    # The row index within the file distinguishes duplicate rows.
    row_hash = xxhash64("doc_id", "start", "_metadata.row_index")
    sharded = pieces.select(
        struct("*").alias("piece"),
        row_hash.alias("draw"),
        pmod(row_hash, n_shards).alias("shard"),
    )
    schema = f"piece struct<{pieces.schema.toDDL()}>, sequence_id long, offset long"
    return map_groups(
        sharded, ["shard"], partial(_place_pieces, window), schema
    ).select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    placed_pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, ``n_tokens``, ``input_ids`` and its ``pieces``.

    ``input_ids`` is padded to ``window``, unless ``n_tokens`` is a power of two and can be batched without padding.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    sequences = sequences.select(
        "sequence_id",
        aggregate(
            "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
    schema = """
        sequence_id long, n_tokens long, input_ids array<int>,
        pieces array<struct<offset: long, length: long, doc_id: long, start: long>>
    """
    return map_chunks(
        sequences, partial(_pad_sequences, window, pad_id), schema, column="ids"
    )


class WindowCapacityTree:
    """Index of windows by remaining capacity, backed by a segment tree that stores each subtree's maximum."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, window_id: int, capacity: int) -> None:
        self._by_room[capacity].append(window_id)
        if len(self._by_room[capacity]) == 1:
            self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the window with the least capacity that fits ``length``. Return its id and capacity, or None."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set(capacity, 0)
        return window_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        self._most[node] = value
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def pack_best_fit(lengths: list[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit window id and offset for each length, in input order."""
    open_windows = WindowCapacityTree(window)
    n_opened = 0
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens doesn't go into a window of {window}"
            )
        window_id, capacity = open_windows.take_tightest(length) or (n_opened, window)
        n_opened = max(n_opened, window_id + 1)
        open_windows.put(window_id, capacity - length)
        yield window_id, window - capacity


def _tokenize_and_split(
    tokenizer: str, window: int, end_id: int, chunks: Chunks
) -> Iterator[Columns]:
    for chunk in chunks:
        ids, offsets = encoder_for(tokenizer).encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE, copy=False)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // window)
        doc_indices = sizes_to_list_indices(n_pieces)
        starts = concat_ranges(0, n_pieces) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        yield {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
        }


def _place_pieces(window: int, batches: Chunks) -> Iterator[Columns]:
    shard = combine_batches(batches)
    lengths = shard["piece"].field("length").to_numpy()
    order = np.lexsort((shard["draw"].to_numpy(), -lengths))
    window_ids, offsets = np.array(
        list(pack_best_fit(lengths[order].tolist(), window))
    ).T
    base_sequence_id = shard["shard"][0].as_py() << 32
    yield {
        "piece": shard["piece"].take(order),
        "sequence_id": base_sequence_id + window_ids,
        "offset": offsets,
    }


def _pad_sequences(window: int, pad_id: int, chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        ids, offsets = from_binary_array(chunk["ids"], _TOKEN_ID_DTYPE)
        n_tokens = np.diff(offsets)
        padded_offsets = sizes_to_offsets(
            np.where(n_tokens & (n_tokens - 1), window, n_tokens)
        )
        padded = np.full(padded_offsets[-1], pad_id, np.int32)
        padded[concat_ranges(padded_offsets[:-1], n_tokens)] = ids
        yield {
            "sequence_id": chunk["sequence_id"],
            "n_tokens": n_tokens,
            "input_ids": to_list_array(padded, padded_offsets),
            "pieces": chunk["pieces"],
        }
