"""Benchmark decontamination: detect test items in training documents with BM25 retrieval and n-gram overlap.

Items are indexed, with long ones split into segments, and every passage of every document is used as a query.
Passages overlap so that any segment-length span is fully contained in one of them. A segment is retrieved if its
score reaches a given fraction of its self-match score. The item's question and answer are then checked for n-gram
overlap with the surrounding text.

A long verbatim match is a leak even if it covers only a small part of the item. It may score too low in any single
segment, so all n-grams of that length are also indexed and retrieve their items directly.

The index is broadcast, so documents are never shuffled. A large index is sharded, with one document scan per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log1p, pmod, size

from shelfline.llm.arrays import (
    isin_sorted,
    sizes_to_offsets,
    sizes_to_list_indices,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from shelfline.llm.bm25 import BlockMaxIndex
from shelfline.llm.documents import select_keyed_texts, exclude_by_keys
from shelfline.llm.tasks import Chunks, Columns, map_chunks
from shelfline.llm.words import TokenizedTexts, tokenize_casefolded, ngram_hashes
from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach
from shelfline.sources.scratch import ScratchSpace, materialize

# Standard BM25 parameters for term saturation and length normalisation.
K1, B = 1.2, 0.75
SEGMENT_WORDS = 64
# About 60 MB per shard once indexed.
WORDS_PER_SHARD = 1_000_000

_MATCH_SCHEMA = """
    doc_id long, text_key long, item_id long, passage_start long,
    bm25_share double, question_overlap double, answer_overlap double
"""


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection.

    Overlap is the fraction of words covered by an n-gram of ``run_words`` words that also occurs in the document.
    An item has leaked if both question and answer overlap reach ``min_overlap``, or question overlap reaches
    ``min_question_alone``. Regardless of its length, it has also leaked if the document contains
    ``min_verbatim_words`` of its words consecutively. Items shorter than ``min_words`` can match by chance and
    are ignored.
    """

    min_bm25_share: float = 0.5
    run_words: int = 3
    min_overlap: float = 0.5
    min_question_alone: float = 0.7
    min_words: int = 5
    min_verbatim_words: int = 13


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    question: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Return one row per pair of document row and test item that has leaked into it.

    ``items`` must have an integer ``item_id`` and the columns named by ``question`` and ``answer``. If an item has
    no answer, the last quarter of the question's words is used instead, as in a completion task. Returns ``doc_id``,
    ``item_id``, the best passage's word offset and ``bm25_share``, ``question_overlap`` and ``answer_overlap``.
    Case and punctuation are ignored, null texts are treated as empty, and items are deduplicated.
    """
    return _match_leaks(docs, items, rule, question, answer).drop("text_key")


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    question: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_leaks`` does not flag."""
    return exclude_by_keys(docs, _match_leaks(docs, items, rule, question, answer))


def _match_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule, question: str, answer: str | None
) -> DataFrame:
    spark, shard_matches = docs.sparkSession, []
    with ScratchSpace(spark) as scratch:
        items = scratch.table(
            _tokenize_items(items, question, answer).where(
                size("words") >= max(rule.min_words, 1)
            )
        )
        n_words, n_segments = items.agg(
            F.sum(size("words")), F.sum("n_segments")
        ).first()
        if not n_words:
            return spark.createDataFrame([], _MATCH_SCHEMA)
        postings = scratch.table(_postings(items, n_segments, n_words / n_segments))
        n_shards = n_words // WORDS_PER_SHARD + 1
        for shard_id in range(n_shards):
            in_shard = pmod("item_key", lit(n_shards)) == shard_id
            shard_items = items.where(in_shard).toArrow()
            if len(shard_items):
                shard = spark.sparkContext.broadcast(
                    _ItemShard(shard_items, postings.where(in_shard).toArrow(), rule)
                )
                shard_matches.append(
                    materialize(
                        map_chunks(
                            select_keyed_texts(docs),
                            partial(_scan_for_leaks, shard),
                            _MATCH_SCHEMA,
                        )
                    )
                )
                shard.destroy()
    return union_all(shard_matches)


def _tokenize_items(items: DataFrame, question: str, answer: str | None) -> DataFrame:
    """Return the word hashes of each distinct item. The first ``n_question`` hashes belong to the question."""
    texts = items.select(
        col("item_id").cast("long"),
        items[question].cast("string").alias("text"),
        (items[answer] if answer else lit(None)).cast("string").alias("answer"),
    )
    hashed_items = map_chunks(
        texts, _hash_items, "item_id long, question array<long>, answer array<long>"
    )
    return hashed_items.selectExpr(
        "xxhash64(item_id, size(question), question, answer) AS item_key",
        "item_id",
        "concat(question, answer) AS words",
        "size(question) - IF(size(answer) = 0, size(question) div 4, 0) AS n_question",
        f"ceil((size(question) + size(answer)) / {SEGMENT_WORDS}) AS n_segments",
    ).distinct()


def _hash_items(chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        question = tokenize_casefolded(chunk["text"])
        answer = tokenize_casefolded(chunk["answer"])
        yield {
            "item_id": chunk["item_id"],
            "question": to_list_array(question.hashes.view(np.int64), question.offsets),
            "answer": to_list_array(answer.hashes.view(np.int64), answer.offsets),
        }


def _postings(items: DataFrame, n_segments: int, mean_length: float) -> DataFrame:
    """Compute the BM25 weight of each term in each segment, normalised to sum to 1 per segment."""
    term_freqs = (
        items.selectExpr(
            "item_key",
            "n_segments",
            "size(words) AS size",
            "posexplode(words) AS (position, term)",
        )
        .selectExpr(
            "item_key",
            "position * n_segments div size AS segment",
            "size / n_segments AS length",
            "term",
        )
        .groupBy("item_key", "segment", "length", "term")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))
    idf = log1p((n_segments - col("df") + 0.5) / (col("df") + 0.5))
    weight = (
        idf
        * col("tf")
        * (K1 + 1)
        / (col("tf") + K1 * (1 - B + B * col("length") / mean_length))
    )
    normalized_weight = weight / F.sum(weight).over(
        Window.partitionBy("item_key", "segment")
    )
    return attach(term_freqs, doc_freqs, ["term"], "inner").select(
        "item_key", "segment", "term", normalized_weight.alias("weight")
    )


class _NgramIndex:
    """Inverted index from each ``width``-word n-gram in the items to the segments in which it starts."""

    def __init__(self, items: pa.Table, width: int) -> None:
        self._width = width
        words = items["words"].combine_chunks()
        n_segments = items["n_segments"].to_numpy()
        sizes = words.value_lengths().to_numpy()
        n_ngrams = np.maximum(sizes - width + 1, 0)
        ngrams = ngram_hashes(words.flatten().to_numpy().view(np.uint64), width)[
            concat_ranges(sizes_to_offsets(sizes)[:-1], n_ngrams)
        ]
        item_indices = sizes_to_list_indices(n_ngrams)
        segments = (
            sizes_to_offsets(n_segments)[item_indices]
            + concat_ranges(0, n_ngrams)
            * n_segments[item_indices]
            // sizes[item_indices]
        )
        self._runs, counts = np.unique(ngrams, return_counts=True)
        self._segments = segments[np.argsort(ngrams)]
        self._offsets = sizes_to_offsets(counts)

    def find(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position within the text and segment of each n-gram shared with an item."""
        ngram_ids = self._lookup.get_indexer(ngram_hashes(tokens.hashes, self._width))
        positions = np.flatnonzero(ngram_ids >= 0)
        ngram_ids = ngram_ids[positions]
        text_indices = np.searchsorted(tokens.offsets, positions, side="right") - 1
        sizes = (self._offsets[ngram_ids + 1] - self._offsets[ngram_ids]) * (
            positions + self._width <= tokens.offsets[text_indices + 1]
        )
        segments = self._segments[concat_ranges(self._offsets[ngram_ids], sizes)]
        return (
            np.repeat(text_indices, sizes),
            np.repeat(positions - tokens.offsets[text_indices], sizes),
            segments,
        )

    @cached_property
    def _lookup(self) -> pd.Index:
        return pd.Index(self._runs)


class _ItemShard:
    """A shard of the test items, with a BM25 index of their segments and an n-gram index for verbatim matches."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule) -> None:
        self._rule = rule
        self._items = items.sort_by("item_key").combine_chunks()
        postings = postings.sort_by(
            [("item_key", "ascending"), ("segment", "ascending")]
        )
        keys, segments, terms, weights = (
            column.to_numpy() for column in postings.columns
        )
        is_segment_start = run_start_mask(keys) | run_start_mask(segments)
        self._item_of = np.searchsorted(
            self._items["item_key"].to_numpy(), keys[is_segment_start]
        )
        self._index = BlockMaxIndex(
            np.cumsum(is_segment_start) - 1,
            terms.view(np.uint64),
            weights,
            rule.min_bm25_share,
        )
        self._runs = _NgramIndex(self._items, rule.min_verbatim_words)

    def leaks(self, tokens: TokenizedTexts) -> Iterator[tuple]:
        """Yield the text index, item id, passage start, score, question overlap and answer overlap of each leak."""
        ngram_matches = self._runs.find(tokens)
        verbatim_pairs = set(
            zip(ngram_matches[0].tolist(), self._item_of[ngram_matches[2]].tolist())
        )
        for (text_idx, item_idx), matches in groupby(
            self._retrieve(tokens, *ngram_matches), key=lambda match: match[:2]
        ):
            _, _, starts, scores = zip(*matches)
            hashes = tokens.hashes[
                tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]
            ]
            context_windows = [
                hashes[max(start - SEGMENT_WORDS, 0) : start + 3 * SEGMENT_WORDS]
                for start in set(starts)
            ]
            item_words = (
                self._items["words"][item_idx].values.to_numpy().view(np.uint64)
            )
            parts = np.split(item_words, [self._items["n_question"][item_idx].as_py()])
            question_overlap, answer_overlap = (
                self._overlap(part if len(part) else item_words, context_windows)
                for part in parts
            )
            meets_threshold = (
                min(question_overlap, answer_overlap) >= self._rule.min_overlap
                or question_overlap >= self._rule.min_question_alone
            )
            if meets_threshold or (text_idx, item_idx) in verbatim_pairs:
                yield text_idx, self._items["item_id"][item_idx].as_py(), starts[
                    0
                ], scores[0], question_overlap, answer_overlap

    def _retrieve(
        self,
        tokens: TokenizedTexts,
        ngram_text_indices: np.ndarray,
        ngram_positions: np.ndarray,
        ngram_segments: np.ndarray,
    ) -> Iterator[tuple[int, int, int, float]]:
        """Return (text index, item index, passage start, score) matches, best passage first per text and item."""
        n_passages = np.maximum((tokens.counts - 1) // SEGMENT_WORDS, 1)
        passage_offsets = sizes_to_offsets(n_passages)
        terms = self._index.terms_of(tokens.hashes)
        in_vocab_positions = np.flatnonzero(terms >= 0)
        text_indices = sizes_to_list_indices(tokens.counts)[in_vocab_positions]
        stride_indices = (
            in_vocab_positions - tokens.offsets[text_indices]
        ) // SEGMENT_WORDS
        passages = passage_offsets[text_indices] + np.clip(
            [stride_indices - 1, stride_indices], 0, n_passages[text_indices] - 1
        )

        verbatim_passages = passage_offsets[ngram_text_indices] + np.minimum(
            ngram_positions // SEGMENT_WORDS, n_passages[ngram_text_indices] - 1
        )
        required_pairs = verbatim_passages, ngram_segments
        passages, segments, scores = self._index.search(
            passages.ravel(), np.tile(terms[in_vocab_positions], 2), required_pairs
        )
        text_indices = sizes_to_list_indices(n_passages)[passages]
        item_indices = self._item_of[segments]
        scores = scores.round(6)
        columns = (
            text_indices,
            item_indices,
            (passages - passage_offsets[text_indices]) * SEGMENT_WORDS,
            scores,
        )
        order = np.lexsort((passages, -scores, item_indices, text_indices))
        return zip(*(column[order].tolist() for column in columns))

    def _overlap(
        self, item_words: np.ndarray, context_windows: list[np.ndarray]
    ) -> float:
        width = min(self._rule.run_words, len(item_words))
        context_ngrams = np.sort(
            np.concatenate([ngram_hashes(window, width) for window in context_windows])
        )
        return np.count_nonzero(
            np.convolve(
                isin_sorted(ngram_hashes(item_words, width), context_ngrams),
                np.ones(width),
            )
        ) / len(item_words)


def _scan_for_leaks(shard: Broadcast, chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        if leaks := list(shard.value.leaks(tokenize_casefolded(chunk["text"]))):
            row_indices, *values = map(list, zip(*leaks))
            yield {
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_key": chunk["text_key"].take(row_indices),
                **dict(
                    zip(
                        [
                            "item_id",
                            "passage_start",
                            "bm25_share",
                            "question_overlap",
                            "answer_overlap",
                        ],
                        values,
                    )
                ),
            }
