"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

The root is a unigram model with add-one smoothing. A context followed by the same token at least ``MIN_COUNT`` times
is a candidate state, and is retained if its next-token distribution diverges from that of its suffix. A state's
distribution is smoothed toward its suffix's, and each token is scored using the longest retained suffix of its context.

All counts are exact and cover the full training set. The vocabulary and the states grow with the corpus, so they are
kept as DataFrames and joined. Only frequent n-grams are broadcast, which bounds the broadcast size: at most
``1 / share`` n-grams of one order can each account for ``share`` of the tokens. Words and n-grams are identified by
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from shelfline.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from shelfline.llm.counting import (
    choose_bucket_count,
    count_keys,
    count_pairs,
    hash_pairs,
)
from shelfline.llm.documents import select_keyed_texts
from shelfline.llm.key_filter import KeyFilter
from shelfline.llm.learning import bernoulli_divergence, relative_entropy
from shelfline.llm.tasks import Chunks, Columns, map_chunks, map_groups, combine_batches
from shelfline.llm.words import tokenize_on_whitespace
from shelfline.operators.frames import create_literal_df, union_all
from shelfline.sources.scratch import ScratchSpace, materialize

# Words and n-grams that make up at least this fraction of the tokens are broadcast and looked up in memory, which
# also removes all hot keys from the join. This threshold does not affect the scores.
COMMON_SHARE = 1e-6
# Minimum count for an n-gram to be a candidate, regardless of corpus size.
MIN_COUNT = 3

# In a context, the end token doubles as the start-of-text marker, since each text has exactly one of each.
_END_TOKEN = np.uint64(0)
_UNKNOWN_TOKEN = np.uint64(1)

_LEVEL_SCHEMA = "key long, n long, probability double, gain double, context long, total long, back_off double"


@dataclass(frozen=True)
class NgramLevel:
    """The common n-grams of one order, each consisting of a context and a next token.

    An n-gram's key is a hash of its context key and its suffix key. For each common n-gram of the previous order,
    ``back_offs`` holds its back-off weight as a context: the log10 ratio of its prediction to its suffix's.
    ``gains`` holds the additional log10 gain of tokens with an explicit probability. Both are 0 where the context
    is not a state, and end with a sentinel 0 for rare n-grams. ``n_states`` includes rare states.
    """

    keys: pd.Index
    gains: np.ndarray
    back_offs: np.ndarray
    n_states: int


@dataclass(frozen=True)
class BroadcastTree:
    """The broadcast part of the model: common words, common n-grams by order, and a membership filter for rare keys."""

    words: np.ndarray
    counts: np.ndarray
    levels: tuple[NgramLevel, ...]
    rare_keys: KeyFilter

    @cached_property
    def lookup(self) -> pd.Index:
        return pd.Index(self.words)

    def walk(
        self,
        word_indices: np.ndarray,
        offsets: np.ndarray,
        rare_words: np.ndarray | np.uint64 = _UNKNOWN_TOKEN,
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each token's gain over the root from common n-grams, and each text's rare keys to join on.

        ``word_indices`` are positions in ``lookup``, and ``rare_words`` holds the hashes of the words with index -1.
        The gains over a token's successively longer contexts sum to the gain of the longest one that is a state.
        """
        tokens = np.append(self.words, _UNKNOWN_TOKEN)[word_indices]
        tokens[word_indices < 0] = rare_words
        gains = np.zeros(len(word_indices))
        ngram_indices = word_indices
        keys = [tokens]
        needs_join = [word_indices < 0]
        positions = concat_ranges(0, np.diff(offsets))
        for height, level in enumerate(self.levels):
            has_context = positions >= height
            context_indices = np.roll(ngram_indices, 1)
            keys.append(_extend_ngram_keys(keys[-1]))
            ngram_indices = np.where(has_context, level.keys.get_indexer(keys[-1]), -1)
            gains += (
                level.back_offs[context_indices] * has_context
                + level.gains[ngram_indices]
            )
            needs_join.append(
                has_context & (ngram_indices < 0) & self.rare_keys.may_hold(keys[-1])
            )
        needs_join = np.column_stack(needs_join)
        return gains, to_list_array(
            np.column_stack(keys)[needs_join].view(np.int64),
            sizes_to_offsets(needs_join.sum(axis=1))[offsets],
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model: a vocabulary table (word ``key`` and count ``n``), its totals, and the tree.

    ``rare_gains`` holds the part of the tree that is not broadcast. Each occurrence of a ``key`` adds ``gain`` to a
    text's score. It has one row per state for the back-off weight, and one per token with an explicit probability
    in a state.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    tree: BroadcastTree
    rare_gains: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, including those with null or duplicate ids. Null text is scored as just the end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the text's log10
        probability under the unigram root) and ``score`` (its log10 probability under the full tree).
        """
        tree_broadcast = docs.sparkSession.sparkContext.broadcast(self.tree)
        schema = "doc_id long, n_tokens long, n_rare long, log_counts double, gain double, rare array<long>"
        partial_scores = map_chunks(
            select_keyed_texts(docs).drop("text_key"),
            partial(_score_texts, tree_broadcast),
            schema,
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_scores = (
            partial_scores.select("row", explode("rare").alias("key"))
            .join(union_all([self.vocabulary, self.rare_gains]), "key")
            .groupBy("row")
            .agg(
                count("n").alias("n_found"),
                F.sum(log10(col("n") + 1)).alias("log_found"),
                F.sum("gain").alias("rare_gain"),
            )
        )
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        base_score = (
            col("log_counts") + zeroifnull("log_found") - col("n_tokens") * log_total
        )
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("n_rare") + zeroifnull("n_found")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain") + zeroifnull("rare_gain")).alias("score"),
        )


def train_suffix_tree(
    docs: DataFrame, depth: int = 3, *, smoothing: float = 8.0
) -> SuffixTreeModel:
    """Train a suffix tree with contexts of up to ``depth`` tokens, scanning ``docs`` once per n-gram order.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A (context, next token)
    pair is a candidate if it occurs at least ``MIN_COUNT`` times. ``smoothing`` is the pseudo-count given to the
    suffix's prediction. If the training set is empty, every text scores 0.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    vocabulary = materialize(count_keys(texts, lambda column: hash_tokens(column)[0]))
    n_tokens, n_distinct = (
        n or 0 for n in vocabulary.agg(F.sum("n"), count("*")).first()
    )
    common_threshold = max(COMMON_SHARE * n_tokens, MIN_COUNT)
    words, counts = _collect_arrays(vocabulary.where(col("n") >= common_threshold), "n")

    unigram_probability = (col("n") + 1) / (n_tokens + n_distinct + 1)
    ngrams = vocabulary.where(col("n") >= MIN_COUNT).withColumn(
        "probability", unigram_probability
    )
    n_ngrams = n_distinct
    context_counts = pd.Series(counts, words)
    levels = []
    rare_gain_dfs = [create_literal_df(spark, [], "key long, gain double")]
    with ScratchSpace(spark) as scratch:
        for height in range(depth):
            ngram_filter, hot_keys = map(
                spark.sparkContext.broadcast, (KeyFilter(ngrams), context_counts)
            )
            pair_counts = scratch.table(
                count_pairs(
                    texts,
                    partial(_candidate_ngrams, ngram_filter, height),
                    n_tokens,
                    MIN_COUNT,
                    hot_keys,
                )
            )
            ngram_filter.destroy()
            hot_keys.destroy()
            if not (n_candidates := pair_counts.count()):
                break
            level_df = _build_level_table(
                pair_counts,
                n_candidates + n_ngrams,
                ngrams,
                math.log(n_tokens),
                smoothing,
            )
            ngrams, n_ngrams = scratch.table(level_df), n_candidates
            states = ngrams.dropna(subset="back_off").selectExpr(
                "context AS key", "total AS n", "back_off AS gain"
            )
            level, context_counts = _collect_common_level(
                ngrams, states, context_counts.index, common_threshold
            )
            levels.append(level)
            gains = ngrams.where("gain != 0").select(*states.columns).union(states)
            rare_gain_dfs.append(gains.where(col("n") < common_threshold).drop("n"))
        rare_gains = materialize(union_all(rare_gain_dfs))
    tree = BroadcastTree(words, counts, tuple(levels), KeyFilter(rare_gains))
    return SuffixTreeModel(vocabulary, n_tokens, n_distinct, tree, rare_gains)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes, with an end token after each text, and the per-text offsets."""
    words = tokenize_on_whitespace(texts)
    return np.insert(words.hashes, words.offsets[1:], _END_TOKEN), sizes_to_offsets(
        words.counts + 1
    )


def _build_level_table(
    pair_counts: DataFrame,
    n_rows: int,
    shorter: DataFrame,
    penalty: float,
    smoothing: float,
) -> DataFrame:
    """Build a level's table from counts of (context, suffix) pairs of the lower-order n-grams in ``shorter``.

    Each context's total is sent as a separate row to the same bucket as its pairs, so a single shuffle covers both
    the join and the divergence test. ``n_rows`` is the combined row count of the two input tables.
    """
    pairs = pair_counts.withColumnsRenamed({"first": "context", "second": "suffix"})
    candidates = pairs.join(
        shorter.selectExpr("key AS suffix", "probability AS expected"), "suffix"
    )
    totals = shorter.selectExpr("key AS context", "n")
    bucket = pmod("context", lit(choose_bucket_count(pair_counts.sparkSession, n_rows)))
    bucketed_df = union_all([candidates, totals]).withColumn("bucket", bucket)
    return map_groups(
        bucketed_df,
        ["bucket"],
        partial(_evaluate_contexts, penalty, smoothing),
        _LEVEL_SCHEMA,
    )


def _add_context_totals(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return a bucket's pairs with their ``key`` and context ``total``, taken from the row with a null suffix.

    A context without such a row is a false positive of the key filter, so its pairs are dropped.
    """
    totals = rows.filter(rows["suffix"].is_null())
    total_indices = pc.index_in(rows["context"], totals["context"])
    pairs = rows.append_column("total", totals["n"].take(total_indices)).drop_null()
    keys = hash_pairs(
        *(pairs[name].to_numpy().view(np.uint64) for name in ("context", "suffix"))
    )
    return pairs.append_column("key", pa.array(keys.view(np.int64))).drop_columns(
        ["suffix", "bucket"]
    )


def _evaluate_contexts(
    penalty: float, smoothing: float, batches: Chunks
) -> Iterator[Columns]:
    """Test a bucket's contexts, each occurring ``total`` times, against the lower-order ``expected`` probabilities.

    A next token gets an explicit probability if that improves the training log-likelihood by more than ``penalty``
    nats. A context is retained as a state if its total divergence exceeds one ``penalty`` per explicit token plus
    one for the state itself. ``back_off`` is set only on the first row of each state.
    """
    rows = _add_context_totals(combine_batches(batches)).sort_by(
        [("context", "ascending"), ("key", "ascending")]
    )
    is_first = run_start_mask(rows["context"].to_numpy())
    context_ids = np.cumsum(is_first) - 1
    totals = rows["total"].to_numpy()[is_first]
    counts = rows["n"].to_numpy()
    expected = rows["expected"].to_numpy()
    observed = counts / totals[context_ids]

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.bincount(context_ids, values, len(totals))

    def remaining_mass(probs: np.ndarray) -> np.ndarray:
        return np.maximum(1 - sum_by_context(probs * is_explicit), 1e-12)

    # Each explicit token changes the probability mass left for the others, so retest until convergence.
    is_explicit = np.zeros(len(rows), bool)
    while True:
        predicted = (remaining_mass(observed) / remaining_mass(expected))[
            context_ids
        ] * expected
        is_significant = ~is_explicit & (
            totals[context_ids] * bernoulli_divergence(observed, predicted) > penalty
        )
        if not is_significant.any():
            break
        is_explicit |= is_significant
    residual_divergence = relative_entropy(
        remaining_mass(observed), remaining_mass(expected)
    )
    divergence = (
        sum_by_context(relative_entropy(observed, expected) * is_explicit)
        + residual_divergence
    )
    is_retained = totals * divergence > penalty * (sum_by_context(is_explicit) + 1)
    is_explicit &= is_retained[context_ids]

    smoothed = (counts + smoothing * expected) / (totals[context_ids] + smoothing)
    back_offs = remaining_mass(smoothed) / remaining_mass(expected)
    probabilities = np.where(is_explicit, smoothed, back_offs[context_ids] * expected)
    yield {
        "key": rows["key"],
        "n": counts,
        "probability": probabilities,
        "gain": np.log10(probabilities / (back_offs[context_ids] * expected)),
        "context": rows["context"],
        "total": rows["total"],
        "back_off": pa.array(
            np.log10(back_offs)[context_ids],
            mask=~(is_first & is_retained[context_ids]),
        ),
    }


def _collect_common_level(
    ngrams: DataFrame,
    states: DataFrame,
    context_keys: pd.Index,
    common_threshold: float,
) -> tuple[NgramLevel, pd.Series]:
    """Collect a level's common n-grams and their counts. ``context_keys`` are the previous level's common keys."""
    keys, gains, counts = _collect_arrays(
        ngrams.where(col("n") >= common_threshold), "gain", "n"
    )
    state_keys, state_back_offs = _collect_arrays(
        states.where(col("n") >= common_threshold), "gain"
    )
    back_offs = np.zeros(len(context_keys) + 1)
    back_offs[context_keys.get_indexer(state_keys)] = state_back_offs
    return NgramLevel(
        pd.Index(keys), np.append(gains, 0), back_offs, states.count()
    ), pd.Series(counts, keys)


def _collect_arrays(rows: DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    table = rows.select("key", *columns).toArrow()
    return table["key"].to_numpy().view(np.uint64), *(
        table[column].to_numpy() for column in columns
    )


def _extend_ngram_keys(keys: np.ndarray) -> np.ndarray:
    """Given the keys of the n-grams ending at each token, return the keys of the (n+1)-grams ending there."""
    return hash_pairs(np.roll(keys, 1), keys)


def _candidate_ngrams(shorter: Broadcast, height: int, texts: pa.Array) -> np.ndarray:
    """Return a level's candidate (context, suffix) key pairs. An n-gram can only be frequent if both parts are."""
    keys, offsets = hash_tokens(texts)
    for _ in range(height):
        keys = _extend_ngram_keys(keys)
    maybe_frequent = shorter.value.may_hold(keys)
    indices = np.flatnonzero(
        maybe_frequent
        & np.roll(maybe_frequent, 1)
        & (concat_ranges(0, np.diff(offsets)) >= height)
    )
    return np.column_stack([keys[indices - 1], keys[indices]])


def _score_texts(shared: Broadcast, chunks: Chunks) -> Iterator[Columns]:
    tree = shared.value
    log_counts = np.log10(np.append(tree.counts, 0) + 1)
    for chunk in chunks:
        tokens, offsets = hash_tokens(chunk["text"])
        word_indices = tree.lookup.get_indexer(tokens)
        gains, rare_keys = tree.walk(word_indices, offsets, tokens[word_indices < 0])
        yield {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_rare": list_sums(word_indices < 0, offsets),
            "log_counts": list_sums(log_counts[word_indices], offsets),
            "gain": list_sums(gains, offsets),
            "rare": rare_keys,
        }
