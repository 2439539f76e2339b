"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no negative examples.

It minimises the non-negative risk estimator of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). The loss on clean text is estimated as the loss on all text minus the toxic share given by
the class prior. The estimate is clamped at zero, since a negative value means the model is overfitting.

A text's score is the maximum over its passages, so long texts neither dilute an insult nor accumulate weak signals.
A passage's features are its log length and its log cue counts, relative to those expected in clean text of that length.
Cues are words and stems that are significantly more frequent in the toxic texts than in the corpus. A stem gains
evidence from each distinct word in a text that shares it, so a few examples are enough even in languages with heavy
inflection or compounding.

The corpus is partitioned into shards, each task trains a linear classifier on one shard, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from shelfline.llm.arrays import (
    distinct_per_list,
    from_list_array,
    sizes_to_offsets,
    sizes_to_list_indices,
    concat_ranges,
    to_list_array,
)
from shelfline.llm.counting import count_keys
from shelfline.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts
from shelfline.llm.learning import bernoulli_divergence, sigmoid
from shelfline.llm.tasks import (
    Chunks,
    Columns,
    chunk_slices,
    map_chunks,
    map_groups,
    configure_session,
    combine_batches,
)
from shelfline.llm.words import TokenizedTexts, tokenize_casefolded
from shelfline.sources.scratch import ScratchSpace

STEM_BYTES = 5
# Longer texts are split into passages of equal length.
PASSAGE_WORDS = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    Words and stems that occur in at least two toxic texts are counted across the corpus. A term becomes a cue if its
    log-likelihood ratio is at least ``min_evidence`` nats and its odds ratio is at least ``min_odds_ratio``.
    The weights are fitted on all unlabelled texts, in shards of about
    ``values_per_shard`` feature values, and on a sample of at most ``max_examples`` toxic texts. ``ridge`` is the
    L2 penalty, in units of toxic examples. Each cue's penalty is scaled by one plus the expected number of false
    positives at its level of evidence.
    """

    min_evidence: float = 4.0
    min_odds_ratio: float = 3.0
    max_examples: int = 20_000
    values_per_shard: int = 500_000
    ridge: float = 0.02
    steps: int = 300
    step_size: float = 0.2


@dataclass(frozen=True)
class CueVocabulary:
    """Hashes of the words and stems that indicate toxicity.

    ``clean_rates`` is each term's relative frequency in clean text. ``flukes`` is its expected number of false
    positives: candidates that would reach the same evidence by chance.
    """

    terms: pd.Index
    clean_rates: np.ndarray
    flukes: np.ndarray


_EMPTY_VOCABULARY = CueVocabulary(
    pd.Index([], dtype=np.uint64), np.zeros(0), np.zeros(0)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per cue, a final weight for passage length, and a bias."""

    cues: CueVocabulary
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 per row. Null and empty texts score as texts without cues."""
        return docs.select(
            "doc_id", self._scorer(docs.sparkSession, docs["text"]).alias("score")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.where(self._scorer(docs.sparkSession, docs["text"]) < threshold)

    def _scorer(self, spark: SparkSession, text: Column) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            logits = [
                _extract_features(self.cues, texts[chunk_slice]).worst(self.weights)[0]
                for chunk_slice in chunk_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits]) + self.bias))

        configure_session(spark)
        return arrow_udf(score_batch, "double")(text.cast("string"))


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on confirmed ``toxic`` documents and ``unlabelled`` ones, of which the fraction ``prior`` is toxic.

    The confirmed documents should be representative of toxic text, and may also appear in ``unlabelled``. Rows are
    not deduplicated, and null texts are treated as empty. If either input is empty, or no cue is selected, the model
    scores every text with the prior.
    """
    spark = toxic.sparkSession
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    with ScratchSpace(spark) as scratch:
        toxic, unlabelled = scratch.table(
            select_keyed_texts(toxic)
        ), select_keyed_texts(unlabelled)
        cues = _select_cues(toxic, unlabelled, prior, training, scratch)
        if cues.terms.empty:
            return ToxicityModel(cues, np.zeros(1), math.log(prior / (1 - prior)))

        sample = (
            _build_feature_table(toxic, cues)
            .orderBy("draw")
            .limit(training.max_examples)
            .toArrow()
        )
        examples = spark.sparkContext.broadcast(
            _SparseFeatures.of(combine_batches(sample.to_batches()))
        )
        features = scratch.table(_build_feature_table(unlabelled, cues))
        n_shards = math.ceil(
            features.agg(F.sum(size("numbers"))).first()[0] / training.values_per_shard
        )
        # Salt the hash with the row's index in its file to spread duplicate rows across shards.
        shards = features.withColumn(
            "shard", pmod(xxhash64("draw", "_metadata.row_index"), lit(n_shards))
        )
        fit = partial(_fit_shard, examples, cues.flukes, prior, training)
        shard_weights = map_groups(
            shards, ["shard"], fit, "position long, weight double"
        )
        weights = (
            shard_weights.groupBy("position")
            .agg(avg("weight").alias("weight"))
            .toArrow()
            .sort_by("position")
        )
        examples.destroy()
    *weights, bias = weights["weight"].to_pylist()
    return ToxicityModel(cues, np.array(weights), bias)


class _SparseFeatures:
    """Feature indices (``numbers``) and ``values`` per text. Each passage ends with length, the highest index."""

    def __init__(
        self, numbers: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.numbers = numbers.astype(np.int64)
        self.values = values
        self.offsets = offsets
        passage_indices = sizes_to_offsets(numbers == numbers.max())
        self._passages = passage_indices[:-1]
        self._first_passages = passage_indices[offsets]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _SparseFeatures:
        feature_indices, text_indices = from_list_array(batch["numbers"])
        return cls(
            feature_indices,
            from_list_array(batch["values"])[0],
            sizes_to_offsets(np.bincount(text_indices)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum weighted sum over its passages, and the index of that passage."""
        sums = np.bincount(self._passages, weights[self.numbers] * self.values)
        starts = self._first_passages[:-1]
        max_sums = np.maximum.reduceat(sums, starts)
        max_indices = np.flatnonzero(
            sums == np.repeat(max_sums, np.diff(self._first_passages))
        )
        return max_sums, max_indices[np.searchsorted(max_indices, starts)]

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score of the texts and its gradient. The last weight is the bias."""
        sums, passage_indices = self.worst(weights)
        scores = sigmoid(sums + weights[-1])
        logit_gradients = np.bincount(
            passage_indices, scores * (1 - scores) / len(self), self._first_passages[-1]
        )
        return scores.mean(), np.append(
            np.bincount(self.numbers, logit_gradients[self._passages] * self.values),
            logit_gradients.sum(),
        )


def _fit_shard(
    examples: Broadcast,
    flukes: np.ndarray,
    prior: float,
    training: TrainingConfig,
    batches: Chunks,
) -> Iterator[Columns]:
    """Minimise the sigmoid-loss risk with Adam, constrained so that cues only raise a score and length only lowers it."""
    unlabelled = _SparseFeatures.of(combine_batches(batches))
    toxic = examples.value
    weights = np.append(np.ones(len(flukes)), [0, math.log(prior / (1 - prior))])
    l2_penalty = np.append(1 + flukes, [1, 0]) * training.ridge * prior / len(toxic)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, training.steps + 1):
        toxic_score, toxic_gradient = toxic.mean_score(weights)
        score, gradient = unlabelled.mean_score(weights)
        clean_risk = score - prior * toxic_score
        clean_gradient = gradient - prior * toxic_gradient
        gradient = (
            l2_penalty * weights
            - prior * toxic_gradient
            + (clean_gradient if clean_risk >= 0 else 0)
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            training.step_size
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    yield {"position": np.arange(len(weights)), "weight": weights}


def _select_cues(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    training: TrainingConfig,
    scratch: ScratchSpace,
) -> CueVocabulary:
    """Test all candidate terms in Spark and collect the significant ones, sorted by descending evidence."""
    candidates = scratch.table(
        count_keys(toxic, _distinct_terms).where("n > 1").select("key")
    )
    if not (n_candidates := candidates.count()):
        return _EMPTY_VOCABULARY

    (toxic_rates, n_toxic_words), (corpus_rates, n_corpus_words) = _compute_term_rates(
        toxic, scratch
    ), _compute_term_rates(unlabelled, scratch)
    if not n_corpus_words:
        return _EMPTY_VOCABULARY

    def compute_evidence(observed: pa.Array, expected: pa.Array) -> pa.Array:
        return pa.array(
            n_toxic_words
            * bernoulli_divergence(observed.to_numpy(), expected.to_numpy())
        )

    # Nondeterministic, or Spark duplicates the UDF in the filter and each task starts a second, long-lived Python worker.
    evidence_udf = arrow_udf(compute_evidence, "double").asNondeterministic()
    cues = (
        candidates.join(toxic_rates.toDF("key", "in_toxic"), "key")
        .join(corpus_rates.toDF("key", "in_all"), "key", "left")
        # Floor the corpus rate at the toxic texts' expected contribution, since sampling noise can put it lower.
        .withColumn("in_all", greatest("in_all", prior * col("in_toxic")))
        .withColumn("in_clean", (col("in_all") - prior * col("in_toxic")) / (1 - prior))
        .where(col("in_toxic") >= training.min_odds_ratio * col("in_clean"))
        .select("key", "in_clean", evidence_udf("in_toxic", "in_all").alias("evidence"))
        .where(col("evidence") >= training.min_evidence)
        .toArrow()
        .sort_by([("evidence", "descending"), ("key", "ascending")])
    )
    p_values = np.array(
        [
            math.erfc(math.sqrt(evidence)) / 2
            for evidence in cues["evidence"].to_pylist()
        ]
    )
    return CueVocabulary(
        pd.Index(cues["key"].to_numpy().view(np.uint64)),
        cues["in_clean"].to_numpy(),
        n_candidates * p_values,
    )


def _compute_term_rates(
    texts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Return the relative frequency of each word or stem ``key``, and the word count. Words count once per text."""
    term_counts = scratch.table(count_keys(texts, _term_occurrences))
    n_words = (term_counts.agg(F.sum("n")).first()[0] or 0) / 2
    return term_counts.select("key", col("n") / max(n_words, 1)), n_words


def _terms(words: TokenizedTexts) -> np.ndarray:
    """Interleave each word's hash with the hash of its stem."""
    return np.column_stack([words.hashes, words.stems(STEM_BYTES)]).ravel()


def _distinct_terms(texts: pa.Array) -> np.ndarray:
    words = tokenize_casefolded(texts)
    return distinct_per_list(_terms(words), 2 * words.offsets)[0]


def _term_occurrences(texts: pa.Array) -> np.ndarray:
    """Return the word hash and stem hash of each distinct word in each text."""
    words = tokenize_casefolded(texts)
    is_duplicate = pd.Index(
        words.hashes + sizes_to_list_indices(words.counts).astype(np.uint64)
    ).duplicated()
    return _terms(words)[np.repeat(~is_duplicate, 2)]


def _count_cues(
    cue_terms: pd.Index, words: TokenizedTexts, passage_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the cues in each passage, returning parallel arrays of passage index, cue index and count."""
    cue_indices = cue_terms.get_indexer(_terms(words))
    match_positions = np.flatnonzero(cue_indices >= 0)
    passage_indices = (
        np.searchsorted(passage_starts, match_positions // 2, side="right") - 1
    )
    packed_keys, counts = np.unique(
        passage_indices << 32 | cue_indices[match_positions], return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _extract_features(cues: CueVocabulary, texts: pa.Array) -> _SparseFeatures:
    words = tokenize_casefolded(texts)
    n_passages = words.counts // PASSAGE_WORDS + 1
    text_indices = sizes_to_list_indices(n_passages)
    lengths = (words.counts / n_passages)[text_indices]
    starts = words.offsets[text_indices] + (
        concat_ranges(0, n_passages) * lengths
    ).astype(np.int64)
    passage_indices, cue_indices, counts = _count_cues(cues.terms, words, starts)
    log_ratios = np.log2(
        (1 + counts) / (1 + cues.clean_rates[cue_indices] * lengths[passage_indices])
    )

    sizes = np.bincount(passage_indices, minlength=len(starts))
    ends = np.cumsum(sizes)
    values = np.insert(log_ratios, ends, -np.log2(1 + 3 * lengths / PASSAGE_WORDS))
    return _SparseFeatures(
        np.insert(cue_indices, ends, len(cues.terms)),
        values,
        sizes_to_offsets(sizes + 1)[sizes_to_offsets(n_passages)],
    )


def _build_feature_table(texts: DataFrame, cues: CueVocabulary) -> DataFrame:
    """Return each text's features and ``draw``, a deterministic hash used for sampling and sharding."""

    def featurize(chunks: Chunks) -> Iterator[Columns]:
        for chunk in chunks:
            features = _extract_features(cues, chunk["text"])
            indices = to_list_array(features.numbers, features.offsets)
            values = to_list_array(features.values, features.offsets)
            yield {"draw": chunk["draw"], "numbers": indices, "values": values}

    keyed_texts = texts.select(xxhash64(*DOC_KEY_COLUMNS).alias("draw"), "text")
    return map_chunks(
        keyed_texts, featurize, "draw long, numbers array<int>, values array<double>"
    )
