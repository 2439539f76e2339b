"""Empirical Bayes document quality scoring that combines a text classifier with site-level priors.

A classifier over surface features gives each document a likelihood ratio. The fraction of high-quality documents
is then estimated per host (shrunk toward the corpus mean) and per path within a host (shrunk toward the host
estimate). The shrinkage strength is estimated from the between-group variance. A document's posterior combines
its likelihood ratio with the leave-one-out estimate for its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from shelfline.llm.arrays import (
    from_binary_array,
    from_list_array,
    list_sums,
    to_list_array,
)
from shelfline.llm.learning import fit_logistic
from shelfline.llm.tasks import Chunks, Columns, map_chunks
from shelfline.llm.words import tokenize_on_whitespace
from shelfline.operators.joins import attach
from shelfline.sources.scratch import ScratchSpace, materialize

# Uppercase letters, digits, newlines, common punctuation, "!" and "?", and symbols that are rare in prose.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@[\\]^_`{|}~",
)
N_FEATURES = len(CHARACTER_CLASSES) + 5

# Prior strength is a pseudo-count of documents, at least 1. This cap applies when there is no between-group variance.
MAX_PRIOR_STRENGTH = 1e9
# Keep priors away from 0 and 1 so that a document's own evidence always affects its score.
PRIOR_MARGIN = 1e-3


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if the URL can't be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory in a URL's path, or an empty string if there is none."""
    return regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 100_000,
) -> DataFrame:
    """Score every row of ``docs``, training on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    ``host`` and ``path`` are expressions over ``docs``, such as ``url_host`` and ``url_section``. The classifier is
    fitted on a sample of at most ``max_examples`` labelled rows; the site priors are estimated from all rows.

    Returns ``doc_id``, ``host``, ``path``, and four probabilities of high quality: ``text_score`` from the text
    alone, ``host_prior`` and ``path_prior`` from the other documents, and the combined ``score``. Null text is
    treated as empty, and a null host or path forms its own group. Duplicate rows are each counted. Null labels are
    ignored and conflicting labels are averaged. If there are no labels, every score is 0.5.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        col("text").cast("string"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        features_df = scratch.table(
            map_chunks(
                input_df,
                _featurize_chunks,
                "doc_id long, host string, path string, x array<float>",
            )
        )
        log_odds, base_log_odds = _fit_classifier(features_df, labels, max_examples)
        scored_df = features_df.select(
            "doc_id", "host", "path", log_odds.alias("log_odds")
        )
        scored_df = materialize(
            scored_df.withColumn("text_score", _sigmoid(col("log_odds")))
        )

    prior = _clip(col("path_prior"), PRIOR_MARGIN, 1 - PRIOR_MARGIN)
    score = _sigmoid(col("log_odds") - base_log_odds + log(prior / (1 - prior)))
    return add_site_priors(scored_df).select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_prior",
        "path_prior",
        score.alias("score"),
    )


def add_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``: leave-one-out shrinkage estimates of each group's mean ``text_score``."""
    path_stats = materialize(
        scored_df.groupBy("host", "path").agg(
            count("*").alias("path_n"),
            F.sum("text_score").alias("path_sum"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"),
        F.sum("path_sum").alias("host_sum"),
        count("*").alias("n_paths"),
        F.sum("squares").alias("squares"),
        F.sum(col("path_sum") ** 2 / col("path_n")).alias("path_squares"),
        F.sum(col("path_n") ** 2).alias("path_sizes"),
    )
    corpus_mean, host_strength, path_strength = _estimate_hyperparameters(host_stats)

    def shrink_mean(level: str, prior_mean: Column | float, strength: float) -> Column:
        leave_one_out_sum = col(f"{level}_sum") - col("text_score")
        return (leave_one_out_sum + strength * prior_mean) / (
            col(f"{level}_n") - 1 + strength
        )

    site_stats = attach(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_sum"),
        ["host"],
    )
    return (
        attach(scored_df, site_stats, ["host", "path"])
        .withColumn("host_prior", shrink_mean("host", corpus_mean, host_strength))
        .withColumn("path_prior", shrink_mean("path", col("host_prior"), path_strength))
        .select(*scored_df.columns, "host_prior", "path_prior")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``N_FEATURES`` surface features per text. None depends on a language-specific vocabulary."""
    data, offsets = from_binary_array(texts)
    words = tokenize_on_whitespace(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.counts, 1)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES, start=1):
        class_lookup[list(chars)] = class_id
    byte_classes = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)

    class_ratios = [
        list_sums(byte_classes == i + 1, offsets) / n_bytes
        for i in range(len(CHARACTER_CLASSES))
    ]
    n_trigrams = np.maximum(words.counts - 2, words.counts > 0)
    duplicate_trigram_ratio = (n_trigrams - np.diff(words.shingle_sets(3)[1])) / n_words
    short_word_ratio = list_sums(words.lengths <= 3, words.offsets) / n_words
    length_features = [np.log(n_words), 1 / np.sqrt(n_words), np.log(n_bytes / n_words)]
    return np.column_stack(
        [
            *np.sqrt([*class_ratios, short_word_ratio]),
            duplicate_trigram_ratio,
            *length_features,
        ]
    )


def _featurize_chunks(chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        features = extract_text_features(chunk["text"]).astype(np.float32).ravel()
        columns = {name: chunk[name] for name in ("doc_id", "host", "path")}
        yield {
            **columns,
            "x": to_list_array(features, N_FEATURES * np.arange(len(chunk) + 1)),
        }


def _fit_classifier(
    features_df: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[Column, float]:
    """Fit a logistic regression. Return its log odds as an expression over ``x``, and the base-rate log odds."""
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = (
        features_df.join(doc_labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "x")
        .select("x", "label")
    )
    sample = sample.limit(max_examples).toArrow()
    if not len(sample):
        return lit(0.0), 0.0
    features = (
        from_list_array(sample["x"].combine_chunks())[0]
        .astype(float)
        .reshape(-1, N_FEATURES)
    )
    targets = sample["label"].to_numpy()
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design_matrix = np.column_stack([np.ones(len(targets)), (features - mean) / scale])
    bias, *weights = fit_logistic(design_matrix, targets, np.zeros(N_FEATURES + 1))

    weights = weights / scale
    # Clip features to the training range to avoid extrapolating on outliers such as very long texts.
    feature_bounds = zip(features.min(axis=0).tolist(), features.max(axis=0).tolist())
    clipped_features = [
        _clip(col("x")[i], *bounds) for i, bounds in enumerate(feature_bounds)
    ]
    terms = [
        value * weight for value, weight in zip(clipped_features, weights.tolist())
    ]
    return sum(terms, lit(float(bias - weights @ mean))), math.log(
        (targets.sum() + 1) / ((1 - targets).sum() + 1)
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths using nested ANOVA."""
    sums = host_stats.selectExpr(
        "sum(host_n) AS n",
        "sum(host_sum) AS total",
        "count(*) AS n_hosts",
        "sum(n_paths) AS n_paths",
        "sum(squares) AS squares",
        "sum(path_squares) AS path_squares",
        "sum(pow(host_sum, 2) / host_n) AS host_squares",
        "sum(path_sizes / host_n) AS path_sizes",
        "sum(pow(host_n, 2)) AS host_sizes",
    ).first()
    if not sums.n or sums.n == sums.n_paths:
        return (
            sums.total / sums.n if sums.n else 0.5,
            MAX_PRIOR_STRENGTH,
            MAX_PRIOR_STRENGTH,
        )
    within_var = (sums.squares - sums.path_squares) / (sums.n - sums.n_paths)

    def estimate_strength(between_ss: float, dof: int, scale: float) -> float:
        between_var = (between_ss - dof * within_var) / scale if dof else 0
        return (
            min(max(within_var / between_var, 1), MAX_PRIOR_STRENGTH)
            if between_var > 0
            else MAX_PRIOR_STRENGTH
        )

    return (
        sums.total / sums.n,
        estimate_strength(
            sums.host_squares - sums.total**2 / sums.n,
            sums.n_hosts - 1,
            sums.n - sums.host_sizes / sums.n,
        ),
        estimate_strength(
            sums.path_squares - sums.host_squares,
            sums.n_paths - sums.n_hosts,
            sums.n - sums.path_sizes,
        ),
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
