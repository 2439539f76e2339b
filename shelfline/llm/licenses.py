"""Finding license names and notices by diagonal voting, with built-in functions only.

Every run of ``k`` words in a document is hashed and joined to the places where templates have it. A match votes
for its diagonal: its position in the document less that in the template. A copy of a template puts all its votes
on one diagonal, and each word that was added or removed moves the rest to the next one. So neighbouring diagonals
are merged, and the span that they cover is verified against the template.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered, and are counted from 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    lag,
    lit,
    posexplode_outer,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from shelfline.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts
from shelfline.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from shelfline.operators.frames import create_literal_df
from shelfline.operators.joins import attach
from shelfline.sources.scratch import materialize

SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Diagonals are neighbours if they differ by at most one for every so many words of the template.
WORDS_PER_SHIFT = 8
# About 100 MB. With more, the documents' runs are shuffled to meet them.
MAX_BROADCAST_NGRAMS = 1_000_000

Templates = Sequence[tuple[str, str]]


def find_license_spans(
    docs: DataFrame, templates: DataFrame, k: int = 3, min_score: float = 0.8
) -> DataFrame:
    """Every place where a document holds one of ``templates``, which have a ``label`` and a ``text``.

    Returns ``doc_id``, ``label``, the span's ``first_word`` and ``last_word``, and its ``score``: the template's
    words that lie in a matching run, over the length of the template or the span, whichever is longer. A template
    of up to ``k`` words must match whole. Null texts are empty, and repeated rows of either table count once.
    """
    votes = _match_ngrams(
        docs,
        _build_template_ngrams(
            templates.select("label", "text", lit(False).alias("is_name")), k
        ),
    )
    return _merge_matches_into_spans(votes, min_score).select(
        "doc_id", "label", "first_word", "last_word", "score"
    )


def scan_licenses(
    docs: DataFrame,
    names: Templates = LICENSE_NAMES,
    notices: Templates = LICENSE_NOTICES,
    k: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Sum up ``license_spans`` for every row of ``docs``, also with a null or repeated id.

    Returns ``doc_id`` and ``n_words``; for the places of ``names``, their number ``n_names``, the lowest and highest
    start as ``first_word`` and ``last_word``, else null, and their ``name_labels``; and for ``names`` and ``notices``
    together, the ``labels`` and the best ``score``, else 0. Lists of labels are distinct and sorted.
    """
    rows = [(*template, True) for template in names] + [
        (*template, False) for template in notices
    ]
    templates = create_literal_df(
        docs.sparkSession, rows, "label string, text string, is_name boolean"
    )
    votes = materialize(_match_ngrams(docs, _build_template_ngrams(templates, k)))
    found = (
        _merge_matches_into_spans(votes, min_score)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            expr("count_if(is_name) AS n_names"),
            expr("min(first_word) FILTER (WHERE is_name) AS first_word"),
            expr("max(first_word) FILTER (WHERE is_name) AS last_word"),
            expr("collect_set(label) FILTER (WHERE is_name) AS name_labels"),
            expr("collect_set(label) AS labels"),
            expr("max(score) AS score"),
        )
    )
    sizes = votes.filter("template IS NULL").select(*DOC_KEY_COLUMNS, "n_words")
    return attach(sizes, found, DOC_KEY_COLUMNS).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_names, 0) AS n_names",
        "first_word",
        "last_word",
        "sort_array(coalesce(name_labels, array())) AS name_labels",
        "sort_array(coalesce(labels, array())) AS labels",
        "coalesce(score, 0) AS score",
    )


def _merge_matches_into_spans(votes: DataFrame, min_score: float) -> DataFrame:
    template = ["template", "label", "is_name", "length"]
    diagonals = (
        votes.filter("template IS NOT NULL")
        .groupBy(
            *DOC_KEY_COLUMNS,
            *template,
            (col("position") - col("place")).alias("diagonal"),
        )
        .agg(
            F.min("position").alias("first_word"),
            F.max(expr("position + width - 1")).alias("last_word"),
            flatten(collect_set(expr("sequence(place, place + width - 1)"))).alias(
                "covered"
            ),
        )
    )
    in_order = Window.partitionBy(*DOC_KEY_COLUMNS, "template").orderBy("diagonal")
    apart = col("diagonal") - lag("diagonal").over(in_order) > floor(
        col("length") / WORDS_PER_SHIFT
    )
    return (
        diagonals.repartition(*DOC_KEY_COLUMNS)
        .withColumn("span", count_if(apart).over(in_order))
        .groupBy(*DOC_KEY_COLUMNS, *template, "span")
        .agg(
            F.min("first_word").cast("long").alias("first_word"),
            F.max("last_word").cast("long").alias("last_word"),
            size(array_distinct(flatten(collect_set("covered")))).alias("n_covered"),
        )
        .withColumn(
            "score", expr("n_covered / greatest(length, last_word - first_word + 1)")
        )
        .filter(col("score") >= min_score)
    )


def _build_template_ngrams(templates: DataFrame, k: int) -> DataFrame:
    """Each run of ``width`` words in a template, with its ``place`` there."""
    distinct = templates.select(
        "label", "is_name", _words(col("text")).alias("words")
    ).distinct()
    return (
        distinct.filter("size(words) > 0")
        .selectExpr(
            "*",
            "xxhash64(*) AS template",
            "size(words) AS length",
            f"least(size(words), {k}) AS width",
        )
        .selectExpr("*", "explode(sequence(0, length - width)) AS place")
        .selectExpr("* EXCEPT (words)", "slice(words, place + 1, width) AS run")
    )


def _match_ngrams(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Slide over each text, join on the hash of the words under the window, and then compare the words themselves.

    Each text also gets one row without a template, so that the same scan tells its ``n_words``.
    """
    n_runs, widths = runs.agg(count("*"), collect_set("width")).first()
    widths = sorted(widths) or [1]
    shifted = [
        F.slice("words", step + 1, size("words")).alias(f"word_{step}")
        for step in range(widths[-1])
    ]
    window = [col(f"window.word_{step}") for step in range(widths[-1])]
    hashes = [xxhash64(*window[:width]) for width in widths]
    hashes_here = when(col("position") > 0, array(*hashes)).otherwise(
        array(*hashes, lit(None))
    )
    slide = posexplode_outer(arrays_zip(*shifted)).alias("position", "window")
    hashed = (
        select_keyed_texts(docs)
        .select(*DOC_KEY_COLUMNS, _words(col("text")).alias("words"))
        .withColumn("n_words", size("words").cast("long"))
        .select(*DOC_KEY_COLUMNS, "n_words", slide)
        .withColumn("hash", explode(hashes_here))
    )
    # Hashing an array chains its elements just as hashing several columns does.
    same_hash = col("hash") == xxhash64("run")
    same_words = F.slice(array(*window), 1, col("width")) == col("run")
    joined = hashed.join(
        broadcast(runs) if n_runs <= MAX_BROADCAST_NGRAMS else runs,
        same_hash & same_words,
        "left",
    )
    return joined.filter("template IS NOT NULL OR hash IS NULL").drop(
        "window", "hash", "run"
    )


def _words(text: Column) -> Column:
    """Splitting at one character is several times as fast as matching a class of them."""
    spaced = translate(
        text, ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS)
    )
    return array_remove(split(spaced, " "), "")
