"""Exact Jaccard similarity self-join on documents' word shingles, using PartEnum signatures.

1. Collapse documents with identical shingle sets, using the lowest id as the representative.
2. Compute signatures for every set (``partenum``) and drop those that occur in only one set (``sieve``).
3. Prefix filter: skip as many of each set's most frequent signatures as the scheme's guarantee allows.
4. Build candidate groups from the remaining signatures, then prune sets with too many unshared shingles.
5. Verify candidates by exact comparison within each group (``comparison``).
6. Compute the connected components of the resulting links.

No step materializes candidate pairs, and no group is truncated. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    zeroifnull,
)

from shelfline.llm import sieve
from shelfline.llm.arrays import list_sums, mix64, to_binary_array
from shelfline.llm.comparison import compare_groups
from shelfline.llm.documents import (
    DOC_KEY_COLUMNS,
    deduplicate_kept_docs,
    select_keyed_texts,
    filter_by_keys,
    exclude_by_keys,
)
from shelfline.llm.partenum import PartEnum
from shelfline.llm.tasks import CHUNK_BYTES, Chunks, Columns, map_chunks
from shelfline.llm.words import tokenize_on_whitespace
from shelfline.operators.graphs import connected_components
from shelfline.operators.joins import attach
from shelfline.sources.scratch import ScratchSpace, materialize

_SKETCH_SCHEMA = """
    doc_id long, text_key long, n_shingles long, fingerprint binary, n_signatures long, even int, odd int
"""


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, count_links: bool = True
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``; ``n_shingles``; ``component_id``, the lowest id in its connected
    component; and ``n_links``, the number of other documents it is directly linked to. If ``count_links`` is
    false, ``n_links`` is omitted, which avoids comparing documents already known to be connected.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words forms a
    single shingle. Null or blank texts are never linked, nor are rows with a null id, which get a null
    ``component_id``. Duplicate rows count as one document. Different texts with the same id each get a row, but
    form a single graph node with the links of all those texts.
    """
    joined = _run_jaccard_join(docs, threshold, width, count_links).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return the lowest-id document of each ``jaccard_join`` component, deduplicated and with all its columns."""
    joined = _run_jaccard_join(docs, threshold, width, count_links=False)
    return deduplicate_kept_docs(
        docs, joined.withColumn("kept", expr("doc_id <=> component_id"))
    )


def _run_jaccard_join(
    docs: DataFrame, threshold: float, width: int, count_links: bool
) -> DataFrame:
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = select_keyed_texts(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.table(
            map_chunks(texts, partial(_compute_sketches, scheme, width), _SKETCH_SCHEMA)
        )
        members = scratch.table(_group_identical_sets(sketches))
        representatives = members.filter("doc_id = set_id")
        non_representatives = members.filter("set_id IS NULL OR doc_id <> set_id")

        signature_fn = partial(
            _compute_signatures,
            scheme,
            width,
            sieve.bucket_count_for_signatures(representatives, "n_signatures"),
        )
        blocks = map_chunks(
            exclude_by_keys(texts, non_representatives),
            signature_fn,
            sieve.BLOCK_SCHEMA,
            chunk_bytes=2 * CHUNK_BYTES,
        )
        shared_signatures = scratch.table(sieve.find_shared_signatures(blocks))

        candidates = scratch.table(_find_candidates(shared_signatures, representatives))
        candidate_texts = filter_by_keys(texts, candidates).dropDuplicates(
            DOC_KEY_COLUMNS
        )
        candidates = scratch.table(
            candidate_texts.join(_merge_groups(candidates), list(DOC_KEY_COLUMNS))
        )
        candidates = exclude_by_keys(
            candidates,
            scratch.table(
                _find_prunable_candidates(candidates, scheme.threshold, width)
            ),
        )
        matches = scratch.table(
            compare_groups(candidates, scheme.threshold, width, count_links, scratch)
        )

        edges = matches.select("doc_id", "root").union(
            members.select("doc_id", "set_id")
        )
        components = connected_components(edges, until=scratch).withColumnRenamed(
            "node", "doc_id"
        )
        degrees = matches.groupBy(col("doc_id").alias("set_id")).agg(
            F.sum("n_links").alias("n_similar")
        )
        return materialize(
            attach(
                members.join(components, "doc_id", "left"), degrees, ["set_id"]
            ).selectExpr(
                *DOC_KEY_COLUMNS,
                "n_rows",
                "n_shingles",
                "coalesce(root, doc_id) AS component_id",
                "coalesce(n_copies - 1, 0) + coalesce(n_similar, 0) AS n_links",
            )
        )


def _compute_sketches(
    scheme: PartEnum, width: int, chunks: Chunks
) -> Iterator[Columns]:
    """Yield each shingle set's size, 128-bit fingerprint and guaranteed signature overlap in even and odd bands."""
    for chunk in chunks:
        shingles, offsets = tokenize_on_whitespace(chunk["text"]).shingle_sets(width)
        signatures = scheme.sign(shingles, offsets)
        fingerprint_halves = np.column_stack(
            [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
        )
        yield {
            "doc_id": chunk["doc_id"],
            "text_key": chunk["text_key"],
            "n_shingles": np.diff(offsets),
            "fingerprint": to_binary_array(
                fingerprint_halves.ravel(), 2 * np.arange(len(offsets))
            ),
            "n_signatures": np.bincount(signatures.owners, minlength=len(chunk)),
            "even": signatures.overlaps[:, 0],
            "odd": signatures.overlaps[:, 1],
        }


def _compute_signatures(
    scheme: PartEnum, width: int, n_buckets: int, chunks: Chunks
) -> Iterator[Columns]:
    """Yield blocks of signatures, with each signature's band parity stored in its least significant bit."""
    for chunk in chunks:
        signatures, row_indices, parities, _ = scheme.sign(
            *tokenize_on_whitespace(chunk["text"]).shingle_sets(width)
        )
        yield sieve.partition_hashes(
            signatures >> 1 << 1 | parities,
            chunk["doc_id"].to_numpy()[row_indices],
            n_buckets,
        )


def _bucket_shingles(width: int, n_buckets: int, chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        shingles, offsets = tokenize_on_whitespace(chunk["text"]).shingle_sets(width)
        yield sieve.partition_hashes(
            shingles, np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets)), n_buckets
        )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Annotate each linkable document with the lowest id and the number of documents that have the same shingle set."""
    distinct_docs = sketches.groupBy(*sketches.columns).agg(count("*").alias("n_rows"))
    is_linkable = "doc_id IS NOT NULL AND n_shingles > 0"
    distinct_sets = (
        distinct_docs.filter(is_linkable)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("n_copies"))
    )
    members = attach(distinct_docs.filter(is_linkable), distinct_sets, ["fingerprint"])
    return members.unionByName(
        distinct_docs.filter(f"NOT ({is_linkable})"), allowMissingColumns=True
    ).drop("fingerprint")


def _find_candidates(
    shared_signatures: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the sets that may have a match, each with the ``leaders`` that identify its candidate groups.

    Similar sets share at least ``overlap`` signatures, so the rarest shared one remains after both drop their
    ``overlap - 1`` most frequent (prefix filtering). Signatures are grouped by leader, the lowest id that has them.
    Near-duplicates are therefore compared in a few groups rather than once for each of their hundreds of signatures.
    A set's ``centrality`` increases with the average document frequency of its signatures.
    """
    signature_stats = shared_signatures.groupBy("signature").agg(
        count("*").alias("n_holders"), F.min("doc_id").alias("leader")
    )
    shared_counts = (
        attach(shared_signatures, signature_stats, ["signature"], "inner")
        .groupBy(
            "doc_id", (col("signature") % 2).alias("parity"), "n_holders", "leader"
        )
        .agg(count("*").alias("n_shared"))
    )
    frequency_window = Window.partitionBy(*DOC_KEY_COLUMNS, "parity").orderBy(
        desc("n_holders"), "leader"
    )
    return (
        shared_counts.repartition("doc_id")
        .join(representatives, "doc_id")
        .withColumn("so_far", F.sum("n_shared").over(frequency_window))
        .groupBy(*DOC_KEY_COLUMNS, "n_shingles", "n_copies")
        .agg(
            expr("sum(n_shared * n_holders) / max(n_signatures) AS centrality"),
            expr(
                "collect_set(leader) FILTER (WHERE so_far >= IF(parity = 0, even, odd)) AS leaders"
            ),
        )
        .filter("size(leaders) > 0")
    )


def _find_prunable_candidates(
    candidates: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the candidates that share too few shingles with all other candidates combined to match any of them.

    Texts that are half boilerplate inevitably share signatures and would otherwise all be compared.
    """
    bucket_fn = partial(
        _bucket_shingles,
        width,
        sieve.bucket_count_for_signatures(candidates, "n_shingles"),
    )
    shared_shingles = sieve.find_shared_signatures(
        map_chunks(candidates.select("doc_id", "text"), bucket_fn, sieve.BLOCK_SCHEMA)
    )
    shared_counts = candidates.select(*DOC_KEY_COLUMNS, "n_shingles").join(
        shared_shingles.groupBy("doc_id").count(), "doc_id", "left"
    )
    return shared_counts.filter(
        zeroifnull("count") * threshold.denominator
        < col("n_shingles") * threshold.numerator
    )


def _merge_groups(candidates: DataFrame) -> DataFrame:
    """Merge each group into its leader's lowest-id group, so that a near-duplicate cluster usually forms one group."""
    min_leaders = candidates.groupBy(col("doc_id").alias("leader")).agg(
        F.min(array_min("leaders")).alias("first")
    )
    return (
        attach(
            candidates.withColumn("leader", explode("leaders")), min_leaders, ["leader"]
        )
        .groupBy(*candidates.drop("leaders").columns)
        .agg(collect_set(coalesce("first", "leader")).alias("leaders"))
    )
