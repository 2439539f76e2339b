"""Helpers for filtering documents by key, so that operators can work on narrow rows and avoid shuffling texts.

A document's key is its ``doc_id`` plus a hash of its text, which distinguishes rows with null or duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

DOC_KEY_COLUMNS = ("doc_id", "text_key")

# About 60 MB as a hash table. Larger key sets fall back to a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_key`` and ``text``, replacing null texts with empty strings."""
    doc_id, text_key = _doc_key_exprs(docs)
    return docs.select(
        doc_id.alias("doc_id"),
        text_key.alias("text_key"),
        _text_or_empty(docs).alias("text"),
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return docs.join(_broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys``. This counts ``keys``, so it should be materialized."""
    return _join_on_keys(docs, keys, "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys``."""
    return _join_on_keys(docs, keys, "left_anti")


def deduplicate_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per kept document. ``decisions`` must have the key columns, ``kept`` and ``n_rows``."""
    unique_docs = exclude_by_keys(docs, decisions.filter("NOT kept OR n_rows > 1"))
    duplicate_keys = decisions.filter("kept AND n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = filter_by_keys(docs, duplicate_keys).select(
        struct(*_doc_key_exprs(docs)).alias("key"), struct("*").alias("row")
    )
    return unique_docs.union(duplicate_rows.dropDuplicates(["key"]).select("row.*"))


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = _broadcast_if_small(keys.select(*DOC_KEY_COLUMNS))
    doc_id, text_key = _doc_key_exprs(docs)
    return docs.join(
        keys, doc_id.eqNullSafe(keys["doc_id"]) & (text_key == keys["text_key"]), how
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def _doc_key_exprs(docs: DataFrame) -> tuple[Column, Column]:
    return docs["doc_id"].cast("long"), xxhash64(_text_or_empty(docs))


def _text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))
