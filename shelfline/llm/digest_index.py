"""Incremental exact deduplication against a persistent index of text digests.

The index is a directory of Parquet files, bucketed and sorted by digest. Each delivery (input batch) is reduced
to its distinct digests, which are checked against the index with a sort-merge anti-join that shuffles only the
delivery side. New digests are appended. Texts are never shuffled.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from shelfline.llm.documents import (
    DOC_KEY_COLUMNS,
    deduplicate_kept_docs,
    select_keyed_texts,
)
from shelfline.operators.joins import attach
from shelfline.sources.files import Folder
from shelfline.sources.scratch import ScratchSpace, materialize

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[ \t-\r]{2,}|[\t-\r]"
_LAYOUT_FILE = "layout.json"
_DELIVERIES_DIR = "deliveries"
_ENTRY_SCHEMA = "digest binary, keep_id bigint, delivery string"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text after collapsing each run of ASCII whitespace to one space."""
    return unhex(sha2(regexp_replace(text, _WHITESPACE_PATTERN, " "), 256))


class DigestIndex:
    """A digest index stored at ``path``, created if it doesn't exist. Concurrent writers are not supported.

    ``n_buckets`` is fixed at creation and defaults to the session's shuffle partition count. Allow one
    bucket for every few million distinct texts that the index is expected to hold.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.exists(_LAYOUT_FILE):
            if self._folder.matching(f"{_DELIVERIES_DIR}/*"):
                raise ValueError(
                    f"{self._folder.uri} is an unfinished copy of an index"
                )
            self._folder.create_folder(_DELIVERIES_DIR)
            n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._folder.create_text(_LAYOUT_FILE, json.dumps({"n_buckets": n_buckets}))
        self.n_buckets: int = json.loads(self._folder.read_text(_LAYOUT_FILE))[
            "n_buckets"
        ]

    def entries(self) -> DataFrame:
        """Return every indexed ``digest`` with the ``keep_id`` and ``delivery`` of its first occurrence."""
        with self._table_name() as table_name:
            self._spark.sql(f"""
                CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet
                OPTIONS (path {json.dumps(self._folder / _DELIVERIES_DIR)}, recursiveFileLookup true)
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS
                """)
            return self._spark.table(table_name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._in_buckets(df).join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Index the new texts in ``docs`` under the name ``delivery`` and return a deduplication decision per row.

        Returns ``doc_id``; ``keep_id``, the canonical document for the text; ``group_size``, the number of rows in
        this delivery with that text; ``kept``; and ``text_sha256``. The earliest delivery takes precedence, then the
        lowest id, with nulls last. Null texts are treated as empty. Duplicate rows all get the same decision.

        The write is atomic and idempotent: adding the same rows under the same name again, e.g. when retrying
        after a failure, appends nothing and returns the same decisions.
        """
        return self._verdicts(docs, delivery).select(
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Like ``add``, but return the kept documents, deduplicated and with all their columns."""
        decisions = (
            self._verdicts(docs, delivery)
            .groupBy(*DOC_KEY_COLUMNS, "kept")
            .agg(count("*").alias("n_rows"))
        )
        return deduplicate_kept_docs(docs, materialize(decisions))

    def compacted(self, path: str, n_buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy to the new directory ``path``, merging per-delivery files into one sorted file per bucket.

        Pass ``n_buckets`` to rebucket an index that has grown too large. The copy returns the same decisions, including
        for replayed deliveries. This index is not modified, and the copy can't be opened until it is fully written.
        """
        target_folder = Folder(self._spark, path)
        n_buckets = n_buckets or self.n_buckets
        if target_folder.exists(_LAYOUT_FILE) or target_folder.exists(_DELIVERIES_DIR):
            raise FileExistsError(target_folder.uri)
        target_folder.create_folder(_DELIVERIES_DIR)
        # Reserve the existing delivery names with empty directories.
        for delivery_dir in self._folder.matching(f"{_DELIVERIES_DIR}/*"):
            target_folder.create_folder(delivery_dir)
        # Read as plain Parquet files so that Spark can't optimise away the repartition into buckets.
        reader = self._spark.read.schema(_ENTRY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        staging_dir = self._write_draft(
            reader.parquet(self._folder / _DELIVERIES_DIR), target_folder, n_buckets
        )
        target_folder.rename(
            staging_dir, f"{_DELIVERIES_DIR}/compacted-{uuid.uuid4().hex}"
        )
        target_folder.create_text(_LAYOUT_FILE, json.dumps({"n_buckets": n_buckets}))
        return DigestIndex(self._spark, path)

    def _verdicts(self, docs: DataFrame, delivery: str) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", delivery):
            raise ValueError(f"a delivery needs a plain name, not {delivery!r}")
        with ScratchSpace(self._spark) as scratch:
            digests = scratch.table(
                select_keyed_texts(docs).select(
                    *DOC_KEY_COLUMNS, text_digest(col("text")).alias("digest")
                )
            )
            sort_key = struct(isnull("doc_id").alias("nameless"), *DOC_KEY_COLUMNS)
            digest_groups = scratch.table(
                digests.groupBy("digest").agg(
                    F.min(sort_key).alias("first"), count("*").alias("group_size")
                )
            )
            self._append(
                self.unseen(digest_groups).selectExpr(
                    "digest", "first.doc_id AS keep_id"
                ),
                delivery,
            )
            digest_groups = self._in_buckets(digest_groups).join(
                self.entries().hint("merge"), "digest"
            )
            is_kept = (col("delivery") == delivery) & sort_key.eqNullSafe(col("first"))
            decisions = attach(digests, digest_groups, ["digest"])
            return materialize(
                decisions.select(
                    *DOC_KEY_COLUMNS,
                    "digest",
                    "keep_id",
                    "group_size",
                    is_kept.alias("kept"),
                )
            )

    def _append(self, entries: DataFrame, delivery: str) -> None:
        delivery_dir = f"{_DELIVERIES_DIR}/{delivery}"
        if self._folder.exists(delivery_dir):
            if not entries.isEmpty():
                raise ValueError(
                    f"delivery {delivery} was added before, with other texts"
                )
            return
        staging_dir = self._write_draft(
            entries.withColumn("delivery", lit(delivery)), self._folder, self.n_buckets
        )
        self._folder.rename(staging_dir, delivery_dir)

    def _write_draft(self, entries: DataFrame, folder: Folder, n_buckets: int) -> str:
        staging_dir = f"draft-{uuid.uuid4().hex}"
        with self._table_name() as table_name:
            writer = (
                entries.repartition(n_buckets, "digest")
                .write.format("parquet")
                .option("path", folder / staging_dir)
            )
            writer.bucketBy(n_buckets, "digest").sortBy("digest").saveAsTable(
                table_name
            )
        return staging_dir

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark only reads bucketing metadata from the catalog."""
        name = f"digest_index_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
