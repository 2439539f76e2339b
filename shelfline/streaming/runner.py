"""Stream files from a landing zone and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from shelfline.schema import TableSpec
from shelfline.sources.database import Append, Database, Write
from shelfline.sources.scratch import ScratchSpace

# Limits reprocessing when a job is interrupted while working through a backlog.
FILES_PER_BATCH = 10_000
# Every batch adds a folder to each table it appends to, and readers must list them all. The newest folders are
# compacted once this many are at the same level, so no row is rewritten more than a few times.
FOLDERS_PER_MERGE = 24
MAX_COMPACTION_LEVEL = 2


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of an append-only table, which is sorted by the ``key`` that batches use for lookups.

    ``reduce`` optionally drops superseded rows during compaction.
    """

    key: str
    reduce: Callable[[DataFrame], DataFrame] | None = None


class LandingZone:
    """Streaming source for the files that arrive in the ``source`` folder."""

    def __init__(self, spark: SparkSession, source: str) -> None:
        self._spark, self._source = spark, source
        self._streamed: list[str] = []

    def arriving(self, spec: TableSpec) -> DataFrame:
        """Return a streaming DataFrame over ``<table>.parquet`` with the declared schema."""
        folder, _, name = self._plain_path(spec.name).rpartition("/")
        self._streamed.append(spec.name)
        reader = self._spark.readStream.schema(spec.ddl).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        # Use a glob pattern so that the path can be either a single file or a folder.
        return reader.parquet(f"{folder}/{{{name}}}")

    def verify(self) -> None:
        """Raise an error if a job has committed to a streamed table, since the stream would miss those rows."""
        for table in self._streamed:
            self._plain_path(table)

    def _plain_path(self, table: str) -> str:
        db = Database(self._spark, self._source)
        if table not in db:
            raise FileNotFoundError(db.folder / f"{table}.parquet")
        paths = db.paths(table)
        if len(paths) != 1 or not paths[0].endswith(f"/{table}.parquet"):
            raise ValueError(
                f"jobs have committed changes to {table} in {db.folder.uri}, which a stream of arriving files "
                "would miss; stream from a landing folder, or run the batch report"
            )
        return paths[0]


def run_stream(
    db: Database,
    name: str,
    landing: LandingZone,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, ScratchSpace], Mapping[str, Write]],
    interval: str | None,
    layouts: Mapping[str, TableLayout] = MappingProxyType({}),
    output_mode: str = "update",
) -> None:
    """Commit the writes that ``process_batch`` returns for each micro-batch of ``rows``.

    The batch ID is committed with the writes to make them idempotent: if Spark stops before
    checkpointing a batch, the replayed batch is detected and skipped. ``layouts`` must cover the
    tables that are appended to.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing.verify()
        with ScratchSpace(db.spark) as scratch:
            # Evaluate the batch exactly once, even on replay: this is what advances a stateful query's state.
            materialized_df = scratch.table(batch_df)
            if batch_id > db.progress.get(name, -1):
                writes = process_batch(materialized_df, scratch).items()
                db.commit(
                    {
                        table: _sort_append(write, layouts.get(table))
                        for table, write in writes
                    },
                    {name: batch_id},
                )
                for table, layout in layouts.items():
                    _compact_newest_folders(db, table, layout)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", db.folder / f"_streams/{name}").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _sort_append(write: Write, layout: TableLayout | None) -> Write:
    return (
        replace(write, rows=write.rows.sortWithinPartitions(layout.key))
        if isinstance(write, Append)
        else write
    )


def _compact_newest_folders(db: Database, table: str, layout: TableLayout) -> None:
    while len(db.paths(table)) >= FOLDERS_PER_MERGE:
        compaction = db.newest_folders(table)
        if (
            len(compaction.folders) < FOLDERS_PER_MERGE
            or compaction.times_merged == MAX_COMPACTION_LEVEL
        ):
            return
        rows = layout.reduce(compaction.rows) if layout.reduce else compaction.rows
        db.commit({table: replace(compaction, rows=rows.orderBy(layout.key))})
