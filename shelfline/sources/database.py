"""A versioned folder of Parquet tables with atomic multi-table commits.

An unversioned folder holds each table as ``<name>.parquet``. A commit never modifies existing files: Spark
writes the new rows to new folders under ``tables/``, and then a small JSON manifest under
``_versions/`` lists the folders that make up each table. Until the manifest exists, readers see the
previous version, so an interrupted job exposes no partial writes. A single writer is assumed.
"""

from __future__ import annotations

import copy
import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright
from pyspark.sql.types import StructType

from shelfline.schema import TableSpec
from shelfline.session import run_concurrently, warn_on_missing_settings
from shelfline.shop import STORED_TABLES, TABLES
from shelfline.sources.files import Folder
from shelfline.sources.scratch import new_temp_path

_log = logging.getLogger(__name__)

# Incrementally updated tables are bucketed by ID range. IDs increase in arrival order and
# updates mostly affect recent rows, so an update rewrites few buckets.
ID_RANGE_BITS = 22
BUCKET_COUNT = 4096


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``.

    ``notes`` names audit columns that record what a job did to each row. They are stored with the table's
    own columns, but only ``Database.with_notes`` returns them. If given, ``spec`` replaces the table's spec.
    """

    rows: DataFrame
    notes: Sequence[str] = ()
    spec: TableSpec | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table. New columns are added to the schema and are null in existing rows."""

    rows: DataFrame
    notes: Sequence[str] = ()
    spec: TableSpec | None = None


@dataclass(frozen=True)
class ReplaceBuckets:
    """The ``rows`` of a subset of a table's buckets. Committing it overwrites only those buckets."""

    rows: DataFrame
    id_column: str
    folders: Sequence[str]

    def replaced_by(self, rows: DataFrame) -> ReplaceBuckets:
        """Return a write of ``rows`` to the same buckets. Their IDs must fall within those buckets."""
        return ReplaceBuckets(rows, self.id_column, self.folders)


@dataclass(frozen=True)
class Compact:
    """The ``rows`` of a table's newest ``folders``. Committing it merges them into one at the next compaction level."""

    rows: DataFrame
    folders: Sequence[str]
    times_merged: int


Write = Replace | Append | ReplaceBuckets | Compact


@dataclass(frozen=True)
class _TableMetadata:
    """A table's entry in a version manifest. Folders inside the database are relative paths; others are URIs."""

    folders: list[str] = field(default_factory=list)
    columns: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    spec: dict | None = None


class Database:
    """A snapshot of a folder's tables, accessed by name: ``Database(spark, path)["books"]``.

    Tables missing from the folder are read from ``base``, a read-only fallback database whose location is
    saved in later versions. ``version`` opens an earlier snapshot instead of the latest. ``progress`` holds
    the markers that jobs commit along with their rows so that they can resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base: str | None = None,
        version: int | None = None,
    ) -> None:
        warn_on_missing_settings(spark)
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self.folder.read_text(_version_file(self.version)))
            if self.version
            else {}
        )
        self.progress: dict[str, object] = manifest.get("progress", {})
        self._written = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self._base = Database(spark, manifest["base"]) if manifest.get("base") else None
        if base is not None:
            self._lay_over(Database(spark, base))

    def __getitem__(self, name: str) -> DataFrame:
        table = self._table(name)
        return self._read(table.folders, table.columns)

    def __contains__(self, name: str) -> bool:
        return self._holds(name) or (self._base is not None and name in self._base)

    def at(self, version: int) -> Database:
        """Return this database as of ``version``. Version 0 is the state before any commit."""
        return Database(
            self.spark, self.folder.uri, None if version else self._base_uri, version
        )

    def spec(self, name: str) -> TableSpec:
        """Return the table spec saved by the last migration, falling back to the one declared in ``shop``."""
        table = self._table(name)
        declared = (
            TableSpec.from_dict(table.spec)
            if table.spec
            else TABLES.get(name, TableSpec(name, ()))
        )
        return declared.stored_as(table.columns)

    def as_left_by(self, job: str) -> Database:
        """Return the snapshot that ``job`` last committed with a ``signed_by`` progress marker."""
        if job not in self.progress and self._base:
            return self._base.as_left_by(job)
        return (
            self if self.progress[job] == self.version else self.at(self.progress[job])
        )

    def signed_by(self, job: str) -> dict[str, int]:
        """Return a progress marker that tags the next version with ``job``, for lookup by ``as_left_by``."""
        return {job: self.version + 1}

    def paths(self, name: str) -> list[str]:
        """Return the paths of the table's Parquet data."""
        return [self._resolve(folder) for folder in self._table(name).folders]

    def with_notes(self, name: str) -> DataFrame:
        """Read the table, including the audit columns from the last job that wrote it."""
        table = self._table(name)
        return self._read(table.folders, table.columns | table.notes)

    def buckets_of(self, name: str, id_column: str, ids: DataFrame) -> ReplaceBuckets:
        """Return the buckets that contain the ``id_column`` values in ``ids``.

        Rows that aren't bucketed yet are also included, and are written to their buckets on commit.
        """
        table = self._table(name)
        folders = [folder for folder in table.folders if "/_bucket=" not in folder]
        if bucket_folders := [
            folder for folder in table.folders if folder not in folders
        ]:
            affected_ids = ids.select(id_column).union(
                self._read(folders, table.columns).select(id_column)
            )
            affected_buckets = {
                str(bucket)
                for (bucket,) in affected_ids.select(_bucket_id(id_column))
                .distinct()
                .collect()
            }
            folders += [
                folder
                for folder in bucket_folders
                if folder.rpartition("=")[2] in affected_buckets
            ]
        return ReplaceBuckets(self._read(folders, table.columns), id_column, folders)

    def newest_folders(self, name: str) -> Compact:
        """Return the table's trailing folders that have the same compaction level as the last one."""
        table = self._table(name)
        level = _get_compaction_level(table.folders[-1])
        folders = list(
            takewhile(
                lambda folder: _get_compaction_level(folder) == level,
                reversed(table.folders),
            )
        )
        return Compact(self._read(folders, table.columns), folders, level)

    def declare(self, name: str, schema: StructType | str) -> None:
        """Register ``name`` as an empty table if it does not exist."""
        if name not in self:
            columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._written[name] = _TableMetadata(
                columns={
                    column.name: column.dataType.simpleString() for column in columns
                }
            )

    def commit(
        self, writes: Mapping[str, Write], progress: Mapping[str, object] | None = None
    ) -> None:
        """Write to several tables and publish them atomically as one new version."""
        self.publish(self.stage(writes), progress)

    def stage(self, writes: Mapping[str, Write]) -> Database:
        """Write the data files and return an uncommitted snapshot, for validation or further writes.

        The snapshot is not visible to other readers until it is passed to ``publish``.
        """
        tables = run_concurrently(
            self.spark, lambda name: self._write(name, writes[name]), writes
        )
        staged = copy.copy(self)
        staged._written = self._written | dict(zip(writes, tables))
        return staged

    def publish(
        self, staged: Database, progress: Mapping[str, object] | None = None
    ) -> None:
        """Commit a snapshot returned by ``stage`` as the next version."""
        self._add_version(
            staged._written, {**self.progress, **(progress or {})}, self._base_uri
        )

    def adopt(self, other: Database, progress: Mapping[str, object]) -> None:
        """Publish the tables written to ``other`` in place of those written here, without copying data."""
        tables = {
            name: replace(
                table,
                folders=[
                    path.removeprefix(self.folder / "") for path in other.paths(name)
                ],
            )
            for name, table in other._written.items()
        }
        self._add_version(tables, dict(progress), base=None)
        self._base = None

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by older versions or interrupted runs.

        They are never deleted automatically. They are safe to delete once no reader, and no database that uses
        this one as its base, needs an older version.
        """
        referenced = {
            folder.partition("/_bucket=")[0]
            for table in self._written.values()
            for folder in table.folders
        }
        existing = [
            *self.folder.matching("tables/*/*"),
            *self.folder.matching("builds/*/tables/*/*"),
        ]
        return [self.folder / folder for folder in existing if folder not in referenced]

    @property
    def _base_uri(self) -> str | None:
        return self._base.folder.uri if self._base else None

    def _lay_over(self, base: Database) -> None:
        if base.folder.uri in (self.folder.uri, self._base_uri):
            return
        if self._base and any(
            spec.name in self._base and not self._holds(spec.name)
            for spec in STORED_TABLES
        ):
            raise ValueError(
                f"{self.folder.uri} takes tables from {self._base_uri}, not from {base.folder.uri}"
            )
        ancestor = base
        while ancestor := ancestor._base:
            if ancestor.folder.uri == self.folder.uri:
                raise ValueError(
                    f"{base.folder.uri} is itself laid over {self.folder.uri}"
                )
        self._base = base

    def _holds(self, name: str) -> bool:
        return name in self._written or (
            name in TABLES and self.folder.exists(f"{name}.parquet")
        )

    def _table(self, name: str) -> _TableMetadata:
        if name in self._written:
            return self._written[name]
        if self._base and not self._holds(name):
            return replace(self._base._table(name), folders=self._base.paths(name))
        if name not in TABLES:
            raise KeyError(f"no table {name!r} in {self.folder.uri}")
        return _TableMetadata(
            [f"{name}.parquet"],
            {column.name: column.type for column in TABLES[name].columns},
        )

    def _resolve(self, folder: str) -> str:
        return folder if ":" in folder else self.folder / folder

    def _read(self, folders: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
        return self.spark.read.schema(schema).parquet(*map(self._resolve, folders))

    def _write(self, name: str, write: Write) -> _TableMetadata:
        """Write one table's new files and return its manifest entry for the next version."""
        columns = dict(write.rows.dtypes)
        previous = self._table(name) if name in self else _TableMetadata()
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        if isinstance(write, ReplaceBuckets):
            unchanged_folders = sorted(set(previous.folders) - set(write.folders))
            return _TableMetadata(
                unchanged_folders + self._write_buckets(folder, write),
                columns,
                spec=previous.spec,
            )
        if isinstance(write, Compact):
            folder += f"-merged-{write.times_merged + 1}"
            write.rows.write.parquet(self.folder / folder)
            return replace(
                previous, folders=[*previous.folders[: -len(write.folders)], folder]
            )
        write.rows.write.parquet(self.folder / folder)
        audit_columns = {column: columns.pop(column) for column in write.notes}
        spec = asdict(write.spec) if write.spec else previous.spec
        if isinstance(write, Replace):
            return _TableMetadata([folder], columns, audit_columns, spec)
        new_columns = {
            column: sql_type
            for column, sql_type in columns.items()
            if column not in previous.columns
        }
        return _TableMetadata(
            [*previous.folders, folder],
            previous.columns | new_columns,
            previous.notes | audit_columns,
            spec,
        )

    def _write_buckets(self, folder: str, write: ReplaceBuckets) -> list[str]:
        # A global sort keeps the file count per bucket low while still spreading a large bucket across tasks.
        sorted_df = write.rows.withColumn(
            "_bucket", _bucket_id(write.id_column)
        ).orderBy("_bucket", write.id_column)
        sorted_df.write.parquet(self.folder / folder, partitionBy="_bucket")
        return self.folder.matching(f"{folder}/_bucket=*")

    def _add_version(
        self,
        tables: dict[str, _TableMetadata],
        progress: dict[str, object],
        base: str | None,
    ) -> None:
        manifest = {
            "base": base,
            "progress": progress,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        self.folder.create_text(
            _version_file(self.version + 1), json.dumps(manifest, indent=1)
        )
        self._written, self.progress, self.version = tables, progress, self.version + 1
        _log.info("published version %d of %s", self.version, self.folder.uri)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.folder.exists(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


Tables = Database | Mapping[str, DataFrame]
Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open ``source`` as a database if it is a path; otherwise return the given tables unchanged."""
    return Database(spark, source) if isinstance(source, (str, PathLike)) else source


def get_table_spec(tables: Tables, name: str) -> TableSpec:
    """Return a table's spec. A plain mapping of DataFrames is assumed to match the specs declared in ``shop``."""
    return tables.spec(name) if isinstance(tables, Database) else TABLES[name]


def get_stored_specs(tables: Tables) -> list[TableSpec]:
    """Return the specs of the ten stored tables."""
    return [get_table_spec(tables, spec.name) for spec in STORED_TABLES]


def open_for_write(spark: SparkSession, source: str, output: str | None) -> Database:
    """Open the database that a job writes to: ``output``, with ``source`` as its base.

    Pass the same folder twice to update it in place. If ``output`` holds the stored tables, ``source``
    need only hold the feeds. Without ``output``, the job is a dry run that writes to a temporary path in
    the cluster's shared folder.
    """
    return Database(spark, output or new_temp_path(spark, "database"), base=source)


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _get_compaction_level(folder: str) -> int:
    match = re.search(r"-merged-(\d+)$", folder)
    return int(match[1]) if match else 0


def _bucket_id(id_column: str) -> Column:
    return pmod(shiftright(id_column, ID_RANGE_BITS), lit(BUCKET_COUNT))
