"""Shared steps for jobs that ingest rows from the import feed: read, validate and publish."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, isnull, lit

from shelfline.operators.constraints import find_later_duplicates, find_orphan_rows
from shelfline.operators.frames import union_all
from shelfline.operators.joins import filter_by_id_ranges, filter_by_keys
from shelfline.operators.numbering import add_file_order_row_numbers
from shelfline.schema import KeyRule, TableSpec
from shelfline.shop import IMPORT_ROWS, sort_tables_topologically
from shelfline.sources.database import Append, Database, Write
from shelfline.sources.feeds import (
    is_valid_record,
    parse_records,
    filter_rows_for_tables,
)
from shelfline.sources.scratch import ScratchSpace

# Reasons to reject an otherwise valid row, in priority order. Only the first that applies is reported.
_REJECTION_REASONS = ("primary_key", "unique", "foreign_key")


def unseen(rows: DataFrame, db: Database, log_table: str, id_column: str) -> DataFrame:
    """Return the feed rows that are not yet recorded in a job's log table.

    A job commits its log atomically with its changes, so each row is processed exactly once, even
    after a restart or when the feed has grown.
    """
    if log_table not in db:
        return rows
    # The log is append-only, so filter it to the incoming ids first to reduce the data scanned and shuffled.
    logged_ids = filter_by_id_ranges(
        db[log_table].select(id_column), id_column, rows.select(id_column)
    )
    return rows.join(
        logged_ids.join(rows, id_column, "left_semi"), id_column, "left_anti"
    )


def should_skip_run(pending: DataFrame, db: Database, log_table: str) -> bool:
    """Return whether the job has run before and has no ``pending`` rows, in which case it commits nothing."""
    return log_table in db and pending.isEmpty()


def prepare_insert_rows(
    db: Database, spec: TableSpec, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Project ``rows`` to the table's columns and fill in any missing generated keys."""
    return with_generated_key(db, spec, rows.select(spec.column_names), scratch)


def with_generated_key(
    db: Database, spec: TableSpec, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Fill null generated keys with sequential values, starting after the maximum key in the table or ``rows``."""
    key = spec.generated_key
    if key is None:
        return rows
    max_key = (
        db[spec.name].select(key).union(rows.select(key)).agg(F.max(key)).first()[0]
        or 0
    )
    null_key_rows = scratch.table(rows.filter(isnull(key)).drop(key))
    return rows.dropna(subset=[key]).unionByName(
        add_file_order_row_numbers(null_key_rows, key, first=max_key + 1)
    )


class IncrementalImport:
    """A single run of ``job`` over the unprocessed import rows for ``tables``.

    ``records`` holds those rows, parsed with the database's current schemas. If ``all_rows`` is set, rows for
    other tables are included and treated as malformed. ``feed`` overrides the database's ``import_rows``.
    """

    def __init__(
        self,
        db: Database,
        job: str,
        tables: Sequence[str],
        scratch: ScratchSpace,
        all_rows: bool = False,
        feed: DataFrame | None = None,
    ) -> None:
        self._db = db
        self._job = job
        self._scratch = scratch
        self._specs = [db.spec(table) for table in tables]
        self.log = f"{job}_log"
        self.quarantine = f"{job}_quarantine"
        self._refused_keys = f"{job}_refused_keys"
        feed = db["import_rows"] if feed is None else feed
        pending = unseen(
            feed if all_rows else filter_rows_for_tables(feed, *self._specs),
            db,
            self.log,
            "row_id",
        ).distinct()
        self.records = scratch.table(
            parse_records(pending, self._specs),
            "table_name" if len(tables) > 1 else None,
        )

    def has_work(self) -> bool:
        """Return whether this is the job's first run or there are new rows to process."""
        return not should_skip_run(self.records, self._db, self.log)

    def judge(self) -> DataFrame:
        """Validate the records and add ``refusal``: the record's ``fault``, else the violated constraint, else null.

        A key is a duplicate if it appears in a stored row or in a valid record with a lower ``row_id``, even one
        rejected by an earlier run. A foreign key may reference a stored row or one accepted in this run, regardless
        of arrival order, so parent tables are validated before their children.
        """
        valid = self.records.filter(is_valid_record())
        parents = {
            key.parent: self._db[key.parent]
            for spec in self._specs
            for key in spec.foreign_keys
        }
        rejections = []
        for level in sort_tables_topologically(self._specs):
            reasons = union_all(
                self._reasons(filter_rows_for_tables(valid, spec), spec, parents)
                for spec in level
            )
            rejections.append(
                self._scratch.table(
                    reasons.groupBy("row_id").agg(F.min("reason").alias("reason"))
                )
            )
            for spec in (spec for spec in level if spec.name in parents):
                accepted = filter_rows_for_tables(valid, spec).join(
                    rejections[-1], "row_id", "left_anti"
                )
                key = list(spec.primary_key)
                parents[spec.name] = (
                    parents[spec.name].select(key).union(accepted.select(key))
                )
        reason_col = coalesce("fault", get(lit(list(_REJECTION_REASONS)), "reason"))
        return (
            self.records.join(union_all(rejections), "row_id", "left")
            .withColumn("refusal", reason_col)
            .drop("reason")
        )

    def publish(
        self,
        validated: DataFrame,
        log_columns: Sequence[str] = ("table_name",),
        writes: Mapping[str, Write] | None = None,
    ) -> None:
        """Commit records with a null ``refusal`` to their target tables and quarantine the rest.

        Every record's ``outcome`` is appended to the log. ``writes`` extends or overrides the default writes.
        """
        accepted = validated.filter("refusal IS NULL")
        rejected = validated.filter("refusal IS NOT NULL")
        key_columns = sorted(
            {
                column
                for spec in self._specs
                for rule in spec.key_rules
                for column in rule.columns
            }
        )
        self._db.commit(
            {
                **{
                    s.name: Append(
                        prepare_insert_rows(
                            self._db,
                            s,
                            filter_rows_for_tables(accepted, s),
                            self._scratch,
                        )
                    )
                    for s in self._specs
                },
                self.quarantine: Append(
                    rejected.select(
                        *IMPORT_ROWS.column_names, "outcome", "refusal", "bad_column"
                    )
                ),
                self._refused_keys: Append(
                    rejected.filter(is_valid_record()).select(
                        "row_id", "table_name", *key_columns
                    )
                ),
                self.log: Append(validated.select("row_id", *log_columns, "outcome")),
                **(writes or {}),
            },
            self._db.signed_by(self._job),
        )

    def result(self) -> Database:
        """Return the database snapshot as of this job's latest commit."""
        return self._db.as_left_by(self._job)

    def _rivals(self, rows: DataFrame, spec: TableSpec, rule: KeyRule) -> DataFrame:
        """Return the keys of ``rows``, plus matching keys from valid records that earlier runs rejected."""
        rows = rows.select("row_id", *rule.columns)
        if self._refused_keys not in self._db or not set(rule.columns) <= set(
            self._db[self._refused_keys].columns
        ):
            return rows
        rejected_keys = filter_rows_for_tables(
            self._db[self._refused_keys], spec
        ).select(rows.columns)
        return rows.union(filter_by_keys(rejected_keys, rows, rule.columns))

    def _reasons(
        self, rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        existing = self._db[spec.name]
        violations = [
            (
                key,
                find_later_duplicates(
                    self._rivals(rows, spec, key), key, existing, "row_id"
                ),
            )
            for key in spec.key_rules
        ]
        violations += [
            (key, find_orphan_rows(rows, key, parents[key.parent]))
            for key in spec.foreign_keys
        ]
        return union_all(
            df.selectExpr("row_id", f"{_REJECTION_REASONS.index(rule.name)} AS reason")
            for rule, df in violations
        )
