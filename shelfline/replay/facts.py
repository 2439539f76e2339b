"""Derive each statement's preconditions, and its effects on the database if it commits.

Both are represented as rows with string keys, so the same few joins can validate all tables and rules:

- A *primary key* is qualified by its table, such as ``books:7``. It is either unused or maps to one row.
- A *token* is a stable row identifier that survives id changes: ``books:7`` for the row stored under that key,
  ``row:12`` for an import row, and ``move:40`` for whichever book statement 40 re-keys.
- A *claim* is any other key that a row reserves while it exists, such as a unique title, or a lock on a
  book's id through a restricting foreign key.

Stored rows have ``seq`` 0 and are included only if some statement depends on them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfline.operators.constraints import find_duplicate_keys
from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach, filter_by_keys
from shelfline.operators.referential import get_restricting_references
from shelfline.replay.script import ChangeScript
from shelfline.schema import TableSpec
from shelfline.shop import (
    BOOKS,
    DEFAULT_BOOK_ID,
    REVIEWS,
    payment_method_rule,
    with_business_rules,
)
from shelfline.sources.database import Database, get_stored_specs
from shelfline.sources.feeds import case_by_table_sql, filter_rows_for_tables
from shelfline.sources.scratch import ScratchSpace

ROW_TOKEN = "concat('row:', row_id)"
REKEY_TOKEN = "concat('move:', seq)"
_IS_BOOK_DELETE_OR_REKEY = "op IN ('delete_book', 'rekey_book')"


def primary_key_sql(table: str, *values: object) -> str:
    """Build the SQL for a table-qualified primary key, which is null if any key part is null."""
    return f"""concat('{table}:', {", ',', ".join(map(str, values))})"""


DEFAULT_BOOK_KEY = f"'{BOOKS.name}:{DEFAULT_BOOK_ID}'"
# Conflict group (``topic``) of the reviews that block a book delete when there is no default book to reassign them to.
NO_SUCCESSOR = "'heirless'"

# The primary key that a request targets: null if its id is missing, and an empty string if its op is unknown.
_TARGET_KEY_SQL = f"""CASE WHEN op IN ('update_book', 'delete_book', 'rekey_book') THEN {primary_key_sql("books", "book_id")}
                   WHEN op IN ('update_review', 'delete_review') THEN {primary_key_sql("reviews", "review_id")}
                   WHEN op = 'update_order' THEN {primary_key_sql("book_orders", "order_id")}
                   ELSE '' END"""
_ROLE_SQL = "CASE WHEN op = 'rekey_book' THEN 'moved' WHEN op LIKE 'delete%' THEN 'deleted' ELSE 'updated' END"


@dataclass(frozen=True)
class ScriptFacts:
    """Facts about a script that hold regardless of which statements commit.

    Every DataFrame except ``moved`` has a ``seq`` column.
    """

    faults: DataFrame
    """``reason``: why the statement fails regardless of the database state."""
    lookups: DataFrame
    """``key``, ``role``: a primary key that must be unused (``primary_key``) or must exist, either as a parent
    (``foreign_key``) or as the row to be ``updated``, ``deleted`` or ``moved``. The successor (``heir``) that
    receives a deleted book's reviews is also looked up, but does not have to exist."""
    placements: DataFrame
    """``key``, ``token``: the row that the statement assigns to a primary key. A null token frees the key."""
    wants: DataFrame
    """``key``, ``reason``: a conflict check, which fails if any existing row holds this claim."""
    claims: DataFrame
    """``key``, ``token``: a claim held from this statement on by the row written to the primary key ``home``.
    A claim without a ``home`` is never released."""
    reviews: DataFrame
    """``token``, ``home`` and the book's primary key as ``key``: reviews that could conflict with a statement.
    ``topic`` is the conflict group: a customer's reviews can conflict with a new review by the same customer,
    and ``NO_SUCCESSOR`` reviews can conflict with a book delete."""
    moved: DataFrame
    """``key`` only: the source and target primary keys of all book re-key requests."""
    default_may_go: bool
    """Whether the default book's primary key may be unused, or reassigned to another row, at any point."""

    def affected_by(self, statements: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the ``key`` of each primary key, claim and topic that new outcomes for ``statements`` could affect.

        A claim or topic depends on the primary keys under which its rows are inserted and deleted, so those
        are included too. All primary keys involved in book re-keys are treated as a single group.
        """
        dependencies = self.claims.dropna(subset="home").select("key", "home")
        dependencies = dependencies.union(
            self.reviews.selectExpr(
                "topic", f"explode(array(home, key, {DEFAULT_BOOK_KEY}))"
            ).dropna()
        )
        effects = self.placements.select("seq", "key").union(
            self.claims.select("seq", "key")
        )
        written_keys = self._with_moved(
            scratch.table(
                effects.join(statements, "seq", "left_semi").select("key").distinct()
            )
        )
        affected_keys = (
            dependencies.join(written_keys.toDF("home"), "home", "left_semi")
            .select("key")
            .union(written_keys)
        )
        affected_keys = scratch.table(affected_keys.distinct())
        required_keys = dependencies.join(affected_keys, "key", "left_semi").select(
            "home"
        )
        return self._with_moved(
            scratch.table(affected_keys.union(required_keys).distinct())
        )

    def about(self, keys: DataFrame) -> ScriptFacts:
        """Filter the facts to the given primary keys, claims and topics."""
        join_keys = {
            "lookups": "key",
            "placements": "key",
            "wants": "key",
            "claims": "key",
            "reviews": "topic",
        }
        filtered = {
            name: getattr(self, name).join(keys.toDF(key), key, "left_semi")
            for name, key in join_keys.items()
        }
        return replace(self, **filtered)

    def _with_moved(self, keys: DataFrame) -> DataFrame:
        return (
            keys
            if keys.join(self.moved, "key", "left_semi").isEmpty()
            else keys.union(self.moved)
        )


def gather_facts(
    script: ChangeScript, db: Database, scratch: ScratchSpace
) -> ScriptFacts:
    """Compute and materialize the facts for ``script`` from the stored tables and their specs."""
    payment_rule = payment_method_rule()
    record_error_sql = (
        f"coalesce(fault, IF({payment_rule.broken}, '{payment_rule.name}', NULL))"
    )
    record_errors = (
        script.records.selectExpr("seq", f"{record_error_sql} AS reason")
        .dropna()
        .distinct()
    )
    old_and_new_keys_sql = f"explode(array({primary_key_sql('books', 'book_id')}, {primary_key_sql('books', 'new_book_id')})) AS key"
    moved_keys = (
        script.requests.filter("op = 'rekey_book'")
        .selectExpr(old_and_new_keys_sql)
        .dropna()
        .distinct()
    )
    record_errors, moved_keys = scratch.tables([record_errors, moved_keys])
    default_book = (
        db["books"]
        .filter(col("id") == DEFAULT_BOOK_ID)
        .selectExpr(f"{DEFAULT_BOOK_KEY} AS key")
    )
    default_may_be_missing = default_book.join(moved_keys, "key", "left_anti").isEmpty()

    # Record-level errors take precedence over state-dependent ones, so inserts that have them need no further checks.
    valid_records = _ValidRecords(
        attach(script.records, record_errors, ["seq"], "left_anti"),
        get_stored_specs(db),
    )
    requests = script.requests.selectExpr(
        "*", f"{_TARGET_KEY_SQL} AS key", f"{_ROLE_SQL} AS role"
    )
    lookups, conflict_checks, static_errors, reviews = scratch.tables(
        [
            _build_key_lookups(valid_records, requests),
            _build_conflict_checks(valid_records, requests),
            record_errors.union(_find_static_errors(valid_records, requests)),
            _build_review_facts(valid_records, requests, db, default_may_be_missing),
        ]
    )
    assignments, claims = scratch.tables(
        [
            _build_key_assignments(valid_records, requests, db, lookups),
            _build_key_claims(valid_records, db, conflict_checks),
        ]
    )
    return ScriptFacts(
        static_errors,
        lookups,
        assignments,
        conflict_checks,
        claims,
        reviews,
        moved_keys,
        default_may_be_missing,
    )


@dataclass(frozen=True)
class _ValidRecords:
    rows: DataFrame
    specs: Sequence[TableSpec]

    def each(
        self,
        value_column: str,
        get_pairs: Callable[[TableSpec], list[tuple[str, str]]],
        *extra_exprs: str,
    ) -> DataFrame:
        """Explode each record into ``seq``, ``key`` and ``value_column``, one row per SQL expression pair for its table."""
        structs = {
            s: [
                f"struct({key} AS key, {value} AS {value_column})"
                for key, value in get_pairs(s)
            ]
            for s in self.specs
        }
        array_sql = case_by_table_sql(
            {
                spec: f"array({', '.join(elements)})"
                for spec, elements in structs.items()
                if elements
            }
        )
        return self.rows.selectExpr("seq", f"inline({array_sql})", *extra_exprs).filter(
            "key IS NOT NULL"
        )


def _find_static_errors(valid_records: _ValidRecords, requests: DataFrame) -> DataFrame:
    def get_key_pairs(spec: TableSpec) -> list[tuple[str, str]]:
        unique_pairs = [
            (_unique_key_sql(spec, rule.columns), f"'{rule.name}'")
            for rule in with_business_rules(spec).unique
        ]
        return _primary_key_pairs(spec, "'primary_key'") + unique_pairs

    request_error_sql = f"""CASE WHEN key = '' THEN 'unknown_op'
                             WHEN key IS NULL THEN 'no_match'
                             WHEN op = 'update_review' THEN 'immutable'
                             WHEN op = 'rekey_book' AND new_book_id IS NULL THEN 'not_null'
                             WHEN op = 'delete_book' AND book_id = {DEFAULT_BOOK_ID} THEN 'default_book' END"""
    duplicates = find_duplicate_keys(
        valid_records.each("reason", get_key_pairs), ["seq", "key", "reason"]
    ).select("seq", "reason")
    return duplicates.distinct().union(
        requests.selectExpr("seq", f"{request_error_sql} AS reason").dropna()
    )


def _build_key_lookups(valid_records: _ValidRecords, requests: DataFrame) -> DataFrame:
    def get_lookup_pairs(spec: TableSpec) -> list[tuple[str, str]]:
        foreign_key_pairs = [
            (primary_key_sql(key.parent, key.column), "'foreign_key'")
            for key in spec.foreign_keys
        ]
        return _primary_key_pairs(spec, "'primary_key'") + foreign_key_pairs

    request_lookups = requests.filter("key <> ''").selectExpr(
        "seq",
        f"""stack(3, key, role,
                     IF(op = 'rekey_book', {primary_key_sql("books", "new_book_id")}, NULL), 'primary_key',
                     IF(op = 'delete_book', {DEFAULT_BOOK_KEY}, NULL), 'heir') AS (key, role)""",
    )
    return (
        valid_records.each("role", get_lookup_pairs)
        .union(request_lookups.dropna())
        .distinct()
    )


def _build_key_assignments(
    valid_records: _ValidRecords, requests: DataFrame, db: Database, lookups: DataFrame
) -> DataFrame:
    keyed_specs = [spec for spec in valid_records.specs if spec.primary_key]
    stored_keys = union_all(
        db[spec.name].selectExpr(
            f"{primary_key_sql(spec.name, *spec.primary_key)} AS key"
        )
        for spec in keyed_specs
    )
    rekey_requests = requests.filter("op = 'rekey_book' AND book_id <> new_book_id")
    return union_all(
        [
            _filter_by_requested_keys(stored_keys, lookups).selectExpr(
                "0L AS seq", "key", "key AS token"
            ),
            valid_records.each(
                "token", lambda spec: _primary_key_pairs(spec, ROW_TOKEN)
            ),
            requests.filter("key <> '' AND role <> 'updated'").select("seq", "key"),
            rekey_requests.selectExpr(
                "seq",
                f"{primary_key_sql('books', 'new_book_id')} AS key",
                f"{REKEY_TOKEN} AS token",
            ),
        ]
    )


def _build_conflict_checks(
    valid_records: _ValidRecords, requests: DataFrame
) -> DataFrame:
    def get_unique_pairs(spec: TableSpec) -> list[tuple[str, str]]:
        return [
            (_unique_key_sql(spec, rule.columns), "'unique'") for rule in spec.unique
        ]

    restrict_checks = (
        requests.filter(_IS_BOOK_DELETE_OR_REKEY)
        .selectExpr(
            "seq", f"{_restrict_key_sql('book_id')} AS key", "'blocked' AS reason"
        )
        .dropna()
    )
    return (
        valid_records.each("reason", get_unique_pairs).distinct().union(restrict_checks)
    )


def _build_key_claims(
    valid_records: _ValidRecords, db: Database, conflict_checks: DataFrame
) -> DataFrame:
    def get_claim_pairs(spec: TableSpec) -> list[tuple[str, str]]:
        restricting_columns = [
            key.column
            for key in spec.foreign_keys
            if key.parent == BOOKS.name and key.restricts
        ]
        return [
            (_unique_key_sql(spec, rule.columns), ROW_TOKEN) for rule in spec.unique
        ] + [(_restrict_key_sql(c), "NULL") for c in restricting_columns]

    book_key_sql = primary_key_sql("books", "id")
    stored_claims = [
        db["books"].selectExpr(
            f"{_unique_key_sql(BOOKS, rule.columns)} AS key",
            f"{book_key_sql} AS token",
            f"{book_key_sql} AS home",
        )
        for rule in db.spec("books").unique
    ]
    stored_claims.append(
        get_restricting_references(db, "books")
        .select("id")
        .distinct()
        .selectExpr(f"{_restrict_key_sql('id')} AS key")
    )
    incoming_claims = valid_records.each(
        "token",
        get_claim_pairs,
        f"IF(table_name = 'books', {book_key_sql}, NULL) AS home",
    )
    return _filter_by_requested_keys(
        union_all(stored_claims)
        .selectExpr("0L AS seq", "*")
        .unionByName(incoming_claims),
        conflict_checks,
    ).distinct()


def _build_review_facts(
    valid_records: _ValidRecords,
    requests: DataFrame,
    db: Database,
    default_may_be_missing: bool,
) -> DataFrame:
    review_key_sql = primary_key_sql("reviews", "id")
    columns = [
        f"{review_key_sql} AS home",
        f"{primary_key_sql('books', 'book_id')} AS key",
        "concat('customer:', customer_id) AS topic",
    ]
    incoming = filter_rows_for_tables(valid_records.rows, REVIEWS).selectExpr(
        "seq", f"{ROW_TOKEN} AS token", *columns
    )
    stored = db["reviews"].selectExpr(
        "0L AS seq", f"{review_key_sql} AS token", *columns
    )
    customer_reviews = incoming.union(filter_by_keys(stored, incoming, ["topic"]))
    if not default_may_be_missing:
        return customer_reviews
    affected_reviews = filter_by_keys(
        incoming.union(stored), requests.filter(_IS_BOOK_DELETE_OR_REKEY), ["key"]
    )
    return customer_reviews.union(
        affected_reviews.withColumn("topic", expr(NO_SUCCESSOR))
    )


def _filter_by_requested_keys(rows: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``requested_keys``.

    Keys share common prefixes, which makes them slow to sort, so their hash is used as the leading join key.
    """
    rows, requested_keys = (
        df.withColumn("_hash", F.hash("key")) for df in (rows, requested_keys)
    )
    return filter_by_keys(rows, requested_keys, ["_hash", "key"]).drop("_hash")


def _primary_key_pairs(spec: TableSpec, value: str) -> list[tuple[str, str]]:
    return (
        [(primary_key_sql(spec.name, *spec.primary_key), value)]
        if spec.primary_key
        else []
    )


def _unique_key_sql(spec: TableSpec, columns: Sequence[str]) -> str:
    """Build the SQL for a unique key over one string column or several numeric columns.

    Null values are skipped, along with their ``=`` separator.
    """
    values_sql = ", ".join(f"string({column})" for column in columns)
    return f"concat_ws('=', '{spec.name}.{'.'.join(columns)}', {values_sql})"


def _restrict_key_sql(column: str) -> str:
    return f"concat('hold:', {column})"
