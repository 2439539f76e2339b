"""INSERT, UPDATE and DELETE statements on any stored table, validated against the shop's constraints.

Each statement is atomic: it commits all of its rows, or raises ``ConstraintViolation`` and commits nothing. Only the
affected rows and columns are validated, so existing violations elsewhere don't block it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfline.jobs.admission import prepare_insert_rows, should_skip_run
from shelfline.jobs.cascades import plan_book_deletion
from shelfline.operators.changes import (
    conform_to_spec,
    as_column,
    apply_assignments,
    without,
)
from shelfline.operators.constraints import (
    ConstraintViolation,
    raise_on_violations,
    find_duplicate_keys,
    find_violations,
)
from shelfline.operators.frames import union_all
from shelfline.operators.referential import (
    get_restricting_references,
    find_restricted_ids,
    remap_ids,
)
from shelfline.operators.stock import deduct_ordered_stock, downcast_stock
from shelfline.shop import (
    BOOKS,
    DEFAULT_LOYALTY_POINTS,
    ORDER_LINES,
    PROFILES,
    get_child_foreign_keys,
    with_business_rules,
)
from shelfline.sources.database import (
    Append,
    Database,
    Replace,
    Source,
    Write,
    open_for_write,
    open_tables,
    get_stored_specs,
)
from shelfline.sources.scratch import ScratchSpace

DECREMENT_STOCK = MappingProxyType({"stock": "stock - 1"})


@dataclass(frozen=True)
class ValidatedChange:
    """An insert or delete that has been validated but not committed.

    ``rows`` holds the rows to insert or delete, each with a unique ``row_number`` to distinguish duplicates.
    ``offenders`` lists each violating row once per ``rule_name`` and ``column_names``. ``writes`` builds the
    writes that apply the change to the rows passed to it.
    """

    rows: DataFrame
    offenders: DataFrame
    writes: Callable[[DataFrame], Mapping[str, Write]]


def validate_insert(
    db: Database,
    table: str,
    rows: DataFrame,
    scratch: ScratchSpace,
    positional: bool = False,
) -> ValidatedChange:
    """Validate ``rows`` against the table's schema and constraints, assuming all of them are inserted."""
    spec = with_business_rules(db.spec(table))
    typed_rows = _add_row_numbers(conform_to_spec(rows, spec, positional), scratch)
    omitted_key = (
        None
        if spec.generated_key in rows.columns and not positional
        else spec.generated_key
    )
    rules = [rule for rule in spec.rules if omitted_key not in rule.columns]
    type_errors = typed_rows.filter("bad_column IS NOT NULL")
    type_errors = type_errors.selectExpr(
        "*", "'mistyped' AS rule_name", "bad_column AS column_names"
    )
    violations = union_all(
        [
            type_errors,
            find_violations(
                typed_rows.filter("bad_column IS NULL"), rules, db[table], db
            ),
        ]
    )

    def build_writes(new_rows: DataFrame) -> dict[str, Write]:
        if table == PROFILES.name:
            new_rows = new_rows.fillna({"loyalty_points": DEFAULT_LOYALTY_POINTS})
        writes: dict[str, Write] = {
            table: Append(prepare_insert_rows(db, spec, new_rows, scratch))
        }
        if table == ORDER_LINES.name:
            writes["books"] = Replace(
                downcast_stock(deduct_ordered_stock(db["books"], new_rows)),
                ["old_stock", "units_ordered"],
            )
        return writes

    return ValidatedChange(typed_rows, violations.drop("bad_column"), build_writes)


def validate_delete(
    db: Database,
    table: str,
    matched: DataFrame,
    unmatched: DataFrame,
    scratch: ScratchSpace,
) -> ValidatedChange:
    """Validate deleting the ``matched`` rows against the foreign keys. ``unmatched`` is the rest of the table."""
    key_columns = list(db.spec(table).primary_key)
    matched = _add_row_numbers(matched, scratch)
    referenced = matched.limit(0).withColumn("child_table", lit(""))
    if get_child_foreign_keys(table, get_stored_specs(db)):
        referenced = matched.join(
            find_restricted_ids(db, table, matched.select(key_columns).toDF("id")).toDF(
                *key_columns, "child_table"
            ),
            key_columns,
        )
    violations = referenced.selectExpr(
        *matched.columns, "'referred to' AS rule_name", "child_table AS column_names"
    )

    def build_writes(deleted: DataFrame) -> dict[str, Write]:
        if table == BOOKS.name:
            return plan_book_deletion(db, deleted.select(key_columns))
        # A table without a primary key can't be referenced, so all of its matched rows are deleted.
        remaining = (
            db[table].join(deleted.select(key_columns), key_columns, "left_anti")
            if key_columns
            else unmatched
        )
        return {table: Replace(remaining.select(db[table].columns))}

    return ValidatedChange(matched, violations, build_writes)


def insert(db: Database, table: str, rows: DataFrame, positional: bool = False) -> None:
    """Insert ``rows``, matching columns by name or by position. Omitted columns take their defaults.

    Inserting order lines deducts the ordered units from stock. Profiles with null loyalty points get the default.
    """
    with ScratchSpace(db.spark) as scratch:
        change = validate_insert(db, table, rows, scratch, positional)
        raise_on_violations(
            change.offenders, f"rows don't fit the types and rules of {table}"
        )
        db.commit(change.writes(change.rows))


def update(
    db: Database,
    table: str,
    condition: str | Column,
    assignments: Mapping[str, str | Column],
) -> None:
    """Apply ``assignments`` (SQL strings or Columns) where ``condition`` is true, using the pre-update values.

    Reviews are immutable. A primary key can change only if no table other than reviews references it.
    """
    _apply_update(db, table, db[table], condition, assignments)


def update_from(
    db: Database, table: str, source: DataFrame, keys: Sequence[str]
) -> None:
    """Update the rows that match ``source`` on ``keys`` with its non-key columns, validating as ``update`` does.

    A source with duplicate keys is rejected as ambiguous. Null keys never match.
    """
    raise_on_violations(
        find_duplicate_keys(source, keys, nulls_distinct=True),
        "the source is ambiguous",
    )
    assignments = {name: f"_new_{name}" for name in source.columns if name not in keys}
    updates = source.withColumnsRenamed(assignments).withColumn("_matched", lit(True))
    _apply_update(
        db, table, db[table].join(updates, list(keys), "left"), "_matched", assignments
    )


def delete(db: Database, table: str, condition: str | Column) -> None:
    """Delete the rows where ``condition`` is true. Fails if a foreign key restricts deleting any of them."""
    with ScratchSpace(db.spark) as scratch:
        change = validate_delete(
            db,
            table,
            db[table].filter(condition),
            without(db[table], condition),
            scratch,
        )
        raise_on_violations(change.offenders, f"rows of {table} are still referred to")
        db.commit(change.writes(change.rows))


def delete_where(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "books",
    condition: str | Column = "stock = 0",
) -> DataFrame:
    """Delete the rows that match ``condition``, skipping those restricted by a foreign key, and return the table.

    By default, this deletes out-of-stock books. Rows where the condition is null are kept. Skipped rows are
    written to ``refused_<table>_deletes``, once per referencing table.
    """
    db = open_for_write(spark, source, output)
    rejects_table = f"refused_{table}_deletes"
    with ScratchSpace(spark) as scratch:
        change = validate_delete(
            db,
            table,
            db[table].filter(condition),
            without(db[table], condition),
            scratch,
        )
        violations = scratch.table(change.offenders)
        deletable = scratch.table(
            change.rows.join(violations, "row_number", "left_anti")
        )
        if not should_skip_run(deletable, db, rejects_table):
            db.commit(
                {
                    **change.writes(deletable),
                    rejects_table: Replace(violations.drop("row_number")),
                }
            )
    return db[table]


def update_where(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "books",
    condition: str | Column = "id = 1",
    assignments: Mapping[str, str | Column] = DECREMENT_STOCK,
) -> DataFrame:
    """Run a single ``update`` and return the table. By default, this decrements the stock of book 1."""
    db = open_for_write(spark, source, output)
    update(db, table, condition, assignments)
    return db[table]


def default_loyalty_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    points: int = DEFAULT_LOYALTY_POINTS,
) -> DataFrame:
    """Backfill null loyalty points in the stored profiles with ``points``, and return all profiles."""
    assignments = {"loyalty_points": lit(points)}
    return update_where(
        spark, source, output, PROFILES.name, "loyalty_points IS NULL", assignments
    )


def preview_delete(
    spark: SparkSession,
    source: Source,
    table: str = "books",
    condition: str | Column = "stock = 0",
) -> DataFrame:
    """Return the rows that would remain after ``delete``, ignoring foreign keys. Nothing is written."""
    return without(open_tables(spark, source)[table], condition)


def _apply_update(
    db: Database,
    table: str,
    rows: DataFrame,
    condition: str | Column,
    assignments: Mapping[str, str | Column],
) -> None:
    """Validate and commit an update. ``rows`` is the table plus any columns the condition and assignments need."""
    spec = with_business_rules(db.spec(table))
    columns = db[table].columns
    if spec.immutable:
        raise ConstraintViolation(f"rows of {table} can't be updated")
    if unknown_columns := sorted(assignments.keys() - columns):
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")
    matched = rows.filter(as_column(condition))
    if rules := [rule for rule in spec.rules if assignments.keys() & rule.columns]:
        updated = apply_assignments(matched, "true", assignments).select(columns)
        raise_on_violations(
            find_violations(updated, rules, without(rows, condition), db),
            f"rows would break the rules of {table}",
        )
    writes = {
        table: Replace(apply_assignments(rows, condition, assignments).select(columns))
    }

    if assignments.keys() & spec.primary_key and get_child_foreign_keys(
        table, get_stored_specs(db)
    ):
        (key,) = spec.primary_key
        rekeyed = apply_assignments(
            matched.withColumn("_old", col(key)), "true", assignments
        ).filter(f"_old <> {key}")
        id_mapping = rekeyed.select("_old", key).toDF("id", "new_id")
        raise_on_violations(
            get_restricting_references(db, table).join(id_mapping, "id", "left_semi"),
            f"rows of {table} are still referred to",
        )
        if table == BOOKS.name:
            writes["reviews"] = Replace(
                remap_ids(db["reviews"], "book_id", id_mapping), notes=["old_book_id"]
            )
    db.commit(writes)


def _add_row_numbers(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return scratch.table(rows.withColumn("row_number", monotonically_increasing_id()))
