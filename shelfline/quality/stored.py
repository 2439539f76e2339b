"""Data quality checks for stored rows, which may predate the rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit

from shelfline.operators.constraints import (
    Reference,
    find_changed_rows,
    explode_violations,
    find_missing_parent_keys,
    find_missing_parent_keys_by_reference,
    group_references_by_parent,
    find_duplicate_keys,
)
from shelfline.operators.frames import create_literal_df, union_all
from shelfline.operators.joins import attach
from shelfline.operators.referential import get_restricting_references
from shelfline.operators.sizing import bounded_tasks
from shelfline.schema import ForeignKey, KeyRule, TableSpec
from shelfline.shop import (
    PAYMENT_METHODS,
    STORED_TABLES,
    payment_method_rule,
    with_business_rules,
)
from shelfline.sources.database import (
    Database,
    Replace,
    Source,
    Tables,
    open_for_write,
    open_tables,
    get_stored_specs,
)
from shelfline.sources.feeds import select_requests
from shelfline.sources.scratch import ScratchSpace, materialize

_RULE_COLUMNS = ["table_name", "rule_name", "column_names"]


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values of each foreign key that have no matching parent row, with a row count per value."""
    tables = open_tables(spark, source)
    missing_keys = union_all(
        find_missing_parent_keys(tables[spec.name], key, tables[key.parent]).selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{key.column}' AS column_name",
            f"'{key.parent}' AS parent_table",
            f"string({key.column}) AS missing_value",
            "n_rows",
        )
        for spec in get_stored_specs(tables)
        for key in spec.foreign_keys
    )
    with bounded_tasks(tables[spec.name] for spec in STORED_TABLES):
        return materialize(missing_keys)


def validate_payment_method(
    spark: SparkSession, source: Source, allowed: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Return the stored payments whose method does not exactly match an ``allowed`` value."""
    return open_tables(spark, source)["payments"].filter(
        payment_method_rule(allowed).broken
    )


def edited_reviews(spark: SparkSession, source: str, since: int = 0) -> DataFrame:
    """Return the reviews updated after version ``since``, in violation of the immutability rule.

    Changes to ``book_id`` are ignored, since they cascade from the parent book.
    """
    db = Database(spark, source)
    return find_changed_rows(
        db.at(since)["reviews"].drop("book_id"), db["reviews"], ["id"]
    )


def restrict_parent_change(spark: SparkSession, source: Source) -> DataFrame:
    """For each request to delete or re-key a stored book, return the blocking child tables and their row counts.

    Reviews never block a request, because the change cascades to them.
    """
    tables = open_tables(spark, source)
    requests = select_requests(
        tables["change_requests"], ["delete_book", "rekey_book"], "op", "book_id"
    )
    blocking_counts = (
        get_restricting_references(tables, "books")
        .groupBy("id", "child_table")
        .agg(count("*").alias("n_rows"))
        .join(tables["books"].select("id"), "id")
    )
    return attach(
        requests,
        blocking_counts.withColumnRenamed("id", "book_id"),
        ["book_id"],
        "inner",
    )


def integrity_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    payment_methods: Sequence[str] = PAYMENT_METHODS,
) -> DataFrame:
    """Count the stored rows that violate each constraint and business rule, reporting 0 for rules that pass.

    Writes two tables to ``output``: ``audit_report`` with the counts, and ``audit_offenders`` with each
    violating row as JSON.
    """
    db = open_for_write(spark, source, output)
    write_audit(
        db,
        [with_business_rules(spec, payment_methods) for spec in get_stored_specs(db)],
    )
    return db["audit_report"]


def is_clean(audit_report: DataFrame) -> bool:
    """Return whether the audit found no violations."""
    return audit_report.filter("n_rows > 0").isEmpty()


def find_violating_rows(
    db: Database, specs: Sequence[TableSpec], scratch: ScratchSpace
) -> DataFrame:
    """Return each stored ``row`` of the given tables as JSON, once per rule that it violates.

    Invalid key values are found first, using only the key columns. Each table is then scanned once. As long as
    there are few invalid values, Spark broadcasts them, which avoids shuffling full rows.

    ``first_broken_reference`` is the column of the first foreign key that the row violates, if any.
    """
    tables = {spec.name: db[spec.name] for spec in STORED_TABLES}
    duplicate_keys = [
        _find_duplicate_values(tables, spec, rule)
        for spec in specs
        for rule in spec.key_rules
    ]
    missing_keys = [
        _find_missing_parent_values(tables, references, parent)
        for (parent, _), references in group_references_by_parent(specs).items()
    ]
    invalid_keys = scratch.table(union_all([*duplicate_keys, *missing_keys]), "rule")
    violated_rule_ids = {
        rule_id for (rule_id,) in invalid_keys.select("rule").distinct().collect()
    }
    return union_all(
        _find_table_violations(tables[spec.name], spec, invalid_keys, violated_rule_ids)
        for spec in specs
    )


def write_audit(
    db: Database, specs: Sequence[TableSpec], n_rows: int | None = None
) -> None:
    """Commit ``audit_report`` and ``audit_offenders`` for the given tables. ``n_rows`` is passed to ``bounded_tasks``."""
    with bounded_tasks([db[spec.name] for spec in STORED_TABLES], n_rows), ScratchSpace(
        db.spark
    ) as scratch:
        violations = find_violating_rows(db, specs, scratch).hint("rebalance")
        staged = db.stage(
            {"audit_offenders": Replace(violations, notes=["first_broken_reference"])}
        )
    rules = create_literal_df(
        db.spark,
        [
            (spec.name, rule.name, ",".join(rule.columns))
            for spec in specs
            for rule in spec.rules
        ],
        "table_name string, rule_name string, column_names string",
    )
    counts = (
        staged["audit_offenders"].groupBy(_RULE_COLUMNS).agg(count("*").alias("n_rows"))
    )
    db.publish(
        staged.stage(
            {
                "audit_report": Replace(
                    rules.join(counts, _RULE_COLUMNS, "left").fillna(0)
                )
            }
        )
    )


def get_audited_orphan_counts(db: Database) -> dict[str, int]:
    """Return the number of orphan rows per table from the last audit.

    A row counts once, however many foreign keys it violates. A table is included only if the audit
    confirmed that every parent key it references is unique.
    """
    violations = db.with_notes("audit_offenders")
    if "first_broken_reference" not in violations.columns:
        return {}
    orphans = violations.filter(
        "rule_name = 'foreign_key' AND column_names = first_broken_reference"
    )
    counts = dict(orphans.groupBy("table_name").count().collect())
    valid_primary_keys = db["audit_report"].filter(
        "rule_name = 'primary_key' AND n_rows = 0"
    )
    unique_keys = set(
        map(tuple, valid_primary_keys.select("table_name", "column_names").collect())
    )
    return {
        spec.name: counts.get(spec.name, 0)
        for spec in get_stored_specs(db)
        if all(
            (key.parent, key.parent_column) in unique_keys for key in spec.foreign_keys
        )
    }


def _get_key_constraints(spec: TableSpec) -> list[KeyRule | ForeignKey]:
    return [*spec.key_rules, *spec.foreign_keys]


def _rule_id(spec: TableSpec, rule: KeyRule | ForeignKey) -> str:
    return "_".join([spec.name, rule.name, *rule.columns])


def _find_duplicate_values(tables: Tables, spec: TableSpec, rule: KeyRule) -> DataFrame:
    duplicate_keys = find_duplicate_keys(tables[spec.name], rule.columns)
    return duplicate_keys.selectExpr(*rule.columns, f"'{_rule_id(spec, rule)}' AS rule")


def _find_missing_parent_values(
    tables: Tables, references: Sequence[Reference], parent: str
) -> DataFrame:
    rule_ids = lit([_rule_id(spec, key) for spec, key in references])
    columns = sorted({key.column for _, key in references})
    return find_missing_parent_keys_by_reference(
        tables, references, tables[parent]
    ).select(
        *[col("value").alias(column) for column in columns],
        get(rule_ids, "reference").alias("rule"),
    )


def _find_table_violations(
    table: DataFrame,
    spec: TableSpec,
    invalid_keys: DataFrame,
    violated_rule_ids: set[str],
) -> DataFrame:
    rows = table
    flags = [(rule, rule.broken) for rule in spec.row_rules]
    for rule in _get_key_constraints(spec):
        if (rule_id := _rule_id(spec, rule)) in violated_rule_ids:
            flagged_keys = invalid_keys.filter(f"rule = '{rule_id}'").selectExpr(
                *rule.columns, f"true AS {rule_id}"
            )
            rows = attach(rows, flagged_keys, rule.columns)
            flags.append((rule, f"{rule_id} IS TRUE"))
    row_json_sql = f"to_json(struct({', '.join(table.columns)}), map('ignoreNullFields', 'false')) AS row"
    reference_exprs = [
        f"IF({flag}, '{rule.column}', NULL)"
        for rule, flag in flags
        if isinstance(rule, ForeignKey)
    ]
    first_reference_sql = f"coalesce({', '.join([*reference_exprs, 'string(NULL)'])}) AS first_broken_reference"
    return explode_violations(rows, flags).selectExpr(
        f"'{spec.name}' AS table_name",
        "rule_name",
        "column_names",
        row_json_sql,
        first_reference_sql,
    )
