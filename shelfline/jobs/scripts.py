"""Run a script of set-based inserts and deletes, each of which commits or rolls back atomically.

A statement is ``{"delete": TABLE, "where": CONDITION}`` or ``{"insert": TABLE, "rows": QUERY}``, in Spark SQL.
In the SQL, ``{books}`` is the table's current state and ``{initial_books}`` is its snapshot from before the script.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from shelfline.jobs.statements import ValidatedChange, validate_delete, validate_insert
from shelfline.operators.frames import create_literal_df
from shelfline.shop import STORED_TABLES
from shelfline.sources.database import Append, Database, Replace, open_for_write
from shelfline.sources.scratch import ScratchSpace

Statement = Mapping[str, str]

_CANCELLED_ORDERS_SQL = "SELECT * FROM {initial_book_orders} WHERE status = 'Cancelled'"
_IN_CANCELLED_ORDERS_SQL = f"order_id IN (SELECT id FROM ({_CANCELLED_ORDERS_SQL}))"
_RESTORABLE_ORDERS_SQL = (
    f"{_CANCELLED_ORDERS_SQL} AND customer_id IN (SELECT id FROM {{shop_customers}})"
)
# Deletes the lines and payments of cancelled orders. Some statements are expected to fail constraint checks.
DEFAULT_CLEANUP_STATEMENTS = (
    {"delete": "books", "where": "stock = 0"},
    {"delete": "book_orders", "where": "status = 'Cancelled'"},
    {"delete": "order_details", "where": _IN_CANCELLED_ORDERS_SQL},
    {"delete": "payments", "where": _IN_CANCELLED_ORDERS_SQL},
    {"delete": "book_orders", "where": "status = 'Cancelled'"},
    {"insert": "book_orders", "rows": _CANCELLED_ORDERS_SQL},
    {"insert": "book_orders", "rows": _RESTORABLE_ORDERS_SQL},
    {"insert": "book_orders", "rows": _RESTORABLE_ORDERS_SQL},
)

_PROGRESS_NAME = "guarded_statements"
_REPORT_SCHEMA = "seq int, table_name string, n_rows bigint, n_offending bigint, committed boolean, n_after bigint"


def run_guarded_statements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    statements: Sequence[Statement] = DEFAULT_CLEANUP_STATEMENTS,
) -> DataFrame:
    """Run inserts and deletes in order, rolling back any statement that violates a constraint.

    Returns one row per statement: ``n_rows`` to insert or delete, ``n_offending`` rows among them, whether it was
    ``committed``, and the table's resulting row count ``n_after``. ``statement_offenders`` holds each violating
    row, as JSON, with the violated rule. An interrupted script resumes after its last completed statement.
    """
    script = [dict(statement) for statement in statements]
    tables = [_get_target_table(statement) for statement in script]
    db = open_for_write(spark, source, output)
    state = db.progress.get(_PROGRESS_NAME)
    if not state or state["script"] != script or len(state["report"]) == len(script):
        state = {"script": script, "initial_version": db.version, "report": []}
    initial = db.at(state["initial_version"])

    for seq in range(len(state["report"]) + 1, len(script) + 1):
        table = tables[seq - 1]
        with ScratchSpace(spark) as scratch:
            change = _validate_statement(db, initial, table, script[seq - 1], scratch)
            violations = scratch.table(change.offenders)
            n_rows, n_offending = (
                change.rows.count(),
                violations.select("row_number").distinct().count(),
            )
            row_json = to_json(
                struct(*db[table].columns), {"ignoreNullFields": "false"}
            ).alias("row")
            violation_log = violations.select(
                lit(seq).alias("seq"), "rule_name", "column_names", row_json
            )
            writes = change.writes(change.rows) if n_rows and not n_offending else {}
            staged_db = db.stage(
                {
                    **writes,
                    "statement_offenders": (
                        Replace(violation_log) if seq == 1 else Append(violation_log)
                    ),
                }
            )
        report_row = [
            seq,
            table,
            n_rows,
            n_offending,
            not n_offending,
            staged_db[table].count(),
        ]
        state = {**state, "report": [*state["report"], report_row]}
        db.publish(staged_db, {_PROGRESS_NAME: state})
    return create_literal_df(spark, state["report"], _REPORT_SCHEMA)


def _get_target_table(statement: Statement) -> str:
    table = statement.get("delete") or statement.get("insert")
    is_well_formed = statement.keys() in ({"delete", "where"}, {"insert", "rows"})
    if not is_well_formed or table not in [spec.name for spec in STORED_TABLES]:
        raise ValueError(
            f"not an insert into or a delete from a stored table: {statement}"
        )
    return table


def _validate_statement(
    db: Database,
    initial: Database,
    table: str,
    statement: Statement,
    scratch: ScratchSpace,
) -> ValidatedChange:
    def resolve_table(name: str) -> DataFrame:
        return (
            initial[name.removeprefix("initial_")]
            if name.startswith("initial_")
            else db[name]
        )

    def run_query(sql: str) -> DataFrame:
        tables = {
            name: resolve_table(name)
            for _, name, _, _ in Formatter().parse(sql)
            if name
        }
        return db.spark.sql(sql, **tables) if tables else db.spark.sql(sql.format())

    def filter_table(condition: str) -> DataFrame:
        return run_query(f"SELECT * FROM {{{table}}} AS {table} WHERE {condition}")

    if "insert" in statement:
        return validate_insert(db, table, run_query(statement["rows"]), scratch)
    return validate_delete(
        db,
        table,
        filter_table(statement["where"]),
        filter_table(f"({statement['where']}) IS NOT TRUE"),
        scratch,
    )
