"""The two feeds: text rows waiting to be inserted, and requests to update or delete.

Both may deliver a row again, identical in all columns. ``distinct`` merges such copies on the map
side, so each task shuffles a row once however often it was delivered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from shelfline.functions.fields import parse_field, split_record
from shelfline.functions.text import sql_string
from shelfline.schema import ColumnSpec, RowRule, TableSpec
from shelfline.shop import STORED_TABLES

MALFORMED = "malformed"
MISTYPED = "mistyped"

_COLUMNS_PER_METHOD = 10


def select_requests(
    change_requests: DataFrame, ops: Sequence[str], *columns: str
) -> DataFrame:
    """``change_id`` and ``columns`` of each request whose op is exactly one of ``ops``, once."""
    return (
        change_requests.filter(col("op").isin(*ops))
        .select("change_id", *columns)
        .distinct()
    )


def filter_rows_for_tables(import_rows: DataFrame, *specs: TableSpec) -> DataFrame:
    """The import rows, raw or typed, that are meant for one of the given tables."""
    return import_rows.filter(col("table_name").isin([spec.name for spec in specs]))


def parse_distinct_records(import_rows: DataFrame, *specs: TableSpec) -> DataFrame:
    """The typed records of the given tables, each once."""
    return parse_records(filter_rows_for_tables(import_rows, *specs).distinct(), specs)


def is_parseable() -> Column:
    """Whether a record could be split and typed."""
    return expr(f"fault IS NULL OR fault NOT IN ('{MALFORMED}', '{MISTYPED}')")


def is_valid_record() -> Column:
    """Whether a record is readable and keeps every rule that can be judged from it alone."""
    return isnull("fault")


def parse_records(
    import_rows: DataFrame, specs: Sequence[TableSpec] = STORED_TABLES
) -> DataFrame:
    """Type the ``csv_text`` of rows for any of ``specs``, in one pass and without a shuffle.

    Each row keeps its columns and gains:

    - ``listed``, the columns that it gives a field for; a null ``column_list`` lists the positional ones;
    - ``fault``: ``malformed`` for an unknown table, a bad column list or a bad record, else
      ``mistyped`` if a field isn't of its column's type, else the name of the first row rule that
      it breaks, else null;
    - ``bad_column``, the first mistyped column in table order;
    - a typed column for each column name of ``specs``, null unless the row is readable and its table
      has the column. An empty field is null, and an omitted column takes its default.
    """
    columns = _group_columns_by_name(specs)
    # Whole-stage code generation would put the columns of many tables into one method too large for the
    # JVM to compile, at a third of the speed. A projection with a lambda is compiled as small methods.
    listed = (
        "listed"
        if len(columns) <= _COLUMNS_PER_METHOD
        else "filter(listed, name -> true)"
    )

    def extended(rows: DataFrame, added: Mapping[str, str]) -> DataFrame:
        aliased = [f"{sql} AS {name}" for name, sql in added.items()]
        return rows.selectExpr("* EXCEPT (listed)", f"{listed} AS listed", *aliased)

    rows = _split_csv_fields(import_rows, specs)
    rows = extended(
        rows,
        {
            f"_field_{name}": _raw_field_sql(name, held)
            for name, held in columns.items()
        },
    )
    rows = extended(
        rows, {name: _typed_value_sql(name, held) for name, held in columns.items()}
    )
    rows = extended(
        rows,
        {
            "bad_column": f"IF(_well_formed, {case_by_table_sql({s: _first_mistyped_column_sql(s) for s in specs})}, NULL)"
        },
    )
    derived = {
        "listed": listed,
        "fault": f"""CASE WHEN NOT _well_formed THEN '{MALFORMED}'
                          WHEN bad_column IS NOT NULL THEN '{MISTYPED}'
                          ELSE {case_by_table_sql({spec: first_violated_rule_sql(get_record_rules(spec)) for spec in specs})} END""",
        "bad_column": "bad_column",
        **{
            name: f"IF(_well_formed AND bad_column IS NULL, {name}, NULL)"
            for name in columns
        },
    }
    members = ", ".join(f"{sql} AS {name}" for name, sql in derived.items())
    # Emitted through a generator, which filters can't be pushed below. Pushed down, a filter on
    # ``fault`` would get its own copy of the record splitting for each mention of a field.
    return (
        rows.selectExpr(*import_rows.columns, f"struct({members}) AS _derived")
        .selectExpr(*import_rows.columns, "explode(array(_derived)) AS _record")
        .select(*import_rows.columns, "_record.*")
    )


def get_record_rules(spec: TableSpec) -> list[RowRule]:
    """The table's row rules as they apply to a record, which may omit a generated key."""
    omitted = f"NOT array_contains(listed, '{spec.generated_key}')"
    return [
        (
            replace(rule, condition=f"{omitted} OR {rule.condition}")
            if rule.column == spec.generated_key
            else rule
        )
        for rule in spec.row_rules
    ]


def first_violated_rule_sql(rules: Sequence[RowRule]) -> str:
    """SQL for the name of the first of ``rules`` that a typed row breaks; null if it breaks none."""
    return _case_when_sql([(rule.broken, rule.name) for rule in rules])


def case_by_table_sql(expressions: Mapping[TableSpec, str]) -> str:
    """SQL that picks the expression for a record's table; null for any other table."""
    branches = " ".join(
        f"WHEN {sql_string(spec.name)} THEN {sql}" for spec, sql in expressions.items()
    )
    return f"CASE table_name {branches} END"


def _split_csv_fields(import_rows: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    names = case_by_table_sql(
        {
            spec: f"array({', '.join(map(sql_string, spec.column_names))})"
            for spec in specs
        }
    )
    in_order = case_by_table_sql(
        {
            spec: f"array({', '.join(map(sql_string, spec.positional_names))})"
            for spec in specs
        }
    )
    split = import_rows.selectExpr(
        "*",
        f"coalesce(split(column_list, ',', -1), {in_order}) AS listed",
        f"{split_record('csv_text')} AS _fields",
    )
    known_once_each = (
        f"column_list IS NULL OR size(array_intersect(listed, {names})) = size(listed)"
    )
    well_formed = f"array_size(_fields) = array_size(listed) AND ({known_once_each})"
    return split.selectExpr("*", f"({well_formed}) IS TRUE AS _well_formed")


def _raw_field_sql(name: str, held: Mapping[TableSpec, ColumnSpec]) -> str:
    tables = ", ".join(sql_string(spec.name) for spec in held)
    return f"IF(table_name IN ({tables}), get(_fields, int(array_position(listed, '{name}')) - 1), NULL)"


def _typed_value_sql(name: str, held: Mapping[TableSpec, ColumnSpec]) -> str:
    types = {column.type for column in held.values()}
    if len(types) > 1:
        raise ValueError(
            f"tables that are read together disagree on the type of {name}"
        )
    given = parse_field(f"_field_{name}", types.pop())
    defaults = {
        spec: str(column.default)
        for spec, column in held.items()
        if column.default is not None
    }
    return (
        f"IF(_field_{name} IS NULL, {case_by_table_sql(defaults)}, {given})"
        if defaults
        else given
    )


def _first_mistyped_column_sql(spec: TableSpec) -> str:
    typed = [column.name for column in spec.columns if column.type != "string"]
    return _case_when_sql(
        [(f"{name} IS NULL AND _field_{name} <> ''", name) for name in typed]
    )


def _case_when_sql(labels: Sequence[tuple[str, str]]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {sql_string(label)}" for condition, label in labels
    )
    return f"CASE {branches} END" if labels else "string(NULL)"


def _group_columns_by_name(
    specs: Sequence[TableSpec],
) -> dict[str, dict[TableSpec, ColumnSpec]]:
    columns: dict[str, dict[TableSpec, ColumnSpec]] = {}
    for spec in specs:
        for column in spec.columns:
            columns.setdefault(column.name, {})[spec] = column
    return columns
