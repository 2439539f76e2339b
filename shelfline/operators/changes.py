"""Inserts, updates and deletes expressed as pure DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shelfline.functions.fields import parse_as_type
from shelfline.schema import TableSpec


def as_column(value: str | Column) -> Column:
    """Parse a SQL expression string into a Column, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def conform_to_spec(
    df: DataFrame, spec: TableSpec, positional: bool = False
) -> DataFrame:
    """Conform new rows to the table's schema and add ``bad_column``, naming the first column that failed to cast.

    Columns are matched by name, or by position, in which case all are required. Omitted columns take their
    default value, while explicit nulls are preserved.
    """
    if positional:
        names = spec.positional_names
        if len(df.columns) != len(names):
            raise ValueError(
                f"{spec.name} has {len(names)} columns, but {len(df.columns)} were given"
            )
        df = df.toDF(*names)
    if unknown_columns := sorted(set(df.columns) - set(spec.column_names)):
        raise ValueError(f"{spec.name} has no column {', '.join(unknown_columns)}")

    input_types = dict(df.dtypes)
    output_columns, cast_failures = [], []
    for column in spec.columns:
        if column.name not in input_types:
            output_columns.append(
                lit(column.default).cast(column.type).alias(column.name)
            )
            continue
        raw_value = col(column.name)
        is_string = input_types[column.name] == "string"
        cast_value = (
            expr(parse_as_type(column.name, column.type))
            if is_string
            else raw_value.try_cast(column.type)
        )
        output_columns.append(cast_value.alias(column.name))
        cast_failures.append(
            when(raw_value.isNotNull() & cast_value.isNull(), column.name)
        )
    return df.select(*output_columns, coalesce(*cast_failures).alias("bad_column"))


def apply_assignments(
    df: DataFrame, condition: str | Column, assignments: Mapping[str, str | Column]
) -> DataFrame:
    """Apply ``assignments`` to rows where ``condition`` is true. All expressions use the pre-update values."""
    column_types = dict(df.dtypes)
    predicate = as_column(condition)
    return df.withColumns(
        {
            name: when(predicate, as_column(value).cast(column_types[name])).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def without(df: DataFrame, condition: str | Column) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return df.filter(~as_column(condition).eqNullSafe(True))


def merge_records(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], insert: bool = False
) -> DataFrame:
    """Merge ``updates``, which must have at most one row per key, into ``target``.

    Each update sets only the columns named in its ``listed`` array, even when the new value is null.
    With ``insert``, unmatched updates are inserted (an upsert). The result also includes ``was_stored`` and any
    extra columns from ``updates``, which are null for target rows without a match.
    """
    value_columns = [name for name in target.columns if name not in keys]
    update_aliases = {
        name: f"_new_{name}" for name in value_columns if name in updates.columns
    }
    joined = target.withColumn("was_stored", lit(True)).join(
        updates.withColumnsRenamed(update_aliases),
        list(keys),
        "full" if insert else "left",
    )
    merged_columns = {
        name: expr(f"IF(array_contains(listed, '{name}'), {alias}, {name})")
        for name, alias in update_aliases.items()
    }
    return (
        joined.withColumns(merged_columns)
        .fillna({"was_stored": False})
        .drop(*update_aliases.values())
    )
