"""Find rows that violate table constraints.

Key constraints are checked with aggregations, never with a window over the key, and foreign keys with
anti joins. Both tolerate skew, such as a single value (e.g. null) filling a third of a column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    every,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
)

from shelfline.functions.text import sql_string
from shelfline.operators.frames import union_all
from shelfline.operators.joins import attach, filter_by_keys
from shelfline.schema import ForeignKey, KeyRule, RowRule, Rule, TableSpec
from shelfline.sources.database import Tables

# A child table and one of its foreign keys.
Reference = tuple[TableSpec, ForeignKey]


class ConstraintViolation(Exception):
    """Raised when a change violates a constraint. The whole change is rejected and nothing is published."""


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` with a few sample rows if ``violations_df`` is not empty."""
    examples = violations_df.select(to_json(struct("*"))).take(3)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example: {'; '.join(row[0] for row in examples)}"
        )


def explode_violations(df: DataFrame, checks: Sequence[tuple[Rule, str]]) -> DataFrame:
    """Return each row once per rule whose SQL predicate is true, adding ``rule_name`` and ``column_names``."""
    stack_args = ", ".join(
        f"{sql_string(rule.name)}, '{','.join(rule.columns)}', {predicate}"
        for rule, predicate in checks
    )
    return (
        df.filter(" OR ".join(predicate for _, predicate in checks))
        .selectExpr(
            "*",
            f"stack({len(checks)}, {stack_args}) AS (rule_name, column_names, _broken)",
        )
        .filter("_broken")
        .drop("_broken")
    )


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], nulls_distinct: bool = False
) -> DataFrame:
    """Return each value of ``columns`` that occurs more than once, with its count as ``n_rows``.

    Repeated nulls count as duplicates unless ``nulls_distinct`` is set.
    """
    candidates_df = df.dropna(subset=list(columns)) if nulls_distinct else df
    return (
        candidates_df.groupBy(*columns)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def count_rows_per_key(
    stored_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count stored and incoming rows per value of ``columns``, as ``n_stored`` and ``n_incoming``."""
    combined_df = stored_df.selectExpr(*columns, "true AS stored").union(
        incoming_df.selectExpr(*columns, "false AS stored")
    )
    count_exprs = ["count_if(stored) AS n_stored", "count_if(NOT stored) AS n_incoming"]
    return combined_df.groupBy(*columns).agg(*map(expr, count_exprs))


def find_orphan_rows(df: DataFrame, fk: ForeignKey, parent_df: DataFrame) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in ``parent_df``."""
    parent_keys_df = parent_df.selectExpr(f"{fk.parent_column} AS _parent_key")
    return df.filter(f"{fk.column} IS NOT NULL").join(
        parent_keys_df, expr(f"{fk.column} = _parent_key"), "left_anti"
    )


def find_missing_parent_keys(
    df: DataFrame, fk: ForeignKey, parent_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each foreign key value with no match in ``parent_df``, with its count as ``n_rows``.

    Additional ``aggregates`` are computed over the same groups.
    """
    return find_orphan_rows(
        df.groupBy(fk.column).agg(count("*").alias("n_rows"), *aggregates),
        fk,
        parent_df,
    )


def group_references_by_parent(
    specs: Sequence[TableSpec],
) -> dict[tuple[str, str], list[Reference]]:
    """Group the foreign keys of ``specs`` by the table and column they reference."""
    references = defaultdict(list)
    for spec in specs:
        for fk in spec.foreign_keys:
            references[fk.parent, fk.parent_column].append((spec, fk))
    return references


def find_missing_parent_keys_by_reference(
    child_tables: Tables, references: Sequence[Reference], parent_df: DataFrame
) -> DataFrame:
    """Run ``find_missing_parent_keys`` for several references to one parent column, in one aggregation and join.

    Returns one row per missing ``value`` and ``reference`` containing it, identified by its index in ``references``.
    """
    fk_values_df = union_all(
        child_tables[spec.name].selectExpr(
            f"{fk.column} AS value", f"{1 << index}L AS flag"
        )
        for index, (spec, fk) in enumerate(references)
    )
    _, fk = references[0]
    return (
        find_missing_parent_keys(
            fk_values_df,
            replace(fk, column="value"),
            parent_df,
            bit_or("flag").alias("flags"),
        )
        .withColumn("reference", explode(lit(list(range(len(references))))))
        .filter("getbit(flags, reference) = 1")
        .select("value", "reference")
    )


def find_later_duplicates(
    df: DataFrame, rule: KeyRule, stored_df: DataFrame, sequence_column: str
) -> DataFrame:
    """Return the rows whose key exists in ``stored_df`` or in a row with a lower ``sequence_column``.

    ``sequence_column`` must be unique and non-null.
    """
    df = _drop_null_primary_keys(df, rule)
    all_keys_df = union_all(
        [
            df.select(*rule.columns, sequence_column),
            _get_matching_stored_keys(df, rule, stored_df),
        ]
    )
    first_seen_df = all_keys_df.groupBy(*rule.columns).agg(
        F.min(sequence_column).alias("_first"),
        every(isnotnull(sequence_column)).alias("_new"),
    )
    return df.join(
        first_seen_df.filter("_new").selectExpr(f"_first AS {sequence_column}"),
        sequence_column,
        "left_anti",
    )


def find_key_conflicts(
    df: DataFrame,
    rule: KeyRule,
    stored_df: DataFrame,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose key exists in ``stored_df`` or in another row with the same ``group_columns``."""
    df = _drop_null_primary_keys(df, rule)
    scoped_key = [*group_columns, *rule.columns]
    unique_keys_df = (
        df.groupBy(*scoped_key).agg(count("*").alias("_n")).filter("_n = 1")
    )
    valid_keys_df = attach(
        unique_keys_df,
        _get_matching_stored_keys(df, rule, stored_df).distinct(),
        rule.columns,
        "left_anti",
    )
    return attach(df, valid_keys_df, scoped_key, "left_anti")


def find_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    stored_df: DataFrame,
    tables: Tables,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each row of ``df`` once per rule it would violate if inserted into ``stored_df``.

    Adds ``rule_name`` and ``column_names``. Parent tables are looked up in ``tables``.
    """
    checks = [(rule, rule.broken) for rule in rules if isinstance(rule, RowRule)]
    violation_dfs = [explode_violations(df, checks)] if checks else []
    for rule in rules:
        if isinstance(rule, KeyRule):
            violation_dfs.append(
                find_key_conflicts(df, rule, stored_df, group_columns).withColumns(
                    rule_label_columns(rule)
                )
            )
        elif isinstance(rule, ForeignKey):
            violation_dfs.append(
                find_orphan_rows(df, rule, tables[rule.parent]).withColumns(
                    rule_label_columns(rule)
                )
            )
    return union_all(violation_dfs)


def find_changed_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``after_df`` that differ from the row with the same key in ``before_df``.

    This detects updates to a table that should only receive inserts and deletes.
    """
    previous_df = before_df.select(*keys, struct(*before_df.columns).alias("_before"))
    return (
        after_df.join(previous_df, list(keys))
        .filter(struct(*before_df.columns) != col("_before"))
        .select(after_df.columns)
    )


def rule_label_columns(rule: Rule) -> dict[str, Column]:
    """Return the ``rule_name`` and ``column_names`` literals that identify a rule in a report."""
    return {"rule_name": lit(rule.name), "column_names": lit(",".join(rule.columns))}


def _drop_null_primary_keys(df: DataFrame, rule: KeyRule) -> DataFrame:
    """Drop rows with a null primary key. They aren't duplicates: they violate another rule or await a generated key."""
    return df.dropna(subset=list(rule.columns)) if rule.name == "primary_key" else df


def _get_matching_stored_keys(
    df: DataFrame, rule: KeyRule, stored_df: DataFrame
) -> DataFrame:
    """Return the key of each stored row that matches a row in ``df``. The result may contain duplicates."""
    return filter_by_keys(stored_df.select(*rule.columns), df, rule.columns)
