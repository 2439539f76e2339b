"""Enforce constraints on stored rows that were loaded without validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from shelfline.operators.constraints import (
    Reference,
    find_missing_parent_keys_by_reference,
    group_references_by_parent,
    raise_on_violations,
)
from shelfline.operators.frames import create_literal_df, union_all
from shelfline.operators.joins import attach, filter_by_keys
from shelfline.operators.sizing import bounded_tasks
from shelfline.quality.stored import find_violating_rows
from shelfline.schema import TableSpec
from shelfline.session import run_concurrently
from shelfline.shop import sort_tables_topologically, with_business_rules
from shelfline.sources.database import (
    Append,
    Database,
    Replace,
    open_for_write,
    get_stored_specs,
)
from shelfline.sources.feeds import first_violated_rule_sql
from shelfline.sources.scratch import ScratchSpace


def repair_database(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Move rows that violate a constraint to ``quarantined_<table>``, cascading to their dependent rows.

    A row's ``outcome`` is, in order of precedence: the row-level rule it violates; ``foreign_key``; ``parent_removed``;
    ``duplicate``, if it shares a unique key with an otherwise valid row with a lower id; else ``kept``. No values are
    modified. The tables are audited and then published atomically; tables without violations aren't rewritten.

    Returns ``n_rows`` per table, outcome and ``row_key`` (the primary key of a quarantined row, otherwise empty).
    """
    db = open_for_write(spark, source, output)
    specs = [with_business_rules(spec) for spec in get_stored_specs(db)]
    for spec in specs:
        db.declare(_quarantine(spec), f"{spec.ddl}, outcome string")
    repaired = db
    missing_parent_keys = {}
    kept_counts = []
    with bounded_tasks(db[spec.name] for spec in specs), ScratchSpace(spark) as scratch:
        for level in sort_tables_topologically(specs):
            flagged_dfs = run_concurrently(
                spark,
                partial(_flag_violations, db, missing_parent_keys, scratch),
                level,
            )
            rejections = run_concurrently(
                spark, partial(_collect_rejected_rows, scratch), flagged_dfs
            )
            writes = {}
            for spec, df, (rejected, n_rejected, n_kept) in zip(
                level, flagged_dfs, rejections
            ):
                if n_rejected:
                    writes[spec.name] = Replace(
                        df.filter("outcome IS NULL").drop("outcome")
                    )
                    writes[_quarantine(spec)] = Append(rejected)
                if n_kept:
                    kept_counts.append((spec.name, "kept", "", n_kept))
            repaired = repaired.stage(writes) if writes else repaired
            finalized_tables = {spec.name for spec in level}
            reference_groups = [
                group
                for (parent, _), group in group_references_by_parent(specs).items()
                if parent in finalized_tables
            ]
            for keys_by_reference in run_concurrently(
                spark,
                partial(_find_missing_parent_keys, db, repaired, scratch),
                reference_groups,
            ):
                missing_parent_keys |= keys_by_reference
        violations = find_violating_rows(repaired, specs, scratch).drop(
            "first_broken_reference"
        )
        raise_on_violations(violations, "the repaired tables would still break rules")
    if repaired is not db or not db.version:
        db.publish(repaired)
    quarantined = union_all(_summarize_quarantine(db, spec) for spec in specs).groupBy(
        "table_name", "outcome", "row_key"
    )
    return quarantined.agg(count("*").alias("n_rows")).union(
        create_literal_df(
            spark,
            kept_counts,
            "table_name string, outcome string, row_key string, n_rows bigint",
        )
    )


def _flag_violations(
    db: Database,
    lost_parents: Mapping[Reference, DataFrame],
    scratch: ScratchSpace,
    spec: TableSpec,
) -> DataFrame:
    """Return the table with ``outcome`` set on each invalid row, given the missing parent keys in ``lost_parents``.

    Violating values are computed from the key columns alone and materialized, so that Spark can broadcast
    them when they are few and avoid shuffling full rows.
    """
    df = db[spec.name]
    fk_outcome_columns = [f"lost_{key.column}" for key in spec.foreign_keys]
    for key in spec.foreign_keys:
        df = df.join(lost_parents[spec, key], key.column, "left")
    # 'foreign_key' takes precedence over 'parent_removed' and also sorts first, so array_min selects it.
    outcome = f"coalesce({first_violated_rule_sql(spec.row_rules)}, array_min(array({', '.join(['NULL', *fk_outcome_columns])})))"
    df = df.selectExpr(*spec.column_names, f"{outcome} AS outcome")

    valid = df.filter("outcome IS NULL")
    for rule in spec.unique:
        (key,) = spec.primary_key
        key_counts = valid.groupBy(*rule.columns).agg(
            F.min(key).alias("first"), count("*").alias("n_holders")
        )
        duplicate_keys = scratch.table(
            key_counts.filter("n_holders > 1").drop("n_holders")
        )
        outcome = f"coalesce(outcome, IF({key} > first, 'duplicate', NULL))"
        df = attach(df, duplicate_keys, rule.columns).selectExpr(
            *spec.column_names, f"{outcome} AS outcome"
        )
    return df


def _collect_rejected_rows(
    scratch: ScratchSpace, judged: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return the rejected rows, the rejected count and the kept count, from a single pass over a flagged table."""
    observation = Observation()
    observed = judged.observe(
        observation, count("*").alias("all"), count("outcome").alias("removed")
    )
    rejected = scratch.table(observed.filter("outcome IS NOT NULL"))
    metrics = observation.get
    return rejected, metrics["removed"], metrics["all"] - metrics["removed"]


def _find_missing_parent_keys(
    db: Database,
    repaired: Database,
    scratch: ScratchSpace,
    references: Sequence[Reference],
) -> dict[Reference, DataFrame]:
    """Return each reference's keys missing from the repaired parent, flagging whether the parent row was removed.

    All ``references`` target the same parent column, which is final in ``repaired``, so they share one join. Each
    result is materialized separately, so a child with many orphans can't prevent broadcasting another's small set.
    """
    _, first_fk = references[0]
    missing_keys = scratch.table(
        find_missing_parent_keys_by_reference(db, references, repaired[first_fk.parent])
    )
    if repaired.paths(first_fk.parent) == db.paths(first_fk.parent):
        flagged_keys = missing_keys.withColumn("stored", lit(False))
    else:
        parent_keys = db[first_fk.parent].selectExpr(
            f"{first_fk.parent_column} AS value", "true AS stored"
        )
        flagged_keys = scratch.table(
            missing_keys.join(
                filter_by_keys(parent_keys, missing_keys, ["value"]), "value", "left"
            )
        )
    reference_dfs = [
        flagged_keys.filter(f"reference = {index}").selectExpr(
            f"value AS {fk.column}",
            f"IF(stored, 'parent_removed', 'foreign_key') AS lost_{fk.column}",
        )
        for index, (_, fk) in enumerate(references)
    ]
    return dict(zip(references, scratch.tables(reference_dfs)))


def _summarize_quarantine(db: Database, spec: TableSpec) -> DataFrame:
    row_key = concat_ws(
        ",", *[col(column).cast("string") for column in spec.primary_key]
    )
    return db[_quarantine(spec)].select(
        lit(spec.name).alias("table_name"), "outcome", row_key.alias("row_key")
    )


def _quarantine(spec: TableSpec) -> str:
    return f"quarantined_{spec.name}"
