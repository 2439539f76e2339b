"""Jobs that load tables from and export tables to delimited files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, zeroifnull

from shelfline.jobs.migrations import add_primary_key
from shelfline.operators.frames import union_all
from shelfline.operators.sizing import bounded_tasks
from shelfline.plans.views import publish_views
from shelfline.quality.stored import get_audited_orphan_counts, write_audit
from shelfline.schema import TableSpec
from shelfline.session import run_concurrently
from shelfline.shop import (
    PROMOTION_KEY,
    PROMOTIONS,
    STORED_TABLES,
    sort_tables_topologically,
)
from shelfline.sources.database import (
    Append,
    Database,
    Replace,
    Source,
    Tables,
    open_tables,
    get_stored_specs,
)
from shelfline.sources.delimited import (
    read_definition,
    read_delimited,
    write_definition,
    write_delimited,
)
from shelfline.sources.files import fingerprint_files
from shelfline.sources.scratch import materialize


def export_tables(spark: SparkSession, source: Source, files: str) -> None:
    """Export each stored table and its schema as delimited files in the new folder ``files/<table>``."""
    tables = open_tables(spark, source)

    def export_table(spec: TableSpec) -> None:
        df = tables[spec.name]
        folder = f"{files}/{spec.name}"
        write_delimited(df, folder)
        write_definition(spark, folder, spec.stored_as(dict(df.dtypes)))

    run_concurrently(spark, export_table, get_stored_specs(tables))


def bulk_load(
    spark: SparkSession,
    files: str,
    output: str,
    table: str,
    mode: Literal["replace", "append"],
    **options: object,
) -> DataFrame:
    """Load one batch of delimited files into a table of the database ``output``, and return the table.

    Values must match the declared types; no other constraint is enforced. Appending the same files again is
    a no-op until the table has been replaced. ``options`` are passed to ``read_delimited``.

    If the files include a schema, it is used to read them and becomes the schema of a table they replace or create.
    """
    write_cls = {"replace": Replace, "append": Append}[mode]
    db = Database(spark, output)
    progress_key = f"deliveries to {table}"
    fingerprint = fingerprint_files(spark, [files])
    loaded_fingerprints = (
        db.progress.get(progress_key, []) if write_cls is Append else []
    )
    if fingerprint not in loaded_fingerprints:
        spec = read_definition(spark, files) or db.spec(table)
        df = read_delimited(spark, files, spec, **options)
        new_spec = spec if write_cls is Replace or table not in db else None
        db.commit(
            {table: write_cls(df, spec=new_spec)},
            {progress_key: [*loaded_fingerprints, fingerprint]},
        )
    return db[table]


def database_setup(
    spark: SparkSession, files: str, output: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the database ``output`` from the delimited files in ``files/<table>``, replacing any existing one.

    Loads the ten tables, parents first, adds a primary key to the promotions, audits the declared constraints
    and publishes the views, which use the current time unless ``as_of`` is given. Rows that violate constraints
    are kept. Each step is committed to a staging database named after the files' fingerprint, so a restart skips
    completed steps, and readers of ``output`` see the old database until the new one is complete. Returns
    the ``table_profile`` of the new database.
    """
    db = Database(spark, output)
    folders = {spec.name: f"{files}/{spec.name}" for spec in STORED_TABLES}
    fingerprint = fingerprint_files(spark, list(folders.values()))
    n_rows = None
    if db.progress.get("build") != f"{db.version}-{fingerprint}":
        build_id = f"{db.version + 1}-{fingerprint}"
        staging = Database(spark, db.folder / f"builds/{build_id}")
        n_rows = _run_remaining_build_steps(staging, folders)
        db.adopt(staging, {"build": build_id})
    publish_views(spark, db, as_of)
    return table_profile(
        spark, db, orphans=get_audited_orphan_counts(db), n_rows=n_rows
    )


def table_profile(
    spark: SparkSession,
    source: Source,
    *,
    orphans: Mapping[str, int] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Count the rows, columns, null cells and orphan rows of each stored table.

    Tables with a precomputed count in ``orphans`` skip the parent joins. ``n_rows`` is passed to ``bounded_tasks``.
    """
    source_tables, orphans = open_tables(spark, source), orphans or {}
    tables = {spec.name: source_tables[spec.name] for spec in STORED_TABLES}
    with bounded_tasks(tables.values(), n_rows):
        return materialize(
            union_all(
                _profile_table(tables, spec, orphans.get(spec.name))
                for spec in get_stored_specs(source_tables)
            )
        )


def _run_remaining_build_steps(
    staging: Database, folders: dict[str, str]
) -> int | None:
    """Run the pending build steps on ``staging``. Returns the total row count if this call loaded every table."""
    spark, observations = staging.spark, []

    def load_table(spec: TableSpec) -> Replace:
        observations.append(observation := Observation())
        df = read_delimited(spark, folders[spec.name], spec)
        return Replace(df.observe(observation, count("*").alias("n_rows")), spec=spec)

    for level in sort_tables_topologically(
        [read_definition(spark, folders[spec.name]) or spec for spec in STORED_TABLES]
    ):
        if missing_specs := [spec for spec in level if spec.name not in staging]:
            staging.commit({spec.name: load_table(spec) for spec in missing_specs})
    n_rows = (
        sum(observation.get["n_rows"] for observation in observations)
        if len(observations) == len(STORED_TABLES)
        else None
    )
    add_primary_key(staging, PROMOTIONS.name, PROMOTION_KEY)
    if "audit_report" not in staging:
        write_audit(staging, get_stored_specs(staging), n_rows)
    return n_rows


def _profile_table(tables: Tables, spec: TableSpec, n_orphans: int | None) -> DataFrame:
    df = tables[spec.name]
    columns = tables[spec.name].columns
    orphan_conditions = ["false"]
    # Count nulls before the joins, so they carry only the foreign keys and one count instead of the full row.
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in columns)
    df = df.selectExpr(
        *[fk.column for fk in spec.foreign_keys], f"{null_count_expr} AS null_cells"
    )
    if n_orphans is None:
        for fk in spec.foreign_keys:
            parent_keys = tables[fk.parent].selectExpr(
                f"{fk.parent_column} AS {fk.column}", f"true AS has_{fk.column}"
            )
            df = df.join(parent_keys, fk.column, "left")
            orphan_conditions.append(
                f"{fk.column} IS NOT NULL AND has_{fk.column} IS NULL"
            )
        orphan_count = count_if(expr(" OR ".join(orphan_conditions)))
    else:
        orphan_count = lit(n_orphans).cast("bigint")
    return df.agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(columns)).alias("n_columns"),
        zeroifnull(F.sum("null_cells")).alias("n_nulls"),
        orphan_count.alias("n_orphans"),
    )
