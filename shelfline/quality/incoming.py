"""Data quality checks that report the violations an import would cause, before it is loaded.

``sources.feeds.parse_records`` defines when a record is parseable or valid.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, count, count_if, expr, struct

from shelfline.operators.constraints import (
    explode_violations,
    count_rows_per_key,
    find_later_duplicates,
    find_violations,
)
from shelfline.operators.frames import union_all
from shelfline.schema import ColumnSpec, RowRule, TableSpec
from shelfline.shop import BOOKS, ONE_REVIEW_PER_BOOK, RATING_CHECK
from shelfline.sources.database import (
    Database,
    Replace,
    Source,
    open_for_write,
    open_tables,
    get_table_spec,
    get_stored_specs,
)
from shelfline.sources.feeds import (
    case_by_table_sql,
    is_parseable,
    is_valid_record,
    parse_records,
    get_record_rules,
    parse_distinct_records,
    filter_rows_for_tables,
)
from shelfline.sources.scratch import ScratchSpace, materialize


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """For each parseable record and column with a default, return whether it was defaulted and its final value.

    Defaults apply only to omitted columns. A column that is listed with an empty field stays null.
    """
    tables = open_tables(spark, source)
    import_rows = tables["import_rows"]
    specs = get_stored_specs(tables)
    cells = _cells(
        import_rows,
        specs,
        lambda column: column.default is not None,
        final_value="bigint({0.name})",
    )
    return cells.selectExpr(
        "row_id", "table_name", "column_name", "omitted AS defaulted", "final_value"
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return each required column that is null in a parseable record, and whether it was omitted or empty."""
    tables = open_tables(spark, source)
    import_rows = tables["import_rows"]
    specs = get_stored_specs(tables)
    cells = _cells(
        import_rows,
        specs,
        lambda column: column.required,
        missing="{0.name} IS NULL",
        generated="{0.generated}",
    )
    violations = cells.filter(
        "fault IS NOT NULL AND missing AND NOT (omitted AND generated)"
    )
    return violations.select("row_id", "table_name", "column_name", "omitted")


def check_length(spark: SparkSession, source: Source) -> DataFrame:
    """Return the string values in parseable records that exceed their column's maximum length.

    Length is measured in code points, ignoring trailing spaces.
    """
    tables = open_tables(spark, source)
    specs = get_stored_specs(tables)
    widths = {
        spec: [column.width for column in spec.columns if column.width]
        for spec in specs
    }
    min_width_sql = case_by_table_sql(
        {
            spec: str(min(table_widths))
            for spec, table_widths in widths.items()
            if table_widths
        }
    )
    # Skip parsing records whose entire CSV text fits in the table's narrowest column.
    candidates = tables["import_rows"].filter(
        f"octet_length(csv_text) > {min_width_sql}"
    )
    length_templates = {"width": "{0.width}", "text_length": "length(rtrim({0.name}))"}
    cells = _cells(
        candidates, specs, lambda column: bool(column.width), **length_templates
    )
    violations = cells.filter("fault IS NOT NULL AND text_length > width")
    return violations.select(
        "row_id", "table_name", "column_name", "width", "text_length"
    )


def check_condition(
    spark: SparkSession,
    source: Source,
    table: str = "reviews",
    column: str = RATING_CHECK.column,
    condition: str = RATING_CHECK.condition,
) -> DataFrame:
    """Return the stored rows (by ``id``) and parseable records (by ``row_id``) for which ``condition`` is false.

    Each result includes its value of ``column``. A row passes if the condition evaluates to null.
    """
    tables = open_tables(spark, source)
    rule = RowRule("check", column, condition)
    stored = tables[table].filter(rule.broken)
    incoming = (
        parse_distinct_records(tables["import_rows"], get_table_spec(tables, table))
        .filter(is_parseable())
        .filter(rule.broken)
    )
    return stored.selectExpr("'stored' AS origin", "id AS ref_id", column).union(
        incoming.selectExpr("'incoming' AS origin", "row_id AS ref_id", column)
    )


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the primary keys that are duplicated across stored rows and parseable records combined.

    Rows with a null in any key column are reported together per table, under a null ``key_value``.
    """
    tables = open_tables(spark, source)
    keyed_specs = [spec for spec in get_stored_specs(tables) if spec.primary_key]
    key_columns = sorted(
        {column for spec in keyed_specs for column in spec.primary_key}
    )
    records = parse_distinct_records(tables["import_rows"], *keyed_specs).filter(
        is_parseable()
    )
    incoming = materialize(
        records.select("table_name", "listed", *key_columns), cluster_by="table_name"
    )

    violations = []
    for spec in keyed_specs:
        key_value_sql = " || ',' || ".join(
            f"string({column})" for column in spec.primary_key
        )
        rows = filter_rows_for_tables(incoming, spec)
        if spec.generated_key:
            rows = rows.filter(array_contains("listed", spec.generated_key))
        counts = count_rows_per_key(tables[spec.name], rows, spec.primary_key)
        has_null_key_sql = " OR ".join(
            f"{column} IS NULL" for column in spec.primary_key
        )
        violations.append(
            counts.filter(
                f"n_stored + n_incoming > 1 OR {has_null_key_sql}"
            ).selectExpr(
                f"'{spec.name}' AS table_name",
                f"{key_value_sql} AS key_value",
                "n_stored",
                "n_incoming",
            )
        )
    totals = [F.sum(name).alias(name) for name in ("n_stored", "n_incoming")]
    return union_all(violations).groupBy("table_name", "key_value").agg(*totals)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return the titles and ISBNs duplicated across stored books and parseable records. Nulls compare as equal."""
    tables = open_tables(spark, source)
    columns = [column for rule in BOOKS.unique for column in rule.columns]
    records = parse_distinct_records(
        tables["import_rows"], get_table_spec(tables, "books")
    ).filter(is_parseable())
    stored, incoming = (
        df.unpivot([], columns, "column_name", "repeated_value")
        for df in (tables["books"], records)
    )
    return count_rows_per_key(
        stored, incoming, ["column_name", "repeated_value"]
    ).filter("n_stored + n_incoming > 1")


def reject_duplicate_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return each valid incoming review, flagged by whether it passes the one-review-per-customer-and-book rule.

    A stored review for the same pair takes precedence, then the lowest id. No other rule is applied.
    """
    tables = open_tables(spark, source)
    spec = get_table_spec(tables, "reviews")
    records = parse_distinct_records(tables["import_rows"], spec).filter(
        is_valid_record()
    )
    reviews = materialize(records.select("row_id", *spec.column_names))
    ranked = reviews.withColumn("precedence", struct("id", "row_id"))
    duplicates = find_later_duplicates(
        ranked, ONE_REVIEW_PER_BOOK, tables["reviews"], "precedence"
    )
    return reviews.join(
        duplicates.selectExpr("row_id", "false AS accepted"), "row_id", "left"
    ).fillna({"accepted": True})


def validate_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each import batch independently against the stored tables, accepting or rejecting it as a whole.

    Returns each batch's violation counts and whether it is ``accepted``. The ``batch_violations`` table in
    ``output`` lists every violating row and rule. Key and foreign key constraints are checked for valid rows only.
    """
    db = open_for_write(spark, source, output)
    with ScratchSpace(spark) as scratch:
        parsed = parse_records(db["import_rows"].distinct(), get_stored_specs(db)).drop(
            "column_list", "csv_text", "listed"
        )
        records = scratch.table(parsed, cluster_by="table_name")
        staged = db.stage(
            {
                "batch_violations": Replace(
                    _find_batch_violations(records, db).hint("rebalance")
                )
            }
        )
        db.publish(
            staged.stage(
                {
                    "batch_verdicts": Replace(
                        _verdicts(records, staged["batch_violations"])
                    )
                }
            )
        )
    return db["batch_verdicts"]


def _find_batch_violations(records: DataFrame, db: Database) -> DataFrame:
    specs = get_stored_specs(db)
    tables = {spec.name: db[spec.name] for spec in specs}
    row_flags = [
        (rule, f"(table_name = '{spec.name}' AND {rule.broken})")
        for spec in specs
        for rule in get_record_rules(spec)
    ]
    violations = [
        records.filter(~is_parseable()).selectExpr(
            "*", "fault AS rule_name", "bad_column AS column_names"
        ),
        explode_violations(
            records.filter(is_parseable() & ~is_valid_record()), row_flags
        ),
    ]
    for spec in specs:
        valid_records = (
            filter_rows_for_tables(records, spec)
            .filter(is_valid_record())
            .select("batch_id", "row_id", "table_name", *spec.column_names)
        )
        violations.append(
            find_violations(
                valid_records,
                [*spec.key_rules, *spec.foreign_keys],
                tables[spec.name],
                tables,
                ["batch_id"],
            )
        )
    return union_all(
        df.select("batch_id", "row_id", "table_name", "rule_name", "column_names")
        for df in violations
    )


def _verdicts(records: DataFrame, report: DataFrame) -> DataFrame:
    record_counts = records.groupBy("batch_id").agg(
        count("*").alias("n_rows"),
        count_if(~is_parseable()).alias("n_unreadable"),
        count_if(is_parseable() & ~is_valid_record()).alias("n_unsound"),
    )
    key_violation_counts = report.groupBy("batch_id").agg(
        expr(
            "count(DISTINCT row_id) FILTER (WHERE rule_name IN ('primary_key', 'unique')) AS n_conflicts"
        ),
        expr(
            "count(DISTINCT row_id) FILTER (WHERE rule_name = 'foreign_key') AS n_orphans"
        ),
    )
    counts = record_counts.join(key_violation_counts, "batch_id", "left").fillna(0)
    return counts.selectExpr(
        "*", "n_unreadable + n_unsound + n_conflicts + n_orphans = 0 AS accepted"
    )


def _cells(
    import_rows: DataFrame,
    specs: Sequence[TableSpec],
    column_filter: Callable[[ColumnSpec], bool],
    **sql_templates: str,
) -> DataFrame:
    """Unpivot parseable records to one row per column matching ``column_filter``, in a single pass over the feed.

    Adds ``column_name``, ``omitted`` and one column per entry in ``sql_templates``. Each template is
    formatted with the column's spec.
    """

    def build_struct_sql(column: ColumnSpec) -> str:
        fields = [
            f"{template.format(column)} AS {name}"
            for name, template in sql_templates.items()
        ]
        return f"struct('{column.name}' AS column_name, {', '.join(fields)})"

    specs = [spec for spec in specs if any(map(column_filter, spec.columns))]
    cells_sql = case_by_table_sql(
        {
            spec: f"array({', '.join(map(build_struct_sql, filter(column_filter, spec.columns)))})"
            for spec in specs
        }
    )
    return (
        parse_distinct_records(import_rows, *specs)
        .filter(is_parseable())
        .selectExpr("row_id", "table_name", "listed", "fault", f"inline({cells_sql})")
        .selectExpr("*", "NOT array_contains(listed, column_name) AS omitted")
    )
