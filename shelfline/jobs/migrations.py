"""Schema migration jobs for stored tables.

The new schema is published with the data, so subsequent inserts, updates, audits and exports use it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from shelfline.functions.fields import parse_as_type
from shelfline.operators.constraints import find_later_duplicates, raise_on_violations
from shelfline.operators.frames import union_all
from shelfline.operators.numbering import add_file_order_row_numbers
from shelfline.schema import ColumnSpec, TableSpec
from shelfline.shop import PROMOTION_KEY, REVIEW_BOOK_FK
from shelfline.sources.database import Append, Database, Replace, open_for_write
from shelfline.sources.feeds import first_violated_rule_sql
from shelfline.sources.scratch import ScratchSpace

# Maximum text lengths for ``short_books``, which also rounds prices to whole currency units.
SHORT_BOOK_WIDTHS = {"title": 45, "author": 35, "genre": 35, "publisher": 45}
SHORT_REVIEW_WIDTH = 50


def upgrade(db: Database) -> None:
    """Migrate to the latest schema: strict review constraints, a review date and a primary key on promotions.

    Migrations that have already been applied are skipped.
    """
    apply_strict_review_schema(db)
    if "review_date" not in db["reviews"].columns:
        add_column(db, "reviews", "review_date", "date")
    add_primary_key(db, "book_promotions", PROMOTION_KEY)


def add_column(
    db: Database, table: str, name: str, sql_type: str, width: int | None = None
) -> None:
    """Add a nullable column without rewriting any rows. The column reads as null from files that lack it."""
    spec = db.spec(table).add_column(ColumnSpec(name, sql_type, width=width))
    db.commit(
        {
            table: Append(
                db[table].limit(0).withColumn(name, lit(None).cast(sql_type)), spec=spec
            )
        }
    )


def compact(db: Database, table: str) -> None:
    """Rewrite a table as one folder of evenly sized files.

    A table with a primary key is sorted by it, so that key lookups can skip nearly all files.
    """
    primary_key = db.spec(table).primary_key
    db.commit(
        {
            table: Replace(
                db[table].orderBy(*primary_key)
                if primary_key
                else db[table].hint("rebalance")
            )
        }
    )


def backfill_primary_key(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "book_promotions",
    key: str = PROMOTION_KEY,
) -> DataFrame:
    """Add the primary key ``key`` to a table that has none, as a gapless sequence from 1, and return the table."""
    db = open_for_write(spark, source, output)
    add_primary_key(db, table, key)
    return db[table]


def add_primary_key(db: Database, table: str, key: str) -> None:
    """Add the surrogate key ``key``, numbering rows in file order, unless the column already exists.

    Duplicate rows and rows with nulls each get their own number. The staged files are validated before
    they are published. Later inserts may supply the key, or omit it to get the next values in the sequence.
    """
    if key in db[table].columns:
        return
    spec = db.spec(table).add_column(
        ColumnSpec(key, "bigint", required=True, positional=False, generated=True)
    )
    if spec.primary_key:
        raise ValueError(f"{table} already has a primary key")
    staged_db = db.stage(
        {
            table: Replace(
                add_file_order_row_numbers(db[table], key),
                spec=replace(spec, primary_key=(key,)),
            )
        }
    )
    key_counts = staged_db[table].groupBy(key).agg(count("*").alias("n_rows"))
    raise_on_violations(
        key_counts.filter(f"n_rows > 1 OR {key} IS NULL"),
        f"{key} is not a key of {table}",
    )
    db.publish(staged_db)


def migrate_reviews(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    text_width: int = SHORT_REVIEW_WIDTH,
) -> DataFrame:
    """Rebuild the reviews, enforcing the text length limit, the rating range and the foreign key to books.

    Text is never truncated; invalid rows go to ``unmigrated_reviews``. Returns every review's ``outcome``:
    ``length``, ``check``, ``foreign_key`` or ``migrated``.
    """
    db = open_for_write(spark, source, output)
    apply_strict_review_schema(db, text_width)
    migrated = db["reviews"].selectExpr(
        "id", "book_id", "rating", "'migrated' AS outcome"
    )
    db.declare("unmigrated_reviews", migrated.schema)
    return migrated.union(db["unmigrated_reviews"].select(migrated.columns))


def apply_strict_review_schema(
    db: Database, text_width: int = SHORT_REVIEW_WIDTH
) -> None:
    """Apply the strict review schema, which has no foreign key to customers, unless it is already in place."""
    reviews, spec = db["reviews"], db.spec("reviews")
    strict_spec = replace(
        spec.alter_column("review_text", width=text_width),
        foreign_keys=(REVIEW_BOOK_FK,),
    )
    if strict_spec != spec:
        outcome = f"coalesce({first_violated_rule_sql(strict_spec.row_rules)}, IF(known, 'migrated', 'foreign_key')) AS outcome"
        joined = reviews.join(
            db["books"].selectExpr("id AS book_id", "true AS known"), "book_id", "left"
        )
        _publish_and_quarantine(
            db, strict_spec, joined.selectExpr(*reviews.columns, outcome), Append
        )


def migrate_books(
    spark: SparkSession, source: str, output: str | None = None, isbn_width: int = 13
) -> DataFrame:
    """Migrate the books to a schema with shorter text columns, whole-unit prices and enforced unique keys.

    Valid rows are written to ``short_books`` and the rest to ``unmigrated_short_books``; ``books`` is unchanged
    because other tables reference it. Among books that share a title or ISBN, the lowest id is migrated.
    Returns every book's ``outcome``: ``length``, ``unique`` or ``migrated``.
    """
    db = open_for_write(spark, source, output)
    short_spec = replace(db.spec("books"), name="short_books", foreign_keys=())
    for column, width in {**SHORT_BOOK_WIDTHS, "isbn": isbn_width}.items():
        short_spec = short_spec.alter_column(column, width=width)
    books = db["books"].withColumns(
        {
            "price": col("price").cast("decimal(18,0)"),
            "outcome": expr(first_violated_rule_sql(short_spec.row_rules)),
        }
    )
    with ScratchSpace(spark) as scratch:
        valid = books.filter("outcome IS NULL")
        duplicates = union_all(
            find_later_duplicates(valid, rule, books.limit(0), "id")
            for rule in short_spec.unique
        )
        duplicates = scratch.table(
            duplicates.selectExpr("id", "'unique' AS repeat").distinct()
        )
        outcome = coalesce("outcome", "repeat", lit("migrated"))
        validated = (
            books.join(duplicates, "id", "left")
            .withColumn("outcome", outcome)
            .drop("repeat")
        )
        _publish_and_quarantine(db, short_spec, validated, Replace)
    return (
        db.with_notes(short_spec.name)
        .unionByName(db["unmigrated_short_books"])
        .select("id", "title", "price", "outcome")
    )


def migrate_account_dates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add the date column ``account_created_on`` to the customers, parsed from ``account_creation_date``.

    Accepts year-month-day and day/month/year; any other text yields null. The source column is unchanged.
    Returns every customer's id with both columns.
    """
    db = open_for_write(spark, source, output)
    normalized_date_expr = r"regexp_replace(account_creation_date, r'\A *([0-9]+)/([0-9]+)/([0-9]+) *\z', '$3-$2-$1')"
    customers = db["shop_customers"].withColumn(
        "account_created_on", expr(parse_as_type(normalized_date_expr, "date"))
    )
    db.commit({"shop_customers": Replace(customers)})
    return db["shop_customers"].select(
        "id", "account_creation_date", "account_created_on"
    )


def _publish_and_quarantine(
    db: Database,
    spec: TableSpec,
    validated: DataFrame,
    quarantine_write_cls: type[Append | Replace],
) -> None:
    """Publish the migrated rows with the schema ``spec``, and quarantine the rest in ``unmigrated_<table>``."""
    is_migrated = col("outcome") == "migrated"
    migrated_write = Replace(validated.filter(is_migrated), ["outcome"], spec)
    quarantine_write = quarantine_write_cls(validated.filter(~is_migrated))
    db.commit({spec.name: migrated_write, f"unmigrated_{spec.name}": quarantine_write})
