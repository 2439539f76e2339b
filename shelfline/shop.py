"""Schemas for the book shop's ten stored tables and two feeds, and its business rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from shelfline.functions.text import sql_string
from shelfline.schema import ColumnSpec, ForeignKey, KeyRule, RowRule, TableSpec

# The default as-of timestamp for reports.
REPORTING_TIME = datetime(2025, 8, 31, 12)

# Column defaults, the rating scale, the low-stock threshold and the accepted payment methods.
DEFAULT_BOOK_ID = 3
DEFAULT_RATING = 5
DEFAULT_STOCK = 20
DEFAULT_LOYALTY_POINTS = 0
LOWEST_RATING, HIGHEST_RATING = 0, 10
LOW_STOCK_THRESHOLD = 10
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "Gift Card")

RATING_CHECK = RowRule(
    "check", "rating", f"rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}"
)
ONE_REVIEW_PER_BOOK = KeyRule("duplicate_review", ("customer_id", "book_id"))


def _id_column(name: str, default: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, "bigint", required=True, default=default)


def _text_column(name: str, width: int = 255, required: bool = False) -> ColumnSpec:
    return ColumnSpec(name, "string", required=required, width=width)


PUBLISHERS = TableSpec(
    "publishers",
    (
        _text_column("name", required=True),
        _text_column("email", required=True),
        _text_column("address", required=True),
        _text_column("phone", required=True),
    ),
    primary_key=("name",),
)

CUSTOMERS = TableSpec(
    "shop_customers",
    (
        _id_column("id"),
        _text_column("name", required=True),
        _text_column("email"),
        _text_column("address", required=True),
        _text_column("phone"),
        _text_column("account_creation_date", required=True),
    ),
    primary_key=("id",),
)

BOOKS = TableSpec(
    "books",
    (
        _id_column("id"),
        _text_column("title", required=True),
        _text_column("author", required=True),
        _text_column("genre"),
        ColumnSpec("price", "decimal(6,2)", required=True),
        ColumnSpec("stock", "int", default=DEFAULT_STOCK),
        _text_column("isbn"),
        _text_column("publisher", required=True),
    ),
    primary_key=("id",),
    unique=(KeyRule("unique", ("title",)), KeyRule("unique", ("isbn",))),
    foreign_keys=(ForeignKey("publisher", "publishers", "name"),),
)

PROFILES = TableSpec(
    "customer_profiles",
    (
        _id_column("customer_id"),
        ColumnSpec("date_of_birth", "date"),
        _text_column("gender", 10),
        _text_column("preferred_genre", 30),
        ColumnSpec("loyalty_points", "int"),
    ),
    primary_key=("customer_id",),
    foreign_keys=(ForeignKey("customer_id", "shop_customers"),),
)

ORDERS = TableSpec(
    "book_orders",
    (
        _id_column("id"),
        _id_column("customer_id"),
        ColumnSpec("order_date", "timestamp_ntz", required=True),
        ColumnSpec("total_amount", "decimal(18,0)", required=True),
        _text_column("status"),
    ),
    primary_key=("id",),
    foreign_keys=(ForeignKey("customer_id", "shop_customers"),),
)

EDITIONS = TableSpec(
    "book_editions",
    (
        _id_column("edition_id"),
        _id_column("book_id"),
        ColumnSpec("published_year", "int"),
        _text_column("edition_info", 100),
    ),
    primary_key=("edition_id", "book_id"),
    foreign_keys=(ForeignKey("book_id", "books"),),
)

ORDER_LINES = TableSpec(
    "order_details",
    (
        _id_column("id"),
        _id_column("order_id"),
        _id_column("book_id"),
        ColumnSpec("quantity", "int", required=True),
        ColumnSpec("subtotal", "int", required=True),
    ),
    primary_key=("id",),
    foreign_keys=(
        ForeignKey("order_id", "book_orders"),
        ForeignKey("book_id", "books"),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _id_column("id"),
        _id_column("order_id"),
        _id_column("book_id", default=DEFAULT_BOOK_ID),
        _text_column("payment_method", required=True),
        ColumnSpec("payment_date", "timestamp_ntz"),
        ColumnSpec("payment_amount", "int", required=True),
    ),
    primary_key=("id",),
    foreign_keys=(
        ForeignKey("order_id", "book_orders"),
        ForeignKey("book_id", "books"),
    ),
)

REVIEW_BOOK_FK = ForeignKey("book_id", "books", restricts=False)

REVIEWS = TableSpec(
    "reviews",
    (
        _id_column("id"),
        _id_column("customer_id"),
        _id_column("book_id", default=DEFAULT_BOOK_ID),
        ColumnSpec("rating", "int", required=True, default=DEFAULT_RATING),
        _text_column("review_text"),
        ColumnSpec("review_date", "date"),
    ),
    primary_key=("id",),
    foreign_keys=(ForeignKey("customer_id", "shop_customers"), REVIEW_BOOK_FK),
    checks=(RATING_CHECK,),
    immutable=True,
)

PROMOTIONS = TableSpec(
    "book_promotions",
    (
        ColumnSpec("book_id", "bigint"),
        _text_column("publisher_name"),
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("promotion_date", "timestamp_ntz"),
    ),
    foreign_keys=(
        ForeignKey("book_id", "books"),
        ForeignKey("publisher_name", "publishers", "name"),
        ForeignKey("customer_id", "shop_customers"),
    ),
)

# The surrogate key that a migration adds to the promotions table.
PROMOTION_KEY = "promotion_id"

IMPORT_ROWS = TableSpec(
    "import_rows",
    (
        _id_column("row_id"),
        _id_column("batch_id"),
        ColumnSpec("table_name", "string", required=True),
        ColumnSpec("received_at", "timestamp_ntz", required=True),
        ColumnSpec("column_list", "string"),
        ColumnSpec("csv_text", "string"),
    ),
)

CHANGE_REQUESTS = TableSpec(
    "change_requests",
    (
        _id_column("change_id"),
        ColumnSpec("changed_at", "timestamp_ntz", required=True),
        ColumnSpec("op", "string", required=True),
        ColumnSpec("book_id", "bigint"),
        ColumnSpec("new_book_id", "bigint"),
        ColumnSpec("price", "decimal(6,2)"),
        ColumnSpec("stock_delta", "int"),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("status", "string"),
        ColumnSpec("review_id", "bigint"),
        ColumnSpec("rating", "int"),
    ),
)

STORED_TABLES = (
    PUBLISHERS,
    CUSTOMERS,
    BOOKS,
    PROFILES,
    ORDERS,
    EDITIONS,
    ORDER_LINES,
    PAYMENTS,
    REVIEWS,
    PROMOTIONS,
)
TABLES = {spec.name: spec for spec in (*STORED_TABLES, IMPORT_ROWS, CHANGE_REQUESTS)}


def payment_method_rule(allowed: Sequence[str] = PAYMENT_METHODS) -> RowRule:
    """Build the rule that ``payment_method`` must exactly match one of the ``allowed`` methods."""
    condition = (
        f"payment_method IN ({', '.join(map(sql_string, allowed))})"
        if allowed
        else "false"
    )
    return RowRule("payment_method", "payment_method", condition)


def with_business_rules(
    spec: TableSpec, payment_methods: Sequence[str] = PAYMENT_METHODS
) -> TableSpec:
    """Add the shop's business rules to a table's declared constraints."""
    if spec.name == REVIEWS.name:
        return replace(spec, unique=(*spec.unique, ONE_REVIEW_PER_BOOK))
    if spec.name == PAYMENTS.name:
        return replace(
            spec, checks=(*spec.checks, payment_method_rule(payment_methods))
        )
    return spec


def get_child_foreign_keys(
    parent: str, specs: Sequence[TableSpec]
) -> list[tuple[TableSpec, ForeignKey]]:
    """Return a (child table, foreign key) pair for each foreign key in ``specs`` that references ``parent``."""
    return [
        (spec, key)
        for spec in specs
        for key in spec.foreign_keys
        if key.parent == parent
    ]


def sort_tables_topologically(specs: Sequence[TableSpec]) -> list[list[TableSpec]]:
    """Group tables into dependency levels, so that each comes after any of its parents in ``specs``."""
    levels, remaining = [], list(specs)
    while remaining:
        remaining_names = {spec.name for spec in remaining}
        ready = [
            spec
            for spec in remaining
            if not any(key.parent in remaining_names for key in spec.foreign_keys)
        ]
        if not ready:
            raise ValueError(
                f"foreign keys form a cycle among {sorted(remaining_names)}"
            )
        levels.append(ready)
        remaining = [spec for spec in remaining if spec not in ready]
    return levels
