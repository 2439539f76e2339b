"""Replay a change script and write the resulting tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, zeroifnull

from shelfline.jobs.admission import prepare_insert_rows, unseen
from shelfline.operators.changes import apply_assignments
from shelfline.operators.frames import last_per_key, union_all
from shelfline.operators.joins import attach
from shelfline.operators.stock import deduct_ordered_stock, downcast_stock
from shelfline.replay.facts import ROW_TOKEN, gather_facts, primary_key_sql
from shelfline.replay.script import ChangeScript, read_script
from shelfline.replay.verdicts import ReplayHistory, resolve_outcomes
from shelfline.schema import TableSpec
from shelfline.shop import (
    BOOKS,
    DEFAULT_BOOK_ID,
    DEFAULT_LOYALTY_POINTS,
    ORDER_LINES,
    ORDERS,
    REVIEWS,
)
from shelfline.sources.database import (
    Append,
    Database,
    Replace,
    Tables,
    Write,
    open_for_write,
    get_stored_specs,
)
from shelfline.sources.feeds import filter_rows_for_tables
from shelfline.sources.scratch import ScratchSpace

# Outcomes are resolved for a whole span of the script at once, which scans the stored keys. The span is then committed
# in chunks, each of which rewrites three tables. After a restart, the uncommitted rest of a span is resolved again.
STATEMENTS_PER_SPAN = 50_000_000
MIN_CHUNKS = 2

_REWRITTEN_TABLES = (BOOKS.name, ORDERS.name, REVIEWS.name)
_LOG_SCHEMA = (
    "seq bigint, feed string, op string, statement_id bigint, issued_at timestamp_ntz, n_rows bigint, "
    "outcome string, reason string"
)


def replay_change_script(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    statements_per_commit: int | None = None,
) -> DataFrame:
    """Replay all import batches and change requests in time order, committing or rolling back each one atomically.

    Every constraint and business rule is enforced against the state produced by the earlier statements:

    - An insert requires its parent rows to exist already, and deducts its order line quantities from stock.
    - A book can be deleted or re-keyed only if nothing but reviews references it. A re-key cascades to its
      reviews, and a delete reassigns them to the default book. The default book therefore cannot be deleted,
      nor can a book with reviews while there is no default book.
    - A review can be deleted but not updated.
    - An update leaves price, stock or status unchanged if it provides no value for them.

    Returns ``replay_log``: each statement's sequence number ``seq``, its ``outcome`` (``committed``, ``rolled_back``,
    or ``no_match`` if its target did not exist) and the ``reason`` for a rollback. The script is committed in chunks
    of ``statements_per_commit`` (two or more chunks by default), and a restart resumes after the last committed chunk.
    """
    db = open_for_write(spark, source, output)
    db.declare("replay_log", _LOG_SCHEMA)
    n_replayed = db["replay_log"].count()
    with ScratchSpace(spark) as scratch:
        script = read_script(
            unseen(db["import_rows"], db, "replayed_rows", "row_id").distinct(),
            unseen(
                db["change_requests"], db, "replayed_requests", "change_id"
            ).distinct(),
            get_stored_specs(db),
            scratch,
            first=n_replayed + 1,
        )
        n_statements = script.statements.count()
        chunk_size = (
            statements_per_commit
            or min(math.ceil(n_statements / MIN_CHUNKS), STATEMENTS_PER_SPAN)
            or 1
        )
        chunk_starts = range(n_replayed + 1, n_replayed + n_statements + 1, chunk_size)
        chunks_per_span = max(STATEMENTS_PER_SPAN // chunk_size, 1)
        for offset in range(0, len(chunk_starts), chunks_per_span):
            _replay_chunks(db, script, chunk_starts[offset : offset + chunks_per_span])
    if not db.version:
        db.commit({})
    return db["replay_log"]


def _replay_chunks(db: Database, script: ChangeScript, chunk_starts: range) -> None:
    """Resolve the outcomes of all chunks beginning at ``chunk_starts`` together, then commit each chunk in order."""
    with ScratchSpace(db.spark) as scratch:
        span = script.between(chunk_starts[0], chunk_starts[-1] + chunk_starts.step - 1)
        failures, history = resolve_outcomes(gather_facts(span, db, scratch), scratch)
        committed = span.without(failures)
        # The history identifies rows by their keys at the start of the span, so every chunk is applied to that snapshot.
        snapshot = {name: db[name] for name in _REWRITTEN_TABLES}
        for first_seq in chunk_starts:
            last_seq = first_seq + chunk_starts.step - 1
            with ScratchSpace(db.spark) as chunk_scratch:
                db.commit(
                    {
                        **_build_appends(
                            db,
                            committed.between(first_seq, last_seq).records,
                            chunk_scratch,
                        ),
                        **_build_rewrites(
                            snapshot,
                            committed.between(chunk_starts[0], last_seq),
                            history.until(last_seq),
                            chunk_scratch,
                        ),
                        **_build_log_writes(
                            span.between(first_seq, last_seq), failures
                        ),
                    }
                )


def _build_log_writes(chunk: ChangeScript, failures: DataFrame) -> dict[str, Write]:
    log = chunk.statements.join(failures, "seq", "left").selectExpr(
        "* EXCEPT (reason)",
        "IF(reason IS NULL, 'committed', IF(reason = 'no_match', reason, 'rolled_back')) AS outcome",
        "nullif(reason, 'no_match') AS reason",
    )
    return {
        "replay_log": Append(log),
        "replayed_rows": Append(chunk.records.select("row_id")),
        "replayed_requests": Append(chunk.requests.select("change_id")),
    }


def _build_appends(
    db: Database, records: DataFrame, scratch: ScratchSpace
) -> dict[str, Write]:
    """Build the writes that add the committed ``records`` to the append-only tables."""
    records = records.fillna({"loyalty_points": DEFAULT_LOYALTY_POINTS})
    append_only_specs = [
        spec for spec in get_stored_specs(db) if spec.name not in _REWRITTEN_TABLES
    ]
    return {
        spec.name: Append(
            prepare_insert_rows(
                db, spec, filter_rows_for_tables(records, spec), scratch
            )
        )
        for spec in append_only_specs
    }


def _build_rewrites(
    snapshot: Tables,
    committed: ChangeScript,
    history: ReplayHistory,
    scratch: ScratchSpace,
) -> dict[str, Write]:
    """Build the writes that apply the net effect of the ``committed`` statements to the mutable tables."""
    records = committed.records
    requests = committed.requests
    book_changes = scratch.table(_compute_net_book_changes(requests, history))
    return {
        "books": Replace(
            downcast_stock(
                scratch.table(
                    _apply_book_changes(snapshot["books"], records, book_changes)
                )
            )
        ),
        "book_orders": Replace(
            _apply_order_changes(snapshot["book_orders"], records, requests)
        ),
        "reviews": Replace(
            _apply_review_changes(snapshot["reviews"], records, book_changes, history)
        ),
    }


def _compute_net_book_changes(requests: DataFrame, history: ReplayHistory) -> DataFrame:
    """Aggregate the requests into one net change per ``book``, tracking each book across id changes."""
    targets = history.found.filter(
        "role IN ('updated', 'deleted', 'moved') AND key LIKE 'books:%'"
    )
    aggregations = [
        "max_by(price, seq) FILTER (WHERE op = 'update_book' AND price IS NOT NULL) AS new_price",
        "sum(stock_delta) FILTER (WHERE op = 'update_book') AS stock_delta",
        "max_by(new_book_id, seq) FILTER (WHERE op = 'rekey_book') AS new_id",
        "bool_or(op = 'delete_book') AS deleted",
    ]
    return (
        requests.join(targets, "seq")
        .groupBy(col("token").alias("book"))
        .agg(*map(expr, aggregations))
    )


def _apply_book_changes(
    stored: DataFrame, records: DataFrame, book_changes: DataFrame
) -> DataFrame:
    books = _union_stored_and_inserted(BOOKS, stored, records).join(
        book_changes, expr("token = book"), "left"
    )
    assignments = {
        "id": coalesce("new_id", "id"),
        "price": coalesce("new_price", "price"),
        "stock": col("stock") + zeroifnull("stock_delta"),
    }
    updated_books = (
        books.filter("deleted IS NOT TRUE")
        .withColumns(assignments)
        .select(stored.columns)
    )
    # An order line blocks its book from being re-keyed, so the line always references the book's final id.
    return deduct_ordered_stock(
        updated_books, filter_rows_for_tables(records, ORDER_LINES)
    ).select(stored.columns)


def _apply_order_changes(
    stored: DataFrame, records: DataFrame, requests: DataFrame
) -> DataFrame:
    updates = requests.filter("op = 'update_order' AND status IS NOT NULL")
    status_changes = updates.selectExpr(
        "order_id AS id", "seq AS changed", "status AS new_status"
    )
    orders = _union_stored_and_inserted(ORDERS, stored, records).join(
        last_per_key(status_changes, ["id"], ["changed"]), "id", "left"
    )
    return apply_assignments(
        orders, "changed IS NOT NULL", {"status": "new_status"}
    ).select(stored.columns)


def _apply_review_changes(
    stored: DataFrame,
    records: DataFrame,
    book_changes: DataFrame,
    history: ReplayHistory,
) -> DataFrame:
    rekeyed_books = book_changes.filter("NOT deleted").select("book", "new_id").dropna()
    latest_successors = last_per_key(history.heirs, ["book"], ["since"]).join(
        rekeyed_books.toDF("heir", "new_id"), "heir", "left"
    )
    book_id_mapping = rekeyed_books.union(
        latest_successors.selectExpr("book", f"coalesce(new_id, {DEFAULT_BOOK_ID})")
    )
    reviews = _union_stored_and_inserted(REVIEWS, stored, records).join(
        history.deaths, "token", "left_anti"
    )
    reviews_with_new_ids = attach(
        reviews.withColumn("key", expr(primary_key_sql("books", "book_id"))),
        history.hosts.join(book_id_mapping, "book"),
        ["seq", "key"],
    )
    return reviews_with_new_ids.withColumn(
        "book_id", coalesce("new_id", "book_id")
    ).select(stored.columns)


def _union_stored_and_inserted(
    spec: TableSpec, stored: DataFrame, records: DataFrame
) -> DataFrame:
    """Union a table's stored and inserted rows, adding each row's ``token`` and the ``seq`` that wrote it."""
    return union_all(
        [
            stored.selectExpr(
                "*", f"{primary_key_sql(spec.name, 'id')} AS token", "0L AS seq"
            ),
            filter_rows_for_tables(records, spec).selectExpr(
                *stored.columns, f"{ROW_TOKEN} AS token", "seq"
            ),
        ]
    )
