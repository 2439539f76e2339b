"""Streaming jobs that update order tables from incoming payments and status changes.

The state for these jobs grows with the number of orders and never expires. It is stored in the tables
themselves rather than in a state store, so it is partitioned, can spill to disk and can be queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.jobs.admission import unseen
from shelfline.operators.changes import apply_assignments
from shelfline.operators.frames import last_per_key, union_all
from shelfline.plans.payments import select_orders_by_id
from shelfline.shop import CHANGE_REQUESTS, ORDERS, PAYMENTS
from shelfline.sources.database import Append, Write, open_for_write
from shelfline.sources.scratch import ScratchSpace
from shelfline.streaming.runner import LandingZone, TableLayout, run_stream

# Columns that track which change request last set an order's status.
_STATUS_CHANGE_COLUMNS = {
    "status_changed_at": "timestamp_ntz",
    "status_change_id": "bigint",
}


def stream_unpaid_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``live_unpaid_orders`` from the order and payment streams, regardless of arrival order.

    ``paid_orders`` tracks the order IDs seen in payments, to handle orders that arrive after their payment.
    """
    db = open_for_write(spark, source, output)
    landing = LandingZone(spark, source)
    orders = select_orders_by_id(landing.arriving(ORDERS))
    payments = landing.arriving(PAYMENTS).selectExpr("order_id", "true AS is_payment")
    db.declare("live_unpaid_orders", orders.schema)

    def process_batch(events: DataFrame, _: ScratchSpace) -> dict[str, Write]:
        paid_order_ids = events.filter("is_payment").select("order_id").distinct()
        new_orders = unseen(
            events.filter("is_payment IS NULL").drop("is_payment"),
            db,
            "paid_orders",
            "order_id",
        )
        buckets = db.buckets_of("live_unpaid_orders", "order_id", events)
        unpaid_orders = buckets.rows.unionByName(new_orders).join(
            paid_order_ids, "order_id", "left_anti"
        )
        return {
            "live_unpaid_orders": buckets.replaced_by(unpaid_orders),
            "paid_orders": Append(paid_order_ids),
        }

    events = union_all([orders, payments])
    run_stream(
        db,
        "live_unpaid_orders",
        landing,
        events,
        process_batch,
        interval,
        {"paid_orders": TableLayout("order_id")},
    )
    return db["live_unpaid_orders"]


def stream_order_status_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge incoming ``update_order`` requests into ``book_orders`` and return the orders.

    Each order records the request that last set its status, so stale or redelivered requests are
    ignored. Requests with no matching order go to ``unmatched_status_changes``.
    """
    db = open_for_write(spark, source, output)
    landing = LandingZone(spark, source)
    changes = (
        landing.arriving(CHANGE_REQUESTS)
        .filter("op = 'update_order' AND status IS NOT NULL")
        .selectExpr("change_id", "changed_at", "order_id AS id", "status AS new_status")
    )
    is_newer = "change_id IS NOT NULL AND (changed_at, change_id) > (status_changed_at, status_change_id)"

    def process_batch(requests: DataFrame, _: ScratchSpace) -> dict[str, Write]:
        buckets = db.buckets_of("book_orders", "id", requests)
        orders = _with_status_change_columns(buckets.rows)
        latest_requests = last_per_key(requests, ["id"], ["changed_at", "change_id"])
        assignments = {
            "status": "new_status",
            "status_changed_at": "changed_at",
            "status_change_id": "change_id",
        }
        updated_orders = apply_assignments(
            orders.join(latest_requests, "id", "left"), is_newer, assignments
        ).select(orders.columns)
        unmatched_requests = (
            requests.distinct()
            .join(orders, "id", "left_anti")
            .withColumnRenamed("id", "order_id")
        )
        return {
            "book_orders": buckets.replaced_by(updated_orders),
            "unmatched_status_changes": Append(
                unseen(unmatched_requests, db, "unmatched_status_changes", "change_id")
            ),
        }

    run_stream(
        db,
        "order_status",
        landing,
        changes,
        process_batch,
        interval,
        {"unmatched_status_changes": TableLayout("change_id")},
    )
    return _with_status_change_columns(db["book_orders"]).select(
        *ORDERS.column_names, "status_changed_at"
    )


def _with_status_change_columns(orders: DataFrame) -> DataFrame:
    missing_columns = {
        name: sql_type
        for name, sql_type in _STATUS_CHANGE_COLUMNS.items()
        if name not in orders.columns
    }
    return orders.withColumns(
        {name: lit(None).cast(sql_type) for name, sql_type in missing_columns.items()}
    )
