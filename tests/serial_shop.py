"""Reference implementation for replay tests: applies the change script serially to Python lists."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from shelfline.expected import expand_includes
from shelfline.replay.verdicts import FAILURE_REASONS
from shelfline.shop import PAYMENT_METHODS, STORED_TABLES, TABLES, with_business_rules
from tests.support import run_sql

_PARSERS = {
    "bigint": int,
    "int": int,
    "string": str,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}
_TARGETS = {
    "update_book": ("books", "book_id"),
    "delete_book": ("books", "book_id"),
    "rekey_book": ("books", "book_id"),
    "update_order": ("book_orders", "order_id"),
    "update_review": ("reviews", "review_id"),
    "delete_review": ("reviews", "review_id"),
}


class SerialReferenceShop:
    """Apply a folder's feeds, exposing the final ``tables`` and a ``log`` of (seq, statement id, outcome, reason)."""

    def __init__(self, folder: str) -> None:
        self.tables = {
            spec.name: run_sql(folder, f"from {spec.name}").to_pylist()
            for spec in STORED_TABLES
        }
        batches = defaultdict(list)
        for row in run_sql(
            folder, expand_includes("from {{quality/import_records}}")
        ).to_pylist():
            batches[row["batch_id"]].append(row)
        statements = {
            (max(row["received_at"] for row in rows), 0, batch_id): rows
            for batch_id, rows in batches.items()
        }
        for request in run_sql(folder, "from change_requests").to_pylist():
            statements[request["changed_at"], 1, request["change_id"]] = request

        self.log = []
        for seq, key in enumerate(sorted(statements), start=1):
            reason = (
                self._request(statements[key])
                if key[1]
                else self._insert(statements[key])
            )
            outcome = {None: "committed", "no_match": "no_match"}.get(
                reason, "rolled_back"
            )
            self.log.append(
                (seq, key[2], outcome, reason if outcome == "rolled_back" else None)
            )

    def _find(self, table: str, column: str, value: object) -> list[dict]:
        return [row for row in self.tables[table] if row[column] == value]

    def _insert(self, records: list[dict]) -> str | None:
        reasons = [record["fault"] for record in records if record["fault"]]
        pending_rows = defaultdict(list)
        for record in (record for record in records if record["sound"]):
            spec, raw_values = with_business_rules(TABLES[record["table_name"]]), dict(
                record["v"]
            )
            row = {
                c.name: raw_values[c.name]
                and _PARSERS.get(c.type, Decimal)(raw_values[c.name])
                for c in spec.columns
            }
            for rule in spec.key_rules:
                candidates = (
                    self._find(spec.name, rule.columns[0], row[rule.columns[0]])
                    + pending_rows[spec.name]
                )
                reasons += [
                    rule.name
                    for candidate in candidates
                    if all(candidate[c] == row[c] for c in rule.columns)
                ]
            for fk in spec.foreign_keys:
                if row[fk.column] is not None and not self._find(
                    fk.parent, fk.parent_column, row[fk.column]
                ):
                    reasons.append("foreign_key")
            if row.get("payment_method", "Cash") not in PAYMENT_METHODS:
                reasons.append("payment_method")
            pending_rows[spec.name].append(row)
        if reasons:
            return min(reasons, key=FAILURE_REASONS.index)

        for order_line in pending_rows["order_details"]:
            self._add_stock(
                self._find("books", "id", order_line["book_id"])[0],
                -order_line["quantity"],
            )
        for profile in pending_rows["customer_profiles"]:
            profile["loyalty_points"] = profile["loyalty_points"] or 0
        for table, rows in pending_rows.items():
            self.tables[table] += rows
        return None

    def _request(self, request: dict) -> str | None:
        op = request["op"]
        if op not in _TARGETS:
            return "unknown_op"
        table, column = _TARGETS[op]
        matches = self._find(table, "id", request[column])
        if not matches:
            return "no_match"
        (row,) = matches
        if op == "update_review":
            return "immutable"
        if op == "delete_review":
            self.tables[table].remove(row)
        elif op == "update_order":
            row["status"] = (
                row["status"] if request["status"] is None else request["status"]
            )
        elif op == "update_book":
            row["price"] = (
                row["price"] if request["price"] is None else request["price"]
            )
            self._add_stock(row, request["stock_delta"] or 0)
        else:
            return self._depart(
                row, op, request["new_book_id"] if op == "rekey_book" else 3
            )
        return None

    def _depart(self, book: dict, op: str, new_id: int | None) -> str | None:
        if new_id is None:
            return "not_null"
        if op == "delete_book" and book["id"] == 3:
            return "default_book"
        if op == "rekey_book" and self._find("books", "id", new_id):
            return "primary_key"
        reviews = self._find("reviews", "book_id", book["id"])
        if op == "delete_book" and reviews and not self._find("books", "id", new_id):
            return "foreign_key"
        child_tables = ("book_editions", "book_promotions", "payments", "order_details")
        if any(
            self._find(child_table, "book_id", book["id"])
            for child_table in child_tables
        ):
            return "blocked"
        for review in reviews:
            review["book_id"] = new_id
        if op == "delete_book":
            self.tables["books"].remove(book)
        else:
            book["id"] = new_id
        return None

    @staticmethod
    def _add_stock(book: dict, delta: int) -> None:
        if book["stock"] is not None:
            book["stock"] += delta
