"""The parallel replay gives exactly what running one statement at a time gives."""

from __future__ import annotations

import logging
import random
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest

from shelfline import Database
from shelfline.replay import job, verdicts
from shelfline.replay.job import replay_change_script
from tests.serial_shop import SerialReferenceShop
from tests.support import (
    NOON,
    Stopped,
    assert_same_rows,
    make_import_row,
    collect_sorted_rows,
    write_shop,
)


def assert_matches_serial_replay(spark, folder, output, log, version=None):
    serial = SerialReferenceShop(folder)
    db = Database(spark, output, version=version)
    assert (
        collect_sorted_rows(log, "seq", "statement_id", "outcome", "reason")
        == serial.log
    )
    for name, rows in serial.tables.items():
        written = db[name].toArrow()
        assert_same_rows(written, pa.Table.from_pylist(rows, written.schema))


def build_feeds(steps):
    """The two feeds for a list of import rows and requests that are a minute apart."""
    rows, requests = [], []
    for number, step in enumerate(steps, start=1):
        time = NOON + timedelta(minutes=number)
        if isinstance(step, list):
            rows += [{**row, "batch_id": number, "received_at": time} for row in step]
        else:
            requests.append({**step, "change_id": number, "changed_at": time})
    return {"import_rows": rows, "change_requests": requests}


def make_book(book_id, title, isbn=""):
    return make_import_row(
        "books",
        "id,title,isbn,author,price,publisher",
        f"{book_id},{title},{isbn},A,5,P",
    )


def make_review(review_id, customer, book_id):
    return make_import_row(
        "reviews", "id,customer_id,book_id", f"{review_id},{customer},{book_id}"
    )


def make_order_line(line_id, book_id):
    return make_import_row("order_details", None, f"{line_id},1,{book_id},2,10")


def make_rekey_request(old, new):
    return {"op": "rekey_book", "book_id": old, "new_book_id": new}


def create_small_shop(shop, steps, book_ids=(1, 2, 3)):
    return shop(
        publishers=[{"name": "P"}],
        shop_customers=[{}, {}],
        book_orders=[{}],
        books=[
            {"id": n, "title": f"T{n}", "isbn": f"I{n}", "stock": 10} for n in book_ids
        ],
        reviews=[{"customer_id": 1, "book_id": 1}, {"customer_id": 2, "book_id": 8}],
        **build_feeds(steps),
    )


def generate_random_steps(seed, count, ranges=1):
    """Statements over so few ids and titles that most of them depend on earlier ones.

    Each of the ``ranges`` of ids is a separate tangle, so one replay tries many.
    """
    rng = random.Random(seed)

    def step(base):
        def any_id():
            return base + rng.randint(1, 8)

        makers = {
            lambda: [
                make_book(
                    any_id(),
                    f"T{any_id()}",
                    rng.choice(["", *[f"I{any_id()}-{n}" for n in range(9)]]),
                )
            ]: 6,
            lambda: [
                make_review(any_id(), rng.randint(1, 2), any_id())
                for _ in range(rng.choice([1, 1, 2]))
            ]: 6,
            lambda: [make_review(any_id(), rng.randint(1, 2), 3)]: 1,
            lambda: [make_order_line(any_id(), any_id())]: 1,
            lambda: make_rekey_request(
                any_id(), any_id() if rng.random() < 0.95 else None
            ): 8,
            lambda: {"op": "delete_book", "book_id": any_id()}: 2,
            lambda: {"op": "delete_review", "review_id": any_id()}: 3,
            lambda: {
                "op": "update_book",
                "book_id": any_id(),
                "stock_delta": 3,
                "price": Decimal(any_id()),
            }: 2,
        }
        return rng.choices(list(makers), list(makers.values()))[0]()

    return [step(10 * rng.randrange(ranges)) for _ in range(count)]


def test_generated_feeds(spark, small, output):
    assert_matches_serial_replay(
        spark, small, output, replay_change_script(spark, small, output)
    )


def test_statements_see_what_earlier_ones_left(spark, shop, output):
    steps = [
        ([make_review(10, 2, 1)], None),
        (make_rekey_request(1, 7), None),
        ([make_review(11, 1, 7)], "duplicate_review"),
        ([make_review(11, 1, 1)], "foreign_key"),
        (make_rekey_request(7, 8), None),
        ({"op": "delete_review", "review_id": 10}, None),
        ([make_review(10, 2, 8)], "duplicate_review"),
        ([make_book(1, "T1")], "unique"),
        ({"op": "delete_book", "book_id": 8}, None),
        ([make_book(1, "T1")], None),
        ([make_review(12, 1, 3)], "duplicate_review"),
        ([make_review(12, 1, 1)], None),
        ([make_order_line(1, 1), make_order_line(2, 99)], "foreign_key"),
        ([make_order_line(1, 1)], None),
        (make_rekey_request(1, 9), "blocked"),
        ({"op": "delete_book", "book_id": 3}, "default_book"),
        ({"op": "update_review", "review_id": 12, "rating": 5}, "immutable"),
    ]
    folder = create_small_shop(shop, [step for step, _ in steps])
    log = replay_change_script(spark, folder, output, statements_per_commit=len(steps))
    assert [reason for _, reason in collect_sorted_rows(log, "seq", "reason")] == [
        reason for _, reason in steps
    ]
    assert collect_sorted_rows(Database(spark, output)["books"], "id", "stock") == [
        (1, 18),
        (2, 10),
        (3, 10),
    ]
    assert_matches_serial_replay(spark, folder, output, log)


def test_the_default_book_is_needed_only_for_reviews_and_may_be_re_keyed(
    spark, shop, output
):
    steps = [
        ({"op": "delete_book", "book_id": 2}, None),
        ({"op": "delete_book", "book_id": 1}, "foreign_key"),
        ([make_review(10, 2, 4)], None),
        ({"op": "delete_book", "book_id": 4}, "foreign_key"),
        ({"op": "delete_review", "review_id": 10}, None),
        ({"op": "delete_book", "book_id": 4}, None),
        (make_rekey_request(5, 3), None),
        ({"op": "delete_book", "book_id": 1}, None),
        (make_rekey_request(3, 9), None),
        ([make_review(11, 1, 9)], "duplicate_review"),
        ([make_book(3, "New")], None),
        ({"op": "delete_book", "book_id": 9}, None),
        (make_rekey_request(3, 7), None),
        ([make_review(11, 1, 7)], "duplicate_review"),
        ({"op": "update_order", "order_id": 1, "status": "Shipped"}, None),
        ({"op": "update_order", "order_id": 1}, None),
    ]
    folder = create_small_shop(shop, [step for step, _ in steps], book_ids=(1, 2, 4, 5))
    log = replay_change_script(spark, folder, output, statements_per_commit=len(steps))
    db = Database(spark, output)
    assert [reason for _, reason in collect_sorted_rows(log, "seq", "reason")] == [
        reason for _, reason in steps
    ]
    assert collect_sorted_rows(db["reviews"], "id", "book_id") == [(1, 7), (2, 8)]
    assert collect_sorted_rows(db["book_orders"], "status") == [("Shipped",)]
    assert_matches_serial_replay(spark, folder, output, log)


def test_overlapping_resends_settle_at_once_and_alone(
    spark, shop, output, caplog, monkeypatch
):
    def editions(*ids):
        return [
            make_import_row("book_editions", "edition_id,book_id", f"{edition_id},1")
            for edition_id in ids
        ]

    def counting(facts, *arguments):
        looked_up.append(facts.lookups.count())
        return objections(facts, *arguments)

    looked_up, objections = [], verdicts._objections
    monkeypatch.setattr(verdicts, "_objections", counting)
    folder = create_small_shop(
        shop,
        [editions(n, n + 1) for n in range(200)]
        + [editions(n) for n in range(1000, 2000)],
    )
    with caplog.at_level(logging.INFO, verdicts.__name__):
        log = replay_change_script(spark, folder, output, statements_per_commit=1200)
    assert caplog.messages == [
        "pass 1 changed 100 verdicts",
        "pass 2 changed 0 verdicts",
    ]
    assert looked_up == [2600, 399]
    assert_matches_serial_replay(spark, folder, output, log)


def test_parts_are_judged_together_and_each_commit_is_a_serial_state(
    spark, tmp_path, output, monkeypatch
):
    def counting(script, *arguments):
        judged.append(script.statements.count())
        return gather_facts(script, *arguments)

    judged, gather_facts = [], job.gather_facts
    monkeypatch.setattr(job, "gather_facts", counting)
    monkeypatch.setattr(job, "STATEMENTS_PER_SPAN", 120)
    steps = generate_random_steps(seed=2, count=125, ranges=5)
    ends = (40, 80, 120, 125)
    folders = [
        create_small_shop(partial(write_shop, tmp_path / f"first-{end}"), steps[:end])
        for end in ends
    ]
    log = replay_change_script(spark, folders[-1], output, statements_per_commit=40)
    assert judged == [120, 5]
    for version, (end, folder) in enumerate(zip(ends, folders), start=1):
        assert_matches_serial_replay(
            spark, folder, output, log.filter(f"seq <= {end}"), version
        )


def test_tangled_script_resumes_after_a_stop(spark, shop, output, stop_at_commit):
    folder = create_small_shop(
        shop, generate_random_steps(seed=1, count=300, ranges=10)
    )
    stop_at_commit(1, after=True)
    with pytest.raises(Stopped):
        replay_change_script(spark, folder, output)
    assert Database(spark, output)["replay_log"].count() == 150
    assert_matches_serial_replay(
        spark, folder, output, replay_change_script(spark, folder, output)
    )
