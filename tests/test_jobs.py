"""Tests for job outputs, crash recovery and idempotent reruns."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from shelfline import Database
from shelfline.jobs import (
    analyses,
    cascades,
    daily_sales,
    intake,
    merges,
    migrations,
    statements,
)
from shelfline.plans import catalogue, sales
from shelfline.quality import incoming, stored
from shelfline.shop import STORED_TABLES
from shelfline.sources.database import Replace
from tests.support import (
    NOON,
    Stopped,
    assert_matches_expected_sql,
    assert_same_rows,
    make_import_row,
    collect_sorted_rows,
    write_rows,
)


def write_input_file(folder, table, rows, name="second"):
    write_rows(Path(folder) / f"{table}.parquet" / f"{name}.parquet", table, rows)


def make_order_line(line_id, order_id, quantity, **kwargs):
    return make_import_row(
        "order_details", None, f"{line_id},{order_id},1,{quantity},10", **kwargs
    )


def test_every_import_row_is_loaded_or_quarantined_once(spark, small, output):
    migrations.backfill_primary_key(spark, small, output)
    log = collect_sorted_rows(intake.import_with_quarantine(spark, small, output))
    assert (
        collect_sorted_rows(intake.import_with_quarantine(spark, small, output)) == log
    )

    source_db = Database(spark, small)
    output_db = Database(spark, output)
    for spec in STORED_TABLES:
        loaded_count = sum(
            table == spec.name and outcome == "loaded" for _, table, outcome in log
        )
        assert (
            output_db[spec.name].count() == source_db[spec.name].count() + loaded_count
        )
    quarantine_df = output_db["import_quarantine"]
    assert collect_sorted_rows(quarantine_df, "row_id", "table_name", "outcome") == [
        row for row in log if row[2] != "loaded"
    ]
    assert (
        quarantine_df.select(source_db["import_rows"].columns)
        .subtract(source_db["import_rows"])
        .isEmpty()
    )
    keys = collect_sorted_rows(output_db["book_promotions"], "promotion_id")
    assert len(keys) > source_db["book_promotions"].count() and keys == [
        (n + 1,) for n in range(len(keys))
    ]


@pytest.mark.parametrize("after", [False, True])
def test_orders_decrement_stock_once_across_crash_and_incremental_load(
    spark, shop, stop_at_commit, after
):
    import_rows = [
        make_order_line(1, 5, 2),
        make_import_row("book_orders", None, "5,1,2025-8-1,10,"),
        make_order_line(2, 6, 50),
    ]
    folder = shop(books=[{"stock": 10}], shop_customers=[{}], import_rows=import_rows)
    stop_at_commit(after=after)
    with pytest.raises(Stopped):
        intake.apply_orders_to_stock(spark, folder, folder)
    crashed_db = Database(spark, folder)
    state = (
        crashed_db["books"].first().stock,
        crashed_db["book_orders"].count(),
        crashed_db["order_details"].count(),
    )
    assert state == ((8, 1, 1) if after else (10, 0, 0))

    write_input_file(
        folder, "import_rows", [import_rows[0], make_order_line(3, 5, 9, row_id=4)]
    )
    assert collect_sorted_rows(
        intake.apply_orders_to_stock(spark, folder, folder), "new_stock", "oversold"
    ) == [(-1, True)]
    db = Database(spark, folder)
    assert collect_sorted_rows(db["order_details"], "id") == [(1,), (3,)]
    assert collect_sorted_rows(db["order_intake_quarantine"], "row_id", "outcome") == [
        (3, "foreign_key")
    ]


def test_invalid_row_quarantines_entire_batch(spark, shop, output):
    columns = "id,title,author,price,isbn,publisher"
    import_rows = [
        make_import_row("books", columns, "1,A,X,5,1,P", batch_id=1),
        make_import_row("books", columns, "2,B,X,5,2,Unknown", batch_id=1),
        make_import_row("books", columns, "3,C,X,5.005,3,P", batch_id=2),
        make_import_row("books", None, "4,D,X,,5,,4,P", batch_id=2),
    ]
    books_df = intake.insert_rows(
        spark, shop(publishers=[{"name": "P"}], import_rows=import_rows), output
    )
    assert collect_sorted_rows(books_df, "id", "stock", "batch_id") == [
        (3, 20, 2),
        (4, None, 2),
    ]
    db = Database(spark, output)
    assert collect_sorted_rows(db["book_intake_quarantine"], "row_id", "outcome") == [
        (1, "batch_refused"),
        (2, "foreign_key"),
    ]
    assert "batch_id" not in db["books"].columns


def test_rejected_batches_and_keys_stay_rejected_in_incremental_load(
    spark, shop, output
):
    columns = "id,title,author,price,isbn,publisher"
    lines = [
        "1,A,X,5,1,Unknown",
        "2,B,X,5,2,P",
        "3,A,X,5,3,P",
        "1,D,X,5,4,P",
        "5,E,X,5,5,P",
    ]
    import_rows = [
        make_import_row("books", columns, line, row_id=n, batch_id=max(n, 2))
        for n, line in enumerate(lines, start=1)
    ]
    folder = shop(publishers=[{"name": "P"}], import_rows=import_rows[:1])
    intake.insert_rows(spark, folder, output)
    write_input_file(folder, "import_rows", import_rows[1:])
    assert_matches_expected_sql(
        intake.insert_rows(spark, folder, output), intake.insert_rows, folder
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            Database(spark, output)["book_intake_log"], "row_id", "outcome"
        )
    ]
    assert outcomes == [
        "foreign_key",
        "batch_refused",
        "unique",
        "primary_key",
        "loaded",
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [(intake.review_intake, "reviews"), (intake.payment_intake, "payments")],
)
def test_intake_appends_accepted_rows_and_quarantines_the_rest(
    spark, small, output, job, table
):
    log_df = job(spark, small, output)
    original_df = Database(spark, small)[table]
    db = Database(spark, output)
    accepted_df = log_df.filter("outcome = 'accepted'")
    assert not accepted_df.isEmpty()
    assert_same_rows(
        db[table].toArrow(),
        original_df.union(accepted_df.select(original_df.columns)).toArrow(),
    )
    quarantine_df = db[f"{job.__name__}_quarantine"]
    assert collect_sorted_rows(
        quarantine_df, "row_id", "outcome"
    ) == collect_sorted_rows(log_df.subtract(accepted_df), "row_id", "outcome")


def test_default_points_apply_only_to_new_profiles(spark, shop, output):
    import_rows = [
        make_import_row("customer_profiles", "customer_id,loyalty_points", line)
        for line in ("1,", "2,", "3,0", "9,")
    ]
    folder = shop(
        shop_customers=[{}, {}, {}], customer_profiles=[{}], import_rows=import_rows
    )
    intake.customer_onboarding(spark, folder, output, default_points=50)
    profiles_df = Database(spark, output)["customer_profiles"]
    assert collect_sorted_rows(profiles_df, "customer_id", "loyalty_points") == [
        (1, None),
        (2, 50),
        (3, 0),
    ]


def test_customer_upsert_rerun_changes_only_outcome_column(spark, small, output):
    first_df, second_df = (
        merges.upsert_customers(spark, small, output) for _ in range(2)
    )
    assert collect_sorted_rows(first_df.drop("outcome")) == collect_sorted_rows(
        second_df.drop("outcome")
    )
    assert collect_sorted_rows(second_df.select("outcome").distinct()) == [
        ("kept",),
        ("updated",),
    ]


def test_stock_delta_is_applied_exactly_once(spark, shop, output):
    requests = [
        {"op": "update_book", "book_id": book_id, "stock_delta": 5}
        for book_id in (1, 9, None)
    ]
    folder = shop(books=[{"stock": 1}], change_requests=requests)
    merges.apply_book_updates(spark, folder, output)
    write_input_file(
        folder,
        "change_requests",
        [*requests, {"op": "update_book", "book_id": 1, "stock_delta": -2}],
    )
    assert collect_sorted_rows(
        merges.apply_book_updates(spark, folder, output), "stock", "n_requests"
    ) == [(4, 2)]
    assert collect_sorted_rows(
        Database(spark, output)["unmatched_book_updates"], "change_id"
    ) == [(2,), (3,)]


def test_out_of_order_incremental_book_updates_match_single_load(spark, shop, output):
    rng = random.Random(1)
    requests = [
        {
            "change_id": n,
            "changed_at": NOON + timedelta(rng.randrange(9)),
            "op": "update_book",
            "book_id": n % 7,
        }
        | {
            "price": rng.choice([None, Decimal(n)]),
            "stock_delta": rng.choice([None, n]),
        }
        for n in range(60)
    ]
    rng.shuffle(requests)
    folder = shop(books=[{"stock": 1}] * 5)
    for start in (0, 20, 40):
        write_input_file(
            folder, "change_requests", requests[start : start + 25], name=start
        )
        result_df = merges.apply_book_updates(spark, folder, output)
    assert_matches_expected_sql(result_df, merges.apply_book_updates, folder)
    assert dict(catalogue.book_inventory(spark, output).dtypes)["stock"] == "int"


def test_stock_type_is_widened_only_while_values_overflow_int(spark, shop, output):
    folder = shop(
        books=[{"stock": 2**31 - 1}],
        change_requests=[{"op": "update_book", "book_id": 1, "stock_delta": 1}],
    )
    merges.apply_book_updates(spark, folder, output)
    assert collect_sorted_rows(Database(spark, output)["books"], "stock") == [(2**31,)]
    write_input_file(
        folder,
        "change_requests",
        [{"change_id": 2, "op": "update_book", "book_id": 1, "stock_delta": -5}],
    )
    merges.apply_book_updates(spark, folder, output)
    assert dict(Database(spark, output)["books"].dtypes)["stock"] == "int"


def test_daily_sales_include_lines_of_late_arriving_orders(spark, shop, output):
    orphan_lines = {
        "order_details": [{"order_id": 5, "subtotal": 100}],
        "import_rows": [make_order_line(2, 5, 1)],
    }
    folder = shop(books=[{}], shop_customers=[{}], **orphan_lines)
    assert daily_sales.refresh_daily_sales(spark, folder, output).isEmpty()
    order = make_import_row("book_orders", None, "5,1,2025-8-1,10,", row_id=2)
    write_input_file(folder, "import_rows", [order, make_order_line(3, 5, 1, row_id=3)])
    intake.apply_orders_to_stock(spark, folder, output)
    assert collect_sorted_rows(
        daily_sales.refresh_daily_sales(spark, folder, output)
    ) == [(date(2025, 8, 1), 1, 120, True)]
    assert collect_sorted_rows(sales.daily_sales_summary(spark, output)) == [
        (date(2025, 8, 1), 1, 120)
    ]
    write_input_file(folder, "order_details", [{"id": 9, "order_id": 5, "subtotal": 3}])
    assert collect_sorted_rows(
        daily_sales.refresh_daily_sales(spark, folder, output), "total_sales"
    ) == [(123,)]


@pytest.mark.parametrize(
    "job",
    [
        cascades.purge_out_of_stock_books,
        cascades.on_delete_set_default,
        cascades.on_update_cascade,
        cascades.reject_updates,
        intake.apply_orders_to_stock,
        merges.apply_book_updates,
        daily_sales.refresh_daily_sales,
    ],
    ids=lambda job: job.__name__,
)
def test_noop_rerun_returns_same_result_without_new_version(spark, shop, output, job):
    requests = [
        {"op": op, "book_id": 2, "new_book_id": 9, "stock_delta": 1}
        for op in ("delete_book", "rekey_book")
    ]
    requests += [
        {"op": "update_book", "book_id": 1, "stock_delta": 1},
        {"op": "delete_review", "review_id": 1},
    ]
    tables = {
        "books": [{"stock": n} for n in (5, 0, 5)],
        "reviews": [{"book_id": 2}],
        "book_orders": [{}],
    }
    folder = shop(
        **tables, change_requests=requests, import_rows=[make_order_line(1, 1, 2)]
    )
    job(spark, folder, output)
    version = Database(spark, output).version
    assert_matches_expected_sql(job(spark, folder, output), job, folder)
    assert Database(spark, output).version == version


def test_daily_sales_do_not_double_count_lines_loaded_by_another_job(
    spark, shop, output
):
    folder = shop(
        books=[{}],
        book_orders=[{}, {}],
        order_details=[{"subtotal": 7}],
        import_rows=[make_order_line(2, 1, 1)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            daily_sales.refresh_daily_sales(spark, folder, output)
        ) == [(date(2025, 8, 15), 1, 17, True)]
    write_input_file(folder, "import_rows", [make_order_line(3, 2, 1, row_id=2)])
    intake.apply_orders_to_stock(spark, folder, output)
    assert collect_sorted_rows(
        daily_sales.refresh_daily_sales(spark, folder, output)
    ) == [(date(2025, 8, 15), 2, 27, True)]


@pytest.mark.parametrize(
    ("book_ids", "left", "reviewed"),
    [((1, 2, 3, 4), [2, 3], 3), ((1, 2, 4), [1, 2], 1)],
)
def test_purge_reassigns_reviews_only_if_default_book_exists(
    spark, shop, output, book_ids, left, reviewed
):
    folder = shop(
        books=[{"id": n, "stock": 0} for n in book_ids],
        reviews=[{"book_id": 1}],
        payments=[{"book_id": 2}],
    )
    result_df = cascades.purge_out_of_stock_books(spark, folder, output)
    assert_matches_expected_sql(result_df, cascades.purge_out_of_stock_books, folder)
    db = Database(spark, output)
    assert collect_sorted_rows(db["books"], "id") == [(n,) for n in left]
    assert collect_sorted_rows(db["reviews"], "book_id") == [(reviewed,)]


def test_rejected_deletes_and_key_updates_are_quarantined_with_reasons(
    spark, shop, output
):
    key_updates = [(1, 10), (10, 11), (2, 12), (4, 3), (5, 13), (6, 13)]
    requests = [
        {"op": "rekey_book", "book_id": old_id, "new_book_id": new_id}
        for old_id, new_id in key_updates
    ]
    requests += [
        {"op": "delete_book", "book_id": book_id} for book_id in (None, 2, 3, 7)
    ]
    folder = shop(
        books=[{}] * 7,
        reviews=[{"book_id": 1}],
        book_editions=[{"book_id": 2}],
        change_requests=requests,
    )
    for _ in range(2):
        cascades.on_update_cascade(spark, folder, output)
    cascades.on_delete_set_default(spark, folder, output)

    db = Database(spark, output)
    assert collect_sorted_rows(db["books"], "id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (10,),
    ]
    assert collect_sorted_rows(db["reviews"], "book_id") == [(10,)]
    rejected_key_updates = [
        (2, "blocked"),
        (4, "id_taken"),
        (5, "id_contested"),
        (6, "id_contested"),
    ]
    assert (
        collect_sorted_rows(db["refused_book_moves"], "id", "refusal")
        == rejected_key_updates
    )
    rejected_deletes = [(None, "no_match"), (2, "blocked"), (3, "default_book")]
    assert (
        collect_sorted_rows(db["refused_book_deletes"], "book_id", "refusal")
        == rejected_deletes
    )
    assert stored.edited_reviews(spark, output).isEmpty()


def test_reviews_allow_deletes_but_reject_updates(spark, shop, output):
    requests = [
        {"op": "update_review", "review_id": 1, "rating": 9},
        {"op": "delete_review", "review_id": 2},
    ]
    cascades.reject_updates(
        spark, shop(reviews=[{"rating": 5}, {}], change_requests=requests), output
    )
    db = Database(spark, output)
    assert collect_sorted_rows(db["reviews"], "id", "rating") == [(1, 5)]
    assert collect_sorted_rows(
        db["rejected_review_updates"], "review_id", "rating"
    ) == [(1, 9)]

    db.commit({"reviews": Replace(db["reviews"].replace(5, 9, "rating"))})
    assert collect_sorted_rows(
        stored.edited_reviews(spark, output), "id", "rating"
    ) == [(1, 9)]


def test_backfill_assigns_keys_to_null_and_duplicate_rows_and_recovers_from_crash(
    spark, shop, stop_at_commit
):
    folder = shop(book_promotions=[{"book_id": 1}, {"book_id": 1}, {}])
    write_input_file(folder, "book_promotions", [{}, {"publisher_name": "P"}])
    original_rows = collect_sorted_rows(Database(spark, folder)["book_promotions"])
    stop_at_commit()
    with pytest.raises(Stopped):
        migrations.backfill_primary_key(spark, folder, folder)
    assert (
        collect_sorted_rows(Database(spark, folder)["book_promotions"]) == original_rows
    )

    backfilled_df = migrations.backfill_primary_key(spark, folder, folder)
    assert collect_sorted_rows(backfilled_df, "promotion_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(backfilled_df.drop("promotion_id")) == original_rows
    assert collect_sorted_rows(
        migrations.backfill_primary_key(spark, folder, folder)
    ) == collect_sorted_rows(backfilled_df)


def test_migration_splits_reviews_without_modifying_rows(spark, small, output):
    outcomes = collect_sorted_rows(migrations.migrate_reviews(spark, small, output))
    assert (
        collect_sorted_rows(migrations.migrate_reviews(spark, small, output))
        == outcomes
    )
    db = Database(spark, output)
    assert collect_sorted_rows(db["reviews"], "id") == [
        row[:1] for row in outcomes if row[3] == "migrated"
    ]
    all_reviews_df = db["reviews"].union(db["unmigrated_reviews"].drop("outcome"))
    assert_same_rows(
        all_reviews_df.toArrow(), Database(spark, small)["reviews"].toArrow()
    )


def test_validation_reports_every_violation_per_row(spark, shop, output):
    import_rows = [
        make_import_row("reviews", "id,customer_id,book_id,rating", line)
        for line in ("1,1,9,5", "2,,1,200", "x,1,1,1")
    ]
    incoming.validate_batch(
        spark,
        shop(books=[{}], shop_customers=[{}], reviews=[{}], import_rows=import_rows),
        output,
    )
    assert collect_sorted_rows(
        Database(spark, output)["batch_violations"],
        "row_id",
        "rule_name",
        "column_names",
    ) == [
        (1, "foreign_key", "book_id"),
        (1, "primary_key", "id"),
        (2, "check", "rating"),
        (2, "not_null", "customer_id"),
        (3, "mistyped", "id"),
    ]


def test_audit_detects_primary_key_and_not_null_violations(spark, shop, output):
    folder = shop(shop_customers=[{"id": 1}, {"id": 1, "address": None}, {"id": 2}])
    report_df = stored.integrity_audit(spark, folder, output)
    assert not stored.is_clean(report_df)
    assert collect_sorted_rows(
        report_df.filter("n_rows > 0"), "rule_name", "n_rows"
    ) == [("not_null", 1), ("primary_key", 2)]
    violation = (
        Database(spark, output)["audit_offenders"]
        .filter("rule_name = 'not_null'")
        .first()
    )
    assert json.loads(violation["row"]).items() >= {"id": 1, "address": None}.items()


def test_sequential_jobs_do_not_increase_constraint_violations(spark, small, output):
    def count_violations(folder):
        report_df = stored.integrity_audit(spark, folder).filter(
            "rule_name <> 'duplicate_review'"
        )
        return {row[:3]: row[3] for row in collect_sorted_rows(report_df)}

    jobs = [
        intake.customer_onboarding,
        intake.apply_orders_to_stock,
        intake.insert_rows,
        intake.review_intake,
        cascades.on_update_cascade,
        merges.apply_book_updates,
        cascades.purge_out_of_stock_books,
    ]
    for job in jobs:
        job(spark, small, output)
    # Reassigning reviews to the default book may leave a customer with duplicate reviews of it, which is allowed.
    counts_before = count_violations(small)
    counts_after = count_violations(output)
    assert Database(spark, output).version == len(jobs)
    assert all(counts_after[rule] <= counts_before[rule] for rule in counts_before)


def test_analyses_resume_partial_run_and_reject_changed_input(
    spark, shop, output, monkeypatch
):
    folder = shop(books=[{"genre": "Dystopian"}], shop_customers=[{}])
    with monkeypatch.context() as patch:
        patch.setattr(analyses, "ANALYSES", analyses.ANALYSES[:3])
        analyses.run_analytical_queries(spark, folder, output)
    partial_run_files = set(Path(output).glob("*/*.parquet"))

    assert_matches_expected_sql(
        analyses.run_analytical_queries(spark, folder, output),
        analyses.run_analytical_queries,
        folder,
    )
    assert partial_run_files < set(Path(output).glob("*/*.parquet"))
    assert spark.read.parquet(f"{output}/repeat_customers").columns == [
        "id",
        "name",
        "num_orders",
    ]
    write_input_file(folder, "books", [{"id": 2}])
    with pytest.raises(FileExistsError, match="other data"):
        analyses.run_analytical_queries(spark, folder, output)


def test_delete_skips_rows_with_restricting_foreign_keys_or_null_stock(
    spark, shop, output
):
    books = [{"stock": stock} for stock in (0, 0, 5, None)]
    folder = shop(
        books=books,
        reviews=[{"book_id": 1}],
        payments=[{"book_id": 2}],
        book_editions=[{"book_id": 2}],
    )
    assert collect_sorted_rows(statements.preview_delete(spark, folder), "id") == [
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(
        statements.delete_where(spark, folder, output), "id"
    ) == [(2,), (3,), (4,)]
    db = Database(spark, output)
    assert collect_sorted_rows(db["reviews"], "book_id") == [(3,)]
    assert collect_sorted_rows(db["refused_books_deletes"], "id", "column_names") == [
        (2, "book_editions"),
        (2, "payments"),
    ]


def test_default_loyalty_points_fill_only_nulls(spark, shop):
    folder = shop(
        customer_profiles=[{"loyalty_points": points} for points in (None, 0, 7)]
    )
    assert collect_sorted_rows(
        statements.default_loyalty_points(spark, folder, points=50), "loyalty_points"
    ) == [(0,), (7,), (50,)]


def test_update_from_join_sets_listed_columns_only_for_unique_matches(spark, shop):
    lines = ["1,1,", "2,1,2001", "2,1,2002", "3,1,soon", "9,1,2003"]
    import_rows = [
        make_import_row("book_editions", "edition_id,book_id,published_year", line)
        for line in lines
    ]
    folder = shop(
        book_editions=[{"published_year": 1990, "edition_info": "old"}] * 3,
        import_rows=import_rows,
    )
    assert collect_sorted_rows(merges.update_from_join(spark, folder)) == [
        (1, 1, None, "old", "updated"),
        (2, 1, 1990, "old", "ambiguous"),
        (3, 1, 1990, "old", "unmatched"),
    ]


def test_book_migration_rounds_prices_and_keeps_first_row_per_unique_key(spark, shop):
    books = [
        ("x" * 46, "1", "1.49"),
        ("A", "1", "18.50"),
        ("A", "2", "3"),
        ("B", None, "4"),
        ("C", None, "5"),
    ]
    folder = shop(
        books=[
            {"title": title, "isbn": isbn, "price": Decimal(price)}
            for title, isbn, price in books
        ]
    )
    outcomes = collect_sorted_rows(
        migrations.migrate_books(spark, folder), "id", "price", "outcome"
    )
    assert outcomes == [
        (1, 1, "length"),
        (2, 19, "migrated"),
        (3, 3, "unique"),
        (4, 4, "migrated"),
        (5, 5, "unique"),
    ]


def test_account_dates_are_parsed_year_first_or_day_first(spark, shop):
    raw_dates = ["2023-2-1", " 01/02/2023 ", "30/02/2023", "last spring"]
    folder = shop(
        shop_customers=[{"account_creation_date": raw_date} for raw_date in raw_dates]
    )
    migrated_df = migrations.migrate_account_dates(spark, folder)
    assert [parsed_date for _, _, parsed_date in collect_sorted_rows(migrated_df)] == [
        date(2023, 2, 1),
        date(2023, 2, 1),
        None,
        None,
    ]
