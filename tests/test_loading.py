"""Tests for lossless round trips through delimited files and idempotent loads.

The special-character strings and malformed lines are synthetic test data.
"""

from __future__ import annotations

import itertools
from datetime import datetime
from pathlib import Path

import pytest

from shelfline import Database
from shelfline.jobs.loading import (
    bulk_load,
    database_setup,
    export_tables,
    table_profile,
)
from shelfline.shop import PROMOTIONS, PUBLISHERS, STORED_TABLES
from shelfline.sources.database import Replace
from shelfline.sources.delimited import read_delimited, write_delimited
from tests.awkward import generate_edge_case_tables
from tests.support import Stopped, assert_same_rows, collect_sorted_rows


def test_round_trip_preserves_special_characters(spark, shop, tmp_path):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "\0", "#", "\ufeff", "😀"]
    values = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(characters, repeat=length)
        ),
    ]
    rows = [dict.fromkeys(PUBLISHERS.column_names, value) for value in values]
    df = Database(spark, shop(publishers=rows))["publishers"]
    write_delimited(df, str(tmp_path / "files"))
    assert_same_rows(
        read_delimited(spark, str(tmp_path / "files"), PUBLISHERS).toArrow(),
        df.toArrow(),
    )


def test_timestamp_round_trip_preserves_microseconds_and_ignores_time_zone(
    spark, shop, tmp_path
):
    timestamps = [
        None,
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2024, 9, 29, 2, 30, 0, 1),
    ]
    df = Database(
        spark,
        shop(
            book_promotions=[{"promotion_date": timestamp} for timestamp in timestamps]
        ),
    )["book_promotions"]
    write_delimited(df, str(tmp_path / "files"), sep=";")
    assert_same_rows(
        read_delimited(spark, str(tmp_path / "files"), PROMOTIONS, sep=";").toArrow(),
        df.toArrow(),
    )


def write_delivery_files(folder, filename, *lines):
    (folder / filename).write_text(
        "\n".join(["edition_id,book_id,published_year,edition_info", *lines])
    )
    return str(folder / filename)


def test_append_is_idempotent_until_table_is_replaced(spark, tmp_path, output):
    first_path = write_delivery_files(tmp_path, "first.csv", "1,1,2001,")
    second_path = write_delivery_files(tmp_path, "second.csv", '2,1,,""')
    for path, mode in [
        (first_path, "replace"),
        (second_path, "append"),
        (second_path, "append"),
    ] * 2:
        loaded_df = bulk_load(spark, path, output, "book_editions", mode)
    assert collect_sorted_rows(loaded_df) == [(1, 1, 2001, None), (2, 1, None, "")]


@pytest.mark.parametrize("line", ["1,1,soon,", "1,1,2001", "1,1,2001,a,b"])
def test_malformed_line_fails_entire_load(spark, tmp_path, output, line):
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        bulk_load(
            spark,
            write_delivery_files(tmp_path, "bad.csv", "2,1,2001,", line),
            output,
            "book_editions",
            "append",
        )
    assert "book_editions" not in Database(spark, output)


def test_setup_resumes_after_crash_and_replaces_existing_database(
    spark, shop, tmp_path, output, stop_at_commit
):
    source_db = Database(spark, shop(**generate_edge_case_tables(seed=2)))
    export_dir = str(tmp_path / "files")
    export_tables(spark, source_db, export_dir)
    Database(spark, output).commit({"leftover": Replace(spark.range(1))})

    stop_at_commit(2, after=True)
    with pytest.raises(Stopped):
        database_setup(spark, export_dir, output)
    assert "leftover" in Database(spark, output) and "books" not in Database(
        spark, output
    )

    profile_df = database_setup(spark, export_dir, output)
    assert collect_sorted_rows(
        database_setup(spark, export_dir, output)
    ) == collect_sorted_rows(profile_df)
    assert len(list(Path(output).glob("builds/*/tables/books/*"))) == 1

    output_db = Database(spark, output)
    assert "leftover" not in output_db
    for spec in STORED_TABLES:
        assert_same_rows(
            output_db[spec.name].select(spec.column_names).toArrow(),
            source_db[spec.name].toArrow(),
        )
    expected_ids = range(1, source_db["book_promotions"].count() + 1)
    assert collect_sorted_rows(output_db["book_promotions"], "promotion_id") == [
        (promotion_id,) for promotion_id in expected_ids
    ]
    assert not output_db["audit_offenders"].isEmpty()
    assert spark.table("book_inventory").count() == source_db["books"].count()


def test_setup_avoids_extra_count_scans_and_profile_joins(
    spark, shop, tmp_path, passes_over
):
    export_dir = str(tmp_path / "files")
    output = str(tmp_path / "built")
    export_tables(spark, shop(order_details=[{}, {}]), export_dir)
    assert collect_sorted_rows(
        database_setup(spark, export_dir, output).filter("n_rows > 0")
    ) == [("order_details", 2, 5, 0, 2)]
    # Two scans for the audit (invalid keys, then their rows) and one for the profile.
    plans = passes_over("/tables/order_details/")
    assert len(plans) == 3 and "Join" not in plans[-1]


def test_setup_profile_matches_join_based_profile_for_null_keys_and_duplicates(
    spark, shop, tmp_path, output
):
    folder = shop(
        shop_customers=[{}],
        book_orders=[{"id": 1}, {"id": 1}, {"id": None, "customer_id": None}],
        order_details=[{}, {"order_id": 9}],
        book_promotions=[
            {},
            {"customer_id": 1},
            {"publisher_name": ""},
            *[{"book_id": 9, "customer_id": 9}] * 2,
        ],
    )
    export_tables(spark, folder, str(tmp_path / "files"))
    profile_df = database_setup(spark, str(tmp_path / "files"), output)
    assert ("book_promotions", 5, 5, 14, 3) in collect_sorted_rows(profile_df)
    assert_same_rows(profile_df.toArrow(), table_profile(spark, output).toArrow())
    assert Database(spark, output)["audit_offenders"].columns == [
        "table_name",
        "rule_name",
        "column_names",
        "row",
    ]
