"""Tests for the CLI commands, run in-process."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest

from shelfline import Database
from shelfline.cli import main
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_task_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Books without a single review." in capsys.readouterr().out


def test_run_infers_parameter_types_from_defaults(spark, shop, output):
    folder = shop(
        shop_customers=[{}],
        book_orders=[{"order_date": datetime(2020, 1, day)} for day in (1, 9)],
    )
    main(
        [
            "run",
            "recent_orders",
            "--input",
            folder,
            "--set",
            "as_of=2020-01-10",
            "--set",
            "days=2",
            "--save",
            output,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output), "order_id") == [(2,)]
    with pytest.raises(SystemExit, match="it takes: as_of, days"):
        main(["run", "recent_orders", "--input", folder, "--set", "weeks=2"])


def test_sql_views_reflect_updates(shop, output, capsys):
    folder = shop(books=[{"stock": 50, "title": "Tides"}])
    main(
        [
            "run",
            "update_where",
            "--input",
            folder,
            "--output",
            output,
            "--set",
            'assignments={"stock": "stock - 45"}',
        ]
    )
    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT concat(title, ':', stock) FROM low_stock_books",
            "--input",
            output,
        ]
    )
    assert "Tides:5" in capsys.readouterr().out


def test_analyses_writes_one_folder_per_analysis(spark, shop, output):
    assert main(["analyses", "--input", shop(books=[{}]), "--output", output]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{output}/times_ordered")) == [
        ("title 1", 0)
    ]


def test_export_setup_load_and_audit(spark, shop, tmp_path, output):
    export_dir = str(tmp_path / "files")
    assert (
        main(["export", "--input", shop(shop_customers=[{}]), "--output", export_dir])
        == 0
    )
    assert main(["setup", "--input", export_dir, "--output", output]) == 0
    assert main(["audit", "--input", output]) == 0

    assert (
        main(
            [
                "load",
                "shop_customers",
                "--input",
                f"{export_dir}/shop_customers",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert main(["compact", "shop_customers", "--input", output]) == 0
    assert Database(spark, output)["shop_customers"].count() == 2
    assert main(["audit", "--input", output]) == 1


def test_command_preserves_log_level(shop, output, caplog):
    with caplog.at_level(logging.WARNING, "shelfline"):
        main(["run", "book_inventory", "--input", shop(), "--save", output])
        assert logging.getLogger("shelfline").level == logging.WARNING
