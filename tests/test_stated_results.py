"""Test that every report and job matches its expected SQL, as evaluated by DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.cli import TASKS
from shelfline.expected import expected_sql
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_expected_sql, data_folder, write_shop

TASKS_WITH_EXPECTED_SQL = [name for name, task in TASKS.items() if expected_sql(task)]


@pytest.fixture(scope="module", params=["generated", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "generated":
        return data_folder("sf0.01")
    return write_shop(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield futures for the selected tasks, run concurrently because each leaves most cores idle on small tables."""
    selected_tasks = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(TASKS[name], spark, folder)
            for name in TASKS_WITH_EXPECTED_SQL
            if name in selected_tasks
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", TASKS_WITH_EXPECTED_SQL)
def test_result_matches_expected_sql(results, folder, name):
    assert_matches_expected_sql(results[name].result(), TASKS[name], folder)
