"""Shared fixtures for the Spark session, data folders and crash simulation."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from shelfline import build_session
from shelfline.sources.files import Folder
from tests.support import Stopped, data_folder, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset and daylight saving time expose unintended time zone conversions.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def shop(tmp_path):
    """Return a factory that writes the given rows as a shop dataset, with other tables empty, and returns its folder."""
    return partial(write_shop, tmp_path / "shop")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects one crash at the n-th upcoming commit, just before or after it is published."""
    original_create_text = Folder.create_text

    def inject_crash(number: int = 1, after: bool = False) -> None:
        calls = []

        def failing_create_text(folder, name, text):
            calls.append(name)
            if len(calls) != number or after:
                original_create_text(folder, name, text)
            if len(calls) == number:
                raise Stopped("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_crash


@pytest.fixture
def passes_over(spark, monkeypatch):
    """Return a function that lists the optimized plans of recorded actions whose input paths contain the given text."""
    df_class, actions = type(spark.range(0)), []

    def spy_on(action):
        def wrapper(instance, *args, **kwargs):
            df = instance if isinstance(instance, df_class) else instance._df
            actions.append(
                (
                    " ".join(df.inputFiles()),
                    df._jdf.queryExecution().optimizedPlan().toString(),
                )
            )
            return action(instance, *args, **kwargs)

        return wrapper

    for cls, method_name in [
        (df_class, "count"),
        (df_class, "collect"),
        (df_class, "isEmpty"),
        (DataFrameWriter, "parquet"),
    ]:
        monkeypatch.setattr(cls, method_name, spy_on(getattr(cls, method_name)))
    return lambda path: [plan for files, plan in actions if path in files]
