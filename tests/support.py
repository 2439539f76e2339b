"""Helpers for building small shop datasets and comparing results with DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfline.expected import expected_sql
from shelfline.shop import TABLES

NOON = datetime(2025, 8, 15, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(18,0)": pa.decimal128(18, 0),
}
_DEFAULT_VALUES = {
    "bigint": 1,
    "int": 1,
    "timestamp_ntz": NOON,
    "decimal(6,2)": Decimal(10),
    "decimal(18,0)": Decimal(10),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def data_folder(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    folder = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not folder.exists():
        pytest.skip("the optional tables with odd rows aren't installed")
    return str(folder)


def write_rows(path: Path, table: str, rows: Iterable[Mapping[str, object]]) -> None:
    """Write a table's rows to Parquet. Omitted required columns get default values; ids start at 1."""
    spec, filled_rows = TABLES[table], []
    for row_number, row in enumerate(rows, start=1):
        assert row.keys() <= set(spec.column_names)
        defaults = {
            c.name: _DEFAULT_VALUES.get(c.type, f"{c.name} {row_number}")
            for c in spec.columns
            if c.required
        }
        if spec.columns[0].required and spec.columns[0].type == "bigint":
            defaults[spec.columns[0].name] = row_number
        filled_rows.append(defaults | dict(row))
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(column.name, _ARROW_TYPES[column.type]) for column in spec.columns]
    )
    pq.write_table(pa.Table.from_pylist(filled_rows, schema), path)


def write_shop(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write all twelve tables, leaving unspecified ones empty, and return the folder path."""
    assert tables.keys() <= TABLES.keys()
    for name in TABLES:
        write_rows(
            folder / f"{name}.parquet" / "first.parquet", name, tables.get(name, [])
        )
    return str(folder)


def make_import_row(
    table: str, columns: str | None, text: str | None, **extra_fields: object
) -> dict[str, object]:
    """Build a row of the import feed."""
    return {
        "table_name": table,
        "column_list": columns,
        "csv_text": text,
        **extra_fields,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in an unversioned folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_expected_sql(
    result_df: DataFrame, function: Callable, folder: str
) -> None:
    """Assert that ``result_df`` matches the output of the reference SQL for ``function`` run on ``folder``."""
    assert_same_rows(result_df.toArrow(), run_sql(folder, expected_sql(function)))


def _to_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.12g}"
    return repr(value) if isinstance(value, list) else value
