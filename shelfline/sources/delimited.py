"""Lossless reading and writing of delimited files with headers.

An unquoted empty field is null and ``""`` is an empty string. Quotes are escaped by doubling and
backslashes are literal. Fields may contain line breaks, so Spark reads each file in a single task:
split a large table across many files, as ``write_delimited`` does.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shelfline.schema import TableSpec
from shelfline.sources.files import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 2_000_000
# Spark ignores files whose names start with an underscore.
DEFINITION_FILE = "_definition.json"


def write_delimited(df: DataFrame, path: str, **options: object) -> None:
    """Write ``df`` to a new folder. ``options`` are Spark CSV options, such as ``sep``."""
    defaults = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**(_CSV_OPTIONS | defaults | options)).csv(path)


def write_definition(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Write a table's schema and constraints to a JSON file alongside its data files."""
    Folder(spark, path).create_text(DEFINITION_FILE, json.dumps(asdict(spec), indent=1))


def read_definition(spark: SparkSession, path: str) -> TableSpec | None:
    """Return the table definition stored at ``path``, or ``None`` if there is none."""
    folder = Folder(spark, path)
    if not folder.exists(DEFINITION_FILE):
        return None
    return TableSpec.from_dict(json.loads(folder.read_text(DEFINITION_FILE)))


def read_delimited(
    spark: SparkSession, path: str, spec: TableSpec, **options: object
) -> DataFrame:
    """Read files with the table's declared schema, failing on a header mismatch or an invalid value.

    ``options`` are Spark CSV options, such as ``sep`` or ``lineSep="\\r\\n"``.
    """
    defaults = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        # Spark reads any field equal to nullValue as null. The default also matches quoted empty strings.
        "nullValue": uuid.uuid4().hex,
        # By default the reader treats NUL inside quotes as an escape character and drops it.
        "charToEscapeQuoteEscaping": '"',
    }
    return (
        spark.read.schema(spec.ddl)
        .options(**(_CSV_OPTIONS | defaults | options))
        .csv(path)
    )
