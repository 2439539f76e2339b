"""Expressions that normalize text for matching. All other text comparisons are exact."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    translate,
    trim,
    when,
)


def sql_string(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_insensitive_key(column: str) -> Column:
    """Lowercase text and trim trailing spaces to emulate a case-insensitive collation."""
    return lower(rtrim(column))


def email_key(column: str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Returns null if it has no ``@``."""
    normalized = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    return when(col(column).contains("@"), normalized)


def phone_key(column: str) -> Column:
    """Strip non-digit characters from a phone number. Returns null if it has no digits."""
    return nullif(regexp_replace(column, "[^0-9]+", ""), lit(""))
