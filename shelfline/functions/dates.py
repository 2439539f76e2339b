"""Date arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Passing a Python datetime to ``lit`` or calling functions such as ``date_trunc`` applies a time zone
conversion, and ``add_months`` drops the time of day. These expressions avoid both problems.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, timestamp_add, trunc


def timestamp_literal_sql(value: date | None) -> str:
    """Return SQL for a ``TIMESTAMP_NTZ`` literal. A date maps to midnight and ``None`` to the current time."""
    return (
        "localtimestamp()" if value is None else f"TIMESTAMP_NTZ '{value.isoformat()}'"
    )


def timestamp_literal(value: date | None) -> Column:
    """Return ``timestamp_literal_sql(value)`` as a column."""
    return expr(timestamp_literal_sql(value))


def days_before(as_of: datetime | None, days: int) -> Column:
    """Subtract ``days`` from ``as_of``, preserving the time of day."""
    return timestamp_add("DAY", lit(-days), timestamp_literal(as_of))


def months_before(as_of: datetime | None, months: int) -> Column:
    """Subtract ``months`` from ``as_of``, preserving the time of day and clamping the day to the month's end."""
    return timestamp_add("MONTH", lit(-months), timestamp_literal(as_of))


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(column), "month")
