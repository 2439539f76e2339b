"""Exact mean aggregates and ``ANY`` / ``ALL`` subquery comparisons.

The shop's means are truncated toward zero. Spark's ``avg`` returns a double or a rounded decimal,
which can change the result of a comparison against the mean.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullifzero, struct


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating toward zero. Returns null when the divisor is 0."""
    return call_function("div", dividend, nullifzero(divisor))


def integer_mean(column: str) -> Column:
    """Aggregate an int column to its mean, truncated to an integer. For example, 4, 5, 5, 5 gives 4."""
    return _integer_divide(F.sum(column), F.count(column)).cast("int")


def truncated_mean(column: str) -> Column:
    """Aggregate a column to its mean, truncated to ``decimal(38,6)``. For example, 1, 2, 2 gives 1.666666.

    The integer and fractional parts are computed separately to avoid bigint overflow.
    """
    total, count = F.sum(column), F.count(column)
    millionths = _integer_divide((total % count) * 1_000_000, count)
    return (_integer_divide(total, count) + millionths * lit(Decimal("0.000001"))).cast(
        "decimal(38,6)"
    )


def greater_than_any(value: Column, subquery: DataFrame) -> Column:
    """Build the predicate ``value > ANY (subquery)`` for a single-column subquery. If it is empty, no rows match."""
    (column,) = subquery.columns
    return value > subquery.agg(F.min(column)).scalar()


def less_than_all(value: Column, subquery: DataFrame) -> Column:
    """Build the predicate ``value < ALL (subquery)``. All rows match if it is empty, and none if it has a null."""
    (column,) = subquery.columns
    stats = subquery.agg(
        struct(
            F.count("*").alias("rows"),
            F.count(column).alias("known"),
            F.min(column).alias("lowest"),
        )
    ).scalar()
    return (stats["rows"] == 0) | (
        (stats["known"] == stats["rows"]) & (value < stats["lowest"])
    )
