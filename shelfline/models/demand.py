"""Forecast each genre's daily demand as its recent level multiplied by weekday and month factors.

The seasonal factors are fitted on shop-wide sales, where there is enough volume to estimate them. Medians
are used throughout: they are robust to outliers such as bulk orders, and they minimise absolute error.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofweek,
    element_at,
    explode,
    greatest,
    lit,
    median,
    month,
    sequence,
)

from shelfline.functions.dates import truncate_to_day, timestamp_literal
from shelfline.models.results import publish
from shelfline.plans.catalogue import select_books_by_id
from shelfline.plans.sales import join_lines_with_orders
from shelfline.sources.database import open_for_write
from shelfline.sources.scratch import ScratchSpace


def forecast_genre_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start: date = date(2025, 8, 1),
    days: int = 28,
    level_days: int = 182,
) -> DataFrame:
    """Forecast daily units ordered per genre for ``days`` days from ``start``, using earlier sales.

    Each genre's level is estimated from the last ``level_days`` days. The metrics compare the total absolute
    error with a seasonal naive baseline that repeats the last week.
    """
    db = open_for_write(spark, source, output)
    end = start + timedelta(days)
    with ScratchSpace(spark) as scratch:
        sales = scratch.table(
            join_lines_with_orders(db)
            .filter(col("order_date") < timestamp_literal(end))
            .join(select_books_by_id(db, "genre").dropna(), "book_id")
            .groupBy("genre", truncate_to_day("order_date").alias("sale_date"))
            .agg(F.sum("quantity").alias("units"))
        )
        history = sales.filter(col("sale_date") < start)
        seasonality = _fit_seasonality(
            history.groupBy("sale_date").agg(F.sum("units").alias("units"))
        )
        genres = history.groupBy("genre").agg(F.min("sale_date").alias("first_sale"))

        level_start = greatest("first_sale", lit(start - timedelta(level_days)))
        levels = (
            _fill_missing_days(genres, level_start, start, sales)
            .groupBy("genre")
            .agg(greatest(median(col("units") / seasonality), lit(0.0)).alias("level"))
        )
        forecast = _fill_missing_days(levels, lit(start), end, sales).select(
            "genre",
            "sale_date",
            col("units").alias("actual_units"),
            (col("level") * seasonality).alias("forecast_units"),
        )

        def evaluate(predictions: DataFrame) -> DataFrame:
            baseline_date = date_add(
                lit(start), datediff("sale_date", lit(start)) % 7 - 7
            )
            with_baseline = predictions.withColumn("sale_date", baseline_date).join(
                history, ["genre", "sale_date"], "left"
            )
            return with_baseline.selectExpr(
                "sum(abs(actual_units - forecast_units)) AS absolute_error",
                "sum(abs(actual_units - coalesce(units, 0))) AS baseline_absolute_error",
            )

        return publish(db, "demand_forecast", forecast, evaluate)


def _fill_missing_days(
    genres: DataFrame, first: Column, end: date, sales: DataFrame
) -> DataFrame:
    """Return one row per genre and day from ``first`` to ``end`` (exclusive), with 0 units on days without sales."""
    calendar = genres.withColumn(
        "sale_date", explode(sequence(first, lit(end - timedelta(1))))
    )
    return calendar.join(sales, ["genre", "sale_date"], "left").fillna(0, ["units"])


def _fit_seasonality(daily_sales: DataFrame) -> Column:
    """Return a positive seasonal factor for ``sale_date``: the product of its weekday and month factors."""
    seasonality = lit(1.0)
    for period, n_periods in ((dayofweek("sale_date"), 7), (month("sale_date"), 12)):
        medians = dict(
            daily_sales.filter("units > 0")
            .groupBy(period)
            .agg(median(col("units") / seasonality))
            .collect()
        )
        baseline = fmean(medians.values()) if medians else 1.0
        factors = [
            medians.get(index, baseline) / baseline for index in range(1, n_periods + 1)
        ]
        seasonality = seasonality * element_at(lit(factors), period)
    return seasonality
