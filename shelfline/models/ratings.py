"""Predict a rating as the global mean plus a book bias and a customer bias.

Most customers review two or three books, too few for latent factors but enough to estimate a bias.
The biases are a ridge regression solved by alternating least squares: book and customer biases are
fitted in turn, each to the residuals of the other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    zeroifnull,
)

from shelfline.models.results import publish
from shelfline.shop import DEFAULT_RATING, HIGHEST_RATING, LOWEST_RATING, RATING_CHECK
from shelfline.sources.database import open_for_write
from shelfline.sources.scratch import ScratchSpace


def predict_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2025, 3, 1),
    shrinkage: float = 2.0,
    passes: int = 2,
) -> DataFrame:
    """Train on valid reviews that are undated or before ``cutoff``, and predict the ratings of later ones.

    ``shrinkage`` is the pseudo-count of average reviews added to each book and customer. Unseen books and
    customers have zero bias. The metrics compare the RMSE with a baseline that always predicts the mean.
    """
    db = open_for_write(spark, source, output)
    reviews = db["reviews"].filter(RATING_CHECK.condition)
    is_holdout = coalesce(col("review_date") >= cutoff, lit(False))
    training_df = reviews.filter(~is_holdout)
    global_mean = training_df.agg(coalesce(avg("rating"), lit(DEFAULT_RATING))).first()[
        0
    ]
    residuals = training_df.select(
        "customer_id", "book_id", (col("rating") - global_mean).alias("residual")
    )

    def evaluate(predictions: DataFrame) -> DataFrame:
        errors = {
            "rmse": col("rating") - col("predicted_rating"),
            "baseline_rmse": col("rating") - global_mean,
        }
        rmse_columns = [
            sqrt(avg(error * error)).alias(name) for name, error in errors.items()
        ]
        return predictions.agg(count("*").alias("n_reviews"), *rmse_columns)

    with ScratchSpace(spark) as scratch:
        customer_biases = residuals.selectExpr("customer_id", "0D AS offset").limit(0)
        for _ in range(passes):
            book_biases = scratch.table(
                _fit_biases(residuals, "book_id", customer_biases, shrinkage)
            )
            customer_biases = scratch.table(
                _fit_biases(residuals, "customer_id", book_biases, shrinkage)
            )
        estimate = F.round(
            global_mean + zeroifnull("book_offset") + zeroifnull("customer_offset"), 6
        )
        predictions = (
            reviews.filter(is_holdout)
            .join(book_biases.toDF("book_id", "book_offset"), "book_id", "left")
            .join(
                customer_biases.toDF("customer_id", "customer_offset"),
                "customer_id",
                "left",
            )
            .withColumn(
                "predicted_rating",
                least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING)),
            )
            .select("id", "customer_id", "book_id", "rating", "predicted_rating")
        )
        return publish(db, "rating_predictions", predictions, evaluate)


def _fit_biases(
    residuals: DataFrame, key: str, fixed_biases: DataFrame, shrinkage: float
) -> DataFrame:
    partial_residual = col("residual") - zeroifnull("offset")
    return (
        residuals.join(fixed_biases, fixed_biases.columns[0], "left")
        .groupBy(key)
        .agg((F.sum(partial_residual) / (count("*") + shrinkage)).alias("offset"))
    )
