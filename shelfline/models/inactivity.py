"""Predict customer churn from order recency and frequency.

To avoid data leakage, the training cutoff is one inactivity window before the prediction time. The job
computes features as of that cutoff, labels customers by whether they ordered between then and the prediction
time, and fits a logistic regression. The model is then applied to features as of the prediction time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, timestamp_diff, when

from shelfline.functions.dates import timestamp_literal, months_before
from shelfline.models.results import publish
from shelfline.operators.frames import create_literal_df
from shelfline.sources.database import open_for_write
from shelfline.sources.scratch import ScratchSpace

# Durations are in days. Adding 30 to a customer's order span keeps the order rate finite for a single order.
_FEATURES = {
    "quiet": "ln(1 + quiet_days)",
    "tenure": "ln(1 + known_days)",
    "orders": "ln(n_orders)",
    "recent_orders": "ln(1 + n_recent)",
    "missed_orders": "ln(1 + quiet_days * n_orders / (known_days - quiet_days + 30))",
}
_RECENT_DAYS = 180


def predict_inactive_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 2, 28, 12),
    months: int = 6,
) -> DataFrame:
    """Predict the ``risk`` of no orders for ``months`` months, for each existing customer who ordered before ``cutoff``.

    ``became_inactive`` is true if no later order exists. The metrics report the area under the ROC curve:
    the probability that an inactive customer was rated riskier than an active one.
    """
    db = open_for_write(spark, source, output)
    orders = db["book_orders"]
    customers = db["shop_customers"].selectExpr("id AS customer_id")
    history = orders.filter(col("order_date") < timestamp_literal(cutoff))
    with ScratchSpace(spark) as scratch:
        risk = _fit_risk_model(
            scratch.table(
                _build_features(history, months_before(cutoff, months)).join(
                    customers, "customer_id"
                )
            )
        )
    predictions = (
        _build_features(orders, timestamp_literal(cutoff))
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "n_orders",
            "last_order_date",
            "became_inactive",
            risk.alias("risk"),
        )
    )
    return publish(db, "inactivity_risks", predictions, _evaluate_predictions)


def _build_features(orders: DataFrame, as_of: Column) -> DataFrame:
    """Compute the features and ``became_inactive`` label for each customer with an order before ``as_of``."""
    past_order_date = when(col("order_date") < as_of, col("order_date"))
    age_days = timestamp_diff("SECOND", past_order_date, as_of) / 86_400
    return (
        orders.groupBy("customer_id")
        .agg(
            count(past_order_date).alias("n_orders"),
            F.max(past_order_date).alias("last_order_date"),
            F.min(age_days).alias("quiet_days"),
            F.max(age_days).alias("known_days"),
            count_if(age_days <= _RECENT_DAYS).alias("n_recent"),
            (F.max("order_date") < as_of).alias("became_inactive"),
        )
        .filter("n_orders > 0")
        .selectExpr(
            "*", *[f"{formula} AS {name}" for name, formula in _FEATURES.items()]
        )
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit the model and return the predicted risk as a column expression over the features."""
    n_total, n_inactive = training_df.agg(
        count("*"), count_if("became_inactive")
    ).first()
    if n_inactive in (0, n_total):
        return lit((n_inactive + 1) / (n_total + 2))
    labelled = training_df.selectExpr("double(became_inactive) AS label", *_FEATURES)
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(vectors)
    # Round the coefficients so that predictions don't depend on task completion order.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    margin = sum(
        (col(name) * weight for name, weight in zip(_FEATURES, weights)), intercept
    )
    return 1 / (1 + exp(-margin))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    n_inactive, n_active = predictions.selectExpr(
        "count_if(became_inactive)", "count_if(NOT became_inactive)"
    ).first()
    labelled = predictions.selectExpr("risk", "double(became_inactive) AS label")
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if n_inactive and n_active
        else None
    )
    schema = "n_inactive bigint, n_active bigint, area_under_roc double"
    return create_literal_df(
        predictions.sparkSession, [(n_inactive, n_active, auc)], schema
    )
