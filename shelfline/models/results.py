"""Publish predictions together with their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfline.sources.database import Database, Replace

_logger = logging.getLogger(__name__)


def publish(
    db: Database,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Stage ``predictions`` as table ``name``, evaluate the staged data, publish both tables, and return the predictions."""
    scores_table = f"{name}_scores"
    staged = db.stage({name: Replace(predictions)})
    db.publish(staged.stage({scores_table: Replace(evaluate(staged[name]))}))
    _logger.info("%s: %s", scores_table, db[scores_table].first().asDict())
    return db[name]
