"""Reports on the change request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.frames import first_per_key
from shelfline.operators.graphs import resolve_chains
from shelfline.sources.database import Source, open_tables


def resolve_rekey_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each rekeyed book id to its final id by following the earliest ``rekey_book`` request per id.

    Returns the ``final_id`` and the number of ``hops`` to it, or sets ``looped`` if the chain enters a cycle.
    """
    requests = open_tables(spark, source)["change_requests"].filter("op = 'rekey_book'")
    rekeys = requests.selectExpr(
        "book_id AS node", "new_book_id AS target", "changed_at", "change_id"
    ).dropna()
    edges = first_per_key(rekeys, ["node"], ["changed_at", "change_id"])
    return resolve_chains(edges).toDF("book_id", "final_id", "hops", "looped")
