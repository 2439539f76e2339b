"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the corpus tables, and processes the full
output of the previous stage. All stages except the last only filter ``docs``, preserving its schema and values.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.decontamination import drop_leaks
from shelfline.llm.jaccard import drop_near_duplicates
from shelfline.llm.queries import (
    digest_index,
    build_packing_plan,
    read_table,
    fit_toxicity_model,
)
from shelfline.sources.scratch import ScratchSpace, temporary_results


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows classified as toxic by a model fitted on the folder's documents and labels, regardless of id."""
    model = fit_toxicity_model(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return model.drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace differences and keeping the lowest id (nulls last)."""
    return digest_index(spark).keep_new(docs, "documents")


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates.

    Rows with no words or no id are retained, and repeated rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows whose text contains an item from the folder's benchmark, regardless of id."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per document segment."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for stage_index, (_, stage) in enumerate(STAGES):
            with temporary_results(spark):
                # Clean up the previous stage's output along with this stage's intermediate tables.
                docs = scratch.keep(docs) if stage_index else docs
                docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.keep(docs)
