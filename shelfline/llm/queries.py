"""Queries that run the operators with their production parameters on a folder of corpus tables.

The folder contains one ``<name>.parquet`` per table: ``documents`` (doc_id, text, lang, source), ``labels`` for a
subset of the documents (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, length, lit

from shelfline.llm.decontamination import find_leaks
from shelfline.llm.digest_index import DigestIndex
from shelfline.llm.documents import assign_fold, filter_by_ids
from shelfline.llm.extraction import extract_main_text, train_block_classifier
from shelfline.llm.jaccard import jaccard_join
from shelfline.llm.licenses import scan_licenses
from shelfline.llm.packing import split_documents, place_pieces
from shelfline.llm.quality import score_quality
from shelfline.llm.suffix_tree import train_suffix_tree
from shelfline.llm.toxicity import ToxicityModel, train_toxicity
from shelfline.sources.scratch import new_temp_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the item has leaked into the document."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def exact_copies(
    spark: SparkSession,
    folder: str,
    index: str | None = None,
    delivery: str = "documents",
) -> DataFrame:
    """Add the documents to the digest index at ``index`` (or a new one) and return the canonical copy of each."""
    return digest_index(spark, index).add(
        read_table(spark, folder, "documents"), delivery
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each piece."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, using ``source`` as the host and ``lang`` as the path.

    Labels from one of five folds are held out.
    """
    held_out = assign_fold(5) == 0
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    scored_df = score_quality(
        read_table(spark, folder, "documents"), train_labels, col("source"), col("lang")
    )
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).alias("kept"),
        "text_score",
        "host_prior",
        "path_prior",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, folder, "pages")
    extracted_df = extract_main_text(pages, train_block_classifier(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(7) == 2
    model = train_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels from one of five folds are held out."""
    docs = read_table(spark, folder, "documents")
    scored_df = fit_toxicity_model(docs, read_table(spark, folder, "labels")).score(
        docs
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document. The base columns cover only the three plain license names."""
    return scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_names AS n_base",
        "first_word",
        "last_word",
        "array_join(name_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def digest_index(spark: SparkSession, path: str | None = None) -> DigestIndex:
    """Open the digest index at ``path``, or a new one in the shared temp directory."""
    return DigestIndex(spark, path or new_temp_path(spark, "digest-index"))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a positive-unlabelled (PU) toxicity model using four of the five folds of ``labels``.

    Documents labelled toxic in those folds are the positives, and all documents form the unlabelled set. The class
    prior is the fraction of toxic labels in those folds. No document is used as a negative example.
    """
    labels = labels.filter(assign_fold(5) != 0)
    prior = labels.filter("toxic IN (0, 1)").agg(avg("toxic")).first()[0]
    return train_toxicity(
        filter_by_ids(docs, labels.filter("toxic = 1")), docs, prior or 0.0
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split and pack ``docs``, returning each piece's position and the CRC-32 of its token ids."""
    packed_df = place_pieces(split_documents(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
