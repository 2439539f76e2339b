"""Synthetic corpus generators and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.expected import expand_includes
from shelfline.operators.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """text_key key row score kept n_rows digest label leader item_id start length ids words count
    position shard host path x part side""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ka lo mi nu pe ra si tö vé wa".split()
_VOCABULARY = [
    a + b + c + d
    for a in _SYLLABLES
    for b in _SYLLABLES
    for c in _SYLLABLES
    for d in ("", "n", "stern")
]
_STOPWORDS = "a de la of the to und".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        rng.choice(_STOPWORDS if rng.random() < 0.3 else _VOCABULARY)
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` synthetic words grouped into sentences."""
    words = generate_words(rng, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random edits, each deleting a word or replacing it with one or two others."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.choice([0, 1, 2]))
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_literal_df(spark, rows, ddl).repartition(3)
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def get_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        connection.create_function("fold_of", fold_of)
        return connection.sql(expand_includes(sql)).to_arrow_table()


def fold_of(doc_id: int, count: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % count
