"""Intermediate tables materialized in the cluster's shared folder.

Writing a table truncates lineage and survives executor loss. Unlike a cached DataFrame, it also has a
known size and supports column pruning, so downstream joins are planned with accurate statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import run_concurrently, get_shared_folder
from shelfline.sources.files import Folder

_result_owner: ContextVar[ScratchSpace | None] = ContextVar(
    "result_owner", default=None
)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, cluster_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a table and read it back. Only an enclosing ``temporary_results`` block cleans it up."""
    return (_result_owner.get() or ScratchSpace(df.sparkSession)).table(
        df, cluster_by, compression
    )


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the result tables materialized by reports and operators called inside the block.

    Write or collect those results before leaving the block.
    """
    with ScratchSpace(spark) as scratch:
        token = _result_owner.set(scratch)
        try:
            yield
        finally:
            _result_owner.reset(token)


class ScratchSpace:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Folder(spark, get_shared_folder(spark))
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for name in self._tables:
            self._folder.remove(name)

    def table(
        self,
        df: DataFrame,
        cluster_by: str | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Filters on ``cluster_by`` can then skip most pages."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._tables[name] = None
        output_df = df.sortWithinPartitions(cluster_by) if cluster_by else df
        output_df.write.parquet(self._folder / name, compression=compression)
        self._tables[name] = self._spark.read.schema(df.schema).parquet(
            self._folder / name
        )
        return self._tables[name]

    def tables(self, dfs: Sequence[DataFrame]) -> list[DataFrame]:
        """Materialize several DataFrames concurrently using ``table``."""
        return run_concurrently(self._spark, self.table, dfs)

    def keep(self, table: DataFrame, until: ScratchSpace | None = None) -> DataFrame:
        """Retain a table after exit by transferring it to ``until``, or else with the lifetime ``materialize`` gives."""
        (name,) = [name for name, df in self._tables.items() if df is table]
        del self._tables[name]
        if until := until or _result_owner.get():
            until._tables[name] = table
        return table
