"""Run NumPy transforms inside Spark tasks, in chunks small enough to bound worker memory."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.arrays import sizes_to_offsets, run_start_mask
from shelfline.sources.files import Folder
from shelfline.sources.scratch import new_temp_path

Array = TypeVar("Array", np.ndarray, pa.RecordBatch)
Chunks = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]
BatchTransform = Callable[[Chunks], Iterable[Columns]]

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**20
# By default Spark sends 10,000 rows per Arrow batch, and both the JVM and Python hold several off-heap copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def map_chunks(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition, in chunks containing about ``chunk_bytes`` of ``column``."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch[column], chunk_bytes)
        )
        return _to_record_batches(transform(chunks), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to the batches of each group. The caller must choose keys that keep groups small."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(transform(batches), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def combine_batches(batches: Chunks) -> pa.RecordBatch:
    """Concatenate the batches of a small group into a single batch."""
    return pa.concat_batches(list(batches))


def buffer_by_size(arrays: Iterable[Array], buffer_bytes: int) -> Iterator[list[Array]]:
    """Buffer consecutive arrays or batches into lists, flushing each once it reaches ``buffer_bytes``."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += array.nbytes
        if size >= buffer_bytes:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of at most ``chunk_bytes`` each, excluding their last text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_bytes))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def configure_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and ship this library to the executors."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    _ship_library(spark)


def release_memory() -> None:
    """Return this worker's freed memory to the OS. Arrow and libc would otherwise retain it indefinitely."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, new_temp_path(spark, "library"))
        folder.create_file(f"{_PACKAGE_DIR.name}.zip", zip_buffer.getvalue())
        sc.addPyFile(folder / f"{_PACKAGE_DIR.name}.zip")
        _shipped_to.add(sc)


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    yield from (pa.RecordBatch.from_pydict(columns, schema) for columns in results)
    release_memory()


def _prepare_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    configure_session(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))
