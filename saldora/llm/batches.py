"""Utilities for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldora.session import get_shared_dir
from saldora.sources.folders import Folder

# Sized so that the arrays built from one text slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Spark's 64 MB default is costly: every worker holds several off-heap copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_contexts_with_library = WeakSet()
_ship_library_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and lower the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library source once per SparkContext, so executors do not need it installed."""
    package_dir = Path(__file__).parents[1]
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, get_shared_dir(spark))
        zip_name = f"{package_dir.name}-source.zip"
        folder.create(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.url(zip_name))
        _contexts_with_library.add(spark.sparkContext)


def release_free_memory() -> None:
    """Release unused allocator memory, which otherwise builds up across tasks in reused workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    sliced_by: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``; it must return columns matching ``ddl``.

    If ``sliced_by`` is set, ``func`` receives about ``slice_bytes`` of that text column per call.
    """
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_free_memory()
        for batch in filter(len, batches):
            slices = (
                text_slices(batch[sliced_by], slice_bytes)
                if sliced_by
                else [(0, len(batch))]
            )
            for start, end in slices:
                yield pa.record_batch(list(func(batch[start:end])), schema=schema)

    return df.mapInArrow(process_partition, ddl)


def text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges of about ``slice_bytes`` each. A single text is never split."""
    return chunk_ranges(np.asarray(pc.binary_length(texts).fill_null(0)), slice_bytes)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over the texts as strings, treating nulls as empty and replacing invalid UTF-8."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.binary())
    )


def chunk_ranges(sizes: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges that sum to at most ``limit`` excluding their last item."""
    start_offsets = np.cumsum(sizes) - sizes
    return pairwise(
        [*np.flatnonzero(run_start_mask(start_offsets // limit)).tolist(), len(sizes)]
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first item and each item that differs from the previous one in any of ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_ranges(key: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the index range of each run of consecutive equal values in ``key``."""
    return pairwise([*np.flatnonzero(run_start_mask(key)).tolist(), len(key)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split into rows at ``offsets``."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or text column into flat values and row offsets, treating nulls as empty."""
    blobs = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if len(blobs) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, blobs.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
