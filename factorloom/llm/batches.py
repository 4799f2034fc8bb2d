"""Arrow utilities for processing text in Python workers in size-bounded chunks."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

T = TypeVar("T")

MAX_CHUNK_BYTES = 2**20


def sanitize_text(column: str = "text") -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def chunk_slices(values: pa.Array, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` of a string or binary array. A larger value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def chunk_record_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``, using ``chunk_slices``."""
    for batch in batches:
        for chunk in chunk_slices(batch[column], max_bytes):
            yield batch[chunk]
    release_memory()


def map_text_batches(
    fn_factory: Callable[[], Callable[[list[str]], pa.Array]],
    result_type: str,
    column: str,
) -> Column:
    """Apply an Arrow UDF to full texts. Each task calls ``fn_factory`` once and applies the result to every chunk."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = fn_factory()
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield batch_fn(texts[chunk].to_pylist())
        release_memory()

    return arrow_udf(map_batches, result_type)(sanitize_text(column))


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory`` once per Python worker instead of once per task.

    Workers retain broadcast values between tasks, so the result is cached inside the broadcast value.
    """
    broadcast_cache = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "object" not in cache:
            cache["object"] = cloudpickle.loads(cache["recipe"])()
        return cache["object"]

    return get_or_create


def pack_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose row ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_column(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row bounds of a string or binary array. Inverse of ``pack_binary_column``."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return values, (bounds - bounds[0]) // values.itemsize


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, since the worker may then be idle for a long time."""
    pa.default_memory_pool().release_unused()
