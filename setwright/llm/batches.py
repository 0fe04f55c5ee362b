"""Running array code over a column in Arrow batches of bounded size."""

import ctypes
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from setwright.deployment import share
from setwright.llm.columns import with_struct_fields

# Working arrays are some tens of times larger than their text, so a batch is worked on in slices of this many bytes.
SLICE_SIZE = 1 << 20

BatchFunction = Callable[[pa.Array], Sequence[Sequence]]

# Only the GNU C library has this function, and keeps freed arrays until it is called.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts or lists, each at most one value larger than ``SLICE_SIZE``."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    )
    part_numbers = np.cumsum(lengths.to_numpy(), dtype=np.int64) // SLICE_SIZE
    starts = np.flatnonzero(np.diff(part_numbers, prepend=-1))
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def with_computed_columns(
    rows: DataFrame, source: Column, compute: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives row by row from a slice of ``source``.

    Only ``source`` travels to Python. Columns that have the names of the new ones are replaced.
    """
    struct = StructType.fromDDL(schema)
    run = _make_slice_mapper(rows, compute, struct)

    def as_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (result.to_struct_array() for result in run(batches))

    return with_struct_fields(rows, arrow_udf(as_structs, struct)(source), struct.names)


def map_slices(
    rows: DataFrame, source: Column, compute: BatchFunction, schema: str
) -> DataFrame:
    """The rows, any number of them, that ``compute`` makes of each slice of ``source``."""
    struct = StructType.fromDDL(schema)
    run = _make_slice_mapper(rows, compute, struct)
    return rows.select(source).mapInArrow(
        lambda batches: run(batch.column(0) for batch in batches), struct
    )


def _make_slice_mapper(
    rows: DataFrame, compute: BatchFunction, struct: StructType
) -> Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]]:
    shared = share(rows.sparkSession, compute)
    schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            yield from (
                pa.record_batch(list(shared.value(part)), schema=schema)
                for part in iter_slices(batch)
            )
            del batch
        release_memory()

    return run


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would else stay at its largest size."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run ``values[bounds[i]:bounds[i + 1]]``; 0 for an empty one."""
    filled = np.diff(bounds) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts or binary values, end to end, and the bounds of each value in them."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
