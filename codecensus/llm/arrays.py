"""NumPy and Arrow helpers for processing size-bounded slices within a Spark task."""

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
SLICE_BYTES = 512 << 10
SLICE_ROWS = 10_000
# For operations that benefit from large slices. A batch slightly over its limit is not split.
LARGE_SLICE_BYTES = 6 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(docs: DataFrame) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark holds several off-heap copies of each batch. The setting is not restored afterwards
    because it is only read when a plan executes.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def make_grouped_map_function(func: Callable[..., pa.Table], *args: object) -> Callable:
    """Wrap ``func(*args, group)`` for use with ``applyInArrow``."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        result = func(*args, group)
        if group.nbytes > SLICE_BYTES:
            release_memory()
        return result

    return apply_to_group


def bounded_slices(
    sizes: np.ndarray, max_size: int, max_items: int = 1 << 62
) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``. Oversized items get their own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_rows
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into smaller ones based on the size of the ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in text_slices(batch["text"], max_bytes, max_rows)
        )
    release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_rows: int = SLICE_ROWS
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, max_rows=max_rows)
        results = pa.concat_arrays([func(texts[rows]) for rows in slices])
        release_memory()
        return results

    return arrow_udf(apply_to_slices, return_type)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(schema: pa.Schema, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a record batch, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return offsets (see ``lengths_to_offsets``) for runs of equal rows in sorted ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers modulo 2**64. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer using the SplitMix64 constants."""
    bits = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
