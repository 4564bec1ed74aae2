"""Executor-side helpers for splitting Arrow batches by size and converting between Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Keep slices small because intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering about `target_bytes` of non-null texts each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    for start, end in pairwise(group_bounds(end_offsets // target_bytes)):
        yield slice(start, end)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of the given text column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]


def map_texts(
    text: Column,
    fn_factory: Callable[[], Callable[..., pa.Array]],
    return_type: pa.DataType,
    *extra_columns: Column
) -> Column:
    """Apply a function to slices of non-null texts and any `extra_columns`. `fn_factory` builds it once per task."""

    def map_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        fn = fn_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            results = (
                fn(*(column[row_slice] for column in columns))
                for row_slice in slice_by_bytes(columns[0])
            )
            yield pa.concat_arrays([pa.array([], return_type), *results])

    return F.arrow_udf(map_batches, from_arrow_type(return_type))(
        F.make_valid_utf8(text), *extra_columns
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer `key` so that no group is split across batches."""
    pending_group = []
    for batch in batches:
        combined = pa.concat_batches([*pending_group, batch])
        last_group_start = (
            group_bounds(combined[key].to_numpy())[-2] if combined.num_rows else 0
        )
        if last_group_start:
            yield combined[:last_group_start]
        pending_group = [combined[last_group_start:]]
    yield from (remainder for remainder in pending_group if remainder.num_rows)


def is_group_start(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is True at the start of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return is_start


def group_bounds(keys: np.ndarray) -> list[int]:
    """Return the start index of each run of equal keys, followed by the array length."""
    return [*np.flatnonzero(is_group_start(keys)).tolist(), len(keys)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, split at `offsets` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
