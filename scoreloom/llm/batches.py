"""Executor-side Arrow utilities: size-bounded slicing, raw buffer access and rebatching by group."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Sized so that the working arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 512 * 1024


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string or binary column and the offsets delimiting its values."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    n_offsets = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, n_offsets)[
        values.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column where each row is the raw bytes of the values between two offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_column(column: pa.Array, dtype: str) -> list[np.ndarray]:
    """Return the rows of a column built by ``pack_binary_column`` as zero-copy NumPy views."""
    data, offsets = byte_view(column)
    return [data[start:end].view(dtype) for start, end in pairwise(offsets.tolist())]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, then the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_bounded_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of a text column, each holding at most ``target_bytes`` plus one text."""
    if len(texts):
        _, offsets = byte_view(texts)
        for start, end in pairwise(run_offsets(offsets[:-1] // target_bytes).tolist()):
            yield slice(start, end)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in bounded slices. The first column must be text."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    apply.__name__ = getattr(func, "func", func).__name__.strip("_")
    return arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to batches bounded by the size of the ``text`` column."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in iter_bounded_slices(batch["text"])
            )

    apply.__name__ = getattr(func, "func", func).__name__.strip("_")
    return df.mapInArrow(apply, schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group spans two batches.

    Yields each batch with its group offsets. Group sizes must be bounded. For a large number of
    small groups, this is much cheaper than one call per group.
    """
    last_group = None
    for batch in filter(len, batches):
        if last_group is not None:
            batch = pa.concat_batches([last_group, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        last_group = batch[offsets[-1] :]
    if last_group is not None:
        yield last_group, np.array([0, len(last_group)])
