"""Convert array columns to and from NumPy, for matrix products that Spark has no built-in for.

Conversions share memory between Arrow and NumPy. PyArrow's own converters are avoided because they
import pandas in every Python worker, which takes longer than most tasks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

import scoreloom

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(scoreloom)

_TILE_ROWS = 384

# Maps each row of a matrix to one output row, independently of the other rows.
RowFunction = Callable[[np.ndarray], np.ndarray]


def tile_slices(length: int, size: int) -> Iterator[slice]:
    """Yield slices that split an axis into tiles small enough for the CPU cache."""
    return (slice(start, start + size) for start in range(0, length, size))


def to_vector(column: pa.Array) -> np.ndarray:
    """View a numeric Arrow column without nulls as a read-only vector."""
    return np.from_dlpack(column)


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length arrays as a read-only matrix."""
    return to_vector(column.flatten()).reshape(len(column), -1)


def to_column(values: np.ndarray | bytes) -> pa.Array:
    """Convert a vector to a numeric column, a matrix to a list column, or bytes to a single row."""
    if isinstance(values, bytes):
        offsets = np.array([0, len(values)], np.int32)
        return pa.Array.from_buffers(
            pa.binary(), 1, [None, *map(pa.py_buffer, (offsets, values))]
        )
    flat = values.ravel()
    arrow_type = pa.from_numpy_dtype(flat.dtype)
    flat_array = pa.Array.from_buffers(
        arrow_type, len(flat), [None, pa.py_buffer(flat)]
    )
    if values.ndim == 1:
        return flat_array
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(to_column(offsets), flat_array)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack a matrix into a binary column, so that Spark transfers each row as a single value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_rows(column: pa.Array, dtype: type) -> np.ndarray:
    """View a non-empty column produced by ``pack_rows`` as a read-only matrix."""
    _, offsets, values = column.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, column.offset + len(column) + 1)
    data = np.frombuffer(values, np.uint8)[offsets[column.offset] : offsets[-1]]
    return data.view(dtype).reshape(len(column), -1)


def map_features(df: DataFrame, func: RowFunction) -> DataFrame:
    """Replace the ``features`` column with the result of a row-wise matrix function.

    Rows are processed in fixed-shape tiles. BLAS selects its kernel by shape, so this keeps each
    row's result bitwise identical regardless of its position or the batch size.
    """
    features_index = df.columns.index("features")

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = to_matrix(batch["features"]).astype(np.float64, copy=False)
            padded = np.pad(inputs, ((0, -len(inputs) % _TILE_ROWS), (0, 0)))
            results = [
                func(padded[tile]) for tile in tile_slices(len(padded), _TILE_ROWS)
            ]
            outputs = np.concatenate(results)[: len(inputs)]
            yield batch.set_column(features_index, "features", to_column(outputs))

    fields = list(df.schema)
    fields[features_index] = StructField("features", ArrayType(DoubleType()))
    return df.mapInArrow(transform_batches, StructType(fields))
