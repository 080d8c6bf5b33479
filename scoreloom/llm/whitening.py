"""PCA whitening of embeddings, based on an exact covariance matrix.

Entries are quantized to integers, and no cross products are computed. Instead, tasks accumulate the
sum of squares of each centred dimension and of each pairwise sum of dimensions. By the
*polarisation identity*,

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2,

those variances determine the full covariance matrix. In floating point the subtraction would suffer
catastrophic cancellation. Here all sums are integers, so the matrix is correctly rounded regardless
of the mean or the partitioning. The vectors are scanned twice and never shuffled, and only one
value per pair of dimensions is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, covar_pop, floor, forall

from scoreloom.llm.documents import with_struct_fields
from scoreloom.matrices import tile_slices
from scoreloom.sources.folders import Folder

# Bound on quantized values, so that the difference of any two fits in a 64-bit integer.
_MAX_MAGNITUDE = 2.0**61
# Each sum of squares is split into three limbs in this base, which Spark sums as exact decimals.
_LIMB_BASE = 2**62
_LIMB_COLUMNS = ("units", "middles", "highs")
_TILE_VALUES = 65_536
_RESULT_SCHEMA = "STRUCT<whitened: ARRAY<DOUBLE>, deviation: DECIMAL(38, 0)>"


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each entry ``x`` of the vector ``column`` to ``floor(scale * x) + offset``."""

    column: str = "embedding"
    scale: int = 1024
    offset: int = 0

    def is_usable(self) -> Column:
        """Check that the vector is non-null and has no null, non-finite or out-of-range entries."""
        limit = (_MAX_MAGNITUDE - abs(self.offset)) / self.scale
        return forall(
            self.column, lambda x: F.abs(x.cast("double")) < limit
        ).eqNullSafe(True)

    def points(self) -> Column:
        scale, offset = self.scale, self.offset
        return F.transform(
            self.column, lambda x: floor(x.cast("double") * scale) + offset
        )


@dataclass(frozen=True)
class Centroid:
    """The mean of ``n_rows`` quantized vectors, stored exactly as per-dimension ``sums``."""

    n_rows: int
    sums: Sequence[int]
    padding: int

    @classmethod
    def of(cls, points: DataFrame, padding: int) -> Centroid:
        # Prepend a sentinel so that position 0 counts every row, including empty vectors.
        exploded_df = points.selectExpr("posexplode_outer(array(0L) || point)")
        totals = exploded_df.groupBy("pos").agg(
            count("*"), F.sum(col("col").cast("DECIMAL(28)"))
        )
        (_, n_rows, _), *dimensions = sorted(totals.collect()) or [(0, 0, 0)]
        sums = [int(total) + (n_rows - n) * padding for _, n, total in dimensions]
        return cls(n_rows, sums, padding)

    @property
    def remainders(self) -> np.ndarray:
        """The fractional part of the mean times ``n_rows``, as Python integers."""
        return np.array([total % self.n_rows for total in self.sums], object)

    def subtract(self, points: pa.ListArray) -> np.ndarray:
        """Pad the points to equal length and subtract the floor of the mean."""
        lengths = points.value_lengths().to_numpy()
        n_dims = len(self.sums)
        if lengths.max(initial=0) > n_dims:
            raise ValueError(
                f"a vector has more than the {n_dims} dimensions that were fitted"
            )
        matrix = np.full((len(points), n_dims), self.padding, np.int64)
        matrix[np.arange(n_dims) < lengths[:, None]] = points.flatten().to_numpy()
        return matrix - np.array(
            [total // self.n_rows for total in self.sums], np.int64
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The top unit eigenvectors of the covariance and their eigenvalues, in descending order."""

    grid: QuantizationGrid
    centre: Centroid
    components: Sequence[Sequence[float]]
    variances: Sequence[float]
    total_variance: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_components: int | None = None,
        grid: QuantizationGrid = QuantizationGrid(),
    ) -> WhiteningModel:
        """Fit to all valid vectors using the population covariance. Rows are not deduplicated.

        Short and empty vectors are zero-padded to the longest length. There is at most one
        component per dimension, and none for empty input. Each component's largest loading is made
        positive. Components with equal variance form an arbitrary basis of their eigenspace, which
        is the same for all rows.
        """
        points = df.filter(grid.is_usable()).select(grid.points().alias("point"))
        centre = Centroid.of(points, grid.offset)
        cov = covariance(points, centre)
        variances, eigenvectors = np.linalg.eigh(cov)
        variances[
            variances <= len(cov) * np.finfo(float).eps * variances.max(initial=0)
        ] = 0
        components = [
            (vector * np.sign(max(vector, key=abs))).tolist()
            for vector in eigenvectors.T
        ]
        top_eigenpairs = (
            components[::-1][:n_components],
            variances[::-1][:n_components].tolist(),
        )
        return cls(grid, centre, *top_eigenpairs, float(cov.trace()))

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component; 0 for zero-variance components."""
        return [
            variance and variance / self.total_variance for variance in self.variances
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid vector and add ``whitened`` and ``deviation`` columns.

        ``whitened`` is the centred point's projection onto each component, divided by that
        component's standard deviation, or 0 if its variance is zero. ``deviation`` is the exact
        squared norm of ``n * point - sums``, used to rank outliers; null if it exceeds 38 digits.
        """
        scales = np.array([variance and variance**-0.5 for variance in self.variances])
        projection = (
            np.reshape(self.components, (len(scales), len(self.centre.sums))).T * scales
        )
        centre = self.centre

        def whiten(points: pa.Array) -> pa.Array:
            return _whiten_batch(centre, projection, points)

        results = arrow_udf(whiten, _RESULT_SCHEMA)(self.grid.points())
        return with_struct_fields(
            df.filter(self.grid.is_usable()), results, ["whitened", "deviation"]
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("whitening.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> WhiteningModel:
        saved = folder.read_json("whitening.json")
        return cls(
            QuantizationGrid(**saved.pop("grid")),
            Centroid(**saved.pop("centre")),
            **saved,
        )


def covariance(points: DataFrame, centre: Centroid) -> np.ndarray:
    """Compute the covariance of the ``point`` column, each entry rounded to the nearest double."""
    n_dims, n = len(centre.sums), centre.n_rows
    if not n_dims:
        return np.zeros((0, 0))
    schema = ", ".join(f"{name} BIGINT" for name in ("pair", *_LIMB_COLUMNS))
    partial_sums = points.mapInArrow(partial(_sums_of_squares, centre), schema)
    limb_sums = (
        F.sum(col(name).cast("DECIMAL(28)")).alias(name) for name in _LIMB_COLUMNS
    )
    limbs = partial_sums.groupBy("pair").agg(*limb_sums).toArrow().sort_by("pair")
    sum_squares = sum(
        np.array(list(map(int, limbs[name].to_pylist())), object) * _LIMB_BASE**power
        for power, name in enumerate(_LIMB_COLUMNS)
    )

    i, j = np.triu_indices(n_dims)
    is_diagonal = i == j
    remainders = centre.remainders
    scaled_means = np.where(is_diagonal, remainders[i], remainders[i] + remainders[j])
    scaled_vars = n * sum_squares - scaled_means * scaled_means
    diagonal = scaled_vars[is_diagonal]
    scaled_cov = np.where(
        is_diagonal, 2 * scaled_vars, scaled_vars - diagonal[i] - diagonal[j]
    )
    cov = np.empty((n_dims, n_dims))
    cov[i, j] = cov[j, i] = scaled_cov / (2 * n * n)
    return cov


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between ``whitened``'s covariance and the identity."""
    exploded_df = df.selectExpr("whitened", "posexplode_outer(whitened) AS (i, a)")
    pairs_df = exploded_df.selectExpr(
        "i", "a", "posexplode(slice(whitened, 1, i + 1)) AS (j, b)"
    )
    cov_df = pairs_df.groupBy("i", "j").agg(covar_pop("a", "b").alias("entry"))
    return cov_df.selectExpr("nvl(max(abs(entry - int(i = j))), 0)").first()[0]


def _to_exact_integers(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast to int64 if ``max_result`` fits, otherwise to arbitrary-precision Python integers."""
    return values.astype(np.int64 if max_result < 2**63 else object, order="C")


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _sums_of_squares(
    centre: Centroid, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sums of squares for each dimension and each pairwise sum, in upper-triangle order."""
    n_dims = len(centre.sums)
    totals = np.zeros(n_dims * (n_dims + 1) // 2, object)
    for batch in batches:
        centred = centre.subtract(batch["point"])
        columns = _to_exact_integers(
            centred.T, len(centred) * (2 * _max_abs(centred)) ** 2
        )
        tiles = (
            columns[:, tile]
            for tile in tile_slices(len(centred), _TILE_VALUES // n_dims + 1)
        )
        totals += sum(map(_tile_sums_of_squares, tiles))
    limbs = [
        (totals // _LIMB_BASE**power % _LIMB_BASE).astype(np.int64)
        for power in range(len(_LIMB_COLUMNS))
    ]
    yield pa.record_batch([np.arange(len(totals)), *limbs], ["pair", *_LIMB_COLUMNS])


def _tile_sums_of_squares(columns: np.ndarray) -> np.ndarray:
    results = []
    for i, column in enumerate(columns):
        pair_sums = columns[i:] + column
        pair_sums[0] = column
        results.append(np.vecdot(pair_sums, pair_sums))
    return np.concatenate(results)


def _whiten_batch(
    centre: Centroid, projection: np.ndarray, points: pa.Array
) -> pa.Array:
    centred = centre.subtract(points)
    n = centre.n_rows
    remainders = centre.remainders
    coordinates = (centred - (remainders / n).astype(float)) @ projection
    offsets = np.arange(len(points) + 1, dtype=np.int32) * projection.shape[1]

    upper_bound = len(remainders) * (n * (_max_abs(centred) + 1)) ** 2
    scaled = n * _to_exact_integers(centred, upper_bound) - _to_exact_integers(
        remainders, upper_bound
    )
    sq_norms = [
        sq_norm if sq_norm < 10**38 else None
        for sq_norm in (scaled**2).sum(axis=1).tolist()
    ]
    whitened = pa.ListArray.from_arrays(offsets, coordinates.ravel())
    deviations = pa.array(sq_norms, pa.decimal128(38))
    return pa.StructArray.from_arrays([whitened, deviations], ["whitened", "deviation"])
