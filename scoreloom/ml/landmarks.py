"""Landmark selection for kernel approximation.

The approximation error is bounded by the distance from each row to its nearest landmark (Zhang,
Tsang and Kwok, 2008), so k-means centroids work better than the random rows that initialise them.
Each pass scans all rows and collects one sum per landmark.
"""

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.matrices import tile_slices, to_matrix
from scoreloom.ml.shards import Shard, Shards
from scoreloom.operators.splits import uniform_hash_expr


def sample_landmarks(
    items_df: DataFrame, n_rows: int, n_landmarks: int, seed: int
) -> np.ndarray:
    """Sample random rows as landmarks, filtering first to keep the final sort small."""
    hashed_df = items_df.selectExpr(
        "id", "features", f"{uniform_hash_expr(seed)} AS draw"
    )
    candidates_df = hashed_df.filter(
        f"draw <= {sql.double((2 * n_landmarks + 50) / n_rows)}"
    )
    sample = candidates_df.orderBy("draw", "id").limit(n_landmarks).toArrow()
    return to_matrix(sample["features"].combine_chunks()).astype(np.float64)


def refine_landmarks(
    shards: Shards, landmarks: np.ndarray, n_passes: int
) -> np.ndarray:
    """Run k-means iterations on the landmarks, leaving those with empty clusters unchanged."""
    for _ in range(n_passes):
        sums, counts = shards.sum(_cluster_sums, landmarks)
        landmarks = np.divide(
            sums, counts[:, None], out=landmarks.copy(), where=counts[:, None] > 0
        )
    return landmarks


def _cluster_sums(shard: Shard, landmarks: np.ndarray) -> list[np.ndarray]:
    half_sq_norms = np.square(landmarks).sum(axis=1) / 2
    batches = (shard.features[tile] for tile in tile_slices(len(shard.features), 256))
    nearest = np.concatenate(
        [(rows @ landmarks.T - half_sq_norms).argmax(axis=1) for rows in batches]
    )
    sums = [np.bincount(nearest, column, len(landmarks)) for column in shard.features.T]
    return [np.column_stack(sums), np.bincount(nearest, minlength=len(landmarks))]
