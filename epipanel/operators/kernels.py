"""NumPy kernels over Arrow batches, for operations poorly suited to SQL expressions.

Spark bounds the size of each kernel's input: a batch of packed series or a cell of points. The
kernels are pickled by value with the task, so executors do not need this package installed.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def isotonic_fits(series: pd.Series) -> pd.Series:
    """Return the non-decreasing least-squares fit (isotonic regression) of each integer array."""
    return series.map(_pool_adjacent_violators)


def capped_ema(
    series: pa.Array, alpha: float, cap_factor: float, cap_margin: float
) -> pa.Array:
    """Compute each array's exponential moving average, capping each value based on the previous average.

    The recurrence loops over days and is vectorised across all series in the batch. It works in place
    on one flattened copy of the values and creates no Python objects per series or value.
    """
    lengths = series.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    ema = series.flatten().to_numpy(zero_copy_only=False).astype(float)
    for day in range(1, lengths.max(initial=0)):
        indices = offsets[:-1][lengths > day] + day
        prev_ema = ema[indices - 1]
        ema[indices] = (1 - alpha) * prev_ema + alpha * np.minimum(
            ema[indices], cap_factor * prev_ema + cap_margin
        )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ema)


def find_nearest_members(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the ``owners`` and ``distance`` of the ``k`` members nearest to each query's ``vector``."""
    query_vectors, member_vectors = (
        np.stack(table["vector"].to_numpy(zero_copy_only=False))
        for table in (queries, members)
    )
    k = min(k, len(member_vectors))
    # Centre the vectors so that dot products stay precise in a cell of nearly identical points.
    centroid = member_vectors.mean(axis=0)
    distance_scores = (
        np.square(member_vectors - centroid).sum(axis=1)
        - 2 * (query_vectors - centroid) @ (member_vectors - centroid).T
    )
    member_indices = np.argpartition(distance_scores, k - 1, axis=1)[:, :k].ravel()
    query_indices = np.repeat(np.arange(len(query_vectors)), k)
    distance = np.linalg.norm(
        query_vectors[query_indices] - member_vectors[member_indices], axis=1
    )
    vector_hashes = queries["shape"].take(query_indices)
    owners = members["owners"].take(member_indices)
    return pa.table({"shape": vector_hashes, "owners": owners, "distance": distance})


def _pool_adjacent_violators(values: np.ndarray) -> np.ndarray:
    if np.all(values[1:] >= values[:-1]):
        return values.astype(float)
    block_sums: list[int] = []
    block_sizes: list[int] = []
    for total in values.tolist():
        size = 1
        # Compare means by cross-multiplying Python integers, which is exact at any magnitude.
        while block_sums and block_sums[-1] * size > total * block_sizes[-1]:
            total += block_sums.pop()
            size += block_sizes.pop()
        block_sums.append(total)
        block_sizes.append(size)
    return np.repeat(
        [total / size for total, size in zip(block_sums, block_sizes, strict=True)],
        block_sizes,
    )
