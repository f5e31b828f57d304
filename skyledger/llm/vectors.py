"""Convert Arrow list arrays to NumPy vectors. Input vectors must be finite and non-zero."""

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


def rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and L2 norms, scaling each vector by a power of two to avoid overflow and underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values = np.ldexp(
        values,
        -np.repeat(np.frexp(np.maximum.reduceat(np.abs(values), starts))[1], lengths),
    )
    return values, np.sqrt(np.add.reduceat(values**2, starts))


def unit_vectors(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Return the L2-normalized vectors, zero-padded or truncated to ``n_dims``.

    Truncation can only reduce distances, so an index built on the result misses no pairs.
    """
    (values, norms), lengths = (
        rescale_vectors(vectors),
        vectors.value_lengths().to_numpy(),
    )
    clipped_lengths = np.minimum(lengths, n_dims)
    matrix = np.zeros((len(vectors), n_dims))
    matrix[
        lengths_to_segment_ids(clipped_lengths), concat_ranges(0, clipped_lengths)
    ] = values[concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)]
    return matrix / norms[:, None]
