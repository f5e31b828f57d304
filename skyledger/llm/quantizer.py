"""Product quantisation of unit vectors (Jégou, Douze and Schmid, TPAMI 2011).

Each half of a vector is assigned to its nearest coarse centroid, and the pair identifies a list in an inverted
multi-index (Babenko and Lempitsky, CVPR 2012), so a small model supports millions of lists. The residual from the
list's centroid is encoded as one byte per subspace.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges

NUM_CODEWORDS = 256

# Stopping before convergence only slows the search: probing and the distance bound hold for any centroids.
_KMEANS_ITERATIONS = 8
_DISTANCE_BATCH_SIZE = 1 << 20


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    )
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(
    points: np.ndarray, max_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``max_centroids`` distinct centroids. k-means++ seeding avoids wasting them on near-duplicates."""
    seeds = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(seeds) < max_centroids and min_sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        diffs = points - seeds[-1]
        min_sq_distances = np.minimum(
            min_sq_distances, np.einsum("ij,ij->i", diffs, diffs)
        )
    centroids = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments)
        sums = np.stack(
            [np.bincount(assignments, column) for column in points.T], axis=1
        )
        centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(points.dtype)
    return np.unique(centroids, axis=0)


def _encode_vectors(vectors: np.ndarray, codebooks: list[np.ndarray]) -> np.ndarray:
    subvectors = np.hsplit(vectors, len(codebooks))
    return np.array(
        [
            _nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, codebooks, strict=True)
        ]
    )


def _decode_vectors(codes: np.ndarray, codebooks: list[np.ndarray]) -> np.ndarray:
    return np.hstack(
        [codebook[code] for code, codebook in zip(codes, codebooks, strict=True)]
    )


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer: coarse centroids for both ``halves``, subspace ``codebooks`` and the residual ``spread``.

    ``spread`` is the effective dimensionality of the residuals (their participation ratio).
    """

    halves: list[np.ndarray]
    codebooks: list[np.ndarray]
    spread: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids_per_half: int, num_subspaces: int
    ) -> "Quantizer":
        """Fit on a non-empty sample whose vector dimension is divisible by both two and ``num_subspaces``."""
        rng = np.random.default_rng(0)
        coarse_codebooks = [
            _k_means(half, centroids_per_half, rng) for half in np.hsplit(sample, 2)
        ]
        residuals = (
            sample
            - _decode_vectors(
                _encode_vectors(sample, coarse_codebooks), coarse_codebooks
            )
        ).astype(np.float32)
        covariance = residuals.T.astype(float) @ residuals
        effective_dim = (
            np.trace(covariance) ** 2 / (covariance**2).sum() if covariance.any() else 1
        )
        codebooks = [
            _k_means(subvector.copy(), NUM_CODEWORDS, rng)
            for subvector in np.hsplit(residuals, num_subspaces)
        ]
        return cls(coarse_codebooks, codebooks, float(effective_dim))

    @property
    def width(self) -> int:
        """The input vector dimension."""
        return 2 * self.halves[0].shape[1]

    def _centre(self, list_ids: np.ndarray | int) -> np.ndarray:
        return _decode_vectors(np.divmod(list_ids, len(self.halves[1])), self.halves)

    def lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted list ID of each vector."""
        first_codes, second_codes = _encode_vectors(vectors, self.halves)
        return first_codes * len(self.halves[1]) + second_codes

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each vector's residual from the given list's centroid; return codes and L2 reconstruction errors."""
        residuals = (vectors - self._centre(list_ids)).astype(np.float32)
        codes = _encode_vectors(residuals, self.codebooks)
        return codes.T.astype(np.uint8), np.linalg.norm(
            residuals - _decode_vectors(codes, self.codebooks), axis=1
        )

    def probes(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector indices, list IDs) for each vector's own list and lists with boundaries within ``radius``."""
        candidates = []
        for half, centroids in zip(np.hsplit(vectors, 2), self.halves, strict=True):
            distances = _squared_distances(half, centroids)
            centroid_distances = np.sqrt(
                np.maximum(
                    _squared_distances(centroids[distances.argmin(axis=1)], centroids),
                    1e-12,
                )
            )
            boundary_distances = (distances - distances.min(axis=1, keepdims=True)) / (
                2 * centroid_distances
            )
            rows, cells = np.nonzero(boundary_distances <= radius)
            candidates.append((rows, cells, boundary_distances[rows, cells]))

        (rows, first_cells, first_distances), (
            second_rows,
            second_cells,
            second_distances,
        ) = candidates
        counts = np.bincount(second_rows)
        first_idx = np.repeat(np.arange(len(rows)), counts[rows])
        second_idx = concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
        in_radius = (
            np.hypot(first_distances[first_idx], second_distances[second_idx]) <= radius
        )
        return (
            rows[first_idx[in_radius]],
            first_cells[first_idx[in_radius]] * len(self.halves[1])
            + second_cells[second_idx[in_radius]],
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors (rows) to queries (columns).

        Uses one table lookup per subspace.
        """
        residuals = np.hsplit(
            (queries - self._centre(list_id)).astype(np.float32), len(self.codebooks)
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvector, code in zip(
            self.codebooks, residuals, codes.T, strict=True
        ):
            distances += _squared_distances(codebook, subvector)[code]
        return distances
