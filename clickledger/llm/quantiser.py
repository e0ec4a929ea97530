"""Product quantisation with coarse inverted lists (Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual from that
centroid is split into subvectors, each encoded as the index of its nearest codeword.
"""

import math
from typing import NamedTuple, Self

import numpy as np

CODEWORDS = 256
SUBSPACE_WIDTH = 4
# Minimum average number of training vectors per centroid.
SAMPLES_PER_LIST = 8

_KMEANS_ITERATIONS = 6
_CODEBOOK_SAMPLE_SIZE = 32 * CODEWORDS
_PROBE_TRIALS = 2000
_ROWS_PER_BATCH = 1024
_TOLERANCE = 1e-4


def normalize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then zero-pad or truncate them to the index `width`.

    Truncation can only reduce distances, so it adds work but never drops candidates.
    """
    normalized = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :width]
    return np.pad(
        normalized.astype(np.float32), ((0, 0), (0, width - normalized.shape[1]))
    )


def cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting each point's squared norm."""
    return points @ (-2 * centroids.T) + (centroids**2).sum(axis=1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [
            _partial_squared_distances(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm on shuffled points, using the first points as initial centroids."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(nearest, axis, len(centroids)) for axis in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into subvectors, with shape (subspaces, vectors, SUBSPACE_WIDTH)."""
    subvectors = vectors.reshape(
        len(vectors), vectors.shape[1] // SUBSPACE_WIDTH, SUBSPACE_WIDTH
    )
    return np.ascontiguousarray(subvectors.swapaxes(0, 1))


def _tune_probe_params(
    sample: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> tuple[int, float]:
    """Estimate the probe count and margin that each achieve `recall` for pairs at the threshold.

    Synthetic pairs are generated by rotating sample vectors towards other sample vectors. A pair
    is recalled if either vector probes the other's inverted list.
    """
    rng = np.random.default_rng(0)
    first, tangent = sample[rng.integers(len(sample), size=(2, _PROBE_TRIALS))]
    tangent = tangent + rng.normal(scale=1e-3, size=tangent.shape).astype(np.float32)
    tangent -= (tangent * first).sum(axis=1, keepdims=True) * first
    second = threshold * first + math.sqrt(1 - threshold**2) * normalize_vectors(
        tangent, tangent.shape[1]
    )

    def compute_rank_and_gap(queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        dists = _partial_squared_distances(queries, centroids)
        list_dist = dists[
            np.arange(len(queries)), _find_nearest_centroids(neighbours, centroids)
        ]
        return np.stack(
            [(dists <= list_dist[:, None]).sum(axis=1), list_dist - dists.min(axis=1)]
        )

    required = np.minimum(
        compute_rank_and_gap(first, second), compute_rank_and_gap(second, first)
    )
    probes, margin = np.quantile(required, recall, axis=1, method="higher")
    return int(probes), float(margin)


def _code_dtype(subspaces: int) -> np.dtype:
    """Return the code dtype: list id, codeword ids, and the reconstruction's squared norm and error."""
    fields = [
        ("home", "<i4"),
        ("words", "u1", (subspaces,)),
        ("square", "<f4"),
        ("error", "<f4"),
    ]
    return np.dtype(fields)


class Quantiser(NamedTuple):
    """An IVF-PQ model: coarse centroids, per-subspace codebooks and minimum probe settings."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, total: int, threshold: float, recall: float
    ) -> Self:
        """Fit the quantiser to a shuffled sample drawn from `total` unit vectors.

        The vector dimension must be a multiple of `SUBSPACE_WIDTH`. Quantisation error is biased
        low on the centroids' training data, so the codebooks and probe settings are fitted on a
        holdout split.
        """
        split_size = max(1, len(sample) // 4)
        holdout = sample[:split_size][:_CODEBOOK_SAMPLE_SIZE]
        train = sample[-3 * split_size :]
        num_lists = max(1, min(4 * math.isqrt(total), len(train) // SAMPLES_PER_LIST))
        centroids = _k_means(train, num_lists)
        residuals = _split_subspaces(
            holdout - centroids[_find_nearest_centroids(holdout, centroids)]
        )
        codebooks = np.array(
            [_k_means(subvectors, CODEWORDS) for subvectors in residuals]
        )
        return cls(
            centroids,
            codebooks,
            *_tune_probe_params(holdout, centroids, threshold, recall),
        )

    @property
    def width(self) -> int:
        """The number of indexed dimensions."""
        return self.centroids.shape[1]

    def lists_to_visit(self, radius: float, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the inverted lists each unit vector probes for neighbours within `radius`.

        The vector's assigned list comes first. It probes the `probes` nearest lists, plus any
        whose squared distance exceeds that of its assigned list by at most `margin`, so more lists
        are probed where centroids are dense.

        A vector within `radius` of its centroid may be one of many near duplicates spanning any
        number of lists. It therefore also probes every list that could contain a neighbour: those
        whose bisecting hyperplane with its assigned list is within `radius` of the vector.
        """
        dists = _partial_squared_distances(vectors, self.centroids)
        list_ids = dists.argmin(axis=1)
        gaps = dists - dists.min(axis=1, keepdims=True)
        last_probe_gap = np.partition(gaps, self.probes - 1, axis=1)[
            :, self.probes - 1, None
        ]
        probe_mask = gaps <= np.maximum(last_probe_gap, self.margin)

        near_centroid = (
            np.linalg.norm(vectors - self.centroids[list_ids], axis=1)
            <= radius + _TOLERANCE
        )
        assigned = self.centroids[list_ids[near_centroid]]
        centroid_sq_dists = _partial_squared_distances(assigned, self.centroids) + (
            assigned**2
        ).sum(axis=1, keepdims=True)
        hyperplane_dists = gaps[near_centroid] / (
            2 * np.sqrt(centroid_sq_dists + _TOLERANCE)
        )
        probe_mask[near_centroid] |= hyperplane_dists <= radius + _TOLERANCE

        vector_idx, probe_ids = np.nonzero(probe_mask)
        probe_ids = probe_ids[
            np.lexsort((probe_ids != list_ids[vector_idx], vector_idx))
        ].astype(np.int32)
        return np.split(probe_ids, probe_mask.sum(axis=1).cumsum()[:-1])

    def encode(self, vectors: np.ndarray, list_ids: np.ndarray) -> list[bytes]:
        """Encode each unit vector relative to the centroid of its assigned list."""
        subvectors = _split_subspaces(vectors - self.centroids[list_ids])
        codeword_ids = np.array(
            [_find_nearest_centroids(*pair) for pair in zip(subvectors, self.codebooks)]
        )
        residuals = np.take_along_axis(self.codebooks, codeword_ids[:, :, None], axis=1)
        decoded = self.centroids[list_ids] + np.hstack(residuals)
        fields = (
            list_ids,
            codeword_ids.T,
            (decoded**2).sum(axis=1),
            np.linalg.norm(vectors - decoded, axis=1),
        )
        codes = np.rec.fromarrays(fields, dtype=_code_dtype(len(codeword_ids)))
        return codes.view(f"V{codes.itemsize}").tolist()

    def may_be_within(
        self, radius: float, encoded: list[bytes], queries: np.ndarray
    ) -> np.ndarray:
        """Return a (codes, queries) mask of pairs whose true distance may be within `radius`.

        Asymmetric distances are computed from lookup tables of each query's dot products with the
        centroids and codewords. By the triangle inequality, they differ from the true distances
        by at most the code's reconstruction error.
        """
        codes = np.frombuffer(b"".join(encoded), _code_dtype(len(self.codebooks)))
        list_ids, inverse = np.unique(codes["home"], return_inverse=True)
        dot_products = (self.centroids[list_ids] @ queries.T)[inverse]
        for subvectors, codebook, codeword_ids in zip(
            _split_subspaces(queries), self.codebooks, codes["words"].T
        ):
            dot_products += (codebook @ subvectors.T)[codeword_ids]
        squared_distances = (
            codes["square"][:, None] - 2 * dot_products + (queries**2).sum(axis=1)
        )
        return squared_distances <= (radius + codes["error"][:, None]) ** 2 + _TOLERANCE
