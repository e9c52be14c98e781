"""Multi-probe p-stable LSH for maximum inner product search.

Each hash function quantizes a random Gaussian projection into equal-width slots (Datar, Immorlica, Indyk and Mirrokni,
2004), and a bucket is identified by the slots of all hashes in its table. Vectors are first lifted onto a unit sphere
with one extra dimension, where maximizing inner product is equivalent to minimizing distance (Neyshabur and Srebro, 2015).
"""

from dataclasses import dataclass

import numpy as np


def generate_perturbation_sets(n_hashes: int, n_sets: int) -> np.ndarray:
    """Return the ``n_sets`` perturbation sets with the lowest expected score (Lv et al., "Multi-probe LSH", 2007).

    Hashes are ranked by the query's distance to a slot boundary. Each row specifies, per hash, whether to cross the
    nearer boundary (1), the farther one (-1) or neither (0). Its score is the sum of squared distances to those crossed.
    """
    perturbations = np.zeros((1, 0), np.int64)
    scores = np.zeros(1)
    for rank in range(1, n_hashes + 1):
        near_score = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
        far_score = 1 - rank / (n_hashes + 1) + near_score
        perturbations = np.column_stack(
            [np.tile(perturbations, (3, 1)), np.repeat([0, 1, -1], len(perturbations))]
        )
        scores = np.concatenate([scores, scores + near_score, scores + far_score])
        best_indices = np.argsort(scores, kind="stable")[:n_sets]
        perturbations = perturbations[best_indices]
        scores = scores[best_indices]
    return perturbations


@dataclass(frozen=True)
class StableHashes:
    """Hash functions for all LSH tables, for vectors with norm at most ``max_norm``.

    A bucket key is a random linear combination of the slot indices, with the table index in its lowest byte.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    max_norm: float

    @classmethod
    def draw(
        cls,
        shape: tuple[int, int],
        dimension: int,
        width: float,
        max_norm: float,
        seed: int,
    ) -> "StableHashes":
        """Sample random hash functions. ``shape`` is the number of tables (at most 256) and of hashes per table."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(*shape, dimension + 1)) / width
        return cls(
            directions,
            rng.random(shape),
            rng.integers(1 << 55, size=shape) << 8,
            max_norm,
        )

    def _positions(self, lifted: np.ndarray) -> np.ndarray:
        return np.einsum("nd,thd->nth", lifted, self.directions) + self.shifts

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self.multipliers).sum(
            axis=2
        ) + np.arange(len(self.shifts))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("nd,nd->n", scaled, scaled), 0))
        return self._keys(self._positions(np.column_stack([scaled, extra_coord])))

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most likely to contain a neighbour first."""
        normalized = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        projections = self._positions(
            np.column_stack([normalized, np.zeros(len(normalized))])
        )
        slot_offsets = projections % 1
        order = np.argsort(np.minimum(slot_offsets, 1 - slot_offsets), axis=2)
        distances = np.take_along_axis(
            np.minimum(slot_offsets, 1 - slot_offsets), order, axis=2
        )
        key_deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -self.multipliers, self.multipliers),
            order,
            axis=2,
        )
        perturbations = generate_perturbation_sets(
            distances.shape[2], 2 * -(-n_probes // distances.shape[1])
        )
        scores = (
            distances**2 @ (perturbations == 1).T
            + (1 - distances) ** 2 @ (perturbations == -1).T
        )
        keys = self._keys(projections)[:, :, None] + key_deltas @ perturbations.T
        best_indices = np.argsort(
            scores.reshape(len(normalized), -1), axis=1, kind="stable"
        )[:, :n_probes]
        return np.take_along_axis(
            keys.reshape(len(normalized), -1), best_indices, axis=1
        )
