"""Locality-sensitive hash (LSH) tables based on 2-stable projections, and their probe sequences.

The hashes are those of Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions"
(2004), and the probing follows Lv et al., "Multi-Probe LSH" (2007).
"""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantize several random projections into slots of equal ``width``.

    A bucket's key is a random linear function of its slot indices, so moving to an adjacent slot adds or
    subtracts one multiplier. A query visits its ``probes`` most promising buckets across all tables.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    width: float
    probes: int

    @classmethod
    def random(
        cls,
        dimension: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int,
    ) -> "HashTables":
        """Create tables with ``hashes`` random Gaussian projections each."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(dimension, tables, hashes)),
            rng.random((tables, hashes)),
            rng.integers(1 << 62, size=(tables, hashes)),
            generate_perturbation_sets(hashes, probes),
            width,
            probes,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._locate(vectors)[0]

    def probe_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector, those most likely to contain a neighbour first.

        That probability decreases with the sum of squared distances to the slot boundaries a probe crosses.
        """
        keys, slot_offsets = self._locate(vectors)
        boundary_distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=-1)
        boundary_order = np.argsort(boundary_distances, axis=-1)
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=-1)[
            None
        ]
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, -1) ** 2
            @ self.perturbations.T
        )
        perturbed_keys = (
            keys[..., None]
            + np.take_along_axis(key_deltas, boundary_order, -1) @ self.perturbations.T
        )
        top_indices = np.argsort(costs.reshape(len(vectors), -1), kind="stable")[
            :, : self.probes
        ]
        return np.take_along_axis(
            perturbed_keys.reshape(len(vectors), -1), top_indices, -1
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = (
            np.tensordot(vectors, self.directions, 1) / self.width + self.shifts
        )
        slots, slot_offsets = np.divmod(np.clip(projections, -1e18, 1e18), 1)
        return (slots.astype(np.int64) * self.multipliers).sum(axis=-1) + np.arange(
            len(self.shifts)
        ), slot_offsets


def generate_perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return the sets of slot boundaries to cross as rows of 0 and 1, ordered by ascending expected cost.

    Boundaries are indexed nearest first, so the j-th and the j-th from the end bound the same slot and cannot
    both be crossed. Each set is derived from an earlier one by advancing its last boundary (shift) or
    appending the next (expand).
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate([near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1]])
    perturbations, heap = [()], [(costs[0], (0,))]
    while heap and len(perturbations) < count:
        _, boundaries = heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(np.arange(len(costs)), boundaries) for boundaries in perturbations],
        np.int64,
    )
