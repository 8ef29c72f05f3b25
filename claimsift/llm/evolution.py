"""A grouping genetic algorithm for bin packing, run on each island (subpopulation) between migrations.

A packing is an array of bin indices, one per document, with documents sorted longest first and bins numbered
consecutively. Offspring inherit whole bins rather than individual document assignments (Falkenauer, 1996, "A Hybrid
Grouping Genetic Algorithm for Bin Packing").
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

BIN_TYPE = np.dtype("<i4")
_UNASSIGNED_BIN = -1
_BIN_BITS = 32
_MAX_INJECTED_BINS = 4
_MAX_REMOVED_BINS = 12


@dataclass(frozen=True)
class Island:
    """Genetic operators for one island, with its own RNG. Document ``lengths`` are in descending order."""

    lengths: np.ndarray
    capacity: int
    rng: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads; lower is better.

        The second term favors concentrating free space in a few bins, which makes it easier to eliminate one.
        """
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, disorder: float = 0.0) -> np.ndarray:
        """Place unassigned documents in the fullest bin with room, longest first; ``disorder`` jitters the order."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED_BIN)
        jitter = 1 + disorder * self.rng.standard_normal(len(unassigned))
        unassigned = unassigned[
            np.argsort(-self.lengths[unassigned] * jitter, kind="stable")
        ]
        loads = self.fills(packing)
        packing = np.append(np.cumsum(loads > 0) - 1, _UNASSIGNED_BIN).astype(BIN_TYPE)[
            packing
        ]
        free_space = self.capacity - loads[loads > 0]

        # Encode open bins as sorted integers: free space in the high bits, bin index in the low bits.
        num_bins, assignments = len(free_space), []
        open_bins = np.sort(
            (free_space << _BIN_BITS | np.arange(num_bins))[free_space > 0]
        ).tolist()
        for encoded_length in (self.lengths[unassigned] << _BIN_BITS).tolist():
            idx = bisect_left(open_bins, encoded_length)
            if idx < len(open_bins):
                entry = open_bins.pop(idx) - encoded_length
            else:
                entry = (self.capacity << _BIN_BITS | num_bins) - encoded_length
                num_bins = num_bins + 1
            assignments.append(entry & (1 << _BIN_BITS) - 1)
            if entry >> _BIN_BITS:
                insort(open_bins, entry)
        packing[unassigned] = assignments
        return packing

    def settle(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and best fit with increasingly randomized orders."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED_BIN, BIN_TYPE)
        return [
            self.best_fit(empty_packing, disorder)
            for disorder in np.linspace(0, 0.3, size) ** 2
        ]

    def _pick(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of one to ``max_bins`` bins, sampled in proportion to their weights."""
        cum_weights = np.cumsum(weights)
        mask = np.zeros(len(weights), bool)
        mask[
            np.searchsorted(
                cum_weights,
                self.rng.random(self.rng.integers(1, max_bins + 1)) * cum_weights[-1],
            )
        ] = True
        return mask

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, preferring those whose documents are in underfilled recipient bins.

        Recipient bins that would duplicate an injected document are removed, and their remaining
        documents are reassigned by best fit.
        """
        loads = self.fills(donor)
        free_space = self.capacity - self.fills(recipient)
        gains = np.bincount(donor, free_space[recipient]) + 1
        injected = self._pick(gains * (loads >= loads.mean()), _MAX_INJECTED_BINS)[
            donor
        ]
        removed = np.zeros(len(free_space), bool)
        removed[recipient[injected]] = True
        partial_packing = np.where(removed[recipient], _UNASSIGNED_BIN, recipient)
        return self.best_fit(
            np.where(injected, donor + len(free_space), partial_packing)
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few bins, favoring underfilled ones, and reassign their documents in a randomized order."""
        removed = self._pick(
            self.capacity - self.fills(packing) + 0.1, _MAX_REMOVED_BINS
        )
        return self.best_fit(
            np.where(removed[packing], _UNASSIGNED_BIN, packing), disorder=0.3
        )

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve and return the ``size`` best packings, best first. Stop early at the lower bound on the bin count."""
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            by_cost = {cost: by_cost[cost] for cost in sorted(by_cost)[:size]}
            if min(by_cost)[0] == min_bins:
                break
            ranked = list(by_cost.values())
            first_idx, second_idx, donor_idx = self.rng.integers(len(ranked), size=3)
            recipient = ranked[min(first_idx, second_idx)]
            for child in (
                self.crossover(recipient, ranked[donor_idx]),
                self.mutate(recipient),
            ):
                by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]
