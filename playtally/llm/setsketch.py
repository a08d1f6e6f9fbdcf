"""SetSketch (Ertl, 2021): a compact, mergeable sketch for estimating Jaccard similarity.

Each element draws one exponentially distributed value per register. A register stores the minimum
over the set, quantized to a power of ``base`` so that it fits in one byte.
"""

import math
from dataclasses import dataclass

import numpy as np

from playtally.llm.ragged import Ragged
from playtally.llm.words import mix_hashes

# Number of random register permutations. Each element selects one and XORs it with its own mask.
ORDERS = 256


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters. The defaults support sets of one to a billion elements."""

    registers: int = 512
    base: float = 1.1
    rate: float = 20.0

    def __post_init__(self) -> None:
        if self.registers < 1 or self.registers & (self.registers - 1):
            raise ValueError("The number of registers must be a power of two.")

    def of(self, sets: Ragged) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. An empty set gives zeros.

        Each element generates its values in ascending order, the n-th from the n-th quantile
        interval of the distribution. Once all registers of a set are filled, no later value can be
        smaller, so a large set terminates early after one value per element.
        """
        num_registers = self.registers
        random_bits = mix_hashes(
            np.arange(1, (ORDERS + 1) * num_registers + 1, dtype=np.uint64)
        ).reshape(-1, num_registers)
        permutations = np.argsort(random_bits[1:], axis=1).T.copy()
        multipliers = random_bits[0] | np.uint64(1)
        minima = np.full((len(sets), num_registers), num_registers, np.float32)
        active_rows = np.flatnonzero(sets.sizes)
        start_step = 0
        while len(active_rows) and start_step < num_registers:
            elements = sets.take(active_rows)
            hashes = elements.values
            permutation_ids = (hashes & np.uint64(ORDERS - 1)).view(np.int64)
            masked_offsets = (
                (hashes // np.uint64(ORDERS)) & np.uint64(num_registers - 1)
            ).view(np.int64)
            masked_offsets += np.repeat(active_rows * num_registers, elements.sizes)
            end_step = min(num_registers, start_step + 1 + start_step // 3)
            for step in range(start_step, end_step):
                draws = ((hashes * multipliers[step]) >> np.uint64(40)).view(np.int64)
                quantiles = draws.astype(np.float32) * np.float32(
                    2**-24
                ) + np.float32(step)
                np.minimum.at(
                    minima.reshape(-1),
                    permutations[step][permutation_ids] ^ masked_offsets,
                    quantiles,
                )
            active_rows = active_rows[minima[active_rows].max(axis=1) >= num_registers]
            start_step = end_step
        with np.errstate(divide="ignore"):
            values = -np.log1p(-minima / num_registers) / self.rate
            exponents = np.floor(1 - np.log(values) / math.log(self.base))
        return exponents.clip(0, 255).astype(np.uint8)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def jaccard(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity between a non-empty query set and each candidate set.

        Maximizes the joint likelihood of the counts of larger, smaller and equal registers. The
        likelihood is unimodal, so three rounds of coarse-to-fine grid search locate its maximum.
        """
        n_larger = np.count_nonzero(query > candidates, axis=1)[:, None]
        n_smaller = np.count_nonzero(query < candidates, axis=1)[:, None]
        n_equal = self.registers - n_larger - n_smaller
        rel_size = (query_size / (query_size + candidate_sizes))[:, None]
        upper_bound = np.minimum(
            rel_size / (1 - rel_size), (1 - rel_size) / rel_size
        ) * (1 - 1e-9)
        estimate = upper_bound / 2
        radius = upper_bound / 2
        for _ in range(3):
            grid = np.clip(estimate + radius * np.arange(-8, 9) / 8, 0, upper_bound)
            p_larger = self._chance_of_larger(rel_size - (1 - rel_size) * grid)
            p_smaller = self._chance_of_larger(1 - rel_size - rel_size * grid)
            log_likelihood = n_larger * np.log(p_larger) + n_smaller * np.log(p_smaller)
            log_likelihood += n_equal * np.log1p(-p_larger - p_smaller)
            estimate = np.take_along_axis(
                grid, log_likelihood.argmax(axis=1)[:, None], 1
            )
            radius = radius / 8
        return estimate[:, 0]

    def _chance_of_larger(self, diff_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(-diff_fraction * (1 - 1 / self.base)) / math.log(self.base)
