"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so within a *band* of sizes they differ in at most k elements. The domain is
hashed into enough *groups* that one of them holds at most ``spare`` of the differences. Each group is cut into
``cells``, and every subset that leaves out ``spare`` cells is signed. One of these subsets avoids all differences,
and so has the same signature in both sets.

Sets sign a little more than that takes, so similar ones share not just one signature but ``min_shared`` of them. A
set that shares fewer with the whole corpus, as one with a single common passage does, needs no comparison at all.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from tablewake.llm.arrays import (
    flatten_lists,
    counts_to_offsets,
    run_indices,
    positions_in_run,
    mix64,
)

# Groups beyond the necessary number let a set do without its emptiest signatures, which unrelated sets share.
_GROUP_SURPLUS = 1.25
# Similar sets share one more signature for so many allowed differences. The surplus of groups must cover that.
_DIFFERENCES_PER_SHARED = 12


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Band b holds the sizes that have b binary digits."""
    return np.frexp(sizes)[1].astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    threshold: float = 0.8
    cells: int = 3
    spare: int = 1

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 <= self.spare < self.cells:
            raise ValueError(
                "the threshold must lie in (0, 1], and a subset must keep at least one cell"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def similar(self, n_shared, n_union):
        """The threshold test in whole numbers, for arrays and columns alike."""
        top, bottom = self._ratio
        return n_shared * bottom >= n_union * top

    def _max_differences(self, both_sizes: np.ndarray) -> np.ndarray:
        top, bottom = self._ratio
        return both_sizes * (bottom - top) // (bottom + top)

    def _margin(self, band: np.ndarray) -> np.ndarray:
        return self._max_differences(2 * ((1 << band) - 1)) // _DIFFERENCES_PER_SHARED

    def min_shared(self, sizes: np.ndarray) -> np.ndarray:
        """How many signatures a set of each size has in common with any similar set, at least."""
        return 1 + self._margin(_size_band(sizes))

    def signatures(self, sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of sets of hashes, and the row that each belongs to."""
        top, bottom = self._ratio
        sizes = flatten_lists(sets)[1]
        largest_partner = sizes * bottom // top
        # A pair meets in the band of its larger set, so a set near a band's end signs in the next one too.
        n_bands = (_size_band(largest_partner) - _size_band(sizes) + 1) * (sizes > 0)
        row = run_indices(n_bands)
        band = _size_band(sizes)[row] + positions_in_run(n_bands)
        band_end = (1 << band) - 1
        n_groups = np.ceil(
            _GROUP_SURPLUS
            * (self._max_differences(2 * band_end) + 1)
            / (self.spare + 1)
        ).astype(int)

        signatures, fill = self._enumerate(sets.take(row), band, n_groups)
        differences = self._max_differences(
            sizes[row] + np.minimum(largest_partner[row], band_end)
        )
        chosen, signer = self._fullest(fill, n_groups, differences + self._margin(band))
        return signatures.ravel()[chosen].view(np.int64), row[signer]

    def _enumerate(
        self, sets: pa.ListArray, band: np.ndarray, n_groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For every group of every set, and every subset of its cells: the signature and the number of elements."""
        elements, sizes = flatten_lists(sets)
        first_group = counts_to_offsets(n_groups)
        cell = np.repeat(first_group[:-1] * self.cells, sizes) + elements % np.repeat(
            n_groups * self.cells, sizes
        )
        sums = np.zeros(first_group[-1] * self.cells, np.int64)
        np.add.at(sums, cell, mix64(elements).view(np.int64))
        counts = np.bincount(cell, minlength=len(sums))

        subsets = list(combinations(range(self.cells), self.cells - self.spare))
        holds = np.array(
            [[number in subset for subset in subsets] for number in range(self.cells)],
            np.int64,
        )
        slot = ((np.repeat(band, n_groups) << 32) + positions_in_run(n_groups))[
            :, None
        ] * len(subsets) + np.arange(len(subsets))
        signatures = (sums.reshape(-1, self.cells) @ holds).view(np.uint64) + mix64(
            slot
        )
        return signatures, counts.reshape(-1, self.cells) @ holds

    def _fullest(
        self, fill: np.ndarray, n_groups: np.ndarray, differences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Take each set's signatures, fullest first, until its allowed differences could not change them all.

        All sets rank signatures alike, so the first one that two similar sets have in common is taken by both. Each
        difference that is allowed for beyond the real ones takes in the next common signature too.
        """
        n_subsets = fill.shape[1]
        # Differences in d cells of a group leave the subsets that spare them all. Changing one more takes another.
        takes_a_difference = np.zeros(n_subsets, np.int64)
        takes_a_difference[
            [
                n_subsets - comb(self.cells - d, self.spare - d)
                for d in range(self.spare + 1)
            ]
        ] = 1
        cost = np.empty_like(fill)
        np.put_along_axis(
            cost, np.argsort(-fill, axis=1, kind="stable"), takes_a_difference, axis=1
        )

        signer = run_indices(n_groups * n_subsets)
        order = np.argsort((signer << 32) - fill.ravel(), kind="stable")
        spent = counts_to_offsets(cost.ravel()[order])
        taken = (
            spent[:-1]
            <= (spent[counts_to_offsets(n_groups * n_subsets)[:-1]] + differences)[
                signer
            ]
        )
        return order[taken], signer[taken]
