"""Prefix-free parsing (Boucher et al., 2019), limited to the depth needed to find fixed-length repeats.

A *trigger* is a fixed-width string selected by its rolling hashes. A *phrase* runs from the start of one trigger
to the end of the next. The distinct phrases form the *dictionary*, and a text's sequence of phrases is its
*parse*. Each suffix of a text is a suffix of a phrase followed by a suffix of the parse. Phrase suffixes end with
their only trigger, so none is a prefix of another. Text suffixes can therefore be sorted by phrase suffix, with
ties broken by the parse.

Here a string is a trigger if its minimum rolling hash is its first or last. Unlike testing for a hash of zero
modulo p, this bounds the gap between triggers, so every *window* of ``length`` bytes contains a complete phrase.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewake.llm.arrays import counts_to_offsets, run_indices, positions_in_run

_HASH_BASE = np.uint32(0x9E3779B1)


class ParseSteps(NamedTuple):
    """One entry per phrase of the parse, covering the windows in which it is the first complete phrase."""

    text: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray
    phrase_start: np.ndarray
    phrase_end: np.ndarray


@dataclass(frozen=True)
class Parser:
    length: int

    def __post_init__(self):
        if self.length < 3:
            raise ValueError("repeats must be at least three bytes long")

    @property
    def hash_width(self) -> int:
        return min(max(self.length // 4, 1), 8)

    @property
    def max_gap(self) -> int:
        return (self.length - self.hash_width + 1) // 3

    @property
    def trigger_width(self) -> int:
        return self.max_gap + self.hash_width

    def triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.trigger_width:
            return np.empty(0, np.int64)
        hashes = np.zeros(len(data) - self.hash_width + 1, np.uint32)
        for shift in range(self.hash_width):
            hashes += data[shift : shift + len(hashes)]
            hashes *= _HASH_BASE
        rolling_min, span = hashes, 1
        while step := min(span, self.max_gap + 1 - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[self.max_gap :])
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> ParseSteps:
        """Parse concatenated texts. Every window within a text belongs to exactly one step."""
        triggers = self.triggers(data)
        text_indices = np.searchsorted(offsets, triggers, side="right") - 1
        first_window = np.maximum(
            np.concatenate(([0], triggers + 1))[:-1], offsets[text_indices]
        )
        last_window = np.minimum(triggers, offsets[text_indices + 1] - self.length)
        nonempty = np.flatnonzero(first_window <= last_window)
        phrase_end = triggers[nonempty + 1] + self.trigger_width
        return ParseSteps(
            text_indices[nonempty],
            first_window[nonempty],
            (last_window - first_window + 1)[nonempty],
            triggers[nonempty],
            phrase_end,
        )

    def suffix_order(
        self,
        data: np.ndarray,
        first_window: np.ndarray,
        n_windows: np.ndarray,
        phrase_start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of the given steps' windows, and a mask of which adjacent pairs are equal.

        Windows are numbered consecutively across steps, in input order.
        """
        step_indices = run_indices(n_windows)
        window_offsets = positions_in_run(n_windows)
        prefix_lengths = phrase_start - first_window

        # Build the suffix array of the dictionary. Each distinct phrase is sorted only once.
        width = self.max_gap + self.trigger_width
        dictionary, phrase_ids = _rank_substrings(
            data, first_window, prefix_lengths + self.trigger_width, width
        )
        n_suffixes = np.zeros(len(dictionary), np.int64)
        n_suffixes[phrase_ids] = prefix_lengths + 1
        suffix_phrase_ids = run_indices(n_suffixes)
        suffix_offsets = positions_in_run(n_suffixes)
        lengths = (
            n_suffixes[suffix_phrase_ids] - 1 - suffix_offsets + self.trigger_width
        )
        _, suffix_rank = _rank_substrings(
            dictionary.ravel(),
            suffix_phrase_ids * width + suffix_offsets,
            lengths,
            width,
        )

        # Build the suffix array and longest common prefix (LCP) array of the parse. Phrases are prefix-free, so
        # phrase sequences sort in the same order as their bytes.
        tails, tail_rank = _rank_substrings(
            data,
            phrase_start,
            n_windows - 1 + self.length - prefix_lengths,
            self.length,
        )
        adjacent_lcp = np.argmax(tails[1:] != tails[:-1], axis=1)

        dictionary_rank = suffix_rank[
            counts_to_offsets(n_suffixes)[phrase_ids][step_indices] + window_offsets
        ]
        parse_rank = tail_rank[step_indices]
        order = np.argsort(dictionary_rank * len(tails) + parse_rank)
        equals_next = np.diff(dictionary_rank[order]) == 0
        left = order[:-1][equals_next]
        right = order[1:][equals_next]
        lcp = _range_minima(
            adjacent_lcp, parse_rank[left], parse_rank[right], empty=self.length
        )
        equals_next[equals_next] = (
            prefix_lengths[step_indices[left]] - window_offsets[left] + lcp
            >= self.length
        )
        return order, equals_next


def _rank_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct substrings as zero-padded rows, and the row index of each input substring."""
    rows = sliding_window_view(
        np.concatenate((data, np.zeros(width, np.uint8))), width
    )[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    distinct, rank = np.unique(rows.view(f"S{width}").ravel(), return_inverse=True)
    return distinct.view(np.uint8).reshape(-1, width), rank


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, empty: int
) -> np.ndarray:
    """Return the minimum of each range [start, end), using two overlapping power-of-two spans (sparse table)."""
    minima, span = np.full(len(starts), empty), 1
    while len(active := np.flatnonzero(ends - starts >= span)):
        minima[active] = np.minimum(values[starts[active]], values[ends[active] - span])
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima
