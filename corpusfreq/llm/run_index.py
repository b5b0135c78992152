"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Its size is proportional to the number of
runs, which stays small for repetitive passages. One index is built per shard of passages.
"""

from __future__ import annotations

import numpy as np

from corpusfreq.llm.arrays import sizes_to_offsets, find_run_offsets

_END, _SEPARATOR, _FIRST_CODE = 0, 1, 2


class RunIndex:
    """An r-index over the passages ``data[bounds[i]:bounds[i + 1]]`` of bytes or wider integers.

    Neither the text nor the suffix array is stored. For each run, the index stores its first row,
    that row's LF mapping, and the longest common prefix (LCP) lengths between the suffixes sampled
    at its boundaries and those of the nearest runs of the same symbol above and below.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        symbols = np.insert(_encode_symbols(data) + _FIRST_CODE, bounds[1:], _SEPARATOR)
        symbols = np.append(symbols, np.int16(_END))
        suffixes, ranks = _build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._bounds = bounds
        self._end_rows = ranks[bounds[1:] + np.arange(len(bounds) - 1)]
        self._runs = find_run_offsets(bwt)

        runs_by_symbol = np.argsort(bwt[self._runs[:-1]], kind="stable")
        self._targets = np.empty(self.n_runs, np.int64)
        self._targets[runs_by_symbol] = sizes_to_offsets(
            np.diff(self._runs)[runs_by_symbol]
        )[:-1]

        prev_runs = runs_by_symbol[:-1]
        next_runs = runs_by_symbol[1:]
        last_samples = (suffixes[self._runs[prev_runs + 1] - 1] - 1) % len(symbols)
        first_samples = (suffixes[self._runs[next_runs]] - 1) % len(symbols)
        self._above, self._below = np.zeros((2, self.n_runs), np.int64)
        self._above[next_runs] = self._below[prev_runs] = _common_prefix_lengths(
            symbols, last_samples, first_samples
        )

    @property
    def n_runs(self) -> int:
        return len(self._runs) - 1

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeat at each position, capped at the passage end.

        All passages are traversed together, from right to left. Inside a run, the LCP lengths with
        the rows above and below increase by one; at a run boundary they are reset to the sampled
        values.
        """
        sizes = np.diff(self._bounds)
        longest_first = np.argsort(-sizes)
        rows = self._end_rows[longest_first]
        ends = self._bounds[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(sizes), np.int64)
        match_lengths = np.zeros(self._bounds[-1], np.int32)
        for step in range(1, sizes.max(initial=0) + 1):
            n_active = np.count_nonzero(sizes >= step)
            rows = rows[:n_active]
            run = self._runs.searchsorted(rows, side="right") - 1
            offset_in_run = rows - self._runs[run]
            lcp_above = np.where(
                offset_in_run == 0, self._above[run], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self._runs[run + 1],
                self._below[run],
                lcp_below[:n_active] + 1,
            )
            match_lengths[ends[:n_active] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
            rows = self._targets[run] + offset_in_run
        return match_lengths


def _encode_symbols(data: np.ndarray) -> np.ndarray:
    """Encode symbols as small integers: bytes by value, wider types by dense rank."""
    return (
        data.astype(np.int16)
        if data.itemsize == 1
        else np.unique(data, return_inverse=True)[1]
    )


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse. Each sort key packs as many ranks as fit 63 bits."""
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(size, np.int64)
        for shift in range(0, min(63 // bits * prefix_length, size), prefix_length):
            keys <<= bits
            keys[: size - shift] |= ranks[shift:]
        suffixes = np.argsort(keys)
        keys = keys[suffixes]
        ranks[suffixes] = sizes_to_offsets(keys[1:] != keys[:-1])
        if ranks[suffixes[-1]] == size - 1:
            return suffixes, ranks
        prefix_length *= 63 // bits


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return LCP lengths for pairs of distinct suffixes. The end sentinel ensures termination."""
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    while len(pairs):
        matching = np.flatnonzero(symbols[left] == symbols[right])
        pairs = pairs[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lengths[pairs] += 1
    return lengths
