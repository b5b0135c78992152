"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, shiftright

BITS_PER_HASH = 1024
MAX_BITS = 1 << 28

_PROBE_SHIFTS = (0, 32)


def build_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter for a column, capped at ``MAX_BITS`` at the cost of false positives."""
    n_bits = min(MAX_BITS, BITS_PER_HASH << hashes.count().bit_length())
    probes = array(
        *(shiftright(column, shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS)
    )
    bitmasks = (
        hashes.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bits


def passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the filter, with no false negatives."""
    indices = np.arange(len(hashes))
    hashes = hashes.view(np.int64)
    for shift in _PROBE_SHIFTS:
        bit = (hashes >> shift) & (64 * len(bits) - 1)
        matches = np.flatnonzero((bits[bit >> 6] >> (bit & 63)) & 1)
        indices = indices[matches]
        hashes = hashes[matches]
    return indices
