"""Positions of points on a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of ``cells`` (coordinates below ``2**bits``), as 64-bit keys.

    Neighbouring places are neighbouring cells.  ``bits`` times the number of
    dimensions must not exceed 63.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    if bits * dims > 63:
        raise ValueError("too many bits for a 64-bit key")
    # Undo the curve's reflections and exchanges from the coarsest cell inwards.
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(dims):
            upper = (x[i] & level) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flips ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys
