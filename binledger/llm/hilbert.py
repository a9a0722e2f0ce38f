"""Hilbert curve indexing using Skilling's transposition method (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below ``2**bits``.

    Keys are limited to 63 bits across all axes. Consecutive indices are always adjacent cells.
    """
    axes = coordinates.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_invert = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved Gray code: each output bit is the XOR of the input bits so far.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
