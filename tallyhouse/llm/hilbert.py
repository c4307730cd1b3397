"""Hilbert curve indexing. The curve visits every cell of a grid, and consecutive indices are adjacent cells."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``. Coordinates have ``bits`` bits each, at most 63 in total.

    Uses the method of Skilling (2004): undo the rotations and reflections at each level, then decode the Gray code.
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
