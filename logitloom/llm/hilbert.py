"""Hilbert curve indexing. The curve visits every cell of a grid, always moving between adjacent cells."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling 2004). It must fit in 63 bits."""
    axes = np.array(points.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # Map the sub-cube to the canonical orientation: reflect the first axis, or swap it with this one.
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits now form the Gray-coded index; decode it to binary.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((keys ^ axis >> level) & 1)
    return keys
