"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coordinates``, whose values must be in ``range(2 ** bits)``.

    Cells with consecutive keys are spatially adjacent. Each key uses ``bits`` bits per dimension.
    """
    axes = np.array(coordinates.T, np.int64)
    if bits * len(axes) > 63:
        raise ValueError("a key must fit in 63 bits")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
