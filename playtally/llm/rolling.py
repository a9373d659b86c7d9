"""Rolling hashes of short byte strings, computed for all places of a text at once."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """64-bit hash of the ``gram`` bytes from each place of ``data``
    on; empty when the data are shorter. Equal bytes give equal hashes anywhere."""
    if len(data) < gram:
        return np.empty(0, np.uint64)
    hashes, width = (data.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while width < gram:
        step = min(width, gram - width)
        left, right = hashes[:-step], hashes[step:]
        hashes = (left ^ (left >> np.uint64(29))) * _MIX + right
        width += step
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    return hashes
