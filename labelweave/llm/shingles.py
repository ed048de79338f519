"""Word shingles of whole texts as 64-bit hashes.

Words are the runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIERS[-1]
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: Sequence[str | None]) -> list[np.ndarray]:
    """For each text the hashes of its words in order; a null text has none."""
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    flat = [w for ws in words for w in ws]
    hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False) if flat else np.empty(0, np.uint64)
    return np.split(hashes, np.cumsum([len(ws) for ws in words]))[: len(words)]


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word shingles of a text in order, repeats included.

    A text with fewer words counts as one shingle, one without words has none.
    """
    k = min(n, len(words))
    if k == 0:
        return words
    total = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        total += _mix(words[i : len(words) - k + 1 + i]) * _MULTIPLIERS[i]
    return _mix(total)
