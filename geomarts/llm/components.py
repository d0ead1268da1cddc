"""Connected components within one task."""

from __future__ import annotations

import numpy as np


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' component; links are a[i]-b[i]."""
    root = np.arange(n)
    while len(a := a[(apart := root[a] != root[b])]):
        b = b[apart]
        least = np.minimum(root[a], root[b])
        for node in (a, b, root[a], root[b]):
            np.minimum.at(root, node, least)
        while (root[root] != root).any():
            root = root[root]
    return root
