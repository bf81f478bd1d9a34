"""Picks the best entries of many groups at once."""

from __future__ import annotations

import numpy as np


def best(group: np.ndarray, score: np.ndarray, item: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, by group and rank; equal scores go by ascending item."""
    order = np.lexsort((item, -score, group))
    sorted_group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < k]
