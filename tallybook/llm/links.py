"""Vectorized union-find, used to reduce the links found by a task to at most one per row."""

import numpy as np


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` and ``right`` pairwise in place. ``roots`` maps each row to the smallest row in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
