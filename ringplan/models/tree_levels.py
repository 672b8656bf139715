"""Vectorized feature binning and traversal of the top levels of a decision tree."""

from collections.abc import Iterable, Sequence

import numpy as np


def bin_features(
    features: np.ndarray, bin_edges: Iterable[Sequence[float]]
) -> np.ndarray:
    """Return each value's bin index: the number of its feature's edges below it. `features` has one row per feature."""
    return np.array(list(map(np.searchsorted, bin_edges, features)), np.uint8).reshape(
        features.shape
    )


def leaf_indices(
    features: np.ndarray, split_features: Sequence[int], thresholds: Sequence[float]
) -> np.ndarray:
    """Return each sample's leaf index, numbered left to right, in a tree with at most eight full levels of splits.

    `features` has one row per feature, and samples above a split's threshold go right. At shallow depths, comparing
    all samples at every node is faster than looking up each sample's node and then its feature value.
    """
    positions = np.zeros(features.shape[1], np.uint8)
    for depth in range(len(thresholds).bit_length()):
        goes_right = np.zeros(len(positions), bool)
        for position, node in enumerate(range(2**depth - 1, 2 ** (depth + 1) - 1)):
            goes_right |= (positions == position) & (
                features[split_features[node]] > thresholds[node]
            )
        positions += positions + goes_right.view(np.uint8)
    return positions
