"""Gradient-boosted decision trees for two classes, as plain arrays that a task can apply to many rows at once."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 32
_LEAF_PENALTY = 1.0

# Rows whose probability is already this close to their label have no say in the choice of splits.
_CONVERGENCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: the root is 1, and node i has the children 2i and 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
        seed: int,
    ) -> Self:
        """Newton boosting of the logistic loss on quantile bins.

        Each tree sees a random half of the features, so that no single one decides everything.
        """
        cuts = np.quantile(
            rows, np.arange(1, _BINS + 1) / _BINS, axis=0, method="lower"
        ).T
        bins = np.stack(
            [np.searchsorted(own, column) for own, column in zip(cuts, rows.T)]
        ).astype(np.uint8)
        random = np.random.default_rng(seed)
        margins = np.zeros(len(rows))
        width = 1 << depth
        model = cls(
            np.zeros((trees, width), int),
            np.zeros((trees, width), rows.dtype),
            np.zeros((trees, width)),
        )
        for tree in range(trees):
            scores = 1 / (1 + np.exp(-margins))
            pull = labels - scores
            stiffness = scores * (1 - scores)
            offered = random.permutation(len(cuts))[: (len(cuts) + 1) // 2]
            unsettled = np.flatnonzero(np.abs(pull) > _CONVERGENCE_TOLERANCE)
            sums = pull[unsettled], stiffness[unsettled]
            place, offered_bins = np.zeros(len(rows), int), bins[offered].take(
                unsettled, axis=1
            )
            for nodes in 1 << np.arange(depth):
                firsts = place[unsettled] * _BINS
                gains = [
                    _split_gains(firsts + column, *sums, nodes)
                    for column in offered_bins
                ]
                choice, cut = np.divmod(np.hstack(gains).argmax(axis=1), _BINS)
                model.features[tree, nodes : 2 * nodes] = offered[choice]
                model.thresholds[tree, nodes : 2 * nodes] = cuts[offered[choice], cut]
                place = 2 * place + (
                    bins[offered[choice][place], np.arange(len(rows))] > cut[place]
                )
            step = np.bincount(place, pull, width) / (
                np.bincount(place, stiffness, width) + _LEAF_PENALTY
            )
            model.leaves[tree] = rate * step
            margins += model.leaves[tree][place]
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The model's log odds of class 1 for each row."""
        margins = np.zeros(len(rows))
        flat = rows.ravel()
        width = self.leaves.shape[1]
        row_starts = np.arange(len(rows)) * rows.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(rows), int)
            for _ in range(width.bit_length() - 1):
                node = 2 * node + (flat[row_starts + features[node]] > thresholds[node])
            margins += leaves[node - width]
        return margins


def _split_gains(
    cells: np.ndarray, pull: np.ndarray, stiffness: np.ndarray, nodes: int
) -> np.ndarray:
    """For each node and bin, how well the loss is served by sending the bins up to that one to the left."""
    histograms = (
        np.bincount(cells, values, nodes * _BINS) for values in (pull, stiffness)
    )
    left = [histogram.reshape(nodes, _BINS).cumsum(axis=1) for histogram in histograms]
    right = [sums[:, -1:] - sums for sums in left]
    return sum(
        side_pull**2 / (side_stiffness + _LEAF_PENALTY)
        for side_pull, side_stiffness in (left, right)
    )
