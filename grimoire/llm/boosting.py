"""Gradient-boosted trees for a bounded training sample, applied to any number of rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic boosting over complete trees of equal depth with quantile cuts."""

    rounds: int = 60
    depth: int = 4
    rate: float = 0.2
    cuts: int = 24
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Each tree follows the gradient: level by level, the cut with the largest gain splits each node."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[1:-1])) for column in rows.T]
        bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        odds = np.full(len(rows), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), dtype=np.int64)
            features, limits = [], []
            for level in range(self.depth):
                feature, cut = self._splits(bins, slope, curve, node, 1 << level)
                features.append(feature)
                limits.append([edges[f][c] if len(edges[f]) > c else np.inf for f, c in zip(feature, cut, strict=True)])
                node = 2 * node + (bins[np.arange(len(rows)), feature[node]] > cut[node])
            leaves = np.bincount(node, slope, 1 << self.depth) / (np.bincount(node, curve, 1 << self.depth) + 1)
            self.trees.append((np.concatenate(features), np.concatenate(limits), self.rate * leaves))
            odds += self.rate * leaves[node]
        return self

    def _splits(self, bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, node: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
        best, feature, cut = np.full(nodes, -np.inf), np.zeros(nodes, dtype=np.int64), np.full(nodes, self.cuts)
        for at in range(bins.shape[1]):
            cells = node * (self.cuts + 1) + bins[:, at]
            left_slope, left_curve = (
                np.cumsum(np.bincount(cells, weights, nodes * (self.cuts + 1)).reshape(nodes, -1), axis=1) for weights in (slope, curve)
            )
            right_slope, right_curve = left_slope[:, -1:] - left_slope, left_curve[:, -1:] - left_curve
            gains = left_slope**2 / (left_curve + 1) + right_slope**2 / (right_curve + 1)
            found = gains.argmax(axis=1)
            gain = gains[np.arange(nodes), found]
            better = gain > best + 1e-9
            best[better], feature[better], cut[better] = gain[better], at, found[better]
        return feature, cut

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        odds, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, leaves in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for level in range(self.depth):
                at = node + (1 << level) - 1
                node = 2 * node + (rows[every, features[at]] > limits[at])
            odds += leaves[node]
        return odds
