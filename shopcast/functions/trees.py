"""Decision trees as flat arrays, evaluated for many rows and trees at once (NumPy)."""

from __future__ import annotations

import dataclasses

import numpy as np

# (row, tree) pairs evaluated at a time.
HELD_PAIRS = 2_000_000


@dataclasses.dataclass
class Trees:
    """A sum of trees.  A row goes left where its feature is at most the node's threshold.

    Leaves have the threshold infinity and lead to themselves, so every row
    is at its leaf after ``depth`` steps.  ``value`` holds the weighted
    prediction of each leaf; ``base`` is added once.
    """
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float = 0.0

    def contributions(self, X: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        """What each tree (all of them, or those with the given roots) adds for each row: (rows, trees)."""
        roots = self.roots if roots is None else roots
        cells, at = np.ascontiguousarray(X).ravel(), (np.arange(len(X)) * X.shape[1])[:, None]
        node = np.broadcast_to(roots, (len(X), len(roots)))
        for _ in range(self.depth):
            node = np.where(cells[at + self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.value[node]

    def predict(self, X: np.ndarray) -> np.ndarray:
        """The prediction for each row of ``X`` (rows, features), without missing values."""
        step = max(1, HELD_PAIRS // max(1, len(self.roots)))
        parts = [self.contributions(X[i:i + step]).sum(axis=1) for i in range(0, len(X), step)]
        return self.base + (np.concatenate(parts) if parts else np.zeros(0))

    def trees_of(self, n_features: int) -> list[np.ndarray]:
        """For each feature, the roots of the trees that split on it."""
        tree = np.searchsorted(self.roots, np.arange(len(self.feature)), side="right") - 1
        splits = np.isfinite(self.threshold)
        return [self.roots[np.unique(tree[splits & (self.feature == f)])] for f in range(n_features)]
