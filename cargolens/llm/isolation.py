"""Isolation forest in numpy: rows that few random splits set apart are anomalies."""

from dataclasses import dataclass

import numpy as np

_EULER = 0.5772156649


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random search tree isolates one of n rows."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + _EULER) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Complete binary trees: node i has children 2i + 1 and 2i + 2; feature -1 is a leaf.

    `low` and `high` bound the fitted rows of a node on its split feature; a
    row outside them is isolated there at once. A feature that is constant in
    the fitted rows is split like any other, so that a different value shows.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    norm: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        height = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        shape = (trees, 2 ** (height + 1) - 1)
        feature, rest = np.full(shape, -1, np.int16), np.zeros(shape)
        cut, low, high = np.zeros(shape), np.zeros(shape), np.zeros(shape)
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])]
            while todo:
                node, depth, here = todo.pop()
                if len(here) < 2 or depth == height:
                    rest[t, node] = _mean_path(np.array(len(here)))
                    continue
                f = rng.integers(here.shape[1])
                feature[t, node], low[t, node], high[t, node] = f, here[:, f].min(), here[:, f].max()
                cut[t, node] = rng.uniform(low[t, node], high[t, node])
                left = here[:, f] < cut[t, node]
                todo += [(2 * node + 1, depth + 1, here[left]), (2 * node + 2, depth + 1, here[~left])]
        return cls(feature, cut, low, high, rest, float(_mean_path(np.array(sample))) or 1.0)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 (deep in every tree) to 1 (isolated at once)."""
        path, every = np.zeros(len(rows)), np.arange(len(rows))
        for t in range(len(self.feature)):
            node, on = np.zeros(len(rows), np.int64), every
            depth = np.zeros(len(rows))
            while len(on):
                here = node[on]
                f = self.feature[t, here]
                value = rows[on, np.maximum(f, 0)]
                leaf = f < 0
                depth[on[leaf]] += self.rest[t, here[leaf]]
                inside = ~leaf & (value >= self.low[t, here]) & (value <= self.high[t, here])
                on, here, value = on[inside], here[inside], value[inside]
                depth[on] += 1
                node[on] = 2 * here + 1 + (value >= self.cut[t, here])
            path += depth
        return 2.0 ** (-path / len(self.feature) / self.norm)
