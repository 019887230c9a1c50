"""Logistic regression on sparse counts, small enough to fit on one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Counts:
    """A sparse matrix of small counts: for each row the columns it holds, repeats adding up."""

    columns: np.ndarray
    sizes: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: list, width: int) -> Counts:
        sizes = np.array([len(r) for r in rows], np.int64)
        flat = np.concatenate([np.asarray(r, np.int32) for r in rows]) if sizes.sum() else np.zeros(0, np.int32)
        return cls(flat, sizes, width)

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(vector[self.columns])])
        ends = np.cumsum(self.sizes)
        return sums[ends] - sums[ends - self.sizes]

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, np.repeat(vector, self.sizes), self.width)


def fit_logistic(factors: list[Counts], scale: np.ndarray, target: np.ndarray, weight: np.ndarray,
                 penalty: float, steps: int = 120) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimise the weighted log loss plus an L2 penalty.

    The feature matrix is the product of ``factors`` with its columns multiplied by ``scale``.
    ``target`` may hold probabilities. Coefficients come back multiplied by ``scale`` already,
    ready for the unscaled counts. Each step is Adam on the full data, so results repeat.
    """
    weight = weight / weight.sum()
    mean = float(np.clip((weight * target).sum(), 1e-4, 1 - 1e-4))
    params = np.zeros(factors[-1].width + 1)
    params[-1] = np.log(mean / (1 - mean))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        score = params[:-1] * scale
        for factor in reversed(factors):
            score = factor.times(score)
        error = weight * (1 / (1 + np.exp(-np.clip(score + params[-1], -30, 30))) - target)
        back = error
        for factor in factors:
            back = factor.transposed_times(back)
        gradient = np.append(back * scale + penalty * params[:-1], error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return params[:-1] * scale, float(params[-1])
