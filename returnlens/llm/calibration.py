"""Logistic calibration of raw model scores into probabilities."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from returnlens.functions.statistics import logistic


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LogisticCurve:
    """Calibration curve that maps a score to the probability ``sigmoid(intercept + slope * score)``."""

    intercept: float = 0.0
    slope: float = 1.0

    def refit(
        self, scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
    ) -> "LogisticCurve":
        """Return the maximum a posteriori curve for ``positives`` out of ``counts`` rows at each score.

        A unit Gaussian prior centred on this curve keeps the fit finite for separable classes and unchanged with no rows.
        """
        design = np.column_stack([np.ones(len(scores)), scores])
        prior = weights = np.array([self.intercept, self.slope])

        def loss(candidate: np.ndarray) -> float:
            margin = design @ candidate
            return (
                counts @ np.logaddexp(0, margin)
                - positives @ margin
                + ((candidate - prior) ** 2).sum() / 2
            )

        for _ in range(30):
            probs = sigmoid(design @ weights)
            gradient = design.T @ (counts * probs - positives) + weights - prior
            step = np.linalg.solve(
                (design.T * counts * probs * (1 - probs)) @ design + np.eye(2), gradient
            )
            weights = min(
                (weights - step / 4**n_backtracks for n_backtracks in range(8)),
                key=loss,
            )
        return LogisticCurve(float(weights[0]), max(float(weights[1]), 0.0))

    def of(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.slope * scores)

    def of_column(self, score: Column) -> Column:
        return logistic(self.intercept + self.slope * score)
