"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from returnlens.plans.preparation_sql import STANDARDIZED_FEATURE_MATRIX
from returnlens.schema import Z_FEATURES
from tests.comparison import run_sql

Z_COLUMNS = list(Z_FEATURES)


def sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    result = run_sql(query, data_dir)
    return pd.DataFrame(result.fetchall(), columns=list(result.columns))


def feature_matrix(data_dir: str) -> pd.DataFrame:
    return (
        sql_to_pandas(STANDARDIZED_FEATURE_MATRIX, data_dir)
        .set_index("transaction_id")
        .sort_index()
    )


def find_nearest_neighbours(
    points: pd.DataFrame, k: int = 5
) -> list[tuple[int, int, int, float]]:
    """Return (ID, rank, neighbour ID, distance) tuples for a DataFrame of coordinates indexed by ID."""
    ids = points.index.to_numpy()
    coordinates = points.to_numpy()
    neighbours = []
    for point_id, point in zip(ids, coordinates):
        sq_distances = ((coordinates - point) ** 2).sum(axis=1)
        nearest = [
            idx
            for idx in np.lexsort((ids, sq_distances.round(9)))[: k + 1]
            if ids[idx] != point_id
        ][:k]
        neighbours += [
            (int(point_id), rank, int(ids[idx]), float(sq_distances[idx] ** 0.5))
            for rank, idx in enumerate(nearest, 1)
        ]
    return neighbours


def mann_whitney_u(x: pd.Series, y: pd.Series) -> float:
    differences = np.subtract.outer(x.to_numpy(float), y.to_numpy(float))
    return float((differences > 0).sum() + (differences == 0).sum() / 2)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return mann_whitney_u(positives, negatives) / (len(positives) * len(negatives))


def logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Return the intercept and weights that minimize ``0.5 * ||weights||^2 + c * log_loss``."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = penalty @ weights + c * design.T @ (p - labels)
        weights -= np.linalg.solve(
            penalty + c * (design.T * p * (1 - p)) @ design, gradient
        )
    return weights
