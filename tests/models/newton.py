"""Single-machine reference solvers used to verify the regression models."""

from collections.abc import Sequence

import numpy as np


def fit_balanced_logistic(x: np.ndarray, y: np.ndarray, penalty: str = "l2"):
    """Fit a class-balanced logistic regression on standardized features with Newton's method.

    Return the coefficients (intercept last) and a function that computes margins from raw features.
    """
    mean = x.mean(axis=0)
    std = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)

    def build_design_matrix(features):
        return np.column_stack([(features - mean) / std, np.ones(len(features))])

    z = build_design_matrix(x)
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty_mask = np.append(np.ones(x.shape[1]), 0)
    beta = np.zeros(z.shape[1])
    for _ in range(40):
        p = (1 + np.tanh(z @ beta / 2)) / 2
        hessian = (z.T * (weights * p * (1 - p))) @ z
        rhs = hessian @ beta - z.T @ (weights * (p - y))
        if penalty == "l1":
            for j in list(np.flatnonzero(hessian.diagonal())) * 50:
                partial_residual = rhs[j] - hessian[j] @ beta + hessian[j, j] * beta[j]
                beta[j] = (
                    np.sign(partial_residual)
                    * max(abs(partial_residual) - penalty_mask[j], 0)
                    / hessian[j, j]
                )
        else:
            beta = np.linalg.lstsq(
                hessian + np.diag(penalty_mask * (penalty == "l2")), rhs
            )[0]
    return beta, lambda features: build_design_matrix(features) @ beta


def roc_auc(y: np.ndarray, scores: np.ndarray) -> float:
    differences = scores[y == 1][:, None] - scores[y == 0]
    return float((differences > 0).mean() + (differences == 0).mean() / 2)


def fit_ridge(
    item_lists: Sequence[Sequence], y: Sequence[float], penalty: float
) -> tuple[float, dict]:
    """Solve the ridge normal equations and return the intercept and per-item weights."""
    item_to_index = {
        item: index
        for index, item in enumerate({item for items in item_lists for item in items})
    }
    x = np.zeros((len(item_lists), len(item_to_index)))
    for row, items in zip(x, item_lists):
        row[[item_to_index[item] for item in items]] = 1
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + penalty * np.eye(len(item_to_index)), centred.T @ y
    )
    return np.mean(y) - x.mean(axis=0) @ weights, dict(zip(item_to_index, weights))
