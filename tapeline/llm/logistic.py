"""In-memory logistic regression on a bounded training set whose features were computed in Spark."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingExamples:
    """A sparse feature matrix in COO format (row, column, value), with a 0/1 label for each row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    examples: TrainingExamples,
    n_features: int,
    penalty: float,
    n_iterations: int = 400,
    non_negative: bool = False,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize mean log loss plus the L2 term `penalty * ||weights||^2 / 2`.

    Runs `n_iterations` steps of accelerated gradient descent. If `non_negative`, each step projects onto weights >= 0.
    """
    n_examples = len(examples.labels)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                examples.rows, examples.values * params[examples.columns], n_examples
            )
            + params[-1]
        )

    def mean_features(row_weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            examples.columns, examples.values * row_weights[examples.rows], n_features
        )
        return np.append(sums, row_weights.sum()) / n_examples

    # Estimate the gradient's Lipschitz constant by power iteration to set the step size.
    eigenvector = np.ones(n_features + 1)
    for _ in range(20):
        eigenvector = mean_features(
            compute_margins(eigenvector / np.linalg.norm(eigenvector))
        )
    step_size = 1 / (np.linalg.norm(eigenvector) / 4 + penalty)

    params = lookahead = np.zeros(n_features + 1)
    for iteration in range(n_iterations):
        gradient = mean_features(
            sigmoid(compute_margins(lookahead)) - examples.labels
        ) + np.append(penalty * lookahead[:-1], 0)
        prev_params, params = params, lookahead - step_size * gradient
        if non_negative:
            params[:-1] = np.maximum(params[:-1], 0)
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
    return params[:-1], float(params[-1])
