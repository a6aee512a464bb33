"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

P(grade > k) = sigmoid(margin - threshold k). The margin is the sum of an example's feature
weights, and the weights are shared across all of the ascending thresholds.
"""

import numpy as np

_N_STEPS = 400
_INITIAL_LEARNING_RATE = 0.3
_MOMENTUM, _MEMORY = 0.9, 0.99


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def exceedance_probabilities(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each margin and threshold k. Each row sums to the expected grade."""
    return sigmoid(margins[:, None] - thresholds)


def _ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first is used as is, and the rest add softplus gaps."""
    return np.cumsum(np.append(raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])))


def fit(
    example_indices: np.ndarray,
    feature_indices: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    n_grades: int,
    l1: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that minimize the weighted negative log-likelihood plus an L1 penalty.

    The penalty is `l1` times the L1 norm of the weights. `example_indices` and `feature_indices` give the
    nonzero entries of the feature matrix in coordinate (COO) format. The solver is full-batch Adam, with
    a proximal soft-thresholding step that sets the weights of weak features to exactly zero.
    """
    n_features = feature_indices.max(initial=-1) + 1
    params = np.zeros(n_features + n_grades - 1)
    weights = params[:n_features]
    raw_thresholds = params[n_features:]
    raw_thresholds[0] = np.log(
        (sample_weights[grades == 0].sum() + 1)
        / (sample_weights[grades > 0].sum() + 0.5)
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _N_STEPS + 1):
        margins = np.bincount(example_indices, weights[feature_indices], len(grades))
        cutpoints = np.concatenate(
            [[-np.inf], _ordered_thresholds(raw_thresholds), [np.inf]]
        )
        cdf_lower = sigmoid(cutpoints[grades] - margins)
        cdf_upper = sigmoid(cutpoints[grades + 1] - margins)
        gap_term = 1 / np.expm1(cutpoints[grades + 1] - cutpoints[grades])
        cutpoint_grad = np.bincount(
            grades, sample_weights * (cdf_lower + gap_term), n_grades + 1
        )
        cutpoint_grad += np.bincount(
            grades + 1, sample_weights * (cdf_upper - 1 - gap_term), n_grades + 1
        )
        raw_threshold_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
            1, sigmoid(raw_thresholds[1:])
        )
        gradient = np.append(
            np.bincount(
                feature_indices,
                (sample_weights * (1 - cdf_lower - cdf_upper))[example_indices],
                n_features,
            ),
            raw_threshold_grad,
        )

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        learning_rates = (
            _INITIAL_LEARNING_RATE
            * (1 - step / (_N_STEPS + 1))
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-3)
        )
        params -= learning_rates * first_moment / (1 - _MOMENTUM**step)
        weights -= np.clip(
            weights, -l1 * learning_rates[:n_features], l1 * learning_rates[:n_features]
        )
    return weights, _ordered_thresholds(raw_thresholds)
