"""L-BFGS optimizer for fitting the linear classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a function that returns its value and gradient, using L-BFGS with a backtracking line search."""
    point, history = initial_point, deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        direction = _compute_descent_direction(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            step = step_size * direction
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
        else:
            return point
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        point = point + step
        improvement = value - new_value
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return point


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction = direction * (step @ gradient_delta / (gradient_delta @ gradient_delta))
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction
            + (alpha - gradient_delta @ direction / (step @ gradient_delta)) * step
        )
    return direction
