"""Gradient descent for the small numpy models."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MAX_GRADIENT_NORM = 5.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_adam(
    weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
    weight_decay: float,
) -> Weights:
    """Run Adam with gradient clipping, decoupled weight decay, and learning rate warmup and linear decay to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        grads = grad_fn(weights)
        grad_norm = float(
            np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        )
        step_size = learning_rate * min(step / 20, 1.0, 2 * (1 - step / (n_steps + 1)))
        for name, grad in grads.items():
            grad = grad * (_MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM))
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= step_size * (update + weight_decay * weights[name])
    return weights
