"""Finite-difference checks for analytic gradients."""

from collections.abc import Callable

import numpy as np
import pytest

from hazeline.llm.learning import Weights


def assert_gradient_matches(
    gradients: Weights, loss_fn: Callable[[Weights], float], weights: Weights
) -> None:
    """Assert that each weight array's gradient matches a central difference of the loss along a random direction."""
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        loss_delta = loss_fn(weights | {name: values + step}) - loss_fn(
            weights | {name: values - step}
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            loss_delta / 2, rel=1e-4
        ), name
