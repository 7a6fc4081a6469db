"""L-BFGS minimisation of a loss function. The optimiser holds only weights and gradients."""

from collections import deque
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

# Maps weights to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 30
_PLATEAU_STEPS = 20
_GRADIENT_TOLERANCE = 1e-8

# Strong Wolfe constants: the fraction of the predicted decrease that a step must achieve (c1,
# sufficient decrease), and the fraction of the slope that may remain after it (c2, curvature).
_MIN_GAIN, _MAX_SLOPE_LEFT = 1e-4, 0.9


class _OptimiserState(NamedTuple):
    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return np.einsum("ij,ij", left, right)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction from recent updates using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for weight_delta, grad_delta, curvature in reversed(history):
        alphas.append(_dot(weight_delta, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    if history:
        _, grad_delta, curvature = history[-1]
        direction *= curvature / _dot(grad_delta, grad_delta)
    for weight_delta, grad_delta, curvature in history:
        direction += (
            alphas.pop() - _dot(grad_delta, direction) / curvature
        ) * weight_delta
    return direction


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic through two trials, clamped away from both endpoints."""
    left, right = sorted(endpoints)
    span = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / span
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - span * np.clip(fraction, 0.1, 0.9)


def _step(
    objective: Objective,
    state: _OptimiserState,
    direction: np.ndarray,
    step_size: float,
) -> _OptimiserState | None:
    """Run a strong Wolfe line search along ``direction``. Return the new state, or ``None``."""
    start = _LineSearchTrial(0.0, state.loss, _dot(state.gradient, direction))
    best, bound = start, None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        weights = state.weights + step_size * direction
        candidate = _OptimiserState(weights, *objective(weights))
        trial = _LineSearchTrial(
            step_size, candidate.loss, _dot(candidate.gradient, direction)
        )
        if not trial.loss < min(
            best.loss, start.loss + _MIN_GAIN * step_size * start.slope
        ):
            bound = trial
        elif abs(trial.slope) <= _MAX_SLOPE_LEFT * abs(start.slope):
            return candidate
        else:
            if trial.slope * (trial.length - best.length) >= 0:
                bound = best
            best = trial
        step_size = _interpolate_cubic(best, bound) if bound else 1.5 * step_size
    return None


def _iterate_lbfgs(
    objective: Objective, weights: np.ndarray
) -> Iterator[_OptimiserState]:
    """Yield the initial state and the state after each step, until the loss cannot be reduced."""
    yield (state := _OptimiserState(weights, *objective(weights)))
    history = deque(maxlen=_HISTORY_SIZE)
    while state.gradient.any():
        step_size = 1.0 if history else _dot(state.gradient, state.gradient) ** -0.5
        if next_state := _step(
            objective, state, _lbfgs_direction(state.gradient, history), step_size
        ):
            weight_delta = next_state.weights - state.weights
            grad_delta = next_state.gradient - state.gradient
            history.append((weight_delta, grad_delta, _dot(weight_delta, grad_delta)))
            yield (state := next_state)
        elif history:
            history.clear()
        else:
            return


def minimize_lbfgs(
    objective: Objective,
    weights: np.ndarray,
    gradient_tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, list[float]]:
    """Optimise ``weights`` until the gradient's infinity norm is at most ``gradient_tolerance``.

    Return the weights and the loss after each step. No step is taken if they already converged.
    """
    losses = []
    for state in islice(_iterate_lbfgs(objective, weights), max_iterations + 1):
        losses.append(state.loss)
        if np.abs(state.gradient).max() <= gradient_tolerance:
            return state.weights, losses[1:]
    raise RuntimeError(
        f"The fit did not get within a slope of {gradient_tolerance} of its optimum."
    )


def fit_regression_weights(
    objective: Objective,
    weights: np.ndarray,
    feature_means: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, list[float]]:
    """Optimise regression ``weights`` until the loss plateaus or the gradient is near zero.

    Return the weights and the loss at the start and after each step. As in Spark ML, features are
    implicitly centred on ``feature_means``, which speeds up convergence.
    """

    def shift_intercepts(weights: np.ndarray, sign: int) -> np.ndarray:
        result = weights.copy()
        result[:, -1] += sign * (weights[:, :-1] * feature_means).sum(axis=1)
        return result

    def centred_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(shift_intercepts(weights, -1))
        gradient[:, :-1] -= gradient[:, -1:] * feature_means
        return loss, gradient

    losses = []
    for state in islice(
        _iterate_lbfgs(centred_objective, shift_intercepts(weights, 1)),
        max_iterations + 1,
    ):
        losses.append(state.loss)
        improvement = (
            losses[-_PLATEAU_STEPS] - state.loss
            if len(losses) > _PLATEAU_STEPS
            else np.inf
        )
        grad_norm = _dot(state.gradient, state.gradient) ** 0.5
        if improvement <= tolerance * losses[0] or grad_norm <= max(
            tolerance * state.loss, _GRADIENT_TOLERANCE
        ):
            break
    return shift_intercepts(state.weights, -1), losses
