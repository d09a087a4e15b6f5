"""L-BFGS optimiser for a smooth loss over a few hundred weights (Nocedal and Wright, 2006).

Only the weights are held on the driver; each loss evaluation runs a Spark job. The line search and
convergence criteria use Spark ML's settings, so both converge to the same weights.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

_STEP_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10

# Constants for the strong Wolfe conditions: sufficient decrease (C1) and curvature (C2).
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9

_GRADIENT_TOLERANCE = 1e-8
_STEP_TOLERANCE = 1e-10


class _LineSearchTrial(NamedTuple):
    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimize(
    loss_fn: Loss, weights: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Minimise ``loss_fn``, which returns the loss and its gradient, starting from ``weights``."""
    loss, gradient = loss_fn(weights)
    history = deque(maxlen=_STEP_HISTORY_SIZE)
    recent_losses = deque([math.inf], _LOSS_HISTORY_SIZE)
    n_steps, min_improvement = 0, tolerance * loss
    while (
        n_steps < max_steps
        and max(recent_losses) - loss > min_improvement
        and norm(gradient) > max(tolerance * loss, _GRADIENT_TOLERANCE)
    ):
        direction = _search_direction(gradient, history)
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        end = _line_search(
            loss_fn, weights, direction, start, 1.0 if n_steps else 1 / norm(direction)
        )
        if end and end.length * norm(gradient) >= _STEP_TOLERANCE:
            step = end.length * direction
            history.append((step, end.gradient - gradient))
            weights = weights + step
            loss = end.value
            gradient = end.gradient
            n_steps = n_steps + 1
            recent_losses.append(loss)
        elif history:
            history.clear()
        else:
            break
    return weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _line_search(
    loss_fn: Loss,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step_size: float,
) -> _LineSearchTrial | None:
    """Find a step satisfying the strong Wolfe conditions within the trial limit, or return None."""

    def evaluate_step(step_size: float) -> _LineSearchTrial:
        loss, gradient = loss_fn(weights + step_size * direction)
        return _LineSearchTrial(step_size, loss, gradient @ direction, gradient)

    def has_insufficient_decrease(
        trial: _LineSearchTrial, best: _LineSearchTrial
    ) -> bool:
        armijo_bound = start.value + _WOLFE_C1 * trial.length * start.slope
        return not (trial.value <= armijo_bound and trial.value < best.value)

    def meets_curvature_condition(trial: _LineSearchTrial) -> bool:
        return abs(trial.slope) <= _WOLFE_C2 * abs(start.slope)

    def zoom(
        best: _LineSearchTrial, other: _LineSearchTrial
    ) -> _LineSearchTrial | None:
        for _ in range(_MAX_LINE_SEARCH_TRIALS):
            trial = evaluate_step(
                _cubic_minimum(*sorted([best, other], key=lambda t: t.length))
            )
            if has_insufficient_decrease(trial, best):
                other = trial
            elif meets_curvature_condition(trial):
                return trial
            elif trial.slope * (other.length - best.length) >= 0:
                best, other = trial, best
            else:
                best = trial
        return None

    best = start
    for _ in range(_MAX_LINE_SEARCH_TRIALS if start.slope < 0 else 0):
        trial = evaluate_step(step_size)
        if not math.isfinite(trial.value):
            step_size /= 2
        elif has_insufficient_decrease(trial, best):
            return zoom(best, trial)
        elif meets_curvature_condition(trial):
            return trial
        elif trial.slope >= 0:
            return zoom(trial, best)
        else:
            best, step_size = trial, step_size * 1.5
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic interpolating both trials, clamped away from the ends."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0.0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * min(0.9, max(0.1, fraction))
