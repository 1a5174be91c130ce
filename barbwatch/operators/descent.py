"""L-BFGS iterations that continue the optimization when MLlib's solver stalls."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from barbwatch.errors import ConvergenceError

_HISTORY_SIZE = 30
_MAX_LINE_SEARCH_TRIALS = 60


class Point(NamedTuple):
    """A parameter vector (coefficients, then intercept) with its objective value and gradient."""

    position: np.ndarray
    objective: float
    gradient: np.ndarray


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead dominates for short vectors."""
    return float((left * right).sum())


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps and their gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - dot(grad_diff, direction) / dot(step, grad_diff)
        )
    return direction


def _line_search(
    evaluate: Callable[[np.ndarray], Point], start: Point, direction: np.ndarray
) -> Point:
    """Find a point along ``direction`` that satisfies the weak Wolfe conditions."""
    slope = dot(start.gradient, direction)
    lower, step_size, upper = 0.0, 1.0, np.inf
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        point = evaluate(start.position + step_size * direction)
        if point.objective > start.objective + 1e-4 * step_size * slope:
            upper = step_size
        elif dot(point.gradient, direction) < 0.9 * slope:
            lower = step_size
        else:
            return point
        step_size = 4 * step_size if upper == np.inf else lower + (upper - lower) / 3
    raise ConvergenceError(f"no step lowers the objective from {start.objective}")


def iterate_lbfgs(
    evaluate: Callable[[np.ndarray], Point], start: np.ndarray
) -> Iterator[Point]:
    """Yield the point at ``start``, then L-BFGS iterates with decreasing objective indefinitely."""
    point = evaluate(start)
    history = deque(maxlen=_HISTORY_SIZE)
    while True:
        yield point
        next_point = _line_search(
            evaluate, point, _compute_search_direction(point.gradient, history)
        )
        history.append(
            (next_point.position - point.position, next_point.gradient - point.gradient)
        )
        point = next_point
