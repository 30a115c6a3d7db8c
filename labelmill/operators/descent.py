"""Limited-memory BFGS (Nocedal and Wright, 2006) with batched evaluation of multiple loss functions.

A search is a generator that yields a point and receives the loss and gradient at that point, so all searches
can share one pass over the data. Line searches and stopping criteria follow MLlib's classifiers and produce
the same models.
"""

from collections import deque
from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

Evaluation = tuple[float, np.ndarray]
Search = Generator[np.ndarray, Evaluation, np.ndarray]

_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 20
# Constants for the strong Wolfe conditions: sufficient decrease (C1) and curvature (C2).
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9


class _Iterate(NamedTuple):
    place: np.ndarray
    loss: float
    gradient: np.ndarray


class _LineSearchTrial(NamedTuple):
    size: float
    loss: float
    slope: float


_LineSearch = Generator[np.ndarray, Evaluation, _Iterate | None]


def minimise_batched(
    searches: Sequence[Search],
    evaluate: Callable[[Mapping[int, np.ndarray]], Sequence[Evaluation]],
) -> list[np.ndarray]:
    """Run all searches to completion. ``evaluate`` receives each active search's next point, keyed by index."""
    pending = dict(enumerate(map(next, searches)))
    solutions = {}
    while pending:
        for idx, evaluation in zip(list(pending), evaluate(pending)):
            try:
                pending[idx] = searches[idx].send(evaluation)
            except StopIteration as stop:
                solutions[idx] = stop.value
                del pending[idx]
    return [solutions[idx] for idx in range(len(searches))]


def minimise_lbfgs(
    x0: np.ndarray,
    line_search: Callable[[_Iterate, np.ndarray, bool], _LineSearch],
    iterations: int,
    tolerance: float,
) -> Search:
    """Run L-BFGS until the loss or gradient converges, no improving step is found, or ``iterations`` is reached."""
    current = _Iterate(x0, *(yield x0))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], _LOSS_HISTORY_SIZE)
    n_steps = 0
    min_improvement = tolerance * current.loss
    while (
        n_steps < iterations
        and max(losses) - current.loss > min_improvement
        and np.linalg.norm(current.gradient) > max(tolerance * current.loss, 1e-8)
    ):
        candidate = yield from line_search(
            current, _lbfgs_direction(current.gradient, history), n_steps == 0
        )
        if candidate is None:
            if not history:
                break
            history.clear()
            continue
        history.append(
            (candidate.place - current.place, candidate.gradient - current.gradient)
        )
        if not np.dot(*history[-1]) > 0:
            history.clear()
        current, n_steps = candidate, n_steps + 1
        losses.append(current.loss)
    return current.place


def smooth_step(here: _Iterate, direction: np.ndarray, is_first: bool) -> _LineSearch:
    """Run a strong Wolfe line search for a smooth loss: bracket an acceptable step size, then interpolate."""
    low = origin = _LineSearchTrial(0.0, here.loss, here.gradient @ direction)
    step_size = 1 / np.linalg.norm(direction) if is_first else 1.0
    high = None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        point = here.place + step_size * direction
        candidate = _Iterate(point, *(yield point))
        trial = _LineSearchTrial(
            step_size, candidate.loss, candidate.gradient @ direction
        )
        if (
            trial.loss > origin.loss + _WOLFE_C1 * step_size * origin.slope
            or trial.loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(origin.slope):
            return candidate
        elif trial.slope * (high.size - low.size if high else 1) >= 0:
            low, high = trial, low
        else:
            low = trial
        step_size = (
            _cubic_interpolate(*sorted([low, high])) if high else 1.5 * step_size
        )
    return None


def orthant_step(here: _Iterate, direction: np.ndarray, is_first: bool) -> _LineSearch:
    """Run an OWL-QN backtracking line search for a non-smooth loss (Andrew and Gao, 2007).

    No coordinate may move in an ascent direction or cross zero.
    """
    direction = np.where(direction * here.gradient < 0, direction, 0.0)
    orthant = np.sign(np.where(here.place != 0, here.place, -here.gradient))
    slope = here.gradient @ direction
    step_size, shrink_factor = (
        (0.05 / np.linalg.norm(here.gradient), 0.1) if is_first else (0.5, 0.5)
    )
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        point = here.place + step_size * direction
        point[np.sign(point) != orthant] = 0.0
        candidate = _Iterate(point, *(yield point))
        new_slope = candidate.gradient @ direction
        if (
            candidate.loss > here.loss + _WOLFE_C1 * step_size * slope
            or new_slope > -_WOLFE_C2 * slope
        ):
            step_size *= shrink_factor
        elif new_slope < _WOLFE_C2 * slope:
            step_size *= 2.1
        else:
            break
    return candidate if candidate.loss < here.loss else None


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if history:
        delta_x, delta_grad = history[-1]
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        ) * delta_x
    return direction


def _cubic_interpolate(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step size that minimises the cubic through two trials, clipped to the middle 80% of the interval."""
    width = right.size - left.size
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.size - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
