"""Newton-Raphson searches, batched to share passes over the data.

A search is a generator: it yields the coefficients at which it needs the likelihood and is sent an
``Evaluation``. ``solve_batch`` advances any number of searches in lockstep, so dozens of fits and
profile limits need only as many Spark jobs as the slowest search.

Terms are standardized so that typical rows differ by about 1, but outliers are unbounded. A search therefore
continues for as long as it improves: an outlier costs a few extra iterations per order of magnitude.
"""

import math
from collections.abc import Callable, Generator, Hashable, Mapping
from typing import NamedTuple, TypeVar

import numpy as np

from wardlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

STEP_TOLERANCE = 1e-7
# Relative change per step below which the information matrix is considered stable.
STABILITY_TOLERANCE = 1e-3
# Relative round-off error of a sum over all rows.
ROUNDOFF_TOLERANCE = 1e-13
# A coefficient with less information per row than this is treated as diverging.
SINGULARITY_TOLERANCE = 1e-12
# Limit on steps without improvement. It allows for the most extreme outlier, so further steps are just round-off error.
MAX_STALLED_STEPS = 400


class Evaluation(NamedTuple):
    """A log-likelihood with its gradient (score) and negative Hessian (observed information)."""

    value: float
    score: np.ndarray
    information: np.ndarray

    def packed(self) -> np.ndarray:
        """Flatten into a vector that can be summed across disjoint sets of rows."""
        return np.concatenate([[self.value], self.score, self.information.ravel()])

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Evaluation":
        n_params = int(np.sqrt(len(packed) - 1))
        return cls(
            float(packed[0]),
            packed[1 : n_params + 1],
            packed[n_params + 1 :].reshape(n_params, n_params),
        )


class Optimum(NamedTuple):
    point: np.ndarray
    value: float
    covariance: np.ndarray


K = TypeVar("K", bound=Hashable)
R = TypeVar("R")
Search = Generator[np.ndarray, Evaluation, R]


def solve_batch(
    searches: Mapping[K, Search[R]],
    evaluate: Callable[[dict[K, np.ndarray]], Mapping[K, Evaluation]],
) -> dict[K, R]:
    """Run the searches to completion, batching all active searches into one ``evaluate`` call per step."""
    results, evaluations = {}, dict.fromkeys(searches)
    while True:
        pending_points = {}
        for key, evaluation in evaluations.items():
            try:
                pending_points[key] = searches[key].send(evaluation)
            except StopIteration as stop:
                results[key] = stop.value
        if not pending_points:
            return results
        evaluations = evaluate(pending_points)


def solve(search: Search[R], evaluate: Callable[[np.ndarray], Evaluation]) -> R:
    """Run a single search to completion."""
    return solve_batch({0: search}, lambda points: {0: evaluate(points[0])})[0]


def maximise(initial_point: np.ndarray, rows: float) -> Search[Optimum | None]:
    """Find the unique finite maximum of a likelihood over ``rows`` rows, or return None if there isn't one.

    There is no such maximum if a coefficient diverges or terms are collinear at the optimum. Pass ``rows=0`` to
    disable both checks when the maximum is known to exist.
    """
    point, current = initial_point, (yield initial_point)
    if not _is_finite(current):
        return None
    limiter = _StepLimiter()
    previous = None
    plateau_steps = 0
    variances = np.zeros(len(point))
    best_value, stalled_steps = current.value, 0
    while True:
        covariance, is_positive_definite = invert(current.information)
        is_diverging = (
            is_positive_definite and (covariance.diagonal() > 1.1 * variances).any()
        )
        variances = covariance.diagonal()
        if variances.max() * SINGULARITY_TOLERANCE * rows >= 1:
            return None
        step = covariance @ current.score
        # An outlier keeps the steps tiny until it is fitted, so also check that the information has stopped changing.
        is_stable = previous and np.allclose(
            current.information.diagonal(),
            previous.information.diagonal(),
            STABILITY_TOLERANCE,
            0,
        )
        is_plateau = is_stable and current.value <= previous.value + _roundoff_error(
            previous.value
        )
        plateau_steps = (
            plateau_steps + 1
            if is_plateau and not is_diverging and not limiter.shortened
            else 0
        )
        if is_stable and (
            plateau_steps > 2
            or (np.abs(step) < STEP_TOLERANCE * np.maximum(1, np.abs(point))).all()
        ):
            return (
                Optimum(point + step, current.value, covariance)
                if is_positive_definite or not rows
                else None
            )
        previous = current
        best_value = max(best_value, current.value)
        point, current = yield from limiter.advance(point, step, current.value)
        stalled_steps = (
            stalled_steps + 1
            if current and current.value <= best_value + _roundoff_error(best_value)
            else 0
        )
        if current is None or stalled_steps > MAX_STALLED_STEPS:
            return Optimum(point, previous.value, covariance) if not rows else None


def profile_limit(
    optimum: Optimum, contrast: np.ndarray, max_drop: float
) -> Search[float]:
    """Find the largest ``contrast @ point`` at which the log-likelihood is within ``max_drop`` of its maximum.

    Each step solves that problem for the local quadratic model, updating the profiled and nuisance coefficients
    together (Venzon and Moolgavkar, 1988). The allowed overshoot decays to prevent cycling.
    """
    target = optimum.value - max_drop
    point = optimum.point
    max_overshoot = max_drop
    limiter = _StepLimiter()
    scale = np.abs(contrast) @ np.maximum(1, np.abs(point))
    value = optimum.value
    score = np.zeros_like(point)
    covariance = optimum.covariance
    best_limit, stalled_steps = contrast @ point, 0
    while True:
        newton_step = covariance @ score
        profile_direction = covariance @ contrast
        variance = contrast @ profile_direction
        nuisance_step = (
            newton_step - profile_direction * (contrast @ newton_step) / variance
        )
        slack = value + score @ newton_step / 2 - target
        if score @ nuisance_step > max_drop / 4:
            step, min_value = nuisance_step, value
        elif slack < 0:
            step, min_value = newton_step, value
        else:
            step = newton_step + profile_direction * np.sqrt(2 * slack / variance)
            min_value = min(value, target - max_overshoot)
            # Nuisance coefficients may still drift along a flat direction without changing the limit.
            converged = (
                abs(contrast @ step) < STEP_TOLERANCE * scale
                and score @ nuisance_step < STEP_TOLERANCE
            )
            if converged and (
                abs(value - target) < STABILITY_TOLERANCE + _roundoff_error(target)
                or _is_negligible_step(step, point)
            ):
                return float(contrast @ (point + step))
        point, current = yield from limiter.advance(point, step, min_value)
        stalled_steps = (
            0
            if contrast @ point > best_limit + STEP_TOLERANCE * scale
            else stalled_steps + 1
        )
        if current is None or stalled_steps > MAX_STALLED_STEPS:
            return float(contrast @ point)
        best_limit = max(best_limit, contrast @ point)
        max_overshoot *= 0.7 if current.value < target else 1
        value = current.value
        score = current.score
        covariance = invert(current.information, least=SINGULARITY_TOLERANCE)[0]


def invert(information: np.ndarray, least: float = 0.0) -> tuple[np.ndarray, bool]:
    """Return a pseudo-inverse that gives ascent directions, and a scale-invariant positive-definiteness flag.

    Directions with near-zero eigenvalues are dropped, unless regularized by ``least``.
    """
    information = information + least * np.eye(len(information))
    scales = np.sqrt(np.abs(information.diagonal()))
    scales[scales < 1e-150] = 1
    eigvals, eigvecs = np.linalg.eigh(information / np.outer(scales, scales))
    # Absolute eigenvalues ensure an ascent direction where the likelihood isn't concave.
    abs_eigvals = np.maximum(np.abs(eigvals), least)
    is_nonzero = abs_eigvals > ROUNDOFF_TOLERANCE
    eigvecs = eigvecs[:, is_nonzero] / scales[:, None]
    return (eigvecs / abs_eigvals[is_nonzero]) @ eigvecs.T, bool(
        eigvals.min() > 10 * ROUNDOFF_TOLERANCE
    )


class _StepLimiter:
    """Backtracking line search that, after shortening a step, caps the next one at a multiple of its length."""

    def __init__(self) -> None:
        self._longest, self.shortened = math.inf, False

    def advance(
        self, point: np.ndarray, step: np.ndarray, min_value: float
    ) -> Search[tuple[np.ndarray, Evaluation | None]]:
        """Take a step, halving it until the log-likelihood reaches ``min_value``. The evaluation is None on failure."""
        length = float(np.abs(step).max())
        max_length = min(self._longest, 5 + np.abs(point).max())
        step_size = max_length / length if length > max_length else 1.0
        while step_size == 1 or not _is_negligible_step(step_size * step, point):
            trial = yield point + step_size * step
            if _is_finite(trial) and trial.value >= min_value - 100 * _roundoff_error(
                min_value
            ):
                self.shortened = step_size < 1
                self._longest = 8 * step_size * length if self.shortened else math.inf
                return point + step_size * step, trial
            step_size /= 2
        return point, None


def _is_negligible_step(step: np.ndarray, point: np.ndarray) -> bool:
    """Return whether the step is within round-off error for every coefficient."""
    return bool((np.abs(step) <= ROUNDOFF_TOLERANCE * np.abs(point)).all())


def _roundoff_error(value: float) -> float:
    return ROUNDOFF_TOLERANCE * (1 + abs(value))


def _is_finite(evaluation: Evaluation) -> bool:
    return bool(np.isfinite(evaluation.packed()).all())
