from functools import partial

import numpy as np
import pytest

from tests import textbook
from wardlens.models import likelihoods
from wardlens.models.newton import (
    Evaluation,
    maximise,
    profile_limit,
    solve,
    solve_batch,
)


def make_small_study(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = textbook.with_intercept(rng.normal(size=(22, 4)))
    return x, (x @ [0, 1.5, -1, 1, 0] + rng.logistic(size=22) > 0).astype(float)


@pytest.mark.parametrize("seed", range(40))
def test_small_samples_close_to_separation(seed):
    x, y = make_small_study(seed)
    optimum = solve(
        maximise(np.zeros(5), len(y)), lambda point: likelihoods.logistic(y, x, point)
    )
    estimates, _, log_likelihood = textbook.fit_logistic(x, y)

    if log_likelihood > -1e-6:
        assert optimum is None
        return
    assert optimum.point == pytest.approx(estimates, rel=1e-6)
    for term in (0, 1):
        solvers = [
            profile_limit(optimum, sign * np.eye(5)[term], 3.841459 / 2)
            for sign in (-1, 1)
        ]
        negated_lower, upper = (
            solve(solver, lambda point: likelihoods.logistic(y, x, point))
            for solver in solvers
        )
        assert [-negated_lower, upper] == pytest.approx(
            textbook.profile_limits(x, y, term), rel=1e-5, abs=1e-6
        )


def test_profile_limit_converges_with_weakly_identified_coefficient():
    x, y = make_small_study(0)
    # Both indicator rows are predicted almost perfectly, so its coefficient has little effect at the profile limits.
    indicator_rows = np.array([[1, 6, 0, 0, 0, 1], [1, -5, 0, 0, 0, 1]])
    x, y = np.vstack(
        [np.column_stack([x, np.zeros(len(x))]), indicator_rows]
    ), np.append(y, [1, 0])
    optimum = solve(
        maximise(np.zeros(6), len(y)), lambda point: likelihoods.logistic(y, x, point)
    )
    limit = solve(
        profile_limit(optimum, np.eye(6)[1], 3.841459 / 2),
        lambda point: likelihoods.logistic(y, x, point),
    )
    assert limit == pytest.approx(textbook.profile_limits(x, y, 1)[1], rel=1e-5)


@pytest.mark.parametrize("copies", [1e6, 1e9, 1e10])
def test_converges_despite_rounding_error_on_large_tables(copies):
    x, y = make_small_study(0)
    rng, calls = np.random.default_rng(0), []

    def evaluate(point):
        calls.append(point)
        exact = likelihoods.logistic(y, x, point, copies)
        return exact._replace(value=exact.value * (1 + 1e-15 * rng.normal()))

    optimum = solve(maximise(np.zeros(5), copies * len(y)), evaluate)
    limit = solve(profile_limit(optimum, np.eye(5)[1], 3.841459 / 2), evaluate)

    assert limit - optimum.point[1] == pytest.approx(
        1.959964 * optimum.covariance[1, 1] ** 0.5, rel=1e-3
    )
    assert len(calls) < 12


def test_solve_batch_evaluates_active_solvers_together():
    expected_optima = {"near": 1.0, "far": 40.0}
    calls = []

    def evaluate(points):
        calls.append(set(points))
        return {
            key: Evaluation(
                -((point[0] - expected_optima[key]) ** 2) / 2,
                expected_optima[key] - point,
                np.eye(1),
            )
            for key, point in points.items()
        }

    optima = solve_batch(
        {key: maximise(np.zeros(1), 1) for key in expected_optima}, evaluate
    )

    assert {key: optimum.point[0] for key, optimum in optima.items()} == expected_optima
    assert calls[0] == {"near", "far"} and calls[-1] == {"far"}


@pytest.mark.parametrize("first", [1e-6, 0.3, 1, 17.5, 1e6, 1e13])
@pytest.mark.parametrize("count", [0, 1, 16, 17, 5000])
def test_log_gamma_differences_match_direct_summation(first, count):
    z = first + np.arange(count)
    sums = np.concatenate(
        likelihoods.log_gamma_differences(np.array([float(first)]), np.array([count]))
    )
    assert sums == pytest.approx(
        [np.log(z).sum(), (1 / z).sum(), (1 / z**2).sum()], rel=1e-11, abs=0
    )


@pytest.mark.parametrize("distance", [1e4, 1e8, 1e20])
def test_correctly_classified_outlier_preserves_fit_but_bounds_profile_limit(distance):
    rng = np.random.default_rng(5)
    x = textbook.with_intercept(rng.normal(size=(300, 2)))
    y = (x @ [0, 0.1, 1] + rng.logistic(size=300) > 0).astype(float)
    estimates, std_errors, _ = textbook.fit_logistic(x, y)
    slope_sign = np.sign(estimates[1])
    limits = textbook.profile_limits(x, y, 1)
    evaluate = partial(
        likelihoods.logistic,
        np.append(y, 1),
        np.vstack([x, [1, slope_sign * distance, 0]]),
    )

    optimum = solve(maximise(np.zeros(3), 301), evaluate)

    assert [*optimum.point, *np.sqrt(optimum.covariance.diagonal())] == pytest.approx(
        [*estimates, *std_errors], rel=1e-6
    )
    actual = [
        sign
        * solve(profile_limit(optimum, sign * np.eye(3)[1], 3.841459 / 2), evaluate)
        for sign in (-1, 1)
    ]
    assert limits[0] < 0 < limits[1]
    assert actual == pytest.approx(
        [limit if limit * slope_sign > 0 else 0 for limit in limits],
        abs=3 / distance + 1e-6,
    )


@pytest.mark.parametrize("distance", [1e8, 1e20])
def test_misclassified_outlier_forces_slope_to_zero(distance):
    rng = np.random.default_rng(6)
    x = textbook.with_intercept(rng.normal(size=(300, 2)))
    y = (x @ [0, 1, 1] + rng.logistic(size=300) > 0).astype(float)
    evaluate = partial(
        likelihoods.logistic, np.append(y, 0), np.vstack([x, [1, 0, distance]])
    )
    optimum = solve(maximise(np.zeros(3), 301), evaluate)
    assert optimum.point == pytest.approx(
        [*textbook.fit_logistic(x[:, :2], y)[0], 0], abs=1e-6
    )


@pytest.mark.parametrize("seed", range(10))
def test_solver_terminates_with_both_collinearity_and_separation(seed):
    x, _ = make_small_study(seed)
    x, y, calls = (
        np.column_stack([x, x[:, 1] + x[:, 2]]),
        (x[:, 3] > 0).astype(float),
        [],
    )
    assert not solve(
        maximise(np.zeros(6), len(y)),
        lambda point: calls.append(point) or likelihoods.logistic(y, x, point),
    )
    assert len(calls) < 50


def test_perfectly_predicted_outlier_does_not_change_truncated_negbin_fit():
    rng = np.random.default_rng(7)
    x = textbook.with_intercept(rng.normal(size=400))
    y = 1.0 + rng.negative_binomial(2, 2 / (2 + np.exp(x @ [1.5, -0.5])))

    def fit(counts: np.ndarray, design: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            solver = maximise(np.array([1.0, 0, 0]), len(counts))
            return solve(
                solver, partial(likelihoods.truncated_negative_binomial, counts, design)
            ).point

    assert fit(np.append(y, 1), np.vstack([x, [1, 1e12]])) == pytest.approx(fit(y, x))
