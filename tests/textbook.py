"""Slow single-machine reference implementations that follow the statistical definitions directly."""

import math
from collections.abc import Callable

import numpy as np


def two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_logistic(
    x: np.ndarray, y: np.ndarray, offset: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return coefficients, standard errors and log-likelihood using damped iteratively reweighted least squares."""

    def log_likelihood(beta: np.ndarray) -> float:
        return -np.logaddexp(0, (1 - 2 * y) * (x @ beta + offset)).sum()

    beta = np.linalg.lstsq(x, -offset * np.ones(len(y)))[0]
    for _ in range(300):
        p = np.exp(-np.logaddexp(0, -(x @ beta + offset)))
        covariance = np.linalg.pinv(x.T @ (x * (p * (1 - p))[:, None]))
        step = covariance @ x.T @ (y - p)
        while log_likelihood(beta + step) < log_likelihood(beta) - 1e-10:
            step /= 2
        beta = beta + step
        if np.abs(x @ step).max() < 1e-9:
            break
    return beta, np.sqrt(np.abs(np.diag(covariance))), log_likelihood(beta)


def profile_limits(x: np.ndarray, y: np.ndarray, term: int) -> list[float]:
    """Compute the 95% profile-likelihood confidence limits of one coefficient by bisection, refitting at each step."""
    beta, std_errors, max_log_likelihood = fit_logistic(x, y)

    def is_within_interval(value: float) -> bool:
        return (
            2
            * (
                max_log_likelihood
                - fit_logistic(np.delete(x, term, axis=1), y, x[:, term] * value)[2]
            )
            < 3.841459
        )

    limits = []
    for step in (-std_errors[term], std_errors[term]):
        limit = beta[term]
        while is_within_interval(limit + step):
            limit += step
        for _ in range(30):
            step /= 2
            limit += step * is_within_interval(limit + step)
        limits.append(limit)
    return limits


def truncated_negbin_log_likelihood(
    x: np.ndarray, y: np.ndarray, params: np.ndarray
) -> float:
    size, terms = math.exp(params[-1]), []
    for count, mean in zip(y, np.exp(x @ params[:-1])):
        log_p_zero = size * math.log(size / (size + mean))
        log_binom_coef = (
            math.lgamma(count + size) - math.lgamma(size) - math.lgamma(count + 1)
        )
        terms.append(
            log_binom_coef
            + log_p_zero
            + count * math.log(mean / (size + mean))
            - math.log(1 - math.exp(log_p_zero))
        )
    return math.fsum(terms)


def efron_log_likelihood(
    x: np.ndarray | Callable[[float], np.ndarray],
    time: np.ndarray,
    event: np.ndarray,
    beta: np.ndarray,
) -> float:
    """Compute the Cox partial log-likelihood with Efron's tie correction. ``x`` may be a function of time."""
    terms = []
    for t in np.unique(time[event == 1]):
        predictor = ((x(t) if callable(x) else x) @ beta)[time >= t]
        predictor, is_event = (
            predictor - predictor.max(),
            ((time == t) & (event == 1))[time >= t],
        )
        total_risk, event_risk = (
            np.exp(predictor).sum(),
            np.exp(predictor[is_event]).sum(),
        )
        terms += [
            *predictor[is_event],
            *(
                -math.log(total_risk - k / is_event.sum() * event_risk)
                for k in range(is_event.sum())
            ),
        ]
    return math.fsum(terms)


def numerical_derivatives(
    f: Callable[[np.ndarray], float], x0: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the score and information matrix by central differences along the columns of ``basis``."""
    steps = basis.T
    inverse_basis = np.linalg.inv(basis)
    score = np.array([f(x0 + a) - f(x0 - a) for a in steps]) / 2
    hessian = (
        np.array(
            [
                [
                    f(x0 + a + b) - f(x0 + a - b) - f(x0 - a + b) + f(x0 - a - b)
                    for a in steps
                ]
                for b in steps
            ]
        )
        / 4
    )
    return inverse_basis.T @ score, -inverse_basis.T @ hessian @ inverse_basis


def orthogonal_steps(x: np.ndarray, step_size: float = 1e-3) -> np.ndarray:
    """Return coefficient steps that change the linear predictor in orthogonal directions, each by ``step_size`` RMS."""
    return np.linalg.inv(np.linalg.qr(x, mode="r")) * math.sqrt(len(x)) * step_size


def count_concordance_pairs(
    time: np.ndarray, event: np.ndarray, risk: np.ndarray
) -> tuple[int, int, int]:
    """Count concordant, discordant and tied pairs by brute force."""
    survives_longer = (time[None] > time[:, None]) | (
        (time[None] == time[:, None]) & (event[None] == 0)
    )
    risk_diff = (risk[:, None] - risk[None])[survives_longer & (event[:, None] == 1)]
    return (
        int((risk_diff > 0).sum()),
        int((risk_diff < 0).sum()),
        int((risk_diff == 0).sum()),
    )


def loess_at(x: np.ndarray, y: np.ndarray, x0: float) -> float | None:
    distance = np.abs(x - x0)
    bandwidth = np.sort(distance)[max(math.floor(0.75 * len(x)) - 1, 0)]
    in_window = distance < bandwidth
    if len(set(x[in_window])) < 3:
        return None
    return np.polyfit(
        x[in_window] - x0,
        y[in_window],
        2,
        w=(1 - (distance[in_window] / bandwidth) ** 3) ** 1.5,
    )[-1]
