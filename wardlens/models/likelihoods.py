"""What one batch of rows adds to a model's log-likelihood and its derivatives. Runs inside tasks."""

import numpy as np

from wardlens.models.newton import Evaluation
from wardlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# From this argument on, Stirling's series is accurate to double precision.
_STIRLING_THRESHOLD = 16


def logistic(
    y: np.ndarray, x: np.ndarray, point: np.ndarray, copies: np.ndarray | float = 1.0
) -> Evaluation:
    """The logit model of a 0/1 outcome, where each row stands for ``copies`` equal ones."""
    sign = 2 * y - 1
    margin = sign * (x @ point)
    small = np.exp(-np.abs(margin))
    miss = np.where(margin > 0, small, 1) / (1 + small)
    value = np.sum(copies * (np.minimum(margin, 0) - np.log1p(small)))
    return Evaluation(
        value,
        x.T @ (copies * sign * miss),
        weighted_gram_matrix(x, copies * small / (1 + small) ** 2),
    )


def truncated_negative_binomial(
    y: np.ndarray, x: np.ndarray, point: np.ndarray
) -> Evaluation:
    """The negative binomial given a count above 0. The last coefficient is the log of its size."""
    log_mean, size = x @ point[:-1], np.exp(point[-1])
    mean = np.exp(log_mean)
    share = mean / (size + mean)
    rest = size / (size + mean)
    log_growth = np.log1p(mean / size)
    counts, which = np.unique(y, return_inverse=True)
    logs, inverses, squares = (
        sums[which]
        for sums in log_gamma_differences(np.full(len(counts), size), counts)
    )
    log_factorials = log_gamma_differences(np.ones(len(counts)), counts)[0][which]

    # Zero has probability exp(-u). Truncation subtracts log(exp(u) - 1), whose derivatives by u are lift and -bend.
    u = size * log_growth
    u_mean, u_size = size * share, u - size * share
    lift = -1 / np.expm1(-u)
    bend = lift * (lift - 1)

    value = (
        logs
        - log_factorials
        + y * (log_mean - point[-1] - log_growth)
        - u
        + np.log(lift)
    )
    by_mean = y * rest - lift * u_mean
    by_size = size * inverses - y * rest - lift * u_size
    common = y * share * rest
    mean_mean = common + lift * u_mean * rest - bend * u_mean**2
    mean_size = -common + lift * u_mean * share - bend * u_mean * u_size
    size_size = (
        common
        - size * inverses
        + size**2 * squares
        + lift * (u_size - u_mean * share)
        - bend * u_size**2
    )

    # Under a vanishing mean a count of 1 is all but certain. The terms above then cancel, so the leading one is used.
    by_dispersion = mean / (2 * size)
    doubt = mean * (1 + 1 / size) / 2
    exact = value, by_mean, by_size, mean_mean, mean_size, size_size
    leading = -doubt, -doubt, by_dispersion, doubt, -by_dispersion, by_dispersion
    value, by_mean, by_size, mean_mean, mean_size, size_size = np.where(
        (y == 1) & (doubt < 1e-7), leading, exact
    )
    cross = (x.T @ mean_size)[:, None]
    information = np.block(
        [[weighted_gram_matrix(x, mean_mean), cross], [cross.T, size_size.sum()]]
    )
    return Evaluation(value.sum(), np.append(x.T @ by_mean, by_size.sum()), information)


def log_gamma_differences(
    first: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sums of ``log(z)``, ``1 / z`` and ``1 / z**2`` over the ``count`` values ``z = first, first + 1, ...``.

    These are differences of the log-gamma function and its derivatives, in a form that stays accurate
    where ``first`` dwarfs ``count``.
    """
    logs, inverses, squares = np.zeros((3, len(first)))
    for offset in range(int(min(_STIRLING_THRESHOLD, count.max(initial=0)))):
        z, counted = first + offset, count > offset
        logs = logs + counted * np.log(z)
        inverses = inverses + counted / z
        squares = squares + counted / z**2
    low = first + _STIRLING_THRESHOLD
    rest = np.maximum(count - _STIRLING_THRESHOLD, 0)
    high, growth = low + rest, np.log1p(rest / low)

    def gain(series: dict[int, float]) -> np.ndarray:
        return sum(
            coefficient * (high**-power - low**-power)
            for power, coefficient in series.items()
        )

    logs += (
        (low - 0.5) * growth
        + rest * (np.log(high) - 1)
        + gain({1: 1 / 12, 3: -1 / 360, 5: 1 / 1260, 7: -1 / 1680})
    )
    inverses += growth + gain(
        {1: -1 / 2, 2: -1 / 12, 4: 1 / 120, 6: -1 / 252, 8: 1 / 240}
    )
    squares += rest / (low * high) - gain(
        {2: 1 / 2, 3: 1 / 6, 5: -1 / 30, 7: 1 / 42, 9: -1 / 30}
    )
    return logs, inverses, squares


def weighted_gram_matrix(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of the rows' outer products."""
    return (x.T * weights) @ x
