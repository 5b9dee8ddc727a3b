"""Efron's partial likelihood of the Cox model. Runs inside tasks, and on their summaries.

Rows are weighted by ``exp(predictor)``. Totals are kept as logarithms and second moments about the mean, so that
a row with a huge predictor neither overflows a sum nor drowns the other rows in its rounding error.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardlens.models.likelihoods import log_gamma_differences, weighted_gram_matrix
from wardlens.models.newton import Evaluation
from wardlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Weights whose logarithms lie within this range of each other can be summed on one scale.
_LOG_RANGE = 30


class Pool(NamedTuple):
    """Some rows: the logarithm of their total weight, and their weighted mean and covariance.

    ``value`` and ``score`` sum the rows' log shares of that weight and their distances from that mean.
    """

    rows: float
    log_weight: float
    value: float
    mean: np.ndarray
    score: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, point: np.ndarray) -> "Pool":
        """The pool of at least one row."""
        (log_weight,), (mean,), log_shares, distances = _aggregate_runs(
            x, x @ point, np.zeros(1, int)
        )
        covariance = weighted_gram_matrix(distances, np.exp(log_shares))
        return cls(
            len(x),
            log_weight,
            log_shares.sum(),
            mean,
            distances.sum(axis=0),
            covariance,
        )

    @classmethod
    def unpack(cls, packed: np.ndarray, terms: int) -> "Pool":
        mean, score, *covariance = packed[3:].reshape(-1, terms)
        return cls(*packed[:3], mean, score, np.array(covariance))

    def packed(self) -> np.ndarray:
        return np.concatenate([np.ravel(part) for part in self])

    def joined(self, other: "Pool | None") -> "Pool":
        """The pool of both pools' rows."""
        if other is None:
            return self
        rows, log_weights, values, means, scores, covariances = map(
            np.array, zip(self, other)
        )
        (log_weight,), (mean,), log_shares, distances = _aggregate_runs(
            means, log_weights, np.zeros(1, int)
        )
        shares = np.exp(log_shares)
        covariance = np.tensordot(shares, covariances, 1) + weighted_gram_matrix(
            distances, shares
        )
        value = values.sum() + rows @ log_shares
        score = scores.sum(axis=0) + rows @ distances
        return Pool(rows.sum(), log_weight, value, mean, score, covariance)


def evaluate_tied_events(dying: Pool, later: Pool | None) -> Evaluation:
    """The likelihood of all events at one time, given the rows that outlast them."""
    later = later or dying._replace(log_weight=-np.inf)
    gap = (dying.mean - later.mean)[None]
    ties, (outlasting,) = _compute_tie_correction(
        np.array([dying.rows]),
        np.array([later.log_weight - dying.log_weight]),
        gap,
        1.0,
    )
    spread = (
        outlasting * later.covariance + (dying.rows - outlasting) * dying.covariance
    )
    return Evaluation(
        ties.value + dying.value, ties.score + dying.score, ties.information + spread
    )


def evaluate_block(
    time: np.ndarray,
    event: np.ndarray,
    x: np.ndarray,
    point: np.ndarray,
    later: Pool | None,
) -> Evaluation:
    """The likelihood of the events among rows that come latest first, censored before dying at equal times.

    ``event`` is NaN for a censored row, and else the factor with which the events at its time count. ``later`` pools
    the rows that outlast the block.
    """
    predictor = x @ point
    if later:
        x = np.vstack([later.mean, x])
        predictor = np.append(later.log_weight, predictor)
        time = np.append(np.nan, time)
        event = np.append(np.nan, event)
    dies = ~np.isnan(event)
    starts = np.flatnonzero(
        np.append(True, (dies[1:] != dies[:-1]) | (dies[1:] & (time[1:] != time[:-1])))
    )
    sizes = np.diff(starts, append=len(x))
    dying = dies[starts]
    log_weights, means, log_shares, distances = _aggregate_runs(x, predictor, starts)

    # Each run joins the risk set that the runs before it form.
    log_totals = np.logaddexp.accumulate(log_weights)
    log_before = np.append(-np.inf, log_totals[:-1])
    gaps = means - np.vstack(
        [means[:1], _cumulative_weighted_means(means, log_weights, log_totals)[:-1]]
    )
    factors = np.nan_to_num(event[starts])
    outlasting = np.zeros(len(starts))
    ties, outlasting[dying] = _compute_tie_correction(
        sizes[dying], (log_before - log_weights)[dying], gaps[dying], factors[dying]
    )

    # A run stays in the risk set, so the spread that it adds counts with the hazard of all runs after it.
    log_hazards = np.append(np.log(factors * outlasting)[1:] - log_before[1:], -np.inf)
    exposure = np.exp(log_weights + np.logaddexp.accumulate(log_hazards[::-1])[::-1])
    within = (exposure + factors * (sizes - outlasting)).repeat(sizes) * np.exp(
        log_shares
    )
    spread = weighted_gram_matrix(distances, within) + weighted_gram_matrix(
        gaps, exposure * np.exp(log_before - log_totals)
    )
    if later:
        spread += within[0] * later.covariance
    value = event[dies] @ log_shares[dies]
    score = event[dies] @ distances[dies]
    return Evaluation(ties.value + value, ties.score + score, ties.information + spread)


def _compute_tie_correction(
    events: np.ndarray,
    log_ratios: np.ndarray,
    gaps: np.ndarray,
    factors: np.ndarray | float,
) -> tuple[Evaluation, np.ndarray]:
    """What lies between each time's events and the rest of its risk set, in constant work however many events tie.

    Given are the logarithm of that rest's weight over the events', and the events' mean less the rest's. The second
    result is the rest's share of the weight, summed over each time's denominators.
    """
    # The j-th of d denominators is the events' weight over d, times (base + j).
    base = events * np.exp(log_ratios)
    logs, inverses, squares = log_gamma_differences(base + 1, events)
    outlasting = base * inverses
    value = np.sum(factors * (events * np.log(events) - logs))
    information = weighted_gram_matrix(
        gaps, factors * base * (inverses - base * squares)
    )
    return Evaluation(value, (factors * outlasting) @ gaps, information), outlasting


def _aggregate_runs(
    x: np.ndarray, predictor: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each run's log weight and mean, and each row's log share in its run and distance from that mean."""
    sizes = np.diff(starts, append=len(x))
    greatest = np.maximum.reduceat(predictor, starts)
    relative = predictor - greatest.repeat(sizes)
    log_sums = np.log(np.add.reduceat(np.exp(relative), starts))
    log_shares = relative - log_sums.repeat(sizes)
    means = np.add.reduceat(x * np.exp(log_shares)[:, None], starts)
    return greatest + log_sums, means, log_shares, x - means.repeat(sizes, axis=0)


def _cumulative_weighted_means(
    means: np.ndarray, log_weights: np.ndarray, log_totals: np.ndarray
) -> np.ndarray:
    """The weighted mean of all runs so far, summed on a new scale whenever the total outgrows the last."""
    changes = np.flatnonzero(np.diff(log_totals // _LOG_RANGE)) + 1
    running = np.empty_like(means)
    mean = 0.0
    log_total = -np.inf
    for start, end in pairwise([0, *changes, len(means)]):
        scale = log_totals[end - 1]
        carried = np.exp(log_total - scale)
        weights = np.exp(log_weights[start:end, None] - scale)
        sums = carried * mean + (weights * means[start:end]).cumsum(axis=0)
        running[start:end] = sums / (carried + weights.cumsum(axis=0))
        mean, log_total = running[end - 1], scale
    return running
