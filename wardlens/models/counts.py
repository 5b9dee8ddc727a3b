"""Zero-truncated negative binomial regression for strictly positive counts, such as length of stay in days."""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import quoted
from wardlens.models import likelihoods
from wardlens.models.design import Formula
from wardlens.models.effects import INTERCEPT, Fit
from wardlens.models.newton import maximise, solve_batch
from wardlens.models.passes import Scaled, model_rows

LOG_SIZE = "log_size"


def fit_truncated_negbin(
    df: DataFrame, formulas: Mapping[str, Formula]
) -> dict[str, Fit]:
    """Fit each formula on its complete cases with an outcome of at least 1, rounding outcomes down to integers.

    The log of the untruncated mean ``m`` is linear in the terms, and the variance is ``m + m**2 / size``.
    Without overdispersion, ``size`` has no finite estimate and the fit doesn't converge.
    """
    outcomes = {formula.outcome for formula in formulas.values()}
    count_cols = {
        name: F.expr(f"IF(nanvl({quoted(name)}, 0) >= 1, floor({quoted(name)}), NULL)")
        for name in outcomes
    }
    with model_rows(df.withColumns(count_cols), formulas) as rows:
        optimizers = {
            (model,): maximise(_initial_params(scaled), scaled.n)
            for model, scaled in rows.scaled.items()
            if scaled.outcome_sum > scaled.n
        }
        optima = solve_batch(
            optimizers, partial(rows.evaluate, likelihoods.truncated_negative_binomial)
        )

    fits = {}
    for model, scaled in rows.scaled.items():
        terms = (INTERCEPT, *formulas[model].terms, LOG_SIZE)
        unscaling_matrix = np.eye(len(terms))
        unscaling_matrix[:-1, :-1] = scaled.unscaling()
        fits[model] = Fit.at(optima.get((model,)), unscaling_matrix, terms, scaled.n)
    return fits


def _initial_params(scaled: Scaled) -> np.ndarray:
    # With size 1 the truncated mean is the untruncated mean plus 1.
    return np.array(
        [math.log(scaled.outcome_sum / scaled.n - 1), *np.zeros(len(scaled.scales) + 1)]
    )
