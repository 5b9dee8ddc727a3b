"""Logistic regression with profile-likelihood confidence limits, which MLlib doesn't offer."""

import math
from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.distributions import CHI_SQUARE_95
from wardlens.models import likelihoods
from wardlens.models.design import Formula
from wardlens.models.effects import INTERCEPT, Fit, linear_predictor
from wardlens.models.newton import Evaluation, maximise, profile_limit, solve_batch
from wardlens.models.passes import Scaled, model_rows
from wardlens.sources.literals import create_literal_df


def logistic_regression(
    df: DataFrame,
    formulas: Mapping[str, Formula],
    profile: Collection[str] = (),
    ridge: float = 0.0,
) -> dict[str, Fit]:
    """Fit a logistic regression with an intercept for each formula's 0/1 outcome, using that formula's complete cases.

    Passes over the data are shared across all models, and then across all 95% profile-likelihood limits for the
    terms in ``profile``. A positive ``ridge`` penalises the standardized coefficients, so that a fit always exists.
    """
    terms = {model: (INTERCEPT, *formula.terms) for model, formula in formulas.items()}
    with model_rows(df, formulas) as matrices:

        def evaluate(points: dict[tuple, np.ndarray]) -> dict[tuple, Evaluation]:
            evaluations = matrices.evaluate(likelihoods.logistic, points)
            return {
                key: _apply_ridge_penalty(evaluations[key], point, ridge)
                for key, point in points.items()
            }

        searches = {
            (model,): maximise(_initial_coefficients(scaled), 0 if ridge else scaled.n)
            for model, scaled in matrices.scaled.items()
            if 0 < scaled.outcome_sum < scaled.n or (ridge and scaled.n)
        }
        optima = {
            model: optimum
            for (model,), optimum in solve_batch(searches, evaluate).items()
            if optimum
        }
        searches = {
            (model, term, sign): profile_limit(
                optimum, sign * contrast, CHI_SQUARE_95 / 2
            )
            for model, optimum in optima.items()
            for term, contrast in zip(terms[model], matrices.scaled[model].unscaling())
            for sign in (-1, 1)
            if term in profile
        }
        limits = {
            key: key[2] * limit
            for key, limit in solve_batch(searches, evaluate).items()
        }

    fits = {}
    for model, scaled in matrices.scaled.items():
        model_limits = {
            term: (limits[model, term, -1], limits[model, term, 1])
            for term in profile
            if (model, term, 1) in limits
        }
        fit_kwargs = {
            "n_events": round(scaled.outcome_sum),
            "profile_limits": model_limits,
        }
        fits[model] = Fit.at(
            optima.get(model), scaled.unscaling(), terms[model], scaled.n, **fit_kwargs
        )
    return fits


def _initial_coefficients(scaled: Scaled) -> np.ndarray:
    log_odds = math.log(
        (scaled.outcome_sum + 0.5) / (scaled.n - scaled.outcome_sum + 0.5)
    )
    return np.array([log_odds, *np.zeros(len(scaled.scales))])


def _apply_ridge_penalty(
    evaluation: Evaluation, point: np.ndarray, ridge: float
) -> Evaluation:
    value, score, information = evaluation
    return Evaluation(
        value - ridge * float(point @ point) / 2,
        score - ridge * point,
        information + ridge * np.eye(len(point)),
    )


def fitted_probability(estimates: Mapping[str, float]) -> Column:
    """Return the predicted event probability, reading each term from the column of the same name."""
    return 1 / (1 + F.exp(-linear_predictor(estimates)))


def fit_statistics(spark: SparkSession, fits: Mapping[str, Fit]) -> DataFrame:
    """Return deviances, degrees of freedom, log-likelihood and AIC per ``model``; counts only if it didn't converge."""
    rows = [
        (model, fit.n, fit.n_events, len(fit.terms), fit.log_likelihood, fit.converged)
        for model, fit in fits.items()
    ]
    schema = "model STRING, n BIGINT, n_events BIGINT, n_terms INT, log_likelihood DOUBLE, converged BOOLEAN"
    null_log_likelihood_sql = (
        "n_events * ln(n_events / n) + (n - n_events) * ln(1 - n_events / n)"
    )
    return create_literal_df(spark, rows, schema).selectExpr(
        "model",
        "n",
        "n_events",
        f"IF(converged, -2 * ({null_log_likelihood_sql}), NULL) AS null_deviance",
        "IF(converged, n - 1, NULL) AS df_null",
        "-2 * log_likelihood AS deviance",
        "IF(converged, n - n_terms, NULL) AS df_residual",
        "log_likelihood",
        "2 * (n_terms - log_likelihood) AS aic",
        "converged",
    )
