"""Model fit results and coefficient tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.categories import recode
from wardlens.functions.distributions import wald_effect
from wardlens.functions.expressions import literal, sql_in, quoted
from wardlens.functions.numbers import round_to
from wardlens.functions.text import format_interval
from wardlens.models.newton import Optimum
from wardlens.sources.literals import create_literal_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Fit:
    """The result of fitting a model on ``n`` rows. Estimates are empty if there is no unique finite maximum."""

    terms: tuple[str, ...]
    n: int
    estimates: Mapping[str, float] = field(default_factory=dict)
    std_errors: Mapping[str, float] = field(default_factory=dict)
    log_likelihood: float | None = None
    n_events: int | None = None
    profile_limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def at(
        cls,
        optimum: Optimum | None,
        unscaling: np.ndarray,
        terms: tuple[str, ...],
        n: int,
        **kwargs,
    ) -> "Fit":
        """Build a fit from an optimum on standardized terms, converting back to the original scale."""
        if optimum is None:
            return cls(terms, n, **kwargs)
        estimates = (unscaling @ optimum.point).tolist()
        std_errors = np.sqrt(
            np.diag(unscaling @ optimum.covariance @ unscaling.T)
        ).tolist()
        return cls(
            terms,
            n,
            dict(zip(terms, estimates)),
            dict(zip(terms, std_errors)),
            optimum.value,
            **kwargs,
        )

    @property
    def converged(self) -> bool:
        return bool(self.estimates)


def linear_predictor(estimates: Mapping[str, float]) -> Column:
    """Return the sum of each term's column times its coefficient, or null if ``estimates`` is empty."""
    products = (
        (
            literal(estimate)
            if term == INTERCEPT
            else f"{literal(estimate)} * {quoted(term)}"
        )
        for term, estimate in estimates.items()
    )
    return F.expr(" + ".join(products) or "DOUBLE(NULL)")


def coefficient_table(spark: SparkSession, fits: Mapping[str, Fit]) -> DataFrame:
    """Return one row per ``model`` and ``term``, with the estimate on the log scale and as a ``ratio``.

    ``low`` and ``high`` are the 95% profile-likelihood limits where available, falling back to Wald limits.
    """
    rows = [
        (
            *(
                model,
                term,
                fit.n,
                fit.estimates.get(term),
                fit.std_errors.get(term),
                fit.converged,
            ),
            *(term in fit.profile_limits, *fit.profile_limits.get(term, (None, None))),
        )
        for model, fit in fits.items()
        for term in fit.terms
    ]
    schema = (
        "model STRING, term STRING, n BIGINT, estimate DOUBLE, std_error DOUBLE, converged BOOLEAN, "
        "profiled BOOLEAN, profile_low DOUBLE, profile_high DOUBLE"
    )
    limit_exprs = (
        f"IF(profiled, exp(profile_{bound}), {bound}) AS {bound}"
        for bound in ("low", "high")
    )
    return (
        create_literal_df(spark, rows, schema)
        .withColumns(wald_effect("estimate", "std_error"))
        .selectExpr(
            "model",
            "term",
            "n",
            "estimate",
            "std_error",
            "p_value",
            "ratio",
            *limit_exprs,
            "converged",
        )
    )


def effect_table(
    effects_df: DataFrame,
    labels: Mapping[str, str],
    key_col: str = "term",
    p_digits: int = 3,
) -> DataFrame:
    """Filter effects to the keys in ``labels``, then label and round them for display.

    ``position`` follows the order of ``labels``. ``plot_position`` reverses it, as forest plots are drawn bottom-up.
    """
    position = recode(
        key_col,
        {name: index for index, name in enumerate(labels, 1)},
        keep_unmatched=False,
    )
    return effects_df.filter(sql_in(key_col, labels)).select(
        position.alias("position"),
        (len(labels) + 1 - position).alias("plot_position"),
        recode(key_col, labels, keep_unmatched=False).alias("label"),
        round_to("ratio", 2, half_even=True).alias("ratio"),
        format_interval("low", "high").alias("ci_95"),
        round_to("p_value", p_digits, half_even=True).alias("p_value"),
    )
