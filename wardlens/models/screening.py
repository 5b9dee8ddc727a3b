"""Univariate logistic regression per key, scaling to any number of keys and rows per key."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardlens.functions.distributions import wald_effect
from wardlens.functions.expressions import as_aliased_columns, literal, quoted
from wardlens.models.likelihoods import logistic
from wardlens.models.newton import Evaluation, Optimum, maximise, solve, solve_batch
from wardlens.models.passes import MAX_MAGNITUDE, cached
from wardlens.operators.joins import salted_join
from wardlens.operators.skew import get_max_array_rows
from wardlens.session import register_pickle_by_value
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import pin

register_pickle_by_value(__name__)


def univariate_odds_ratios(
    df: DataFrame, key: str, value: str, outcome: str
) -> DataFrame:
    """Fit a logistic regression of the 0/1 ``outcome`` on ``value`` for each key.

    Returns ``n``, ``n_events`` and the slope with its Wald statistics. ``converged`` indicates whether a finite
    estimate exists, which holds if and only if the value ranges of the two outcome classes overlap.

    Duplicate rows are first aggregated into counts. Keys with few enough distinct rows are each fitted in a
    single task. Larger keys, which are necessarily few, are fitted with distributed passes.
    """
    complete_cases = df.dropna(subset=[key, value, outcome])
    counts = complete_cases.groupBy(
        key,
        *as_aliased_columns(
            {"x": f"DOUBLE({quoted(value)})", "y": f"DOUBLE({quoted(outcome)})"}
        ),
    )
    counts = pin(counts.agg(F.count("*").alias("copies")))
    classes_overlap = " AND ".join(
        f"max(IF(y = {y}, x, NULL)) > min(IF(y != {y}, x, NULL))" for y in (0, 1)
    )
    aggregations = {
        "n": "sum(copies)",
        "n_events": "sum(IF(y = 1, copies, 0))",
        "converged": f"coalesce({classes_overlap}, false)",
        "n_cells": "count(*)",
        "quartiles": "percentile_approx(x, array(0.25, 0.5, 0.75), 100)",
        "half_range": "max(x) / 2 - min(x) / 2",
    }
    # Scale by the distance from the median to the nearer quartile, so outliers in one tail don't affect it.
    scale_expr = "least(nullif(quartiles[1] - quartiles[0], 0), nullif(quartiles[2] - quartiles[1], 0), half_range)"
    key_stats = counts.groupBy(key).agg(*as_aliased_columns(aggregations))
    key_stats = pin(
        key_stats.selectExpr("*", "quartiles[1] AS centre", f"{scale_expr} AS scale")
    )
    fits_in_task = f"n_cells <= {get_max_array_rows(df.sparkSession, counts.count())}"
    small_groups = key_stats.filter(f"converged AND {fits_in_task}")
    large_groups = key_stats.filter(f"converged AND NOT {fits_in_task}")

    def standardize(groups: DataFrame) -> DataFrame:
        x = f"greatest(least((x - centre) / scale, {literal(MAX_MAGNITUDE)}), {literal(-MAX_MAGNITUDE)}) AS x"
        return salted_join(counts, groups, [key]).selectExpr(
            quoted(key), x, "y", "copies"
        )

    slopes = _fit_per_group(standardize(small_groups), key)
    if large_keys := [row[key] for row in large_groups.select(key).collect()]:
        slopes = slopes.unionByName(
            _fit_distributed(standardize(large_groups), key, large_keys)
        )
    return (
        key_stats.join(slopes, key, "left")
        .selectExpr(
            quoted(key),
            "n",
            "n_events",
            "slope / scale AS estimate",
            "error / scale AS std_error",
            "converged",
        )
        .withColumns(wald_effect("estimate", "std_error"))
    )


def _fit_per_group(counts: DataFrame, key: str) -> DataFrame:
    def fit(table: pa.Table) -> pa.Table:
        x, y, weights = (table[name].to_numpy() for name in ("x", "y", "copies"))
        design_matrix = np.column_stack([np.ones(len(x)), x])
        slope, std_error = _get_slope_and_error(
            solve(
                maximise(np.zeros(2), rows=0),
                lambda point: logistic(y, design_matrix, point, weights),
            )
        )
        return pa.table(
            {
                key: table[key][:1],
                "slope": pa.array([slope], "double"),
                "error": pa.array([std_error], "double"),
            }
        )

    return counts.groupBy(key).applyInArrow(
        fit, _build_result_schema(counts, key, "slope", "error")
    )


def _fit_distributed(counts: DataFrame, key: str, key_values: list) -> DataFrame:
    likelihood_terms = (
        "least(margin, 0) - log1p(small)",
        *(
            f"(2 * y - 1) * IF(margin > 0, small, 1) / (1 + small) * {term}"
            for term in ("1", "x")
        ),
        *(
            f"small / pow(1 + small, 2) * {product}"
            for product in ("1", "x", "x", "x * x")
        ),
    )

    def evaluate(points: dict[object, np.ndarray]) -> dict[object, Evaluation]:
        coefficients = [
            (key_value, *point.tolist()) for key_value, point in points.items()
        ]
        coefficients_df = create_literal_df(
            counts.sparkSession,
            coefficients,
            _build_result_schema(counts, key, "intercept", "slope"),
        )
        totals = (
            counts.join(coefficients_df, key)
            .selectExpr("*", "(2 * y - 1) * (intercept + slope * x) AS margin")
            .selectExpr("*", "exp(-abs(margin)) AS small")
            .groupBy(key)
            .agg(*(F.expr(f"sum(copies * ({term}))") for term in likelihood_terms))
        )
        return {
            row[0]: Evaluation.unpack(np.array(row[1:])) for row in totals.collect()
        }

    with cached(counts):
        optima = solve_batch(
            {key_value: maximise(np.zeros(2), rows=0) for key_value in key_values},
            evaluate,
        )
    slopes = [
        (key_value, *_get_slope_and_error(optimum))
        for key_value, optimum in optima.items()
    ]
    return create_literal_df(
        counts.sparkSession, slopes, _build_result_schema(counts, key, "slope", "error")
    )


def _get_slope_and_error(optimum: Optimum | None) -> tuple[float | None, float | None]:
    return (
        (float(optimum.point[1]), float(np.sqrt(optimum.covariance[1, 1])))
        if optimum
        else (None, None)
    )


def _build_result_schema(df: DataFrame, key: str, *names: str) -> StructType:
    return StructType(
        [
            StructField(key, df.schema[key].dataType),
            *(StructField(name, DoubleType()) for name in names),
        ]
    )
