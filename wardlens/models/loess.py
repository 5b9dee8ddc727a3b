"""Local quadratic regression on a grid, with a pointwise confidence band."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.distributions import Z_95
from wardlens.functions.expressions import (
    as_aliased_columns,
    sql_array,
    literal,
    quoted,
)
from wardlens.operators.quantiles import order_statistic
from wardlens.operators.skew import plan_split
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import pin

# Exponent of the distance in each entry of the normal equations for a quadratic fit.
_POWERS = np.add.outer(range(3), range(3))


def loess(
    df: DataFrame, x_col: str, y_col: str, span: float = 0.75, points: int = 80
) -> DataFrame:
    """Smooth ``y_col`` on a uniform grid, returning ``point`` (1-based), ``x_col``, ``smoothed``, ``low`` and ``high``.

    Each grid point is fitted on the nearest ``span`` fraction of rows with tricube weights, and is null if fewer than
    three distinct x values have nonzero weight. The 95% band uses the global residual variance. Rows are
    pre-aggregated by ``x_col``, and only a few sums per grid point are collected to the driver.
    """
    schema = (
        f"point INT, {quoted(x_col)} DOUBLE, smoothed DOUBLE, low DOUBLE, high DOUBLE"
    )
    valid_df = df.selectExpr(
        f"DOUBLE({quoted(x_col)}) AS x", f"DOUBLE({quoted(y_col)}) AS y"
    ).dropna()
    stats_df = pin(
        valid_df.groupBy("x").agg(
            *as_aliased_columns(
                {"n": "count(*)", "mean": "avg(y)", "variance": "var_pop(y)"}
            )
        )
    )
    n, n_distinct, x_min, x_max = stats_df.selectExpr(
        "sum(n)", "count(*)", "min(x)", "max(x)"
    ).first()
    if not n:
        return create_literal_df(df.sparkSession, [], schema)

    grid = np.linspace(x_min, x_max, points)
    distances_df = stats_df.selectExpr(
        "*", f"posexplode({_array_literal(grid)}) AS (point, at)"
    ).selectExpr("*", "abs(x - at) AS value")
    split_plan = plan_split(distances_df, ["point"], "value", n_distinct * points)
    bandwidths = dict(
        order_statistic(
            distances_df, ["point"], math.floor(span * n), split_plan
        ).collect()
    )
    smoothed, variance_factor, leverage = _local_fits(
        distances_df, np.array([bandwidths[point] for point in range(points)])
    )
    margins = np.sqrt(variance_factor) * _residual_margin(
        stats_df, n, grid, smoothed, leverage
    )
    curve_rows = [
        (
            point,
            grid_x,
            *((None,) * 3 if math.isnan(fit) else (fit, fit - margin, fit + margin)),
        )
        for point, (grid_x, fit, margin) in enumerate(
            zip(grid.tolist(), smoothed.tolist(), margins.tolist()), 1
        )
    ]
    return create_literal_df(df.sparkSession, curve_rows, schema)


def _local_fits(distances_df: DataFrame, bandwidths: np.ndarray) -> np.ndarray:
    """Return the fitted value, its variance relative to the residual variance, and the leverage at each grid point."""
    agg_exprs = {
        "n_cells": "count(*)",
        "weighted": sql_array(f"sum(n * w * pow(u, {power}))" for power in range(5)),
        "squared": sql_array(f"sum(n * w * w * pow(u, {power}))" for power in range(5)),
        "targets": sql_array(
            f"sum(n * w * mean * pow(u, {power}))" for power in range(3)
        ),
    }
    moments_df = (
        distances_df.selectExpr("*", f"{_array_literal(bandwidths)}[point] AS reach")
        .filter("value < reach")
        .selectExpr(
            "*", "(x - at) / reach AS u", "pow(1 - pow(value / reach, 3), 3) AS w"
        )
        .groupBy("point")
        .agg(*as_aliased_columns(agg_exprs))
        .filter("n_cells >= 3")
    )
    fits = np.full((3, len(bandwidths)), np.nan)
    for row in moments_df.collect():
        intercept_weights = np.linalg.pinv(
            np.array(row.weighted)[_POWERS], rcond=0, hermitian=True
        )[0]
        variance_factor = (
            intercept_weights @ np.array(row.squared)[_POWERS] @ intercept_weights
        )
        fits[:, row.point] = (
            intercept_weights @ row.targets,
            max(variance_factor, 0),
            min(intercept_weights[0], 1),
        )
    return fits


def _residual_margin(
    stats_df: DataFrame,
    n: int,
    grid: np.ndarray,
    smoothed: np.ndarray,
    leverage: np.ndarray,
) -> float:
    """Return the residual standard deviation of the interpolated curve times the 97.5% quantile of Student's t."""
    is_fitted = ~np.isnan(smoothed)
    if not is_fitted.any():
        return math.nan

    def interpolate_sql(values: np.ndarray) -> str:
        array_sql = _array_literal(np.interp(grid, grid[is_fitted], values[is_fitted]))
        return f"({array_sql}[below] * (below + 1 - place) + {array_sql}[below + 1] * (place - below))"

    rss, effective_params = (
        stats_df.selectExpr(
            "*", f"(x - {literal(grid[0])}) / {literal(grid[1] - grid[0])} AS place"
        )
        .withColumn("below", F.expr(f"least(INT(place), {len(grid) - 2})"))
        .selectExpr(
            f"sum(n * (variance + pow(mean - {interpolate_sql(smoothed)}, 2)))",
            f"sum(n * {interpolate_sql(leverage)})",
        )
        .first()
    )
    dof = max(n - effective_params, 1)
    # Approximate the t quantile with a Cornish-Fisher expansion around the normal quantile.
    t_critical = (
        Z_95
        + (Z_95**3 + Z_95) / (4 * dof)
        + (5 * Z_95**5 + 16 * Z_95**3 + 3 * Z_95) / (96 * dof**2)
    )
    return t_critical * math.sqrt(rss / dof)


def _array_literal(values: np.ndarray) -> str:
    return sql_array(map(literal, values.tolist()))
