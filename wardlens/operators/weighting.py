"""Time-weighted averages of irregularly spaced samples over a horizon starting at an anchor timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, quoted
from wardlens.functions.numbers import FIXED_POINT_SCALE, to_fixed_point, round_quotient
from wardlens.functions.times import MICROS_PER_HOUR, micros_between
from wardlens.operators.ordered import agg_preceding, scan, agg_cumulative
from wardlens.operators.skew import Split


def sample_weights(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    anchor_col: str,
    horizon_hours: float,
    split: Split | None = None,
) -> DataFrame:
    """Add duration-based weights to each sample. Timestamps must be unique within a key.

    A sample is a row at or after the anchor with a non-null value; other rows are kept, with nulls in the new
    columns. Adds a 1-based ``sample_num`` and three durations in microseconds:

    - ``gap``: the time since the previous sample, or since the anchor for the first sample;
    - ``weight``: the gap for the first sample and for samples strictly within the horizon, otherwise 0;
    - ``closed_weight``: like ``weight``, but the first sample at or past the horizon gets the remaining duration.
    """
    horizon = round(horizon_hours * MICROS_PER_HOUR)
    is_sample = F.expr(
        f"{quoted(time_col)} >= {quoted(anchor_col)} AND {quoted(value_col)} IS NOT NULL"
    )
    offsets_df = df.withColumn(
        "_at", F.when(is_sample, micros_between(quoted(anchor_col), quoted(time_col)))
    )
    running_aggs = {
        "_number": agg_cumulative(F.sum, "IF(_at IS NULL, 0L, 1L)"),
        "_last": agg_preceding(F.max, "_at"),
    }
    new_columns = {
        "sample_num": "_number",
        "gap": "_at - coalesce(_last, 0)",
        "weight": f"CASE WHEN _last IS NULL THEN _at WHEN _at < {horizon} THEN _at - _last ELSE 0 END",
        "closed_weight": f"IF(_last IS NULL, _at, greatest(least(_at, {horizon}) - _last, 0))",
    }
    sample_exprs = (
        f"IF(_at IS NULL, NULL, {expression}) AS {name}"
        for name, expression in new_columns.items()
    )
    return scan(offsets_df, keys, time_col, running_aggs, split).selectExpr(
        *map(quoted, df.columns), *sample_exprs
    )


def weighted_mean(value_col: str, weight_col: str) -> str:
    """Return a SQL aggregate expression for the weighted mean, which is null if the weights sum to 0."""
    return f"try_divide(sum({quoted(value_col)} * {quoted(weight_col)}), sum({quoted(weight_col)}))"


def rounded_weighted_mean(value_col: str, weight_col: str, digits: int) -> Column:
    """Compute ``weighted_mean`` with exact half-even rounding. Weights must be integers."""
    product = f"try_multiply({to_fixed_point(quoted(value_col))}, CAST({quoted(weight_col)} AS DECIMAL(18, 0)))"
    numerator = f"try_sum({product}) FILTER (WHERE {quoted(weight_col)} != 0)"
    denominator = (
        f"CAST(sum({quoted(weight_col)}) AS DECIMAL(19, 0)) * {FIXED_POINT_SCALE}"
    )
    return round_quotient(
        weighted_mean(value_col, weight_col),
        numerator,
        denominator,
        digits,
        half_even=True,
    )


def time_weighted_average(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    anchor_col: str,
    horizon_hours: float = 24,
    close_tail: bool = False,
    split: Split | None = None,
) -> DataFrame:
    """Compute ``n_samples``, ``weight_hours`` and ``weighted_mean`` per key with samples, using ``sample_weights``."""
    weight_col = "closed_weight" if close_tail else "weight"
    agg_exprs = {
        "n_samples": "count(*)",
        "weight_hours": f"sum({weight_col}) / {MICROS_PER_HOUR}",
        "weighted_mean": weighted_mean(value_col, weight_col),
    }
    weighted_df = sample_weights(
        df, keys, time_col, value_col, anchor_col, horizon_hours, split
    )
    return (
        weighted_df.filter("sample_num IS NOT NULL")
        .groupBy(*keys)
        .agg(*as_aliased_columns(agg_exprs))
    )
