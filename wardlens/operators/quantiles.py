"""Exact order statistics for groups of any size.

Spark's ``percentile`` holds a group's distinct values in the memory of one task. This module instead
counts rows per value and uses cumulative counts to find each value's positions in sort order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, literal
from wardlens.operators.ordered import overall, scan, agg_cumulative
from wardlens.operators.skew import Split
from wardlens.sources.scratch import pin

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its frequency ``n``, materialized for reuse.

    Measured values repeat, so the result is usually tiny, and all summaries and tests can be computed from it.
    """
    return pin(df.groupBy(*df.columns).agg(F.count("*").alias("n")))


def numeric_summary(
    counts_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    split: Split | None = None,
) -> DataFrame:
    """Compute summary statistics of ``value`` per key, weighting each row by its frequency ``n``.

    Returns ``n``, ``n_missing``, ``minimum``, ``maximum``, ``mean``, the sample ``sd`` and the named
    quantiles, which are linearly interpolated at position ``(n - 1) * p`` of the sorted values.
    """
    counts_df = counts_df.selectExpr(
        *keys, "value", "n AS _rows", "IF(value IS NULL, 0, n) AS _known"
    )
    window_aggs = {
        "_through": agg_cumulative(F.sum, "_known"),
        "_n": overall(F.sum, "_known"),
        "_sum": overall(F.sum, "_known * value"),
    }
    sum_of_squares = "sum(_known * pow(value - try_divide(_sum, _n), 2))"
    aggs = {
        "n": "sum(_known)",
        "n_missing": "sum(_rows - _known)",
        "minimum": "min(value)",
        "maximum": "max(value)",
        "mean": "IF(min(value) = max(value), min(value), try_divide(sum(_known * value), sum(_known)))",
        "sd": f"sqrt(try_divide(IF(min(value) = max(value), 0, {sum_of_squares}), sum(_known) - 1))",
        **{name: _interpolated_quantile_sql(p) for name, p in quantiles.items()},
    }
    return (
        scan(counts_df, keys, "value", window_aggs, split)
        .groupBy(*keys)
        .agg(*as_aliased_columns(aggs))
    )


def order_statistic(
    counts_df: DataFrame, keys: Sequence[str], rank: int, split: Split | None = None
) -> DataFrame:
    """Return the ``rank``-th smallest ``value`` (1-based) per key, weighting each row by its frequency ``n``."""
    ranked_df = scan(
        counts_df, keys, "value", {"_through": agg_cumulative(F.sum, "n")}, split
    )
    return ranked_df.groupBy(*keys).agg(
        *as_aliased_columns({"value": _value_at(str(rank - 1))})
    )


def _value_at(position: str) -> str:
    return f"min(IF(_through > {position}, value, NULL))"


def _interpolated_quantile_sql(p: float) -> str:
    position = f"(_n - 1) * {literal(float(p))}"
    lower = _value_at(f"floor({position})")
    upper = _value_at(f"ceil({position})")
    return f"IF({upper} = {lower}, {lower}, {lower} + ({upper} - {lower}) * max(({position}) % 1))"
