"""Statistical tests for differences between groups, run on many variables at once.

Each test takes ``value_counts`` output with ``group`` and ``value`` columns and keys identifying the variable.
Rows with a null group or value are excluded. Each test returns one row per key with ``n``, ``n_groups``,
``statistic``, ``df`` and ``p_value``; the last three are null where the test is undefined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.distributions import chi_square_p, f_p
from wardlens.functions.expressions import (
    ColumnLike,
    as_aliased_columns,
    as_column,
    literal,
)
from wardlens.operators.ordered import agg_reverse_cumulative, scan, agg_cumulative
from wardlens.operators.quantiles import numeric_summary
from wardlens.operators.skew import Split

_NOT_NULL_FILTER = "group IS NOT NULL AND value IS NOT NULL"


def chi_square(
    counts: DataFrame, keys: Sequence[str], correct: bool = True
) -> DataFrame:
    """Run Pearson's test of independence on the observed levels and groups, with optional Yates' correction for 2x2."""
    # Each window partition holds one row or one column of a contingency table.
    marginal_totals = {
        "group_total": F.sum("observed").over(Window.partitionBy(*keys, "group")),
        "level_total": F.sum("observed").over(Window.partitionBy(*keys, "value")),
    }
    aggregations = {
        "n": "sum(observed)",
        "n_groups": "BIGINT(rint(sum(observed / group_total)))",
        "n_levels": "BIGINT(rint(sum(observed / level_total)))",
        # The statistic is n * (association - 1). Empty cells contribute zero to this sum.
        "association": "sum(observed / group_total * (observed / level_total))",
        "cell": "min(struct(observed, group_total, level_total))",
    }
    table_stats = (
        counts.filter(_NOT_NULL_FILTER)
        .withColumnRenamed("n", "observed")
        .withColumns(marginal_totals)
        .groupBy(*keys)
        .agg(*as_aliased_columns(aggregations))
        .selectExpr("*", "cell.*", "(n_groups - 1) * (n_levels - 1) AS df")
    )
    # In a 2x2 table |observed - expected| is the same for every cell, so any one cell determines the statistic.
    expected = "(group_total / n * level_total)"
    deviation = f"greatest(abs(observed - {expected}) - {0.5 * correct}, 0)"
    statistic_2x2 = f"pow({deviation}, 2) / ({expected} * (1 - group_total / n) * (1 - level_total / n))"
    statistic = f"CASE WHEN df = 1 THEN {statistic_2x2} WHEN df > 1 THEN n * greatest(association - 1, 0) END"
    return _build_test_results(
        table_stats, keys, statistic, "df", chi_square_p("statistic", "df")
    )


def kruskal_wallis(
    counts: DataFrame, keys: Sequence[str], split: Split | None = None
) -> DataFrame:
    """Run the Kruskal-Wallis H test with exact mid-ranks and tie correction."""
    cumulative_counts = {
        "at_most": agg_cumulative(F.sum, "n"),
        "at_least": agg_reverse_cumulative(F.sum, "n"),
    }
    # A value's mid-rank minus the mean rank is (at_most - at_least) / 2. H is n - 1 times the
    # ratio of between-group to total rank variance.
    group_stats = (
        scan(counts.filter(_NOT_NULL_FILTER), keys, "value", cumulative_counts, split)
        .selectExpr("*", "(at_most - at_least) / 2 AS rank")
        .groupBy(*keys, "group")
        .agg(
            *as_aliased_columns(
                {
                    "n": "sum(n)",
                    "ranks": "sum(n * rank)",
                    "squares": "sum(n * rank * rank)",
                }
            )
        )
    )
    aggregations = {
        "n": "sum(n)",
        "n_groups": "count(*)",
        "explained": "try_divide(sum(ranks * ranks / n), sum(squares))",
    }
    key_stats = group_stats.groupBy(*keys).agg(*as_aliased_columns(aggregations))
    statistic = "IF(n_groups > 1, (n - 1) * explained, NULL)"
    return _build_test_results(
        key_stats, keys, statistic, "n_groups - 1", chi_square_p("statistic", "df")
    )


def anova(
    counts: DataFrame, keys: Sequence[str], split: Split | None = None
) -> DataFrame:
    """Run a one-way ANOVA F test assuming equal variances; ``df`` is the numerator degrees of freedom."""
    group_stats = numeric_summary(
        counts.filter(_NOT_NULL_FILTER), [*keys, "group"], quantiles={}, split=split
    )
    key_window = Window.partitionBy(*keys)
    pooled_mean = F.expr("sum(n * mean)").over(key_window) / F.sum("n").over(key_window)
    aggregations = {
        "n": "sum(n)",
        "n_groups": "count(*)",
        "between_groups": "try_divide(sum(n * pow(mean - pooled_mean, 2)), count(*) - 1)",
        "within_groups": "try_divide(sum((n - 1) * sd * sd), sum(n) - count(*))",
    }
    key_stats = (
        group_stats.withColumn("pooled_mean", pooled_mean)
        .groupBy(*keys)
        .agg(*as_aliased_columns(aggregations))
    )
    statistic = "try_divide(between_groups, within_groups)"
    return _build_test_results(
        key_stats,
        keys,
        statistic,
        "n_groups - 1",
        f_p("statistic", "df", "n - n_groups"),
    )


def _build_test_results(
    key_stats: DataFrame, keys: Sequence[str], statistic: str, dof: str, p_value: Column
) -> DataFrame:
    return (
        key_stats.withColumn("statistic", F.expr(statistic))
        .select(
            *keys,
            "n",
            "n_groups",
            "statistic",
            F.expr(f"IF(statistic IS NULL, NULL, INT({dof})) AS df"),
        )
        .withColumn("p_value", p_value)
    )


def standardized_difference(
    df: DataFrame,
    keys: Sequence[str],
    groups: Sequence[object],
    is_flag: ColumnLike = "false",
    weight: str | None = None,
) -> DataFrame:
    """Compute the absolute standardized mean difference (SMD) of two groups, using their pooled standard deviation.

    Returns ``mean_0``, ``mean_1`` and ``smd`` per key. For keys where ``is_flag`` is true, the variance
    is ``p * (1 - p)``. A ``weight`` column adds ``weighted_0``, ``weighted_1`` and ``weighted_smd``, which
    uses the same unweighted standard deviation so that balance before and after weighting is comparable.
    """
    moments = {}
    for i, group in zip((0, 1), groups, strict=True):
        group_value = f"IF(group = {literal(group)}, value, NULL)"
        moments |= {
            f"mean_{i}": f"avg({group_value})",
            f"variance_{i}": f"var_samp({group_value})",
        }
        if weight:
            moments[f"weighted_{i}"] = (
                f"try_divide(sum({group_value} * {weight}), sum(IF({group_value} IS NULL, NULL, {weight})))"
            )
    binary_variance_sum = F.expr("mean_0 * (1 - mean_0) + mean_1 * (1 - mean_1)")
    pooled_sd = F.sqrt(
        F.when(as_column(is_flag), binary_variance_sum).otherwise(
            F.expr("variance_0 + variance_1")
        )
        / 2
    )
    mean_diffs = {
        "smd": "abs(mean_1 - mean_0)",
        **({"weighted_smd": "abs(weighted_1 - weighted_0)"} if weight else {}),
    }
    return (
        df.groupBy(*keys)
        .agg(*as_aliased_columns(moments))
        .withColumns(
            {
                name: F.try_divide(F.expr(diff), pooled_sd)
                for name, diff in mean_diffs.items()
            }
        )
        .drop("variance_0", "variance_1")
    )
