"""P-values and Wald confidence limits, computed in the JVM using the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_column

# The 0.975 quantile of the standard normal and the 0.95 quantile of chi-square with one degree of freedom.
Z_95 = 1.959964
CHI_SQUARE_95 = 3.841459

MIN_P_VALUE = 1e-12


def _upper_tail_probability(class_name: str, method: str, *args: Column) -> Column:
    # The Java methods take primitives, so pass nulls as NaN and convert NaN results back to null.
    double_args = [F.coalesce(arg.cast("double"), F.lit(float("nan"))) for arg in args]
    p_value = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    p_value = F.nanvl(p_value.cast("double"), F.lit(None))
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def chi_square_p(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or 0 if it is below ``MIN_P_VALUE``."""
    statistic = as_column(statistic)
    dof = as_column(dof)
    # Cap the statistic to avoid overflow in the continued fraction. The p-value reaches 0 well before this bound.
    bound = dof * 10 + 1000
    return _upper_tail_probability(
        "Gamma",
        "regularizedGammaQ",
        dof / 2,
        F.when(statistic > bound, bound).otherwise(statistic) / 2,
    )


def f_p(
    statistic: ColumnLike, dof_between: ColumnLike, dof_within: ColumnLike
) -> Column:
    """Return the upper-tail probability of the F distribution, or 0 if it is below ``MIN_P_VALUE``."""
    between = as_column(dof_between)
    within = as_column(dof_within)
    within_fraction = F.try_divide(within, within + between * as_column(statistic))
    return _upper_tail_probability(
        "Beta", "regularizedBeta", within_fraction, within / 2, between / 2
    )


def wald_effect(estimate: ColumnLike, std_error: ColumnLike) -> dict[str, Column]:
    """Convert a log-scale estimate to a ``ratio``, its 95% CI (``low``, ``high``) and a two-sided ``p_value``."""
    estimate = as_column(estimate)
    std_error = as_column(std_error)
    margin = std_error * Z_95
    return {
        "ratio": F.exp(estimate),
        "low": F.exp(estimate - margin),
        "high": F.exp(estimate + margin),
        "p_value": chi_square_p(F.pow(F.try_divide(estimate, std_error), 2), "1"),
    }
