"""Helpers for finite-value checks, numeric casts and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_column

FIXED_POINT_SCALE = 10**9

# Doubles of this magnitude or larger have no fractional part to round.
_DOUBLE_INTEGER_THRESHOLD = 2**52


def is_finite(expr: str) -> str:
    """Return a SQL predicate that is true for numbers that are neither NaN nor infinite."""
    return f"abs({expr}) < DOUBLE('inf')"


def finite_or_null(expr: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"IF({is_finite(expr)}, {expr}, NULL)"


def checked_bigint(column: str) -> Column:
    """Cast an integral column to BIGINT, failing the job on overflow regardless of the session's ANSI setting."""
    bigint_value = F.col(column).try_cast("bigint")
    overflow_error = F.raise_error(F.lit(f"{column} doesn't fit a BIGINT"))
    return F.when(
        F.col(column).isNotNull() & bigint_value.isNull(), overflow_error
    ).otherwise(bigint_value)


def round_to(value: ColumnLike, digits: int, half_even: bool = False) -> Column:
    """Round to ``digits`` decimal places. Ties round away from zero, or to even if ``half_even`` is set."""
    return (F.bround if half_even else F.round)(as_column(value), digits)


def to_fixed_point(expr: str) -> str:
    """Return SQL that converts a value to fixed point (integer billionths), so sums and products are exact to 38 digits."""
    scaled = f"rint(({expr}) * {FIXED_POINT_SCALE}D)"
    # Casting directly to DECIMAL goes through a string, so it is only a fallback for values that overflow BIGINT.
    return f"coalesce(CAST(try_cast({scaled} AS BIGINT) AS DECIMAL(38, 0)), try_cast({scaled} AS DECIMAL(38, 0)))"


def round_quotient(
    quotient: str,
    numerator: str,
    denominator: str,
    digits: int,
    half_even: bool = False,
) -> Column:
    """Round a quotient, using exact arithmetic near ties. The first three arguments are SQL expressions.

    In floating point, a mean of exactly 120.005 falls just above or below the midpoint depending on
    summation order, which could assign a stay to a different group on each run. Near the midpoint, the
    rounding direction is therefore computed from the integers ``numerator`` and ``denominator`` (positive),
    whose floating-point ratio is ``quotient``.
    """
    scale = 10**digits
    scaled = f"({quotient}) * {scale}"
    floored = f"floor({scaled})"
    midpoint_diff = f"{scaled} - {floored} - 0.5D"
    exact_midpoint_diff = (
        f"try_subtract(try_multiply(CAST({numerator} AS DECIMAL(38, 0)), {2 * scale}), "
        f"try_multiply(CAST({denominator} AS DECIMAL(38, 0)), 2 * {floored} + 1))"
    )
    direction = f"sign(coalesce(IF(abs({midpoint_diff}) < 1e-4, {exact_midpoint_diff}, NULL), {midpoint_diff}))"
    tie_rounds_up = f"{floored} % 2 != 0" if half_even else f"{floored} >= 0"
    rounded = (
        f"({floored} + IF({direction} + IF({tie_rounds_up}, 1, 0) > 0, 1, 0)) / {scale}"
    )
    return F.expr(
        f"IF(abs({scaled}) < {_DOUBLE_INTEGER_THRESHOLD}, {rounded}, {quotient})"
    )
