"""Number formatting for report tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_column
from wardlens.functions.numbers import round_to


def format_fixed(value: ColumnLike, digits: int) -> Column:
    """Format a number with exactly ``digits`` decimal places and no exponent. Nulls are preserved."""
    value = as_column(value).cast("double")
    return F.when(
        value.isNotNull(),
        F.format_string(f"%.{digits}f", round_to(value, digits, half_even=True)),
    )


def format_number(value: ColumnLike, digits: int) -> Column:
    """Format a number with at most ``digits`` decimal places: ``1.37``, ``0.9``, ``25``."""
    formatted = format_fixed(value, digits)
    return F.regexp_replace(formatted, r"\.?0+$", "") if digits else formatted


def format_interval(lower: ColumnLike, upper: ColumnLike, digits: int = 2) -> Column:
    """Format a confidence interval as ``[0.9-1.37]``."""
    return F.concat(
        F.lit("["),
        format_number(lower, digits),
        F.lit("-"),
        format_number(upper, digits),
        F.lit("]"),
    )


def format_count(count: ColumnLike, percent: ColumnLike, digits: int = 1) -> Column:
    """Format a count and its percentage as ``61 (12.5)``."""
    return F.concat(
        as_column(count).cast("string"),
        F.lit(" ("),
        format_number(percent, digits),
        F.lit(")"),
    )


def format_p_value(p_value: ColumnLike, digits: int = 3) -> Column:
    """Format a p-value as ``0.042``, or as ``<0.001`` if it is below the display precision."""
    threshold = 10.0**-digits
    return F.when(as_column(p_value) < threshold, f"<{threshold:.{digits}f}").otherwise(
        format_fixed(p_value, digits)
    )
