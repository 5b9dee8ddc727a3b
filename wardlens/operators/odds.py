"""2x2 contingency tables and odds ratios."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlens.functions.distributions import wald_effect
from wardlens.functions.expressions import literal
from wardlens.operators.reshape import aggregate_rows


def build_contingency_tables(
    df: DataFrame, table_specs: Mapping[object, tuple[str, str]], label_col: str
) -> DataFrame:
    """Build multiple 2x2 tables in one pass, each defined by a pair of SQL predicates: (exposed, event).

    Returns one row per table, identified by ``label_col``. ``a`` and ``b`` count exposed rows with and without
    the event, and ``c`` and ``d`` the unexposed. Rows where either predicate is null are not counted.
    """
    row_exprs = (
        {
            label_col: literal(name),
            "a": f"count_if(({exposed}) AND ({event}))",
            "b": f"count_if(({exposed}) AND NOT ({event}))",
            "c": f"count_if(NOT ({exposed}) AND ({event}))",
            "d": f"count_if(NOT ({exposed}) AND NOT ({event}))",
        }
        for name, (exposed, event) in table_specs.items()
    )
    return aggregate_rows(df, row_exprs)


def odds_ratio(tables: DataFrame) -> DataFrame:
    """Add the odds ``ratio``, Wald confidence limits ``low`` and ``high``, and ``p_value``; null if any cell is 0."""
    log_odds_ratios = tables.selectExpr(
        "*",
        "IF(least(a, b, c, d) > 0, ln(DOUBLE(a) * d / (DOUBLE(b) * c)), NULL) AS _estimate",
        "IF(least(a, b, c, d) > 0, sqrt(1 / a + 1 / b + 1 / c + 1 / d), NULL) AS _std_error",
    )
    return log_odds_ratios.withColumns(wald_effect("_estimate", "_std_error")).drop(
        "_estimate", "_std_error"
    )
