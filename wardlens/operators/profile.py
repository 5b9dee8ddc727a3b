"""Column profiling: distributions, category frequencies and missing values."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, literal, quoted
from wardlens.functions.numbers import is_finite
from wardlens.operators.kinds import (
    CATEGORICAL,
    CONTINUOUS,
    cast_to_numeric,
    select_columns,
)
from wardlens.operators.quantiles import numeric_summary, value_counts
from wardlens.operators.reshape import (
    aggregate_rows,
    union_by_name,
    to_long,
    explode_rows,
    top_rows,
)
from wardlens.sources.literals import create_literal_df

# Keeps a value that lies on a bin's upper edge in that bin despite floating-point error.
_EDGE_TOLERANCE = 1e-8


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``numeric_summary`` row per column, keyed by ``variable``, even if the input is empty."""
    variables_df = create_literal_df(
        df.sparkSession, [(name,) for name in columns], "variable STRING"
    )
    summary_df = numeric_summary(value_counts(to_long(df, [], columns)), ["variable"])
    return variables_df.join(summary_df, "variable", "left").fillna(
        0, ["n", "n_missing"]
    )


def categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and ``percent`` of all rows per ``variable`` and ``level``, treating null as a level."""
    grouped = to_long(df, [], columns, "string").groupBy(
        "variable", F.col("value").alias("level")
    )
    return grouped.agg(
        *as_aliased_columns(
            {"n": "count(*)", "percent": f"try_divide(100D * count(*), {df.count()})"}
        )
    )


def describe(df: DataFrame) -> DataFrame:
    """Union the numeric and categorical profiles of the columns that have a declared ``kind``."""
    profilers = {CONTINUOUS: numeric_profile, CATEGORICAL: categorical_profile}
    return union_by_name(
        profiler(df, select_columns(df, kind)).withColumn("kind", F.lit(kind))
        for kind, profiler in profilers.items()
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its name ``variable``, the total ``n_rows`` and its null count ``n_missing``."""
    row_exprs = (
        {
            "variable": literal(name),
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count({quoted(name)})",
        }
        for name in df.columns
    )
    return aggregate_rows(df, row_exprs)


def missing_profile(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """Return ``n_missing`` per ``variable``, ranked in ``position`` by descending null count."""
    ranked_df = top_rows(
        null_counts(df).drop("n_rows"),
        [F.desc("n_missing"), F.asc("variable")],
        len(df.columns),
    )
    return ranked_df.filter("n_missing > 0") if only_nonzero else ranked_df


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int,
    by: str | None = None,
    groups: Mapping[str, object] | None = None,
) -> DataFrame:
    """Count each column's values in ``bins`` right-closed bins over its own range, including empty bins.

    The bin width is the range divided by ``bins - 1``, and bins are centred on its multiples. A constant column
    has one bin of width 0. Returns ``variable``, the 1-based ``bin``, ``center``, ``width`` and the count ``n``,
    or one count column per entry in ``groups``, which maps output names to values of the column ``by``.
    """
    long_df = to_long(df, [by] if by else [], columns).filter(is_finite("value"))
    bin_specs = []
    for variable, min_value, max_value in (
        long_df.groupBy("variable").agg(F.min("value"), F.max("value")).collect()
    ):
        width = (max_value - min_value) / (bins - 1)
        first_index = (
            math.ceil(min_value / width - 0.5 - _EDGE_TOLERANCE) if width else 0
        )
        bin_specs.append(
            (variable, min_value, width, first_index, bins if width else 1)
        )
    bin_specs_df = create_literal_df(
        df.sparkSession,
        bin_specs,
        "variable STRING, least DOUBLE, width DOUBLE, first LONG, bins INT",
    )

    index_sql = f"ceil(value / width - 0.5D - {literal(_EDGE_TOLERANCE)})"
    bin_number = F.expr(
        f"IF(width = 0, 1, INT(least({index_sql} - first + 1, bins))) AS bin"
    )
    aggs = {
        name: f"count_if({quoted(by)} = {literal(group)})"
        for name, group in (groups or {}).items()
    }
    aggs = aggs or {"n": "count(*)"}
    counts_df = (
        long_df.join(bin_specs_df, "variable")
        .groupBy("variable", bin_number)
        .agg(*as_aliased_columns(aggs))
    )
    return (
        bin_specs_df.selectExpr("*", "explode(sequence(1, bins)) AS bin")
        .selectExpr(
            "variable",
            "bin",
            "IF(width = 0, least, (first + bin - 1) * width) AS center",
            "width",
        )
        .join(counts_df, ["variable", "bin"], "left")
        .fillna(0, list(aggs))
    )


def cut_fixed_width(df: DataFrame, column: str, width: int) -> DataFrame:
    """Add the edges ``bin_low`` and ``bin_high`` of right-closed bins aligned to multiples of ``width``.

    The lowest bin includes its left edge, so a minimum on that edge doesn't create an extra bin. The edges are
    null for values outside the BIGINT range.
    """
    min_index = df.agg(F.floor(F.min(column) / width)).first()[0]
    bin_index = F.when(
        F.col(column).isNotNull(),
        F.greatest(
            F.try_subtract(F.ceil(F.col(column) / width), F.lit(1)), F.lit(min_index)
        ),
    )
    bin_low = F.try_multiply(bin_index, F.lit(width))
    return df.withColumns(
        {"bin_low": bin_low, "bin_high": F.try_add(bin_low, F.lit(width))}
    )


def binned_event_rate(
    df: DataFrame, column: str, outcome: str, width: int, fill_zero: bool = False
) -> DataFrame:
    """Return ``events``, ``non_events`` and the event ``rate`` per ``cut_fixed_width`` bin.

    A bin with only one outcome class is uninformative, so its rate is null unless ``fill_zero`` is set.
    """
    aggs = {
        "events": f"count_if({quoted(outcome)} = 1)",
        "non_events": f"count_if({quoted(outcome)} = 0)",
    }
    rate_condition = "true" if fill_zero else "events > 0 AND non_events > 0"
    return (
        cut_fixed_width(df.dropna(subset=[column]), column, width)
        .groupBy("bin_low", "bin_high")
        .agg(*as_aliased_columns(aggs))
        .selectExpr(
            "*",
            f"IF({rate_condition}, try_divide(events, events + non_events), NULL) AS rate",
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ``variable_a`` and ``variable_b`` over the ``n`` complete rows.

    The correlation is null if either variable is constant. Declared categorical columns are encoded by level number.
    """
    aliases = {column: f"x{index}" for index, column in enumerate(columns)}
    complete_df = cast_to_numeric(df, columns).toDF(*aliases.values()).dropna()
    # Mean-centre before summing products to preserve precision and get exactly 0 for constant columns.
    means = complete_df.selectExpr(
        *(
            f"IF(min({x}) = max({x}), min({x}), avg({x})) AS {x}"
            for x in aliases.values()
        )
    ).first()
    centred_df = complete_df.selectExpr(
        *(f"{x} - {literal(means[x])} AS {x}" for x in aliases.values())
    )
    aggs = (
        f"sum({a} * {b}) AS {a}{b}"
        for a, b in combinations_with_replacement(sorted(aliases.values()), 2)
    )

    def build_row(col_a: str, col_b: str) -> dict[str, str]:
        a, b = sorted([aliases[col_a], aliases[col_b]])
        correlation = f"try_divide({a}{b}, sqrt({a}{a} * {b}{b}))"
        return {
            "variable_a": literal(col_a),
            "variable_b": literal(col_b),
            "n": "n",
            "correlation": correlation,
        }

    return explode_rows(
        centred_df.selectExpr("count(*) AS n", *aggs),
        starmap(build_row, product(columns, repeat=2)),
    )
