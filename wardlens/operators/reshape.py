"""Reshaping between long and wide formats, and top-k ranking for reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.expressions import (
    as_aliased_columns,
    sql_array,
    literal,
    sql_in,
    quoted,
)


def to_long(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], dtype: str = "double"
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``variable`` and ``value``, casting values to ``dtype``.

    Nulls are preserved. NaN becomes null when ``dtype`` is ``double``.
    """
    if not columns:
        return df.selectExpr(
            *map(quoted, id_cols), "'' AS variable", f"CAST(NULL AS {dtype}) AS value"
        ).filter("false")
    cast_template = (
        "nanvl(CAST({} AS DOUBLE), NULL)"
        if dtype == "double"
        else f"CAST({{}} AS {dtype})"
    )
    stack_args = ", ".join(
        f"{literal(name)}, {cast_template.format(quoted(name))}" for name in columns
    )
    return df.selectExpr(
        *map(quoted, id_cols),
        f"stack({len(columns)}, {stack_args}) AS (variable, value)",
    )


def explode_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per mapping of column names to SQL expressions, retaining the ``keep`` columns."""
    return df.selectExpr(*map(quoted, keep), f"inline({_struct_array_sql(row_exprs)})")


def aggregate_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group in a single pass into one row per mapping of column names to SQL aggregates or literals.

    Without ``by``, every row is returned even for empty input, which a grouped aggregation can't guarantee.
    """
    return (
        df.groupBy(*by)
        .agg(F.expr(f"{_struct_array_sql(row_exprs)} AS _rows"))
        .select(*by, F.inline("_rows"))
    )


def _struct_array_sql(row_exprs: Iterable[Mapping[str, str]]) -> str:
    field_lists = (
        ", ".join(f"{expr} AS {quoted(name)}" for name, expr in row.items())
        for row in row_exprs
    )
    return sql_array(f"struct({fields})" for fields in field_lists)


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    cells: Mapping[str, object],
    other: str | None = None,
) -> DataFrame:
    """Cross-tabulate ``row`` against ``column``, with one count column per named value in ``cells`` and ``n_total``.

    Rows with a null in either column are dropped, and empty cells are 0. ``other`` names a count of unlisted values.
    """
    aggs = {
        name: f"count_if({quoted(column)} = {literal(value)})"
        for name, value in cells.items()
    }
    if other:
        aggs[other] = f"count_if(NOT {sql_in(quoted(column), cells.values())})"
    return (
        df.dropna(subset=[row, column])
        .groupBy(row)
        .agg(*as_aliased_columns({**aggs, "n_total": "count(*)"}))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Only these rows enter the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_counts(df: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent groups with their count ``n``. Ties sort by group key ascending, nulls last."""
    counts_df = df.groupBy(*by).agg(F.count("*").alias("n"))
    return top_rows(counts_df, [F.desc("n"), *map(F.asc_nulls_last, by)], k)
