"""Skew-tolerant window functions over the ordered rows of each key.

A standard window processes each key in a single task. Here a hot key is split into blocks (see ``skew``),
and each block gets two summary rows: one for all preceding blocks and one for all following blocks. A
standard window over the block then gives the same result as one over the whole key. Without hot keys,
this falls back to a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_aliased_columns, as_column
from wardlens.operators.joins import spread_join
from wardlens.operators.skew import BLOCK, Split, plan_split

# An aggregate that can be applied to its own partial results, such as sum, product, min and max.
AggregateFunction = Callable[[str], Column]

_SIDE = "_side"


@dataclass(frozen=True)
class WindowExpression:
    """A value expression with its window frame (``rows``) and optional aggregate function (``fold``)."""

    rows: str
    value: ColumnLike
    fold: AggregateFunction | None = None


def lag(value: ColumnLike) -> WindowExpression:
    """Return the value from the previous row."""
    return WindowExpression("previous", value)


def lead(value: ColumnLike) -> WindowExpression:
    """Return the value from the next row."""
    return WindowExpression("following", value)


def agg_preceding(agg_func: AggregateFunction, value: ColumnLike) -> WindowExpression:
    """Aggregate over all preceding rows; null for the first row."""
    return WindowExpression("before", value, agg_func)


def agg_cumulative(agg_func: AggregateFunction, value: ColumnLike) -> WindowExpression:
    """Aggregate over the current row, its ties and all preceding rows."""
    return WindowExpression("through", value, agg_func)


def agg_reverse_cumulative(
    agg_func: AggregateFunction, value: ColumnLike
) -> WindowExpression:
    """Aggregate over the current row, its ties and all following rows."""
    return WindowExpression("onward", value, agg_func)


def overall(agg_func: AggregateFunction, value: ColumnLike) -> WindowExpression:
    """Aggregate over all rows with the same key."""
    return WindowExpression("overall", value, agg_func)


def row_number() -> WindowExpression:
    """Return the 1-based row number within each key, assuming the ordering has no ties."""
    return agg_cumulative(F.sum, "1L")


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    outputs: Mapping[str, WindowExpression],
    split: Split | None = None,
) -> DataFrame:
    """Add one window column per output, partitioned by ``keys`` and sorted ascending by ``order``.

    Rows that tie on ``order`` go to the same task, so pre-aggregate heavily tied values. ``lag`` and ``lead``
    require an ordering without ties or nulls. ``split`` may be planned on a subset of the keys. By default it is
    planned on ``df``.
    """
    if split is None:
        split = plan_split(df, keys, order)
    if split.order != order or not set(split.keys) <= set(keys):
        raise ValueError(
            f"A split of {split.keys} by {split.order} can't serve {tuple(keys)} by {order}"
        )
    values_df = df.withColumns(
        {name: as_column(output.value) for name, output in outputs.items()}
    )
    if not split:
        return values_df.withColumns(_build_window_columns(outputs, keys, [order]))
    values_df = split.assign(values_df)
    summary_rows = _build_block_summary_rows(
        values_df.filter(split.is_hot()), keys, order, outputs
    )
    return (
        values_df.withColumn(_SIDE, F.lit(0))
        .unionByName(summary_rows, allowMissingColumns=True)
        .withColumns(_build_window_columns(outputs, [*keys, BLOCK], [_SIDE, order]))
        .filter(f"{_SIDE} = 0")
        .drop(BLOCK, _SIDE)
    )


def with_dense_rank(
    df: DataFrame, split: Split, order: str, rank_col: str
) -> DataFrame:
    """Add the 1-based dense rank of the non-null column ``order``, partitioned by the split's keys.

    Tied rows share a rank. Any number of ties is supported if the split is planned on a unique ID.
    """
    if not split:
        return df.withColumn(
            rank_col,
            F.dense_rank().over(Window.partitionBy(*split.keys).orderBy(order)),
        )
    ranks = scan(
        df.select(*split.keys, order).distinct(),
        split.keys,
        order,
        {rank_col: row_number()},
    )
    return spread_join(
        df,
        ranks.withColumn(rank_col, F.col(rank_col).cast("int")),
        split,
        also_on=[order],
    )


def _build_block_summary_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    outputs: Mapping[str, WindowExpression],
) -> DataFrame:
    """Build two rows per block, holding each output's partial result for the preceding and following blocks."""
    aggregations, preceding, following = {}, {}, {}
    for name, output in outputs.items():
        if output.fold:
            aggregations[name] = output.fold(name)
            preceding[name], following[name] = replace(output, rows="before"), replace(
                output, rows="after"
            )
        else:
            aggregations[name] = (F.max_by if output.rows == "previous" else F.min_by)(
                name, order
            )
            preceding[name], following[name] = lag(name), lead(name)
    summary_structs = [
        F.struct(
            *as_aliased_columns(
                {_SIDE: str(side), **_build_window_columns(window_exprs, keys, [BLOCK])}
            )
        )
        for side, window_exprs in ((-1, preceding), (1, following))
    ]
    blocks = df.groupBy(*keys, BLOCK).agg(*as_aliased_columns(aggregations))
    return blocks.select(
        *keys, BLOCK, F.array(*summary_structs).alias("_sides")
    ).select(*keys, BLOCK, F.inline("_sides"))


def _build_window_columns(
    outputs: Mapping[str, WindowExpression],
    partition_keys: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    base_window = Window.partitionBy(*partition_keys)

    def build_column(name: str, output: WindowExpression) -> Column:
        window = base_window.orderBy(
            *(map(F.desc, order) if output.rows in ("after", "onward") else order)
        )
        if output.rows in ("before", "after"):
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        elif output.rows == "overall":
            window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        window_func = (
            output.fold or {"previous": F.lag, "following": F.lead}[output.rows]
        )
        return window_func(name).over(window)

    return {name: build_column(name, output) for name, output in outputs.items()}
