"""Temporal joins between anchors (stays) and timestamped events with the same key.

Joining on the key alone would pair each of a patient's stays with every event of that patient, in
one task. The calendar day is therefore part of the join key, and days that are still skewed are salted.
Events and anchors must not share any column name other than the key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import (
    ColumnLike,
    as_aliased_columns,
    sql_array,
    quoted,
)
from wardlens.functions.times import shift_time
from wardlens.operators.joins import salted_join
from wardlens.operators.ordered import scan, agg_cumulative
from wardlens.operators.skew import Split

# Time buckets form a tree: a root, periods of this many days, and days. Day IDs are even and period IDs are odd.
PERIOD_DAYS = 64
_ROOT = -(2**40)


def interval_join(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_time: str,
    event_times: str | Sequence[str],
    before: float,
    after: float,
) -> DataFrame:
    """Join each anchor to its events from ``before`` hours before to ``after`` hours after it, inclusive.

    With multiple time columns, an event matches if any of them is in the window. Each pair is returned only once.
    """
    time_cols = [event_times] if isinstance(event_times, str) else list(event_times)
    windows_df = anchors.withColumns(
        {
            "_from": shift_time(anchor_time, -before),
            "_to": shift_time(anchor_time, after),
        }
    )
    windows_df = windows_df.selectExpr(
        "*", "explode(sequence(DATE(_from), DATE(_to))) AS _day"
    )
    event_days = [F.to_date(time) for time in time_cols]
    day = (
        event_days[0]
        if len(time_cols) == 1
        else F.explode(F.array_distinct(F.array(*event_days)))
    )
    matching_time = F.coalesce(
        *(
            F.expr(f"IF(`{time}` >= _from AND `{time}` <= _to, `{time}`, NULL)")
            for time in time_cols
        )
    )
    same_day_df = salted_join(events.withColumn("_day", day), windows_df, [key, "_day"])
    return same_day_df.filter(F.to_date(matching_time) == F.col("_day")).drop(
        "_day", "_from", "_to"
    )


def range_join(
    anchors: DataFrame, events: DataFrame, key: str, start: str, end: str, time: str
) -> DataFrame:
    """Join each anchor to its events between ``start`` and ``end``, inclusive, for ranges of any length."""
    start_period, end_period, event_period = (
        _time_buckets_sql(quoted(column))[1] for column in (start, end, time)
    )
    periods_sql = f"explode(sequence({start_period}, {end_period}, 2)) AS _node"
    anchor_periods_df = anchors.filter(F.col(start) <= F.col(end)).selectExpr(
        "*", periods_sql
    )
    same_period_df = salted_join(
        events.selectExpr("*", f"{event_period} AS _node"),
        anchor_periods_df,
        [key, "_node"],
    )
    return same_period_df.filter(F.col(time).between(F.col(start), F.col(end))).drop(
        "_node"
    )


def condensed_join(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    edges: Sequence[str],
    merge: Mapping[str, ColumnLike],
) -> DataFrame:
    """Join each anchor to its key's full, pre-aggregated history, for summaries over long or unbounded windows.

    ``edges`` are the anchor's window boundaries. Events on a boundary day are returned individually. Any other day
    lies entirely inside or outside the windows, as does any period without a boundary, so each is aggregated into
    one row with its earliest ``time`` and the ``merge`` aggregate of each event column. Events with a null time form
    one such row. Each anchor therefore gets about a hundred aggregated rows, however many events its key has.
    """
    day, period = _time_buckets_sql(quoted(time))
    events = events.select(key, time, *merge)
    rollup_df = (
        events.selectExpr(
            "*", f"stack(2, {period}, {day}, {_ROOT}, {period}) AS (_parent, _node)"
        )
        .groupBy(key, "_parent", "_node")
        .agg(F.min(time).alias(time), *as_aliased_columns(merge))
    )
    history_df = events.selectExpr("*", f"{day} AS _parent").unionByName(
        rollup_df, allowMissingColumns=True
    )
    # Each anchor expands the nodes containing a boundary and joins to their children, except those also expanded.
    expanded_nodes = sql_array(
        [str(_ROOT), *(node for edge in edges for node in _time_buckets_sql(edge))]
    )
    anchor_nodes_df = anchors.selectExpr(
        "*", f"array_distinct({expanded_nodes}) AS _opened"
    ).selectExpr("*", "explode(_opened) AS _parent")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast would be several times larger.
    return (
        history_df.join(anchor_nodes_df.hint("merge"), [key, "_parent"])
        .filter("array_contains(_opened, _node) IS NOT TRUE")
        .drop("_parent", "_node", "_opened")
    )


def _time_buckets_sql(time: str) -> tuple[str, str]:
    epoch_day = f"BIGINT(unix_date(DATE({time})))"
    return f"2 * {epoch_day}", f"2 * floor({epoch_day} / {PERIOD_DAYS}) + 1"


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    hours: float,
    split: Split | None = None,
) -> DataFrame:
    """Fill each column with its latest non-null value at most ``hours`` old, breaking ties by the largest value."""
    window_aggs = {
        f"_latest_{name}": agg_cumulative(
            F.max,
            f"IF(`{name}` IS NULL, NULL, struct(`{time}` AS time, `{name}` AS value))",
        )
        for name in columns
    }
    cutoff = shift_time(F.col(time), -hours)
    filled_cols = {
        name: F.when(F.col(f"{last}.time") >= cutoff, F.col(f"{last}.value"))
        for name, last in zip(columns, window_aggs)
    }
    return (
        scan(df, keys, time, window_aggs, split)
        .withColumns(filled_cols)
        .drop(*window_aggs)
    )


def as_of_join(
    df: DataFrame,
    readings_df: DataFrame,
    keys: Sequence[str],
    time: str,
    hours: float,
    split: Split | None = None,
) -> DataFrame:
    """Add to each row the latest value, at most ``hours`` old, of every non-key, non-time column of ``readings_df``."""
    value_cols = [name for name in readings_df.columns if name not in (*keys, time)]
    combined_df = df.withColumn("_asks", F.lit(True)).unionByName(
        readings_df, allowMissingColumns=True
    )
    return (
        forward_fill(combined_df, keys, time, value_cols, hours, split)
        .filter("_asks")
        .drop("_asks")
    )
