"""Time interval operators: merge records into episodes and derive validity intervals from readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_column
from wardlens.operators.ordered import (
    agg_preceding,
    lead,
    row_number,
    scan,
    agg_cumulative,
)
from wardlens.operators.skew import BLOCK, Split, plan_split
from wardlens.sources.scratch import pin


def merge_intervals(
    records: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: ColumnLike = "INTERVAL 0 HOURS",
    max_columns: Sequence[str] = (),
    split: Split | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap, are adjacent or are at most ``max_gap`` apart.

    Returns one row per episode with a 1-based ``episode_num`` in time order, its start and end, and the
    maximum of each column in ``max_columns``.
    """
    if split is None:
        split = plan_split(records, keys, start)
    max_exprs = [F.max(name).alias(name) for name in (end, *max_columns)]

    def merge(df: DataFrame, by: Sequence[str], split_plan: Split) -> DataFrame:
        with_max_end = scan(
            df, by, start, {"_reach": agg_preceding(F.max, F.col(end))}, split_plan
        )
        is_new_episode = F.when(
            F.col(start) <= F.col("_reach") + as_column(max_gap), 0
        ).otherwise(1)
        numbered = scan(
            with_max_end,
            by,
            start,
            {"episode_num": agg_cumulative(F.sum, is_new_episode)},
            split_plan,
        )
        return numbered.groupBy(*by, "episode_num").agg(
            F.min(start).alias(start), *max_exprs
        )

    if split:
        # Deduplicate by start time and merge within each block first, leaving few rows to merge across blocks.
        deduplicated = split.assign(records.groupBy(*keys, start).agg(*max_exprs))
        records = pin(
            merge(deduplicated, [*keys, BLOCK], Split(split.keys, start)).drop(
                BLOCK, "episode_num"
            )
        )
    return merge(records, keys, split)


def with_validity_intervals(
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    valid_until: ColumnLike,
    split: Split | None = None,
) -> DataFrame:
    """Add a 1-based ``interval_num`` and ``endtime``, the earlier of the next reading's time and ``valid_until``.

    Readings must be unique per key and time.
    """
    ordered = scan(
        readings,
        keys,
        time,
        {"interval_num": row_number(), "_next": lead(F.col(time))},
        split,
    )
    return ordered.withColumn("endtime", F.least("_next", as_column(valid_until))).drop(
        "_next"
    )
