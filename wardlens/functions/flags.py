"""Boolean predicates and 0/1 flag columns."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_column, quoted
from wardlens.functions.times import shift_time


def flag(condition: ColumnLike) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    if isinstance(condition, str):
        return F.expr(f"IF({condition}, 1, 0)")
    return F.when(condition, 1).otherwise(0)


def rule_flags(rules: Mapping[str, ColumnLike]) -> dict[str, Column]:
    """Build one flag per named rule, for use with ``withColumns``."""
    return {name: flag(rule) for name, rule in rules.items()}


def any_of_flags(groups: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Build one flag per group of flag columns, set to 1 if any column in the group is 1."""
    return rule_flags(
        {
            name: f"1 IN ({', '.join(map(quoted, columns))})"
            for name, columns in groups.items()
        }
    )


def deadline_flags(
    event_time: ColumnLike, deadlines: Mapping[str, ColumnLike]
) -> dict[str, Column]:
    """Build one flag per deadline, set to 1 if the event occurred at or before it."""
    return rule_flags(
        {
            name: as_column(event_time) <= as_column(deadline)
            for name, deadline in deadlines.items()
        }
    )


def threshold_flags(value: ColumnLike, cutoffs: Iterable[float]) -> dict[float, Column]:
    """Build one flag per cutoff: 1 if the value is strictly above it, otherwise 0. Null and NaN return null."""
    value_or_null = F.nanvl(as_column(value), F.lit(None))
    return {cutoff: (value_or_null > cutoff).cast("int") for cutoff in cutoffs}


def is_non_empty(text: ColumnLike) -> Column:
    """Check whether the text is neither null nor empty."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def contains_keyword(text: ColumnLike, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring, ignoring ASCII case."""
    # Group keywords by first letter so the regex engine can skip most alternatives at each position.
    branches = [
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(keyword[1:]) for keyword in group)})"
        for prefix, group in groupby(sorted(keywords), key=lambda keyword: keyword[:1])
    ]
    return (
        as_column(text).rlike("(?i)" + "|".join(branches)) if branches else F.lit(False)
    )


def is_within_time_window(
    time: ColumnLike,
    anchor: ColumnLike,
    hours_before: float,
    hours_after: float,
    include_equal: bool = False,
) -> Column:
    """Check whether ``time`` is in the inclusive window around ``anchor``. Equal times require ``include_equal``."""
    in_window = as_column(time).between(
        shift_time(anchor, -hours_before), shift_time(anchor, hours_after)
    )
    return (
        in_window
        if include_equal
        else in_window & (as_column(time) != as_column(anchor))
    )
