"""Scoring from a rules table, where each rule is a set of range conditions on an entity's inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns
from wardlens.operators.joins import salted_join
from wardlens.operators.skew import Split, transform_with_skew_handling
from wardlens.sources.scratch import pin


def score_rules(
    values_df: DataFrame, rules_df: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Return the maximum ``points`` of the matching rules per entity and rule group, or no row if none match.

    ``values_df`` has ``key``, ``input``, ``value`` and ``moment``. ``rules_df`` has ``rule_id``, ``points`` and
    ``conditions``: half-open ranges ``[low, high)`` on an ``input``, where a null bound means unbounded. A rule
    matches if each of its conditions is met by some value, and all of those values with a non-null moment share
    the same moment. A rule without conditions never matches.

    Values are repartitioned by entity before the join, so the aggregations don't need to shuffle the matches.
    """
    ranges_df = rules_df.selectExpr(
        "rule_id", *by, "points", "size(conditions) AS needed", "posexplode(conditions)"
    )
    ranges_df = ranges_df.selectExpr("* EXCEPT (col)", "col.*")
    in_range = "(low IS NULL OR value >= low) AND (high IS NULL OR value < high)"
    group_cols = [key, *by, "rule_id", "points", "needed"]
    all_met = (
        "max(IF(moment IS NULL, met, 0)) + max(IF(moment IS NULL, 0, met)) >= needed"
    )

    def get_max_points(df: DataFrame, _: Split) -> DataFrame:
        matches_df = salted_join(df, ranges_df, ["input"]).filter(in_range)
        per_moment_df = matches_df.groupBy(*group_cols, "moment").agg(
            F.count_distinct("pos").alias("met")
        )
        satisfied_df = (
            per_moment_df.groupBy(*group_cols)
            .agg(*as_aliased_columns({"holds": all_met}))
            .filter("holds")
        )
        return satisfied_df.groupBy(key, *by).agg(F.max("points").alias("points"))

    return transform_with_skew_handling(
        pin(values_df.filter("value IS NOT NULL")), [key], "value", get_max_points
    )
