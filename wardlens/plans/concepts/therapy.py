"""Therapy episodes and organ support summaries for ventilation, vasopressors and dialysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, sql_in
from wardlens.functions.numbers import finite_or_null
from wardlens.functions.times import MICROS_PER_HOUR, hours_between, micros_between
from wardlens.operators.intervals import merge_intervals, with_validity_intervals
from wardlens.operators.joins import spread_join
from wardlens.operators.skew import (
    Split,
    transform_with_skew_handling,
    transform_with_split,
    plan_split,
)
from wardlens.plans.concepts.stays import END_OF_FIRST_DAY

VASOPRESSORS = (
    "norepinephrine",
    "epinephrine",
    "dopamine",
    "phenylephrine",
    "vasopressin",
)

# Maximum gap allowed within a ventilation episode. For other therapies, any gap ends the episode.
VENTILATION_GAP = "INTERVAL 8 HOURS"

NO_SUPPORT = {
    "vent_firstday": 0,
    "vaso_firstday": 0,
    "norepinephrine_duration": 0,
    "norepinephrine_max_dose": 0,
    "rrt": 0,
}


def filter_valid_records(therapyevents: DataFrame) -> DataFrame:
    """Keep records with a stay ID, a therapy and a positive duration, and replace non-finite rates with null."""
    is_valid = "icustay_id IS NOT NULL AND therapy IS NOT NULL AND endtime > starttime"
    return therapyevents.filter(is_valid).withColumn(
        "rate", F.expr(finite_or_null("rate"))
    )


def plan_split_by_stay(therapyevents: DataFrame) -> Split:
    """Plan the skew split of valid records by stay, for reuse in jobs that derive several tables from them."""
    return plan_split(filter_valid_records(therapyevents), ["icustay_id"], "starttime")


def _build_episodes(records: DataFrame, split: Split) -> DataFrame:
    max_gap = f"IF(therapy = 'ventilation', {VENTILATION_GAP}, INTERVAL 0 HOURS)"
    merged = merge_intervals(
        records,
        ["icustay_id", "therapy"],
        "starttime",
        "endtime",
        max_gap,
        ["rate"],
        split,
    )
    return merged.withColumn("duration_hours", hours_between("starttime", "endtime"))


def build_episodes_with_max_rate(therapyevents: DataFrame, split: Split) -> DataFrame:
    """Build the same episodes as ``therapy_episodes``, including the maximum ``rate`` of each."""
    return transform_with_split(
        filter_valid_records(therapyevents), split, _build_episodes
    ).selectExpr(
        "icustay_id",
        "therapy",
        "INT(episode_num) AS episode_num",
        "starttime",
        "endtime",
        "duration_hours",
        "rate",
    )


def therapy_episodes(therapyevents: DataFrame) -> DataFrame:
    """Return numbered episodes and their durations for each stay and therapy."""
    return build_episodes_with_max_rate(
        therapyevents, plan_split_by_stay(therapyevents)
    ).drop("rate")


def vasopressor_episodes(therapyevents: DataFrame) -> DataFrame:
    """Return each stay's episodes of continuous vasopressor use. Switching drugs does not end an episode."""
    vasopressor_records = therapyevents.filter(
        sql_in("therapy", VASOPRESSORS)
    ).withColumn("therapy", F.lit("vasopressor"))
    return therapy_episodes(vasopressor_records).drop("therapy")


def organ_support(stays: DataFrame, therapyevents: DataFrame) -> DataFrame:
    """Summarize the first ventilation episode, first-day support, norepinephrine use and dialysis per treated stay."""

    def summarize(records: DataFrame, split: Split) -> DataFrame:
        return summarize_support_episodes(stays, _build_episodes(records, split), split)

    return transform_with_skew_handling(
        filter_valid_records(therapyevents), ["icustay_id"], "starttime", summarize
    )


def summarize_support_episodes(
    stays: DataFrame, episodes: DataFrame, split: Split
) -> DataFrame:
    """Compute the ``organ_support`` summary from the output of ``build_episodes_with_max_rate``."""
    ventilated_on_first_day = f"therapy = 'ventilation' AND endtime >= intime AND starttime <= {END_OF_FIRST_DAY}"
    started_on_first_day = f"starttime >= intime AND starttime <= {END_OF_FIRST_DAY} AND starttime <= outtime"
    aggregates = {
        "vent_first_duration": "max(IF(therapy = 'ventilation' AND episode_num = 1, duration_hours, NULL))",
        "vent_firstday": f"max(IF({ventilated_on_first_day}, 1, 0))",
        "vaso_firstday": f"max(IF({sql_in('therapy', VASOPRESSORS)} AND {started_on_first_day}, 1, 0))",
        "norepinephrine_duration": f"sum(IF(therapy = 'norepinephrine', micros, 0)) / {MICROS_PER_HOUR}",
        "norepinephrine_max_dose": "max(IF(therapy = 'norepinephrine', rate, NULL))",
        "rrt": "max(IF(therapy = 'dialysis', 1, 0))",
    }
    return (
        spread_join(episodes, stays.select("icustay_id", "intime", "outtime"), split)
        .withColumn("micros", micros_between("starttime", "endtime"))
        .groupBy("icustay_id")
        .agg(*as_aliased_columns(aggregates))
    )


def norepinephrine_dose_intervals(therapyevents: DataFrame, split: Split) -> DataFrame:
    """Return constant-rate norepinephrine intervals, truncated at the next record, and the amount given in each."""

    def build_intervals(records: DataFrame, split_plan: Split) -> DataFrame:
        aggregates = {"rate": "max(rate)", "ordered_until": "max(endtime)"}
        deduplicated = records.groupBy("icustay_id", "starttime").agg(
            *as_aliased_columns(aggregates)
        )
        return with_validity_intervals(
            deduplicated, ["icustay_id"], "starttime", "ordered_until", split_plan
        )

    dose_records = filter_valid_records(therapyevents).filter(
        "therapy = 'norepinephrine' AND rate IS NOT NULL"
    )
    minutes = micros_between("starttime", "endtime") / (MICROS_PER_HOUR // 60)
    return transform_with_split(dose_records, split, build_intervals).select(
        "icustay_id",
        "starttime",
        "endtime",
        "rate",
        (F.col("rate") * minutes).alias("amount"),
    )
