"""Hourly stay timelines with forward-filled oxygen values and vital signs, and time on organ support."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, sql_in
from wardlens.functions.times import MICROS_PER_HOUR, micros_between
from wardlens.operators.joins import salted_join
from wardlens.operators.ordered import lead, scan, agg_cumulative
from wardlens.operators.reshape import union_by_name
from wardlens.operators.temporal import range_join
from wardlens.plans.concepts.bedside import Charts
from wardlens.plans.concepts.therapy import VASOPRESSORS, therapy_episodes
from wardlens.sources.scratch import pin

CHART_MEASURES = ("fio2", "spo2", "heart_rate", "mean_bp")
SUPPORT_COLUMNS = {"vent_hours": "ventilation", "vaso_hours": "vasopressor"}

# Long intervals are exploded in chunks of this many hours.
_HOURS_PER_CHUNK = 4096


def hourly_timeline(
    charts: Charts, gases: DataFrame, therapyevents: DataFrame
) -> DataFrame:
    """Build one row per started hour of a stay. The last hour ends at ``outtime``; stays without one are excluded.

    Each value is forward-filled from the latest reading between ICU admission and the end of the hour, with no
    staleness limit. Only hours containing a change are shuffled and sorted; the rest are generated in the final step.
    """
    stays = charts.stays.filter("outtime > intime").select(
        "icustay_id", "subject_id", "intime", "outtime"
    )
    stay_times = stays.drop("subject_id")
    measures = ("po2", *CHART_MEASURES)
    po2_readings = gases.filter("po2 IS NOT NULL").selectExpr(
        "subject_id", "charttime", "'po2' AS label", "po2 AS value"
    )
    readings = union_by_name(
        [
            range_join(
                stays, po2_readings, "subject_id", "intime", "outtime", "charttime"
            ),
            salted_join(charts.values(CHART_MEASURES), stay_times, ["icustay_id"]),
        ]
    )
    readings = readings.filter(
        "charttime >= intime AND charttime < outtime"
    ).withColumn("at", _micros_since_intime("charttime"))
    events = union_by_name(
        [
            stay_times.selectExpr("*", "0L AS at"),
            readings,
            _build_support_boundaries(stay_times, therapyevents),
        ]
    )
    events = events.withColumn("length", _micros_since_intime("outtime")).selectExpr(
        "*",
        f"at DIV {MICROS_PER_HOUR} AS changed_hour",
        f"(length - 1) DIV {MICROS_PER_HOUR} AS last_hour",
    )
    hourly_aggregates = {
        name: f"max(IF(label = '{name}', struct(charttime, value), NULL))"
        for name in measures
    }
    support_exprs = []
    for name, therapy in SUPPORT_COLUMNS.items():
        # Apply each episode boundary from the start of its hour, then correct for its offset within that hour.
        hourly_aggregates[therapy] = f"sum(IF(therapy = '{therapy}', step, 0))"
        hourly_aggregates[f"{therapy}_excess"] = (
            f"sum(IF(therapy = '{therapy}', step * (at % {MICROS_PER_HOUR}), 0))"
        )
        micros = f"{therapy} * {MICROS_PER_HOUR} - IF(hour = changed_hour, {therapy}_excess, 0)"
        support_exprs.append(f"({micros}) / {MICROS_PER_HOUR} AS {name}")
    events_by_hour = events.filter("changed_hour <= last_hour").groupBy(
        "icustay_id", "intime", "last_hour", "changed_hour"
    )
    window_columns = {
        **{name: agg_cumulative(F.max, name) for name in measures},
        **{
            therapy: agg_cumulative(F.sum, therapy)
            for therapy in SUPPORT_COLUMNS.values()
        },
        "next_change": lead("changed_hour"),
    }
    states = scan(
        pin(events_by_hour.agg(*as_aliased_columns(hourly_aggregates))),
        ["icustay_id"],
        "changed_hour",
        window_columns,
    )
    return _explode_hours(
        states, "changed_hour", "coalesce(next_change - 1, last_hour)"
    ).selectExpr(
        "icustay_id",
        "INT(hour) AS hour",
        "intime + hour * INTERVAL 1 HOUR AS hour_start",
        "po2.value AS po2",
        "po2.charttime AS po2_time",
        *(f"{name}.value AS {name}" for name in CHART_MEASURES),
        *support_exprs,
    )


def _build_support_boundaries(stays: DataFrame, therapyevents: DataFrame) -> DataFrame:
    """Emit a ``step`` of 1 at each episode start and -1 at each end, with episodes clipped to their stay.

    ``at`` is the offset from ICU admission. Vasopressors are merged into one therapy so overlapping drugs count once.
    """
    records = therapyevents.filter(sql_in("therapy", ("ventilation", *VASOPRESSORS)))
    episodes = therapy_episodes(
        records.replace(dict.fromkeys(VASOPRESSORS, "vasopressor"), subset="therapy")
    )
    joined = salted_join(episodes, stays, ["icustay_id"])
    bounds = {
        "opens": _micros_since_intime("greatest(starttime, intime)"),
        "closes": _micros_since_intime("least(endtime, outtime)"),
    }
    clipped = joined.withColumns(bounds).filter("opens < closes")
    return clipped.selectExpr(
        *stays.columns, "therapy", "stack(2, opens, 1, closes, -1) AS (at, step)"
    )


def _explode_hours(intervals: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Explode each interval into one row per ``hour`` from ``first_hour`` to ``last_hour``, inclusive."""
    chunks = intervals.selectExpr(
        "*",
        f"explode(sequence({first_hour}, {last_hour}, {_HOURS_PER_CHUNK})) AS stretch",
    )
    hours_expr = (
        f"sequence(stretch, least(stretch + {_HOURS_PER_CHUNK - 1}, {last_hour}))"
    )
    return chunks.selectExpr("*", f"explode({hours_expr}) AS hour")


def _micros_since_intime(time: str) -> Column:
    return micros_between("intime", time)
