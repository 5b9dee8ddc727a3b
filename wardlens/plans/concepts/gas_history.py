"""Per-stay aggregates over a patient's arterial blood gas history.

Lab results have a patient ID but no stay ID. To avoid fanning out every blood gas to all of the patient's
stays, a stay joins to individual gases only on days containing a window boundary, and to pre-aggregated
rows otherwise. Each summary is a set of aggregates over that history, so all of them can share one join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_aliased_columns
from wardlens.functions.numbers import FIXED_POINT_SCALE, to_fixed_point, round_quotient
from wardlens.operators.temporal import condensed_join
from wardlens.plans.concepts.stays import END_OF_FIRST_DAY, LAB_LEAD_HOURS

# Blood gas measures used by the summaries, and the aggregate that gives the worst value of each except pO2.
WORST_VALUE_AGGREGATES = {"lactate": "max", "pco2": "max", "ph": "min"}
HISTORY_MEASURES = ("po2", *WORST_VALUE_AGGREGATES)

WORST_GASES = tuple(
    f"{name}_{agg_func}_firstday" for name, agg_func in WORST_VALUE_AGGREGATES.items()
)
FIRST_DAY_PO2 = ("first_po2", "avg_24_po2", "min_24_po2", "max_24_po2")

_LAB_WINDOW_START = f"intime - INTERVAL {LAB_LEAD_HOURS} HOURS"
_UP_TO_DAY_ONE = f"charttime <= {END_OF_FIRST_DAY}"

# The earliest pO2. Falls back to the patient's single null-timestamp panel only if there is no other value.
_FIRST_PO2 = "coalesce(min_by(po2_first, po2_time), max(po2_first))"

# Maps each history column to (expression for a single blood gas, aggregate that merges partial results).
_PARTIAL_AGGREGATES = {
    "n": ("1L", "sum(n)"),
    **{
        name: (name, f"{agg_func}({name})")
        for name, agg_func in WORST_VALUE_AGGREGATES.items()
    },
    "po2_count": ("IF(po2 IS NULL, 0L, 1L)", "sum(po2_count)"),
    "po2_sum": ("po2", "sum(po2_sum)"),
    "po2_units": (to_fixed_point("po2"), "try_sum(po2_units)"),
    "po2_min": ("po2", "min(po2_min)"),
    "po2_max": ("po2", "max(po2_max)"),
    "po2_first": ("po2", _FIRST_PO2),
    "po2_time": ("IF(po2 IS NULL, NULL, charttime)", "min(po2_time)"),
}


def gas_history(
    stays: DataFrame,
    gases: DataFrame,
    join_key: str = "subject_id",
    edges: Sequence[str] = (_LAB_WINDOW_START, "intime", END_OF_FIRST_DAY),
) -> DataFrame:
    """Join stays to their blood gas history on ``join_key``. Missing measure columns are treated as null."""
    missing_columns = (
        f"DOUBLE(NULL) AS {name}"
        for name in HISTORY_MEASURES
        if name not in gases.columns
    )
    partial_columns = as_aliased_columns(
        {name: value for name, (value, _) in _PARTIAL_AGGREGATES.items()}
    )
    history = condensed_join(
        stays.select(*dict.fromkeys([join_key, "icustay_id"]), "intime", "outtime"),
        gases.selectExpr("*", *missing_columns).select(
            join_key, "charttime", *partial_columns
        ),
        join_key,
        "charttime",
        edges,
        merge={name: merge for name, (_, merge) in _PARTIAL_AGGREGATES.items()},
    )
    # Any of its timestamps can represent a pre-aggregated row, but time weighting needs that of the first pO2.
    return history.withColumn("charttime", F.coalesce("po2_time", "charttime"))


def aggregate_per_stay(
    history: DataFrame, aggregates: Mapping[str, ColumnLike]
) -> DataFrame:
    """Aggregate ``history`` to one row per stay."""
    keys = [name for name in ("subject_id", "icustay_id") if name in history.columns]
    return (
        history.groupBy(*keys).agg(*as_aliased_columns(aggregates)).drop("subject_id")
    )


def count_and_extremes() -> dict[str, str]:
    """Return aggregates for ``abg_count`` (full patient history) and ``WORST_GASES`` (first-day lab window)."""
    in_window = f"charttime >= {_LAB_WINDOW_START} AND {_UP_TO_DAY_ONE}"
    extremes = (
        f"{agg_func}(IF({in_window}, {name}, NULL))"
        for name, agg_func in WORST_VALUE_AGGREGATES.items()
    )
    return {"abg_count": "sum(n)", **dict(zip(WORST_GASES, extremes))}


def first_day_po2() -> dict[str, ColumnLike]:
    """Return aggregates for ``FIRST_DAY_PO2``. The window has no lower bound, so it includes all prior history."""
    return {"first_po2": _FIRST_PO2, **_po2_statistics("24", _UP_TO_DAY_ONE)}


def first_day_gases(stays: DataFrame, gases: DataFrame) -> DataFrame:
    """Return the patient's blood gas count and worst first-day lactate, pCO2 and pH per stay with a gas history."""
    return aggregate_per_stay(gas_history(stays, gases), count_and_extremes())


def within_stay_po2(stays: DataFrame, gases: DataFrame) -> DataFrame:
    """Compute the count and the first-day and overall pO2 statistics of blood gases drawn during each stay."""
    history = gas_history(stays, gases, edges=["intime", END_OF_FIRST_DAY, "outtime"])
    during_stay = history.filter(
        "charttime >= intime AND (outtime IS NULL OR charttime <= outtime)"
    )
    return aggregate_per_stay(
        during_stay,
        {"abg_count": "sum(n)", **first_day_po2(), **_po2_statistics("whole", "true")},
    )


def _po2_statistics(window_name: str, condition: str) -> dict[str, ColumnLike]:
    def aggregate_if(agg_func: str, column: str) -> str:
        return f"{agg_func}(IF({condition}, {column}, NULL))"

    count = aggregate_if("sum", "po2_count")
    mean = f"try_divide({aggregate_if('sum', 'po2_sum')}, {count})"
    scaled_count = f"CAST({count} AS DECIMAL(19, 0)) * {FIXED_POINT_SCALE}"
    return {
        f"avg_{window_name}_po2": round_quotient(
            mean, aggregate_if("try_sum", "po2_units"), scaled_count, digits=2
        ),
        f"min_{window_name}_po2": aggregate_if("min", "po2_min"),
        f"max_{window_name}_po2": aggregate_if("max", "po2_max"),
    }
