"""Bedside measurements: vital signs, Glasgow Coma Scale (GCS), body size and inspired oxygen (FiO2).

A reading is the maximum finite value per stay, label and chart time, excluding struck-out entries.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, sql_in
from wardlens.functions.numbers import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    is_finite,
    round_quotient,
    round_to,
)
from wardlens.operators.features import pivot_measurements
from wardlens.operators.intervals import with_validity_intervals
from wardlens.operators.joins import spread_join
from wardlens.operators.skew import (
    Split,
    transform_with_skew_handling,
    transform_with_split,
    plan_split,
)
from wardlens.operators.temporal import as_of_join, forward_fill
from wardlens.operators.weighting import time_weighted_average
from wardlens.plans.concepts.stays import (
    END_OF_FIRST_DAY,
    FIRST_DAY_HOURS,
    join_first_day_results,
)
from wardlens.sources.scratch import pin

VITAL_SIGNS = ("heart_rate", "mean_bp", "resp_rate", "temperature", "spo2")
BODY_SIZE_COLUMNS = ("height_firstday", "weight_firstday", "bmi_firstday")

# Maximum score of each GCS component, and how many hours a charted score remains valid.
BEST_RESPONSES = {"gcs_eye": 4, "gcs_verbal": 5, "gcs_motor": 6}
RESPONSE_VALID_HOURS = 6

# Valid FiO2 range in percent (room air to pure oxygen), and how many hours a charted setting remains valid.
PLAUSIBLE_FIO2 = (21, 100)
SETTING_VALID_HOURS = 4

LABELS = (*VITAL_SIGNS, *BEST_RESPONSES, "urine", "fio2", "height", "weight")

ON_FIRST_DAY = f"charttime >= intime AND charttime <= {END_OF_FIRST_DAY}"


class Charts:
    """Readings for a set of stays, recomputed from the chart events for each query."""

    def __init__(self, stays: DataFrame, chartevents: DataFrame):
        self.stays, self._rows = stays, chartevents

    def values(self, labels: Iterable[str]) -> DataFrame:
        """Return the valid charted values for ``labels``. Multiple values may share a timestamp."""
        is_valid_row = (
            "NOT struck_out <=> 1 AND icustay_id IS NOT NULL AND charttime IS NOT NULL"
        )
        valid_events = self._rows.filter(
            f"{sql_in('label', labels)} AND {is_valid_row} AND {is_finite('valuenum')}"
        )
        return valid_events.selectExpr(
            "icustay_id", "label", "charttime", "valuenum AS value"
        )

    def derive(
        self, labels: Iterable[str], transform: Callable[[DataFrame, Split], DataFrame]
    ) -> DataFrame:
        """Apply a per-stay transform to readings (``label``, ``charttime``, ``value``) joined to the stay's times."""

        def join_and_transform(values: DataFrame, split: Split) -> DataFrame:
            stay_times = self.stays.select("icustay_id", "intime", "outtime")
            return transform(
                spread_join(_deduplicate_readings(values), stay_times, split), split
            )

        return transform_with_skew_handling(
            self.values(labels), ["icustay_id"], "charttime", join_and_transform
        )

    def readings(self, labels: Iterable[str] = LABELS) -> DataFrame:
        """Return the deduplicated readings with their stay's ``intime`` and ``outtime``."""
        return self.derive(labels, lambda readings, _: readings)


class StoredCharts(Charts):
    """Charts that reuse a materialized copy of ``Charts.readings`` across queries."""

    def __init__(self, stays: DataFrame, readings: DataFrame):
        super().__init__(stays, readings)
        self._split = plan_split(readings, ["icustay_id"], "charttime")

    def values(self, labels: Iterable[str]) -> DataFrame:
        return self._rows.filter(sql_in("label", labels))

    def derive(
        self, labels: Iterable[str], transform: Callable[[DataFrame, Split], DataFrame]
    ) -> DataFrame:
        return transform_with_split(self.values(labels), self._split, transform)


def _deduplicate_readings(values: DataFrame) -> DataFrame:
    return values.groupBy("icustay_id", "label", "charttime").agg(
        F.max("value").alias("value")
    )


def first_day_vitals(charts: Charts) -> DataFrame:
    """Compute each vital sign's min, max and mean, and total urine output, per stay with first-day readings."""
    aggregates = {
        f"{sign}_{agg_func}": f"{agg_func}(IF(label = '{sign}', value, NULL))"
        for sign in VITAL_SIGNS
        for agg_func in ("min", "max", "mean")
    }
    aggregates["urine_total"] = "sum(IF(label = 'urine', value, NULL))"

    def aggregate_vitals(readings: DataFrame, _: Split) -> DataFrame:
        return (
            readings.filter(ON_FIRST_DAY)
            .groupBy("icustay_id")
            .agg(*as_aliased_columns(aggregates))
        )

    return charts.derive([*VITAL_SIGNS, "urine"], aggregate_vitals)


def time_weighted_vitals(charts: Charts) -> DataFrame:
    """Compute the first-day time-weighted average of each vital sign and of FiO2."""

    def compute_averages(readings: DataFrame, split: Split) -> DataFrame:
        keys = ["icustay_id", "label"]
        return time_weighted_average(
            readings, keys, "charttime", "value", "intime", FIRST_DAY_HOURS, split=split
        )

    return charts.derive([*VITAL_SIGNS, "fio2"], compute_averages)


def first_day_body_size(charts: Charts) -> DataFrame:
    """Return the first height and weight within a day of ICU admission, and the BMI, rounded to two decimals."""
    labels = ("height", "weight")
    in_window = f"charttime >= intime - INTERVAL {FIRST_DAY_HOURS} HOURS AND charttime <= {END_OF_FIRST_DAY}"

    def get_first_readings(readings: DataFrame, _: Split) -> DataFrame:
        aggregates = {
            label: f"min_by(value, IF(label = '{label}', charttime, NULL))"
            for label in labels
        }
        return (
            readings.filter(f"value > 0 AND {in_window}")
            .groupBy("icustay_id")
            .agg(*as_aliased_columns(aggregates))
        )

    bmi = round_quotient(
        "try_divide(weight, pow(height / 100, 2))",
        numerator=f"try_multiply({to_fixed_point('weight')}, {100**2 * FIXED_POINT_SCALE})",
        denominator=f"try_multiply({to_fixed_point('height')}, {to_fixed_point('height')})",
        digits=2,
    )
    size_exprs = dict(
        zip(BODY_SIZE_COLUMNS, (round_to("height", 2), round_to("weight", 2), bmi))
    )
    first_readings = charts.derive(labels, get_first_readings)
    return first_readings.select("icustay_id", *as_aliased_columns(size_exprs))


def coma_assessments(charts: Charts) -> DataFrame:
    """Return one row per first-day GCS assessment. Missing components are forward-filled or set to their maximum."""

    def pivot_and_fill(readings: DataFrame, split: Split) -> DataFrame:
        aggregates = pivot_measurements(
            "label", {component: (component, "value") for component in BEST_RESPONSES}
        )
        pivoted = (
            readings.filter(ON_FIRST_DAY)
            .groupBy("icustay_id", "charttime")
            .agg(*aggregates)
        )
        return forward_fill(
            pivoted,
            ["icustay_id"],
            "charttime",
            list(BEST_RESPONSES),
            RESPONSE_VALID_HOURS,
            split,
        )

    return charts.derive(BEST_RESPONSES, pivot_and_fill).fillna(BEST_RESPONSES)


def first_day_coma_score(assessments: DataFrame) -> DataFrame:
    """Return the assessment count, minimum GCS total and earliest time of that minimum for each assessed stay."""
    min_gcs = f"min(struct({' + '.join(BEST_RESPONSES)} AS total, charttime))"
    aggregates = {
        "n_assessments": "count(*)",
        "gcs_min": f"{min_gcs}.total",
        "gcs_time": f"{min_gcs}.charttime",
    }
    return assessments.groupBy("icustay_id").agg(*as_aliased_columns(aggregates))


def first_day_oxygenation(charts: Charts, gases: DataFrame) -> DataFrame:
    """Compute PaO2/FiO2 per blood gas in the first-day lab window, using its FiO2 or else the last charted one."""
    gas_fio2 = F.when(F.col("fio2").between(*PLAUSIBLE_FIO2), F.col("fio2")).alias(
        "own"
    )
    samples = join_first_day_results(charts.stays, gases.filter("po2 IS NOT NULL"))
    samples = pin(samples.select("icustay_id", "charttime", "po2", gas_fio2))
    charted_fio2 = charts.values(["fio2"])
    split = plan_split(
        samples.unionByName(charted_fio2, allowMissingColumns=True),
        ["icustay_id"],
        "charttime",
    )
    fio2_settings = (
        _deduplicate_readings(charted_fio2)
        .filter(F.col("value").between(*PLAUSIBLE_FIO2))
        .drop("label")
    )
    return as_of_join(
        samples, fio2_settings, ["icustay_id"], "charttime", SETTING_VALID_HOURS, split
    ).selectExpr(
        "icustay_id",
        "charttime",
        "po2",
        "coalesce(own, value) AS fio2",
        "CASE WHEN own IS NOT NULL THEN 'gas' WHEN value IS NOT NULL THEN 'chart' END AS fio2_source",
        "100 * po2 / coalesce(own, value) AS pao2fio2",
    )


def weight_intervals(charts: Charts) -> DataFrame:
    """Return a validity interval for each charted weight, covering the stay from ICU admission to discharge."""

    def build_intervals(readings: DataFrame, split: Split) -> DataFrame:
        during_stay = readings.filter(
            "value > 0 AND charttime >= intime AND (outtime IS NULL OR charttime < outtime)"
        )
        return with_validity_intervals(
            during_stay, ["icustay_id"], "charttime", "outtime", split
        )

    return charts.derive(["weight"], build_intervals).selectExpr(
        "icustay_id",
        "INT(interval_num) AS interval_num",
        "IF(interval_num = 1, intime, charttime) AS starttime",
        "endtime",
        "value AS weight",
    )
