"""Chemistry and hematology lab results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, sql_in
from wardlens.functions.numbers import is_finite
from wardlens.functions.times import hours_between
from wardlens.operators.features import first_measurement
from wardlens.operators.ordered import lag, scan
from wardlens.operators.skew import Split, transform_with_skew_handling
from wardlens.plans.concepts.stays import join_first_day_results

# Lab item IDs by test name.
LAB_ITEMS = {
    "albumin": 50862,
    "bicarbonate": 50882,
    "bilirubin": 50885,
    "chloride": 50902,
    "creatinine": 50912,
    "glucose": 50931,
    "potassium": 50971,
    "sodium": 50983,
    "urea_nitrogen": 51006,
    "hematocrit": 51221,
    "hemoglobin": 51222,
    "platelet": 51265,
    "ptt": 51275,
    "white_cells": 51301,
}

# Lab tests reported for the cohort, each with its aggregate function (min or max).
STUDY_EXTREMES = (
    ("albumin", "min"),
    ("bicarbonate", "min"),
    ("bilirubin", "max"),
    ("creatinine", "max"),
    ("chloride", "max"),
    ("sodium", "max"),
    ("potassium", "max"),
    ("hematocrit", "min"),
    ("hemoglobin", "min"),
    ("platelet", "min"),
    ("ptt", "min"),
)
LAB_COLUMN_SPECS = {
    f"{test}_{agg_func}_firstday": (test, agg_func) for test, agg_func in STUDY_EXTREMES
}


def first_day_labs(
    stays: DataFrame,
    labevents: DataFrame,
    lab_specs: Iterable[tuple[str, str]] = STUDY_EXTREMES,
) -> DataFrame:
    """Aggregate positive results in the first-day lab window into ``<test>_<min or max>_firstday`` per stay."""
    columns = {
        f"{test}_{agg_func}_firstday": (LAB_ITEMS[test], agg_func)
        for test, agg_func in lab_specs
    }
    results = labevents.filter(
        sql_in("itemid", sorted({item for item, _ in columns.values()}))
    ).filter("valuenum > 0")
    aggregates = {
        name: f"{agg_func}(IF(itemid = {item}, valuenum, NULL))"
        for name, (item, agg_func) in columns.items()
    }
    return (
        join_first_day_results(stays, _filter_numeric_results(results))
        .groupBy("icustay_id")
        .agg(*as_aliased_columns(aggregates))
    )


def first_values(stays: DataFrame, labevents: DataFrame, carry: str) -> DataFrame:
    """Return the first ``valuenum`` per stay and item in the first-day lab window, with the stay's ``carry`` column."""
    results = join_first_day_results(stays, _filter_numeric_results(labevents), carry)
    return first_measurement(
        results, ["icustay_id", carry, "itemid"], "charttime", "valuenum"
    )


def compute_lab_deltas(labevents: DataFrame) -> DataFrame:
    """Compute the elapsed hours and change in value since the previous result for the same patient and item."""
    keys = ["subject_id", "itemid"]

    def compute_deltas(results: DataFrame, split: Split) -> DataFrame:
        deduped = results.groupBy(*keys, "charttime").agg(
            F.max("valuenum").alias("valuenum")
        )
        lags = {"last_time": lag("charttime"), "last_value": lag("valuenum")}
        deltas = {
            "gap_hours": hours_between("last_time", "charttime"),
            "change": "valuenum - last_value",
        }
        return scan(deduped, keys, "charttime", lags, split).select(
            *deduped.columns, *as_aliased_columns(deltas)
        )

    return transform_with_skew_handling(
        _filter_numeric_results(labevents), keys, "charttime", compute_deltas
    )


def _filter_numeric_results(labevents: DataFrame) -> DataFrame:
    is_valid_row = f"charttime IS NOT NULL AND {is_finite('valuenum')}"
    return labevents.filter(is_valid_row).select(
        "subject_id", "itemid", "charttime", "valuenum"
    )
