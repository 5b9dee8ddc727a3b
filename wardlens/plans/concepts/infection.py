"""Suspected infection: a body-fluid culture and a drug order within a time window (Seymour et al., 2016)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, sql_in
from wardlens.functions.flags import (
    contains_keyword,
    flag,
    is_non_empty,
    is_within_time_window,
)
from wardlens.functions.times import hours_between
from wardlens.operators.joins import assemble_features
from wardlens.operators.temporal import interval_join

# Time windows in hours: cultures relative to ICU admission, and drug orders relative to the culture.
CULTURE_HOURS = 24
ORDER_HOURS_BEFORE, ORDER_HOURS_AFTER = 24, 72

# Drug types and administration routes that qualify an order as systemic.
DRUG_TYPES = ("MAIN", "ADDITIVE")
ROUTES = ("IV", "PO", "IV DRIP", "PO/NG", "SC", "IM", "ORAL", "IV BOLUS")

# Generic and brand names that mark an order as an antibiotic.
ANTIBIOTICS = """
    ampicillin amoxicillin amikacin augmentin azithromycin aztreonam bactrim cefazolin cefepime cefixime
    cefotaxime cefotetan cefoxitin cefpodoxime ceftazidime ceftriaxone cefuroxime cephalexin clarithromycin
    clindamycin colistin dapsone daptomycin doxycycline ertapenem erythromycin ethambutol fosfomycin
    gatifloxacin gentamicin imipenem isoniazid linezolid meropenem metronidazole minocycline nafcillin
    neomycin nitrofurantoin nystatin ofloxacin moxifloxacin penicillin piperacillin pyrimethamine quinupristin
    rifampin rifaximin sulbactam sulfamethoxazole synercid tetracycline tigecycline timentin tobramycin
    trimethoprim unasyn vancomycin
""".split()

CULTURE_TIME = "coalesce(charttime, chartdate)"
NO_INFECTION = {"culture": 0, "culture_positive": 0, "atb_ontime": 0, "infection": 0}


def systemic_orders(
    prescriptions: DataFrame, antibiotics_only: bool = False
) -> DataFrame:
    """Filter prescriptions to systemic drug types and routes."""
    orders = prescriptions.filter(
        f"{sql_in('drug_type', DRUG_TYPES)} AND {sql_in('route', ROUTES)}"
    )
    return (
        orders.filter(contains_keyword("drug", ANTIBIOTICS))
        if antibiotics_only
        else orders
    )


def is_order_in_culture_window(order_time: str, include_equal: bool = False) -> Column:
    """Check whether ``order_time`` falls within the allowed window around ``culture_time``."""
    return is_within_time_window(
        order_time, "culture_time", ORDER_HOURS_BEFORE, ORDER_HOURS_AFTER, include_equal
    )


def first_orders(prescriptions: DataFrame, antibiotics_only: bool = False) -> DataFrame:
    """Return the order count (``n_orders``) and earliest start time (``atb_time``) per stay with systemic orders."""
    orders = systemic_orders(
        prescriptions.filter("icustay_id IS NOT NULL"), antibiotics_only
    )
    return orders.groupBy("icustay_id").agg(
        *as_aliased_columns({"n_orders": "count(*)", "atb_time": "min(startdate)"})
    )


def suspected_infection(
    stays: DataFrame,
    cultures: DataFrame,
    prescriptions: DataFrame,
    antibiotics_only: bool = False,
    include_equal: bool = False,
) -> DataFrame:
    """For stays with a culture around ICU admission, flag whether the first order is in the first culture's window.

    By default, any systemic drug qualifies, and an order with the same timestamp as the culture does not.
    """
    stay_times = stays.select("icustay_id", "hadm_id", "intime")
    stay_cultures = interval_join(
        stay_times,
        cultures,
        "hadm_id",
        "intime",
        ["charttime", "chartdate"],
        CULTURE_HOURS,
        CULTURE_HOURS,
    )
    aggregates = {
        "culture_time": f"min({CULTURE_TIME})",
        "culture_positive": F.max(flag(is_non_empty("org_name"))),
    }
    return (
        stay_cultures.groupBy("icustay_id")
        .agg(*as_aliased_columns(aggregates))
        .join(first_orders(prescriptions, antibiotics_only), "icustay_id", "left")
        .withColumn(
            "atb_ontime", flag(is_order_in_culture_window("atb_time", include_equal))
        )
        .selectExpr(
            "icustay_id",
            "1 AS culture",
            *aggregates,
            "atb_ontime",
            "atb_ontime AS infection",
        )
    )


def antibiotic_orders(stays: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Return the antibiotic order count, an any-antibiotic flag and the earliest start time for every stay."""
    return stays.join(
        first_orders(prescriptions, antibiotics_only=True), "icustay_id", "left"
    ).selectExpr(
        "icustay_id",
        "coalesce(n_orders, 0) AS n_antibiotic",
        "IF(n_orders > 0, 1, 0) AS atb_poe",
        "atb_time",
    )


def with_antibiotic_infection(stays: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Add the stricter, antibiotics-only infection flag. ``stays`` must have a ``culture_time`` column."""
    first_antibiotics = first_orders(prescriptions, antibiotics_only=True).drop(
        "n_orders"
    )
    return assemble_features(stays, [first_antibiotics], "icustay_id").withColumns(
        {
            "hours_to_antibiotic": hours_between("culture_time", "atb_time"),
            "infection_antibiotic": flag(
                is_order_in_culture_window("atb_time", include_equal=True)
            ),
        }
    )
