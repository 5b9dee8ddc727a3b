"""Arterial blood gases, assembled from single laboratory results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import sql_in
from wardlens.functions.numbers import finite_or_null
from wardlens.operators.features import pivot_measurements
from wardlens.operators.joins import null_safe_join, spread_join
from wardlens.operators.skew import Split, plan_split
from wardlens.plans.concepts.stays import join_first_day_results
from wardlens.sources.scratch import pin

# Lab item IDs of the blood gas components. Item 50817 belongs to a panel but isn't reported.
GAS_ITEMS = {
    "specimen": 50800,
    "aa_gradient": 50801,
    "base_excess": 50802,
    "hco3": 50803,
    "total_co2": 50804,
    "carboxy_hb": 50805,
    "chloride": 50806,
    "comments": 50807,
    "calcium": 50808,
    "glucose": 50809,
    "hematocrit": 50810,
    "hb": 50811,
    "intubated": 50812,
    "lactate": 50813,
    "met_hb": 50814,
    "o2_flow": 50815,
    "fio2": 50816,
    "pco2": 50818,
    "peep": 50819,
    "ph": 50820,
    "po2": 50821,
    "potassium": 50822,
    "required_o2": 50823,
    "sodium": 50824,
    "temperature": 50825,
    "tidal_volume": 50826,
    "ventilation_rate": 50827,
    "ventilator": 50828,
}
IS_GAS_ITEM = (
    f"itemid >= {min(GAS_ITEMS.values())} AND itemid <= {max(GAS_ITEMS.values())}"
)
MEASURES = tuple(name for name in GAS_ITEMS if name not in ("specimen", "comments"))
PANEL_KEY = ("subject_id", "charttime")

# A panel is arterial if its maximum specimen string is ART. Ranking each string relative to ART keeps the
# aggregate numeric, so Spark uses hash aggregation instead of sort aggregation.
ARTERIAL, OVERRULED = 1, 2
SPECIMEN_RANK = (
    f"CASE WHEN value = 'ART' THEN {ARTERIAL} WHEN value > 'ART' THEN {OVERRULED} END"
)
IS_ARTERIAL = f"specimen_rank <=> {ARTERIAL}"


def panel_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return aggregates for a panel's ``specimen_rank`` and the maximum finite value of each measure."""
    measure_specs = {
        name: (GAS_ITEMS[name], finite_or_null("valuenum")) for name in measures
    }
    return pivot_measurements(
        "itemid",
        {"specimen_rank": (GAS_ITEMS["specimen"], SPECIMEN_RANK), **measure_specs},
    )


def gas_panels(labevents: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``panel_aggregates`` per patient and time for all specimen types, reading only the requested items."""
    results = labevents.filter(
        sql_in("itemid", (GAS_ITEMS[name] for name in ("specimen", *measures)))
    )
    return results.groupBy(*PANEL_KEY).agg(*panel_aggregates(measures))


def patient_gases(labevents: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``gas_panels`` filtered to arterial specimens."""
    return gas_panels(labevents, measures).filter(IS_ARTERIAL).drop("specimen_rank")


def full_panels(
    labevents: DataFrame, text_items: Sequence[str] = ("comments",)
) -> DataFrame:
    """Return panels of all specimen types, with every measure and the maximum value of each of ``text_items``."""
    numeric_panels = (
        labevents.filter(IS_GAS_ITEM)
        .groupBy(*PANEL_KEY)
        .agg(*panel_aggregates(MEASURES))
    )
    text_results = labevents.filter(
        sql_in("itemid", (GAS_ITEMS[name] for name in text_items))
    )
    text_aggs = pivot_measurements(
        "itemid", {name: (GAS_ITEMS[name], "value") for name in text_items}
    )
    return null_safe_join(
        numeric_panels,
        text_results.groupBy(*PANEL_KEY).agg(*text_aggs),
        PANEL_KEY,
        "left",
    )


def first_day_panels(stays: DataFrame, labevents: DataFrame) -> DataFrame:
    """Return each stay's blood gases in the first-day lab window, with any or no specimen type."""
    panels = pin(
        full_panels(labevents.filter("charttime IS NOT NULL"), ["specimen", "comments"])
    )
    return join_first_day_results(stays, panels).select(
        "subject_id", "icustay_id", "charttime", *GAS_ITEMS
    )


def attach_to_stays(
    panels: DataFrame, stays: DataFrame, split: Split, carry: Sequence[str] = ()
) -> DataFrame:
    """Join arterial panels to all of the patient's stays. ``carry`` lists pass-through columns from either side."""
    stay_keys = stays.select(
        "subject_id", "icustay_id", *(name for name in carry if name in stays.columns)
    )
    joined = spread_join(panels, stay_keys, split).withColumn("specimen", F.lit("ART"))
    return joined.selectExpr(
        "subject_id", "icustay_id", "charttime", *GAS_ITEMS, *carry
    )


def arterial_gases(
    stays: DataFrame, labevents: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return every arterial blood gas with all its items, repeated for each of the patient's stays."""
    split = plan_split(
        labevents.filter(f"itemid = {GAS_ITEMS['specimen']}"),
        ["subject_id"],
        "charttime",
    )
    return attach_to_stays(
        full_panels(labevents).filter(IS_ARTERIAL), stays, split, carry
    )
