"""Cohort inclusion criteria and attrition reporting. A rule that evaluates to null counts as failed."""

from pyspark.sql import DataFrame

from wardlens.functions.expressions import sql_and
from wardlens.functions.flags import rule_flags
from wardlens.operators.selection import attrition, cohort_flow, first_failed_rule

VENTILATION_HOURS = 24

ELIGIBILITY = {
    "adult": "admission_age >= 18",
    "first_stay": "icustay_seq = 1",
    "stay_one_day": "los_icu >= 1",
    "care_unit": "first_careunit NOT IN ('CSRU', 'CCU', 'TSICU')",
    "arterial_gas": "abg_count >= 1",
    "ventilation": f"vent_first_duration >= {VENTILATION_HOURS}",
}
ELIGIBLE = sql_and(ELIGIBILITY.values())
ELIGIBLE_IGNORING_GASES = sql_and(
    rule for name, rule in ELIGIBILITY.items() if name != "arterial_gas"
)

# The Sepsis-3 definitions (Singer et al., 2016).
ORGAN_DYSFUNCTION = "sofa >= 2"
ON_VASOPRESSORS = "vaso_firstday = 1"
SEPSIS = f"flag_infection = 1 AND {ORGAN_DYSFUNCTION}"
SEPTIC_SHOCK = f"{SEPSIS} AND {ON_VASOPRESSORS} AND lactate_max_firstday >= 2"

IN_SEPSIS_COHORT = "flag_include = 1 AND flag_sepsis = 1"
IN_SHOCK = "flag_include = 1 AND flag_shock = 1"
NOT_RULED_OUT = "ruled_out IS NULL"

_SELECTION = {
    "sepsis": "flag_sepsis = 1",
    "shock": "flag_shock = 1",
    "review": NOT_RULED_OUT,
}

# Flowchart exclusion label for each rule, in the same order as the rules.
_INELIGIBLE = (
    "under_18",
    "not_first_stay",
    "short_stay",
    "excluded_unit",
    "no_gas",
    "short_ventilation",
)
_EXCLUDED = ("no_sepsis", "no_shock", "manual_review")
FLOWCHART = {
    "all": None,
    **dict.fromkeys(("eligible", "ineligible"), "all"),
    **dict.fromkeys(_INELIGIBLE, "ineligible"),
    **dict.fromkeys(("final", "excluded"), "eligible"),
    **dict.fromkeys((*_EXCLUDED, "hypo", "no_exposure"), "excluded"),
    **dict.fromkeys(("normo", "hyper"), "final"),
}


def with_flags(stays: DataFrame) -> DataFrame:
    """Add the flags for sepsis, shock and eligibility."""
    return stays.withColumns(
        rule_flags(
            {
                "flag_sepsis": SEPSIS,
                "flag_shock": SEPTIC_SHOCK,
                "flag_include": ELIGIBLE,
            }
        )
    )


def shock_cohort(sepsis_cohort: DataFrame, excluded_stays: DataFrame) -> DataFrame:
    """Return the septic shock stays that were not excluded by chart review."""
    included_stays = sepsis_cohort.filter("flag_shock = 1").join(
        excluded_stays, "icustay_id", "left_anti"
    )
    return included_stays.select(*sepsis_cohort.columns)


def attrition_funnel(features: DataFrame) -> DataFrame:
    """Count the stays remaining after each criterion. ``features`` must include ``ruled_out``."""
    return attrition(features, ELIGIBILITY | _SELECTION)


def cohort_flowchart(features: DataFrame) -> DataFrame:
    """Count the stays at each flowchart node. ``features`` must include ``ruled_out`` and ``hypero2``.

    Each exclusion is attributed to the first rule that the stay fails.
    """
    rules_by_reason = dict(
        zip(
            (*_INELIGIBLE, *_EXCLUDED), (ELIGIBILITY | _SELECTION).values(), strict=True
        )
    )
    leaf = first_failed_rule(
        rules_by_reason, otherwise="coalesce(hypero2, 'no_exposure')"
    )
    return cohort_flow(features, leaf, FLOWCHART).withColumnRenamed("n", "n_stays")
