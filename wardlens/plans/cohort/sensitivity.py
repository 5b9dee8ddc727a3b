"""Sensitivity analysis of the crude mortality odds ratio to three cohort and exposure definitions."""

from pyspark.sql import DataFrame

from wardlens.functions.expressions import literal
from wardlens.operators.joins import assemble_features
from wardlens.operators.odds import odds_ratio, build_contingency_tables
from wardlens.operators.reshape import explode_rows
from wardlens.plans.cohort import exposure, rules
from wardlens.plans.cohort.study import Study
from wardlens.plans.concepts.gas_history import within_stay_po2
from wardlens.plans.concepts.infection import with_antibiotic_infection

# Each variant maps the columns it overrides to the columns holding their stricter definitions.
VARIANTS = {
    "as_written": {},
    "antibiotics": {"flag_infection": "infection_antibiotic"},
    "within_stay": {"abg_count": "own_abg_count"},
    "closed_tail": {"hypero2": "hypero2_closed"},
    "all_three": {
        "flag_infection": "infection_antibiotic",
        "abg_count": "own_abg_count",
        "hypero2": "hypero2_closed",
    },
}
_CONTINGENCY_COLUMNS = {
    "a": "hyper_deaths",
    "b": "hyper_survivors",
    "c": "normo_deaths",
    "d": "normo_survivors",
}


def definition_sensitivity(study: Study) -> DataFrame:
    """Reselect the cohort for all variants in a single pass and return each variant's ICU mortality odds ratio."""
    stays = _get_candidate_stays(study)
    defaults = {name: name for name in VARIANTS["all_three"]}
    variants = (
        {"variant": literal(variant), **defaults, **overrides}
        for variant, overrides in VARIANTS.items()
    )
    variant_stays = explode_rows(stays, variants, keep=stays.drop(*defaults).columns)
    cohorts = rules.with_flags(variant_stays).filter(
        f"{rules.IN_SHOCK} AND {exposure.IN_EXPOSURE_GROUP}"
    )
    specs = {
        name: (f"IF(variant = '{name}', hypero2 = 'hyper', NULL)", "death_icu = 1")
        for name in VARIANTS
    }
    return odds_ratio(
        build_contingency_tables(cohorts, specs, "variant")
    ).withColumnsRenamed(_CONTINGENCY_COLUMNS)


def _get_candidate_stays(study: Study) -> DataFrame:
    """Return stays that may qualify under any variant, with the default and strict version of each definition."""
    candidates = study.candidates(
        f"{rules.ORGAN_DYSFUNCTION} AND {rules.ON_VASOPRESSORS}",
        study.excluded_patients,
    )
    gas_counts = within_stay_po2(candidates, study.gases).selectExpr(
        "icustay_id", "abg_count AS own_abg_count"
    )
    stays = assemble_features(
        study.described(candidates, ["hypero2", "hypero2_closed"]),
        [gas_counts],
        "icustay_id",
    )
    return with_antibiotic_infection(stays, study.tables["prescriptions"])
