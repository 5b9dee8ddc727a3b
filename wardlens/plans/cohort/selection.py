"""The cohort selection job, which writes all derived tables, and the downstream exposure job."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from wardlens.operators.joins import assemble_features, spread_join, will_be_broadcast
from wardlens.operators.kinds import category_levels, declare_kinds
from wardlens.operators.reshape import union_by_name
from wardlens.operators.skew import Split, transform_with_split, plan_split
from wardlens.plans.cohort import exposure, reviews, rules
from wardlens.plans.cohort.columns import (
    ANALYSIS_COLUMNS,
    CATEGORICAL_COLUMNS,
    COHORT_COLUMNS,
    COHORT_SCHEMA,
    CONTINUOUS_COLUMNS,
    FEATURE_COLUMNS,
)
from wardlens.plans.concepts import (
    bedside,
    diagnoses,
    gas_history,
    gases,
    infection,
    labs,
    notes,
    therapy,
)
from wardlens.plans.concepts.organ_failure import compute_organ_failure_points
from wardlens.plans.concepts.stays import (
    DEATH_FLAGS,
    DETAIL_COLUMNS,
    fill_missing_stays,
    build_stay_profile,
)
from wardlens.session import run_concurrently
from wardlens.sources.schemas import INFECTION_SOURCES
from wardlens.sources.scratch import pin
from wardlens.sources.store import Commit, Store
from wardlens.sources.tables import Tables
from wardlens.sources.text_files import read_csv, read_id_list, write_csv, write_id_list

EXCLUSION_LIST = "exclusion_list"
SEPSIS_EXPORT = "sepsis_cohort_csv"
SHOCK_EXPORT = "shock_cohort_csv"

# Stored tables with one row per stay that are joined to build the feature table.
FEATURE_INPUTS = (
    "stay_details",
    "mortality_flags",
    "suspected_infection",
    "first_day_gases",
    "first_day_labs",
    "first_day_body_size",
    "organ_support",
    "comorbidity_groups",
    "hospital_infection_flags",
)

# Tables for which the job reports row and stay counts.
COHORT_TABLES = (
    "suspected_infection",
    "arterial_gases",
    "cohort_features",
    "sepsis_gases",
    "infection_source_template",
    "review_merge",
    "sepsis_cohort",
    "shock_cohort",
)

Builders = Mapping[str, Callable[[], DataFrame]]


def select_cohorts(
    tables: Tables, commit: Commit, exclusion_file: str | None = None
) -> None:
    """Write the concept tables, the feature table, both cohorts with their CSV exports, and the attrition funnel.

    Tables are written in stages. Each stage builds its tables concurrently from the stored output of earlier stages.
    The first stage reduces the large event tables so that the concept tables do not need to rescan them.
    """
    stays = tables["icustays"]
    outputs = commit.replace_all(_source_table_builders(tables))
    patient_gases = outputs["patient_gases"]
    outputs |= commit.replace_all(_concept_table_builders(stays, outputs))
    outputs |= commit.replace_all(_stay_table_builders(stays, outputs))

    excluded_patients = save_exclusion_list(
        commit,
        reviews.excluded_patients(outputs[reviews.CURRENT_TABLE]),
        exclusion_file,
    )
    excluded_stays = reviews.ruled_out_stays(stays, excluded_patients)
    outputs |= commit.replace_all(
        _sepsis_table_builders(outputs, patient_gases, excluded_stays)
    )
    outputs["shock_cohort"] = commit.replace(
        "shock_cohort", rules.shock_cohort(outputs["sepsis_cohort"], excluded_stays)
    )

    final_tasks = {
        SEPSIS_EXPORT: lambda: export_cohort(
            commit, SEPSIS_EXPORT, outputs["sepsis_cohort"]
        ),
        SHOCK_EXPORT: lambda: export_cohort(
            commit, SHOCK_EXPORT, outputs["shock_cohort"]
        ),
        "sizes": lambda: commit.replace(
            "cohort_selection_run", _count_table_rows(outputs)
        ),
    }
    run_concurrently(tables.spark, final_tasks)


def _count_table_rows(outputs: Mapping[str, DataFrame]) -> DataFrame:
    count_exprs = ("count(*) AS n_rows", "count(DISTINCT icustay_id) AS n_stays")
    return union_by_name(
        outputs[name].selectExpr(f"'{name}' AS table_name", *count_exprs)
        for name in COHORT_TABLES
    )


def _source_table_builders(tables: Tables) -> Builders:
    stays = tables["icustays"]
    labevents = tables["labevents"]
    treatments = tables["therapyevents"]
    codes = tables["diagnoses_icd"]
    icd_lookup = tables["d_icd_diagnoses"]
    stay_split = therapy.plan_split_by_stay(treatments)

    def build_suspected_infection() -> DataFrame:
        return infection.suspected_infection(
            stays, tables["microbiologyevents"], tables["prescriptions"]
        )

    return {
        "patient_gases": lambda: gases.full_panels(labevents)
        .filter(gases.IS_ARTERIAL)
        .drop("specimen_rank"),
        "stay_readings": bedside.Charts(stays, tables["chartevents"]).readings,
        "dosed_episodes": lambda: therapy.build_episodes_with_max_rate(
            treatments, stay_split
        ),
        "diagnosis_categories": lambda: diagnoses.diagnosis_categories(
            codes, icd_lookup
        ),
        "stay_profile": lambda: build_stay_profile(
            stays, tables["admissions"], tables["patients"]
        ),
        "first_day_labs": lambda: fill_missing_stays(
            stays, labs.first_day_labs(stays, labevents)
        ),
        "suspected_infection": lambda: fill_missing_stays(
            stays, build_suspected_infection(), infection.NO_INFECTION
        ),
        "comorbidity_flags": lambda: diagnoses.comorbidity_flags(
            tables["admissions"], codes, icd_lookup
        ),
        "norepinephrine_dose_intervals": lambda: therapy.norepinephrine_dose_intervals(
            treatments, stay_split
        ),
        "hospital_infection_flags": lambda: diagnoses.join_to_stays(
            stays, diagnoses.hospital_infection_flags(codes)
        ),
        "echo_report_fields": lambda: notes.echo_report_fields(tables["noteevents"]),
        reviews.CURRENT_TABLE: lambda: reviews.get_latest_reviews(
            tables["chart_reviews"]
        ),
        reviews.INVALID_TABLE: lambda: reviews.get_invalid_reviews(
            tables["chart_reviews"]
        ),
    }


def _concept_table_builders(
    stays: DataFrame, upstream: Mapping[str, DataFrame]
) -> Builders:
    patient_gases = upstream["patient_gases"]
    episodes = upstream["dosed_episodes"]
    profile = upstream["stay_profile"]
    charts = bedside.StoredCharts(stays, upstream["stay_readings"])
    comorbidities = upstream["comorbidity_flags"]

    def build_stay_gases() -> DataFrame:
        return gases.attach_to_stays(
            patient_gases, stays, plan_split(patient_gases, ["subject_id"], "charttime")
        )

    def build_organ_support() -> DataFrame:
        return therapy.summarize_support_episodes(
            stays, episodes, plan_split(episodes, ["icustay_id"], "starttime")
        )

    def build_coma_scores() -> DataFrame:
        return bedside.first_day_coma_score(bedside.coma_assessments(charts))

    return {
        "first_day_oxygenation": lambda: bedside.first_day_oxygenation(
            charts, patient_gases
        ),
        "arterial_gases": build_stay_gases,
        "first_day_gases": lambda: fill_missing_stays(
            stays, gas_history.first_day_gases(stays, patient_gases)
        ),
        "first_day_coma_score": lambda: fill_missing_stays(
            stays, build_coma_scores(), {"n_assessments": 0}
        ),
        "first_day_body_size": lambda: fill_missing_stays(
            stays, bedside.first_day_body_size(charts)
        ),
        "first_day_vitals": lambda: fill_missing_stays(
            stays, bedside.first_day_vitals(charts)
        ),
        "organ_support": lambda: fill_missing_stays(
            stays, build_organ_support(), therapy.NO_SUPPORT
        ),
        "weight_intervals": lambda: bedside.weight_intervals(charts),
        "comorbidity_groups": lambda: diagnoses.join_to_stays(
            stays, diagnoses.comorbidity_groups(comorbidities)
        ),
        "therapy_episodes": lambda: episodes.drop("rate"),
        "stay_details": lambda: profile.select(
            "icustay_id", "subject_id", "hadm_id", *DETAIL_COLUMNS
        ),
        "mortality_flags": lambda: profile.select("icustay_id", "death", *DEATH_FLAGS),
    }


def _stay_table_builders(
    stays: DataFrame, upstream: Mapping[str, DataFrame]
) -> Builders:
    features = assemble_features(
        stays, (upstream[name] for name in FEATURE_INPUTS), "icustay_id"
    )
    flagged_df = rules.with_flags(
        features.withColumnRenamed("infection", "flag_infection")
    )
    return {
        "cohort_features": lambda: flagged_df.select(*FEATURE_COLUMNS),
        "organ_failure_points": lambda: compute_organ_failure_points(
            stays,
            oxygenation=upstream["first_day_oxygenation"],
            labs=upstream["first_day_labs"],
            vitals=upstream["first_day_vitals"],
            coma=upstream["first_day_coma_score"],
            support=upstream["organ_support"],
        ),
    }


def _sepsis_table_builders(
    upstream: Mapping[str, DataFrame],
    patient_gases: DataFrame,
    excluded_stays: DataFrame,
) -> Builders:
    features = upstream["cohort_features"]
    sepsis_stays = features.filter(rules.IN_SEPSIS_COHORT)

    def build_sepsis_cohort() -> DataFrame:
        po2_stats = gas_history.aggregate_per_stay(
            gas_history.gas_history(sepsis_stays, patient_gases),
            gas_history.first_day_po2(),
        )
        infection_sources = upstream[reviews.CURRENT_TABLE].select(
            "icustay_id", *INFECTION_SOURCES
        )
        return assemble_features(
            sepsis_stays, [po2_stats, infection_sources], "icustay_id"
        ).select(*COHORT_COLUMNS)

    return {
        "sepsis_gases": lambda: cohort_gases(upstream["arterial_gases"], sepsis_stays),
        "sepsis_cohort": build_sepsis_cohort,
        "infection_source_template": lambda: reviews.build_infection_source_template(
            features
        ),
        "attrition_funnel": lambda: rules.attrition_funnel(
            assemble_features(features, [excluded_stays], "icustay_id")
        ),
    }


def cohort_gases(stay_gases: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the blood gases for a cohort's stays, with each stay's ``flag_shock``."""
    split = plan_split(stay_gases, ["icustay_id"], "charttime")
    flags = cohort.select("icustay_id", "flag_shock")

    def join_shock_flag(df: DataFrame, split_plan: Split) -> DataFrame:
        return spread_join(df, flags, split_plan).select(
            *stay_gases.columns, "flag_shock"
        )

    return (
        join_shock_flag(stay_gases, split)
        if will_be_broadcast(flags)
        else transform_with_split(stay_gases, split, join_shock_flag)
    )


def save_exclusion_list(
    commit: Commit, patients: DataFrame, exclusion_file: str | None = None
) -> DataFrame:
    """Write the excluded patient IDs as a text list for clinician review, then read it back.

    If provided, the manually maintained ``exclusion_file`` replaces ``patients``.
    """
    if exclusion_file:
        patients = read_id_list(
            patients.sparkSession, exclusion_file, "subject_id"
        ).distinct()
    write_id_list(patients, "subject_id", commit.folder(EXCLUSION_LIST))
    return read_id_list(
        patients.sparkSession, commit.folder(EXCLUSION_LIST), "subject_id"
    )


def export_cohort(commit: Commit, name: str, cohort: DataFrame) -> None:
    """Write a cohort as CSV for statistics packages and the exposure job."""
    write_csv(cohort.select(*COHORT_COLUMNS), commit.folder(name), escape_na=True)


def read_exported_cohort(store: Store, name: str) -> DataFrame:
    """Read a cohort CSV export using ``COHORT_SCHEMA``."""
    return read_csv(store.spark, store.location(name), COHORT_SCHEMA, escape_na=True)


def with_kinds(cohort: DataFrame) -> DataFrame:
    """Mark the analysis columns as continuous or categorical and set the reference levels."""
    return declare_kinds(
        cohort, CONTINUOUS_COLUMNS, CATEGORICAL_COLUMNS, {"hypero2": exposure.GROUPS[0]}
    )


def save_analysis_cohort(
    store: Store, commit: Commit, arterial_gases: DataFrame, join_key: str
) -> None:
    """Add exposure to the exported shock cohort and write two typed tables: all stays, and comparison groups only.

    ``arterial_gases`` is keyed by ``join_key``, either the patient ID or the stay ID. Each table's
    categorical levels are written alongside it as ``<name>_levels``.
    """
    cohort = read_exported_cohort(store, SHOCK_EXPORT)
    exposure_df = assemble_features(
        cohort, [exposure.stay_exposure(cohort, arterial_gases, join_key)], "icustay_id"
    )
    exposure_df = pin(
        exposure.with_report_labels(exposure_df).select(*ANALYSIS_COLUMNS)
    )
    cohorts = {
        "exposure_cohort": exposure_df,
        "analysis_cohort": exposure_df.filter(exposure.IN_EXPOSURE_GROUP),
    }
    typed_cohorts = run_concurrently(
        store.spark, {name: partial(with_kinds, df) for name, df in cohorts.items()}
    )
    level_builders = {
        f"{name}_levels": partial(category_levels, df)
        for name, df in typed_cohorts.items()
    }
    commit.replace_all(
        level_builders
        | {name: partial(typed_cohorts.get, name) for name in typed_cohorts}
    )
