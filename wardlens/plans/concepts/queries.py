"""Queries that derive clinical concepts from a directory of source tables.

Queries that accept ``out_dir`` write their result there. It defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.categories import Bands
from wardlens.plans.concepts import (
    bedside,
    diagnoses,
    gas_history,
    gases,
    infection,
    labs,
    notes,
    organ_failure,
    physiology,
    therapy,
    timeline,
)
from wardlens.plans.concepts.stays import (
    DEATH_FLAGS,
    DETAIL_COLUMNS,
    fill_missing_stays,
    build_stay_profile,
)
from wardlens.sources.scratch import pin
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables, read_tables


def _read_charts(spark: SparkSession, data_dir: str) -> bedside.Charts:
    return bedside.Charts(*read_tables(spark, data_dir, "icustays", "chartevents"))


def stay_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's admission age, sequence number within the admission, and ICU and hospital lengths of stay."""
    profile = build_stay_profile(
        *read_tables(spark, data_dir, "icustays", "admissions", "patients")
    )
    return profile.select("icustay_id", "subject_id", "hadm_id", *DETAIL_COLUMNS)


def mortality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stay's patient died in the ICU, in hospital, and within 30 days of admission."""
    profile = build_stay_profile(
        *read_tables(spark, data_dir, "icustays", "admissions", "patients")
    )
    return profile.select("icustay_id", "death", *DEATH_FLAGS)


def arterial_gases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a wide table with one row for each pair of arterial blood gas and stay of the same patient."""
    stays, labevents = read_tables(spark, data_dir, "icustays", "labevents")
    return Store(spark, out_dir).replace(
        "arterial_gases", gases.arterial_gases(stays, labevents)
    )


def first_day_gases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's arterial blood gas count and its worst lactate, PCO2 and pH in the first-day lab window."""
    stays, labevents = read_tables(spark, data_dir, "icustays", "labevents")
    arterial = pin(
        gases.patient_gases(labevents, list(gas_history.WORST_VALUE_AGGREGATES))
    )
    return fill_missing_stays(stays, gas_history.first_day_gases(stays, arterial))


def first_day_gas_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's blood gas panels in the first-day lab window, including venous and unlabelled specimens."""
    return gases.first_day_panels(
        *read_tables(spark, data_dir, "icustays", "labevents")
    )


def within_stay_po2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PO2 per stay, using only the blood gases drawn during that stay."""
    stays, labevents = read_tables(spark, data_dir, "icustays", "labevents")
    arterial = pin(gases.patient_gases(labevents, ["po2"]))
    return fill_missing_stays(
        stays, gas_history.within_stay_po2(stays, arterial), {"abg_count": 0}
    )


def first_day_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's extreme chemistry and blood count values in the first-day lab window."""
    stays, labevents = read_tables(spark, data_dir, "icustays", "labevents")
    return fill_missing_stays(stays, labs.first_day_labs(stays, labevents))


def lab_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab result with its time and value deltas from the previous result."""
    return labs.compute_lab_deltas(*read_tables(spark, data_dir, "labevents"))


def first_day_body_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return height, weight and body mass index at ICU admission for each stay."""
    charts = _read_charts(spark, data_dir)
    return fill_missing_stays(charts.stays, bedside.first_day_body_size(charts))


def first_day_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-day vital signs and urine output per stay."""
    charts = _read_charts(spark, data_dir)
    return fill_missing_stays(charts.stays, bedside.first_day_vitals(charts))


def time_weighted_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted means of first-day vital signs and FiO2 per stay."""
    return bedside.time_weighted_vitals(_read_charts(spark, data_dir))


def first_day_coma_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum first-day Glasgow Coma Scale (GCS) score per stay."""
    charts = _read_charts(spark, data_dir)
    min_gcs = bedside.first_day_coma_score(bedside.coma_assessments(charts))
    return fill_missing_stays(charts.stays, min_gcs, {"n_assessments": 0})


def first_day_oxygenation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first-day arterial blood gas with the FiO2 in effect and the PaO2/FiO2 ratio."""
    arterial = gases.patient_gases(
        *read_tables(spark, data_dir, "labevents"), ["po2", "fio2"]
    )
    return bedside.first_day_oxygenation(_read_charts(spark, data_dir), pin(arterial))


def weight_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's weights with their validity intervals."""
    return bedside.weight_intervals(_read_charts(spark, data_dir))


def therapy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge therapy records into numbered episodes."""
    return therapy.therapy_episodes(*read_tables(spark, data_dir, "therapyevents"))


def vasopressor_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of continuous vasopressor use, regardless of drug."""
    return therapy.vasopressor_episodes(*read_tables(spark, data_dir, "therapyevents"))


def organ_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ventilation, vasopressor and dialysis use per stay."""
    stays, therapyevents = read_tables(spark, data_dir, "icustays", "therapyevents")
    return fill_missing_stays(
        stays, therapy.organ_support(stays, therapyevents), therapy.NO_SUPPORT
    )


def norepinephrine_dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constant-rate norepinephrine intervals and the amount administered in each."""
    (records,) = read_tables(spark, data_dir, "therapyevents")
    return therapy.norepinephrine_dose_intervals(
        records, therapy.plan_split_by_stay(records)
    )


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 comorbidity flags for each admission."""
    return diagnoses.comorbidity_flags(
        *read_tables(spark, data_dir, "admissions", "diagnoses_icd", "d_icd_diagnoses")
    )


def comorbidity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each stay's comorbidities into the study's eight groups."""
    (stays,) = read_tables(spark, data_dir, "icustays")
    return diagnoses.join_to_stays(
        stays, diagnoses.comorbidity_groups(comorbidity_flags(spark, data_dir))
    )


def hospital_infection_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag four hospital-acquired infections for each stay's admission."""
    stays, codes = read_tables(spark, data_dir, "icustays", "diagnoses_icd")
    return diagnoses.join_to_stays(stays, diagnoses.hospital_infection_flags(codes))


def diagnosis_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses, admissions and patients per clinical category and chapter."""
    return diagnoses.diagnosis_categories(
        *read_tables(spark, data_dir, "diagnoses_icd", "d_icd_diagnoses")
    )


def suspected_infection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a suspected infection flag for every stay, based on a culture and the first drug order."""
    stays, cultures, prescriptions = read_tables(
        spark, data_dir, "icustays", "microbiologyevents", "prescriptions"
    )
    evidence = infection.suspected_infection(stays, cultures, prescriptions)
    return Store(spark, out_dir).replace(
        "suspected_infection",
        fill_missing_stays(stays, evidence, infection.NO_INFECTION),
    )


def antibiotic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's antibiotic orders, matched by drug name in free text."""
    return infection.antibiotic_orders(
        *read_tables(spark, data_dir, "icustays", "prescriptions")
    )


def antibiotic_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two suspected infection flags per stay: one based on any drug and one on antibiotics only."""
    stays, cultures, prescriptions = read_tables(
        spark, data_dir, "icustays", "microbiologyevents", "prescriptions"
    )
    evidence = fill_missing_stays(
        stays,
        infection.suspected_infection(stays, cultures, prescriptions),
        infection.NO_INFECTION,
    )
    return infection.with_antibiotic_infection(evidence, prescriptions).select(
        "icustay_id",
        "culture_time",
        "atb_time",
        "hours_to_antibiotic",
        "infection",
        "infection_antibiotic",
    )


def echo_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed header fields from echocardiogram reports."""
    return notes.echo_report_fields(*read_tables(spark, data_dir, "noteevents"))


def organ_failure_points(
    spark: SparkSession,
    data_dir: str,
    points: Mapping[str, Mapping[str, Bands]] = organ_failure.ORGAN_POINTS,
) -> DataFrame:
    """Score first-day organ failure for each stay using the scoring tables in ``points``."""
    stays, labevents, therapyevents = read_tables(
        spark, data_dir, "icustays", "labevents", "therapyevents"
    )
    charts = _read_charts(spark, data_dir)
    return organ_failure.compute_organ_failure_points(
        stays,
        oxygenation=first_day_oxygenation(spark, data_dir),
        labs=labs.first_day_labs(stays, labevents),
        vitals=bedside.first_day_vitals(charts),
        coma=bedside.first_day_coma_score(bedside.coma_assessments(charts)),
        support=therapy.organ_support(stays, therapyevents),
        points=points,
    )


def physiology_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SAPS II and APS III points per stay and measured variable."""
    return physiology.physiology_points(Tables.from_folder(spark, data_dir))


def physiology_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute SAPS II and APS III per stay from first-day measurements, using the scoring rules in ``data_dir``."""
    return physiology.physiology_scores(
        *read_tables(spark, data_dir, "icustays"), physiology_points(spark, data_dir)
    )


def hourly_stay_timeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per stay and hour with the latest oxygen values and vital signs, and time on organ support."""
    labevents, therapyevents = read_tables(
        spark, data_dir, "labevents", "therapyevents"
    )
    arterial = pin(gases.patient_gases(labevents, ["po2"]))
    hourly_timeline = timeline.hourly_timeline(
        _read_charts(spark, data_dir), arterial, therapyevents
    )
    return Store(spark, out_dir).replace("hourly_stay_timeline", hourly_timeline)
