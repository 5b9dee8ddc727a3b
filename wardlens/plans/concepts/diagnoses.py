"""Features and summaries derived from each admission's diagnosis codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns
from wardlens.functions.flags import any_of_flags
from wardlens.operators.features import code_flags
from wardlens.operators.joins import salted_join
from wardlens.operators.reshape import union_by_name
from wardlens.operators.skew import transform_with_skew_handling
from wardlens.plans.concepts.stays import join_stays

# Maps each of the study's comorbidity groups to its conditions in the ICD dictionary.
COMORBIDITY_GROUPS = {
    "comorbidity_cardio": (
        "congestive_heart_failure",
        "cardiac_arrhythmias",
        "valvular_disease",
    ),
    "comorbidity_vascular": (
        "pulmonary_circulation",
        "peripheral_vascular",
        "hypertension",
    ),
    "comorbidity_neuro": ("paralysis", "other_neurological"),
    "comorbidity_pneumo": ("chronic_pulmonary",),
    "comorbidity_metabolic": (
        "diabetes_complicated",
        "diabetes_uncomplicated",
        "hypothyroidism",
    ),
    "comorbidity_renal": ("renal_failure",),
    "comorbidity_liver": ("liver_disease",),
    "comorbidity_cancer": ("lymphoma", "metastatic_cancer", "solid_tumor"),
}
CONDITIONS = tuple(
    condition for members in COMORBIDITY_GROUPS.values() for condition in members
)

# For admissions with no diagnoses, these groups are null; the others are treated as absent.
NULLABLE_COMORBIDITIES = ("comorbidity_renal", "comorbidity_liver")

# ICD-9 codes for ventilator, urinary catheter and central line (bloodstream and other) infections.
HOSPITAL_INFECTIONS = {
    "noso_vap": ["99731"],
    "noso_urinary": ["99664"],
    "noso_cvc": ["99932"],
    "noso_cvc_other": ["99931"],
}


def comorbidity_flags(
    admissions: DataFrame, diagnoses: DataFrame, icd_lookup: DataFrame
) -> DataFrame:
    """Return one flag per condition for every admission. Flags are null if the admission has no diagnoses."""
    conditions = icd_lookup.filter("comorbidity IS NOT NULL").select(
        "icd9_code", "comorbidity"
    )
    flags = code_flags(
        "comorbidity", {condition: [condition] for condition in CONDITIONS}
    )
    admission_flags = (
        salted_join(diagnoses, conditions, ["icd9_code"], "left")
        .groupBy("hadm_id")
        .agg(*flags)
    )
    return admissions.select("hadm_id").join(admission_flags, "hadm_id", "left")


def join_to_stays(stays: DataFrame, admission_features: DataFrame) -> DataFrame:
    """Left join admission-level features to stays on ``hadm_id``."""
    return join_stays(
        stays.select("icustay_id", "hadm_id"), admission_features, "hadm_id", "left"
    ).drop("hadm_id")


def comorbidity_groups(flags: DataFrame) -> DataFrame:
    """Combine each admission's ``comorbidity_flags`` into the study's comorbidity groups."""
    nullable_groups = {
        group: COMORBIDITY_GROUPS[group][0] for group in NULLABLE_COMORBIDITIES
    }
    return flags.select(
        "hadm_id",
        *as_aliased_columns({**any_of_flags(COMORBIDITY_GROUPS), **nullable_groups})
    )


def hospital_infection_flags(diagnoses: DataFrame) -> DataFrame:
    """Return one flag per hospital-acquired infection for each admission that has diagnoses."""
    return diagnoses.groupBy("hadm_id").agg(
        *code_flags("icd9_code", HOSPITAL_INFECTIONS)
    )


def admission_codes(diagnoses: DataFrame) -> DataFrame:
    """Return the distinct ICD-9 codes for each admission."""
    return diagnoses.select("hadm_id", "icd9_code").dropna().distinct()


def with_titles(df: DataFrame, icd_lookup: DataFrame) -> DataFrame:
    """Add the ``short_title`` for each ``icd9_code``, keeping rows with unmatched codes."""
    return df.join(icd_lookup.select("icd9_code", "short_title"), "icd9_code", "left")


def diagnosis_categories(diagnoses: DataFrame, icd_lookup: DataFrame) -> DataFrame:
    """Roll up diagnosis, admission and patient counts by category (``depth`` 2), by chapter (1) and overall (0)."""
    levels = ["chapter", "category"]
    joined = salted_join(
        diagnoses, icd_lookup.select("icd9_code", *levels), ["icd9_code"], "left"
    )
    counts = {
        "n_rows": "coalesce(sum(n), 0)",
        "n_admissions": "count(DISTINCT hadm_id)",
        "n_patients": "count(DISTINCT subject_id)",
    }
    categorized = joined.fillna("unmapped", levels).select(
        *levels, "subject_id", "hadm_id"
    )
    admissions = transform_with_skew_handling(
        categorized,
        ["hadm_id"],
        "subject_id",
        lambda df, _: df.withColumn("n", F.lit(1)),
    )
    totals = []
    for depth in (2, 1, 0):
        # Pre-aggregate to one row per admission and group, reusing the result of the previous, finer level.
        admissions = admissions.groupBy(*levels[:depth], "subject_id", "hadm_id").agg(
            F.sum("n").alias("n")
        )
        totals.append(
            admissions.groupBy(*levels[:depth])
            .agg(*as_aliased_columns(counts))
            .withColumn("depth", F.lit(depth))
        )
    return union_by_name(totals).select("depth", *levels, *counts)
