"""Schemas of the twelve source tables and the four additional tables used for severity scores."""

# Infection sites recorded in a chart review: pulmonary, urogenital, neurological, digestive,
# bone, ear-nose-throat, cardiac, skin, and other or unknown.
INFECTION_SOURCES = (
    "source_pulm",
    "source_urogyn",
    "source_neuro",
    "source_dig",
    "source_ost",
    "source_ent",
    "source_card",
    "source_skin",
    "source_other",
)

SCHEMAS = {
    "patients": "subject_id BIGINT, gender STRING, dob TIMESTAMP_NTZ, dod TIMESTAMP_NTZ, expire_flag INT",
    "admissions": (
        "hadm_id BIGINT, subject_id BIGINT, admittime TIMESTAMP_NTZ, dischtime TIMESTAMP_NTZ, admission_type STRING"
    ),
    "icustays": (
        "icustay_id BIGINT, subject_id BIGINT, hadm_id BIGINT, first_careunit STRING, first_wardid INT, "
        "intime TIMESTAMP_NTZ, outtime TIMESTAMP_NTZ, sofa INT, sapsii INT, apsiii INT"
    ),
    "labevents": (
        "row_id BIGINT, subject_id BIGINT, itemid INT, charttime TIMESTAMP_NTZ, value STRING, valuenum DOUBLE, "
        "storetime TIMESTAMP_NTZ"
    ),
    "chartevents": "icustay_id BIGINT, charttime TIMESTAMP_NTZ, label STRING, valuenum DOUBLE, struck_out INT",
    "therapyevents": "icustay_id BIGINT, therapy STRING, starttime TIMESTAMP_NTZ, endtime TIMESTAMP_NTZ, rate DOUBLE",
    "microbiologyevents": (
        "subject_id BIGINT, hadm_id BIGINT, chartdate TIMESTAMP_NTZ, charttime TIMESTAMP_NTZ, "
        "spec_type_desc STRING, org_name STRING"
    ),
    "prescriptions": (
        "hadm_id BIGINT, icustay_id BIGINT, startdate TIMESTAMP_NTZ, enddate TIMESTAMP_NTZ, drug STRING, "
        "drug_type STRING, route STRING"
    ),
    "diagnoses_icd": "subject_id BIGINT, hadm_id BIGINT, seq_num INT, icd9_code STRING",
    "d_icd_diagnoses": "icd9_code STRING, short_title STRING, chapter STRING, category STRING, comorbidity STRING",
    "noteevents": (
        "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, chartdate TIMESTAMP_NTZ, category STRING, text STRING"
    ),
    "chart_reviews": (
        "review_id BIGINT, subject_id BIGINT, icustay_id BIGINT, hadm_id BIGINT, reviewed_at TIMESTAMP_NTZ, "
        "not_sepsis INT, " + ", ".join(f"{source} INT" for source in INFECTION_SOURCES)
    ),
}

SCORE_SCHEMAS = {
    "labevents_extra": SCHEMAS["labevents"],
    "chartevents_extra": SCHEMAS["chartevents"],
    "admission_flags": "hadm_id BIGINT, surgical INT, aids INT",
    "score_rules": (
        "rule_id BIGINT, score STRING, variable STRING, points INT, "
        "conditions ARRAY<STRUCT<input: STRING, low: DOUBLE, high: DOUBLE>>"
    ),
}
ALL_SCHEMAS = SCHEMAS | SCORE_SCHEMAS
