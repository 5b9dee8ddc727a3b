"""Column definitions for the cohort tables."""

from wardlens.plans.concepts.bedside import BODY_SIZE_COLUMNS
from wardlens.plans.concepts.diagnoses import COMORBIDITY_GROUPS, HOSPITAL_INFECTIONS
from wardlens.plans.concepts.gas_history import FIRST_DAY_PO2, WORST_GASES
from wardlens.plans.concepts.labs import LAB_COLUMN_SPECS
from wardlens.plans.concepts.stays import DEATH_FLAGS
from wardlens.sources.schemas import INFECTION_SOURCES

IDS = ("subject_id", "icustay_id", "hadm_id")
SEVERITY_SCORES = ("sofa", "sapsii", "apsiii")
LENGTHS_OF_STAY = ("los_icu", "los_hospital")
NOREPINEPHRINE = ("norepinephrine_max_dose", "norepinephrine_duration")

_STAY_MEASURES = (
    *("admission_age", *BODY_SIZE_COLUMNS, *SEVERITY_SCORES, *LENGTHS_OF_STAY),
    *(
        "vent_first_duration",
        *NOREPINEPHRINE,
        "abg_count",
        *WORST_GASES,
        *LAB_COLUMN_SPECS,
    ),
)
_STAY_CATEGORIES = (
    *(
        "gender",
        "admission_type",
        "first_careunit",
        "first_wardid",
        "vaso_firstday",
        "rrt",
    ),
    *(*COMORBIDITY_GROUPS, *HOSPITAL_INFECTIONS, *DEATH_FLAGS, "flag_shock"),
)
_SCREENING = (
    "icustay_seq",
    "culture_time",
    "culture_positive",
    "death",
    "flag_infection",
    "flag_sepsis",
    "flag_include",
)

_STAY = (*IDS, "intime", "outtime", *_STAY_MEASURES, *_STAY_CATEGORIES)
FEATURE_COLUMNS = (*_STAY, *_SCREENING)
COHORT_COLUMNS = (*_STAY, *FIRST_DAY_PO2, *INFECTION_SOURCES)
ANALYSIS_COLUMNS = (*COHORT_COLUMNS, "twavg_po2", "hypero2")

CONTINUOUS_COLUMNS = (*_STAY_MEASURES, *FIRST_DAY_PO2, "twavg_po2")
CATEGORICAL_COLUMNS = (*_STAY_CATEGORIES, *INFECTION_SOURCES, "hypero2")

_TYPES = {
    **dict.fromkeys(CONTINUOUS_COLUMNS, "DOUBLE"),
    **dict.fromkeys((*CATEGORICAL_COLUMNS, *SEVERITY_SCORES), "INT"),
    **dict.fromkeys((*IDS, "abg_count"), "BIGINT"),
    **dict.fromkeys(("intime", "outtime"), "TIMESTAMP_NTZ"),
    **dict.fromkeys(("gender", "admission_type", "first_careunit"), "STRING"),
}
COHORT_SCHEMA = ", ".join(f"{name} {_TYPES[name]}" for name in COHORT_COLUMNS)

# Column subsets that the queries return from each wide stored table.
FEATURE_OVERVIEW = """
    subject_id hadm_id icustay_id first_careunit intime outtime los_icu los_hospital vent_first_duration
    culture_time vaso_firstday admission_age bmi_firstday icustay_seq abg_count lactate_max_firstday
    ph_min_firstday bicarbonate_min_firstday bilirubin_max_firstday creatinine_max_firstday comorbidity_liver
    comorbidity_cancer sofa sapsii noso_vap death_icu flag_infection flag_sepsis flag_shock flag_include
""".split()
COHORT_OVERVIEW = """
    subject_id icustay_id hadm_id first_po2 avg_24_po2 min_24_po2 max_24_po2 intime los_icu vent_first_duration
    vaso_firstday admission_age bmi_firstday abg_count lactate_max_firstday creatinine_max_firstday
    comorbidity_liver sofa noso_vap source_pulm source_urogyn source_neuro source_dig source_ost source_ent
    source_card source_skin source_other death_icu flag_shock
""".split()
ANALYSIS_OVERVIEW = """
    subject_id icustay_id hadm_id first_po2 first_careunit first_wardid admission_type intime outtime los_icu
    los_hospital admission_age gender bmi_firstday abg_count lactate_max_firstday ph_min_firstday
    bicarbonate_min_firstday bilirubin_max_firstday creatinine_max_firstday comorbidity_liver comorbidity_cancer
    sofa sapsii source_other death_thirtydays death_icu death_hosp twavg_po2 hypero2
""".split()
