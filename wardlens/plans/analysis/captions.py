"""Captions, labels and row order for the manuscript tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from wardlens.plans.cohort.columns import LENGTHS_OF_STAY, NOREPINEPHRINE
from wardlens.plans.concepts.diagnoses import COMORBIDITY_GROUPS
from wardlens.plans.concepts.gas_history import FIRST_DAY_PO2, WORST_GASES
from wardlens.plans.concepts.labs import LAB_COLUMN_SPECS
from wardlens.sources.schemas import INFECTION_SOURCES

LABELS = {
    "n": "Stays",
    "admission_age": "Age, years",
    "gender": "Sex",
    "bmi_firstday": "Body mass index, kg/m2",
    "sapsii": "SAPS II",
    "sofa": "SOFA score",
    "first_careunit": "First care unit",
    "admission_type": "Type of admission",
    "comorbidity_cardio": "Heart disease",
    "comorbidity_vascular": "Vascular disease",
    "comorbidity_neuro": "Neurological disease",
    "comorbidity_pneumo": "Lung disease",
    "comorbidity_metabolic": "Metabolic disease",
    "comorbidity_renal": "Kidney failure",
    "comorbidity_liver": "Liver disease",
    "comorbidity_cancer": "Cancer",
    "source_pulm": "Infection of the lungs",
    "source_urogyn": "Infection of the urinary or genital tract",
    "source_neuro": "Infection of the nervous system",
    "source_dig": "Infection of the gut",
    "source_ost": "Infection of bones or joints",
    "source_ent": "Infection of ear, nose or throat",
    "source_card": "Infection of the heart",
    "source_skin": "Infection of the skin",
    "source_other": "Infection elsewhere or of unknown source",
    "hypero2": "Oxygen exposure",
    "twavg_po2": "PaO2, time-weighted mean, mmHg",
    "first_po2": "PaO2, first, mmHg",
    "avg_24_po2": "PaO2, mean, mmHg",
    "min_24_po2": "PaO2, lowest, mmHg",
    "max_24_po2": "PaO2, highest, mmHg",
    "lactate_max_firstday": "Lactate, highest, mmol/L",
    "pco2_max_firstday": "PaCO2, highest, mmHg",
    "ph_min_firstday": "pH, lowest",
    "albumin_min_firstday": "Albumin, lowest, g/dL",
    "bicarbonate_min_firstday": "Bicarbonate, lowest, mmol/L",
    "bilirubin_max_firstday": "Bilirubin, highest, mg/dL",
    "creatinine_max_firstday": "Creatinine, highest, mg/dL",
    "chloride_max_firstday": "Chloride, highest, mmol/L",
    "sodium_max_firstday": "Sodium, highest, mmol/L",
    "potassium_max_firstday": "Potassium, highest, mmol/L",
    "hematocrit_min_firstday": "Hematocrit, lowest, %",
    "hemoglobin_min_firstday": "Hemoglobin, lowest, g/dL",
    "platelet_min_firstday": "Platelets, lowest, 10^9/L",
    "ptt_min_firstday": "Partial thromboplastin time, lowest",
    "norepinephrine_max_dose": "Norepinephrine, highest rate, mcg/kg/min",
    "norepinephrine_duration": "Norepinephrine, hours",
    "death_icu": "Death in the ICU",
    "death_hosp": "Death in hospital",
    "death_thirtydays": "Death within 30 days",
    "los_icu": "Days in the ICU",
    "los_hospital": "Days in hospital",
    "noso_vap": "Pneumonia from the ventilator",
    "noso_urinary": "Infection from a urinary catheter",
    "noso_cvc_other": "Infection from a central line",
}

HEADINGS = {
    "all": "All",
    "normo": "Normoxia",
    "hyper": "Hyperoxia",
    "survived": "Survived",
    "deceased": "Deceased",
}


class TableOutline(NamedTuple):
    """A descriptive table's caption and variables, grouped by section. Untitled sections have no heading."""

    caption: str
    sections: Sequence[tuple[str | None, Sequence[str]]]


def _get_lab_columns(*tests: str) -> list[str]:
    column_by_test = {test: name for name, (test, _) in LAB_COLUMN_SPECS.items()}
    return [column_by_test[test] for test in tests]


_BASELINE = (
    (
        None,
        (
            "admission_age",
            "gender",
            "bmi_firstday",
            "sapsii",
            "sofa",
            "first_careunit",
            "admission_type",
        ),
    ),
    ("Comorbidities", tuple(COMORBIDITY_GROUPS)),
)
_ORGAN_TESTS = _get_lab_columns("bicarbonate", "albumin", "bilirubin", "creatinine")

OUTLINES: Mapping[str, TableOutline] = {
    "table_demographics": TableOutline(
        "Baseline demographics of all patients and of both oxygen groups", _BASELINE
    ),
    "table_infection_sources": TableOutline(
        "Infection sources", [(None, INFECTION_SOURCES)]
    ),
    "table_biology": TableOutline(
        "Biology results of the first 24 hours",
        [
            ("Arterial blood gases", ("twavg_po2", *FIRST_DAY_PO2, *WORST_GASES)),
            (
                "Chemistry",
                (*_ORGAN_TESTS, *_get_lab_columns("chloride", "sodium", "potassium")),
            ),
            (
                "Blood count and hemostasis",
                _get_lab_columns("hematocrit", "hemoglobin", "platelet", "ptt"),
            ),
        ],
    ),
    "table_survivors": TableOutline(
        "Baseline characteristics of the patients who survived the ICU and of those who died",
        [
            *_BASELINE,
            (
                "Biology",
                (
                    "twavg_po2",
                    "hypero2",
                    *WORST_GASES,
                    *_ORGAN_TESTS,
                    *_get_lab_columns("hemoglobin"),
                ),
            ),
            (
                "Infection sources",
                tuple(
                    dict.fromkeys(("source_pulm", "source_neuro", *INFECTION_SOURCES))
                ),
            ),
            (None, NOREPINEPHRINE),
        ],
    ),
    "table_outcomes": TableOutline(
        "Primary and secondary outcomes",
        [
            ("Primary outcome", ("death_icu",)),
            ("Mortality", ("death_hosp", "death_thirtydays")),
            ("Length of stay", LENGTHS_OF_STAY),
            ("Vasopressor", NOREPINEPHRINE),
            (
                "Hospital acquired infections",
                ("noso_vap", "noso_urinary", "noso_cvc_other"),
            ),
        ],
    ),
}
