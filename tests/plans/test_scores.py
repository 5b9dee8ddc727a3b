"""Severity score tests on two synthetic stays, with expected values hand-calculated from the scoring tables."""

import math

import pandas as pd
import pytest

from tests.support import get_data_dir, hour, collect_sorted_rows, write_sources
from wardlens.functions.categories import Bands
from wardlens.plans.concepts import queries
from wardlens.plans.concepts.gases import GAS_ITEMS
from wardlens.plans.concepts.labs import LAB_ITEMS

# Synthetic scoring rules: (score, variable, points, input ranges).
RULES = [
    ("sapsii", "heart_rate", 11, [("chart:heart_rate", None, 40)]),
    ("sapsii", "heart_rate", 4, [("chart:heart_rate", 120, None)]),
    ("sapsii", "systolic_bp", 13, [("chart:systolic_bp", None, 70)]),
    ("sapsii", "systolic_bp", 5, [("chart:systolic_bp", 70, 100)]),
    ("sapsii", "oxygenation", 11, [("vent_firstday", 1, 2), ("gas:pao2fio2", 75, 76)]),
    ("sapsii", "admission", 8, [("surgical", 1, 2), ("elective", 0, 1)]),
    ("sapsii", "admission", 6, [("surgical", 0, 1)]),
    ("sapsii", "chronic_disease", 9, [("metastatic_cancer", 1, 2)]),
    ("sapsii", "chronic_disease", 17, [("aids", None, None)]),
    ("sapsii", "coma", 26, [("gcs_min", 5, 6), ("admission_age", 76, 77)]),
    ("apsiii", "glucose", 0, [("lab:50931", 60, 200)]),
    ("apsiii", "glucose", 5, [("lab:50809", 350, None)]),
    ("apsiii", "urea", 7, [("lab:51006", 20, 40)]),
    ("apsiii", "urea", 12, [("lab:51006", 80, None)]),
    (
        "apsiii",
        "creatinine",
        10,
        [("lab:50912", 1.5, None), ("urine_total", 300, 301), ("renal_failure", 0, 1)],
    ),
    ("apsiii", "acid_base", 3, [("gas:ph", None, 7.3), ("gas:pco2", None, 50)]),
    ("apsiii", "acid_base", 12, [("gas:ph", None, 7.3), ("gas:pco2", 50, None)]),
    (
        "apsiii",
        "coma",
        33,
        [
            ("chart:gcs_eye", None, 2),
            ("chart:gcs_motor", 3, 5),
            ("chart:gcs_verbal", None, 2),
        ],
    ),
    ("apsiii", "unusable", 1, None),
    ("apsiii", "unusable", 1, [(None, None, None), ("gcs_min", None, None)]),
    ("apsiii", "unusable", 1, [("lab:unknown", None, None)]),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write source tables for a critically ill patient (stay 1) and a patient with no clinical data (stay 2)."""
    chart_values = {
        "heart_rate": [35, 145],
        "mean_bp": [55, 90],
        "temperature": [39.5],
        "resp_rate": [10],
        "urine": [100, 200],
    }
    chart_values |= {"gcs_eye": [1], "gcs_verbal": [1], "gcs_motor": [3], "fio2": [80]}
    labs = {
        "sodium": [130, 146],
        "creatinine": [2.0],
        "bilirubin": [4.0],
        "bicarbonate": [14],
        "platelet": [50],
    }
    lab_events = [
        {"itemid": LAB_ITEMS[name], "valuenum": value}
        for name, values in labs.items()
        for value in values
    ]
    lab_events += [
        {"itemid": GAS_ITEMS[name], "valuenum": value}
        for name, value in {"po2": 60, "pco2": 40, "ph": 7.25}.items()
    ]
    lab_events += [{"itemid": GAS_ITEMS["specimen"], "value": "ART"}]
    second_gas_sample = {"specimen": None, "ph": 7.4, "pco2": 60, "glucose": 400}
    lab_events += [
        {
            "itemid": GAS_ITEMS[name],
            "value": "ART",
            "valuenum": value,
            "charttime": hour(5),
        }
        for name, value in second_gas_sample.items()
    ]
    ids = {"subject_id": 1, "hadm_id": 1, "icustay_id": 1}
    rows_by_table = {
        "patients": [{**ids, "dob": hour(-76 * 366 * 24)}],
        "admissions": [{**ids, "admittime": hour(0), "admission_type": "EMERGENCY"}],
        "icustays": [
            {**ids, "intime": hour(0), "outtime": hour(99), "first_careunit": "SICU"},
            {**dict.fromkeys(ids, 2), "intime": hour(0)},
        ],
        "labevents": [{**ids, "charttime": hour(2), **event} for event in lab_events],
        "chartevents": [
            {**ids, "label": label, "charttime": hour(offset), "valuenum": value}
            for label, values in chart_values.items()
            for offset, value in enumerate(values)
        ],
        "therapyevents": [
            {**ids, "therapy": "ventilation", "starttime": hour(0), "endtime": hour(9)}
        ],
        "diagnoses_icd": [{**ids, "icd9_code": "X1"}],
        "d_icd_diagnoses": [{"icd9_code": "X1", "comorbidity": "metastatic_cancer"}],
        "labevents_extra": [
            {**ids, "itemid": itemid, "charttime": hour(offset), "valuenum": value}
            for itemid, offset, value in (
                (50931, 0, 100),
                (51006, 24, 30),
                (51006, 25, 90),
            )
        ],
        "chartevents_extra": [
            {**ids, "label": "systolic_bp", "charttime": hour(1), "valuenum": 70}
        ],
        "admission_flags": [{**ids, "surgical": 1}],
        "score_rules": [
            dict(
                zip(
                    ("rule_id", "score", "variable", "points", "conditions"),
                    (rule_id, *rule),
                )
            )
            for rule_id, rule in enumerate(RULES)
        ],
    }
    return write_sources(tmp_path_factory.mktemp("scores"), rows_by_table)


def test_each_variable_gets_max_points_of_matching_rules(spark, folder):
    """Ranges are [low, high), and a low pH and high pCO2 from different blood gas samples are not combined."""
    aps = {"acid_base": 3, "coma": 33, "creatinine": 10, "glucose": 5, "urea": 7}
    saps = {
        "admission": 8,
        "chronic_disease": 9,
        "coma": 26,
        "heart_rate": 11,
        "oxygenation": 11,
        "systolic_bp": 5,
    }
    expected = [
        (1, score, *item)
        for score, points in (("apsiii", aps), ("sapsii", saps))
        for item in points.items()
    ]
    assert collect_sorted_rows(queries.physiology_points(spark, folder)) == expected


def test_scores_sum_points_and_are_null_without_inputs(spark, folder):
    expected_mortality = pytest.approx(
        1 / (1 + math.exp(7.7631 - 0.0737 * 70 - 0.9971 * math.log(71)))
    )
    scores_df = queries.physiology_scores(spark, folder)
    assert collect_sorted_rows(scores_df) == [
        (1, 70, 58, 6, 5, expected_mortality),
        (2, None, None, 0, 0, None),
    ]


def test_recomputed_scores_correlate_with_source_scores(spark):
    data_dir = get_data_dir("sf0.01")
    recomputed = (
        queries.physiology_scores(spark, data_dir).toPandas().set_index("icustay_id")
    )
    source = pd.read_parquet(f"{data_dir}/icustays.parquet").set_index("icustay_id")
    assert sorted(recomputed.index) == sorted(source.index)
    assert all(
        recomputed[score].corr(source[score]) > 0.3 for score in ("sapsii", "apsiii")
    )


def test_organ_failure_scoring_tables_are_configurable(spark, folder):
    assert collect_sorted_rows(queries.organ_failure_points(spark, folder)) == [
        (1, 4, 2, 2, 1, 4, 2, 15),
        (2, *[None] * 6, 0),
    ]
    urine_rules = {"renal": {"urine_total": Bands([200, 500], [4, 3, 0])}}
    assert collect_sorted_rows(
        queries.organ_failure_points(spark, folder, urine_rules)
    ) == [(1, 3, 3), (2, None, 0)]


def test_scoring_prepared_inputs_uses_one_shuffle(spark, folder, capsys):
    queries.physiology_points(spark, folder).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
