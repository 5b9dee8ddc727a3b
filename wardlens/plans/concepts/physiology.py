"""Acute physiology scores based on SAPS II (Le Gall et al., 1993) and APS III (Knaus et al., 1991).

Scoring rules are read from the ``score_rules`` table. Each variable is assigned the maximum points across its
first-day values. Rules can reference the following inputs, which are never imputed:

- ``chart:<label>``: a bedside reading. The three Glasgow Coma Scale components are scored together per assessment;
- ``lab:<itemid>``: a lab value greater than zero, from any specimen, starting six hours before ICU admission;
- ``gas:<measure>``: a measure from one arterial blood gas, including ``fio2`` (the FiO2 in effect) and ``pao2fio2``;
- any of the ``STAY_ATTRIBUTES``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, sql_in
from wardlens.functions.numbers import is_finite
from wardlens.operators.joins import assemble_features
from wardlens.operators.reshape import union_by_name, to_long
from wardlens.operators.rules import score_rules
from wardlens.plans.concepts import bedside, diagnoses, gases, therapy
from wardlens.plans.concepts.stays import (
    join_first_day_results,
    fill_missing_stays,
    build_stay_profile,
)
from wardlens.sources.scratch import pin
from wardlens.sources.tables import Tables

SCORES = ("sapsii", "apsiii")
STAY_ATTRIBUTES = (
    *(
        "admission_age",
        "elective",
        "surgical",
        "aids",
        "lymphoma",
        "metastatic_cancer",
        "renal_failure",
    ),
    *("vent_firstday", "urine_total", "gcs_min"),
)
SAPS_LOG_ODDS_OF_DEATH = "-7.7631 + 0.0737 * sapsii + 0.9971 * ln(sapsii + 1)"


def physiology_points(tables: Tables) -> DataFrame:
    """Compute ``points`` per stay, ``score`` and ``variable``, omitting variables whose inputs are missing."""
    rules = tables["score_rules"]
    input_names = [
        name
        for (name,) in rules.select(F.explode("conditions.input"))
        .dropna()
        .distinct()
        .collect()
    ]
    return score_rules(
        _read_input_values(tables, input_names),
        rules,
        "icustay_id",
        ["score", "variable"],
    )


def physiology_scores(stays: DataFrame, points: DataFrame) -> DataFrame:
    """Compute total scores, scored variable counts and SAPS II predicted hospital mortality for every stay.

    Unmeasured variables are treated as normal, as both papers specify. A score with no measured variables is null.
    """
    totals = {
        score: f"INT(sum(IF(score = '{score}', points, NULL)))" for score in SCORES
    }
    counts = {
        f"{score}_variables": f"INT(count_if(score = '{score}'))" for score in SCORES
    }
    aggregated = points.groupBy("icustay_id").agg(*as_aliased_columns(totals | counts))
    scores = fill_missing_stays(stays, aggregated, dict.fromkeys(counts, 0))
    return scores.selectExpr(
        "*", f"1 / (1 + exp(-({SAPS_LOG_ODDS_OF_DEATH}))) AS sapsii_mortality"
    )


def _read_input_values(tables: Tables, input_names: Sequence[str]) -> DataFrame:
    """Return rule inputs in long format, reading only the labels, items and measures needed for ``input_names``."""
    labels, item_ids, measures = (
        [name.removeprefix(prefix) for name in input_names if name.startswith(prefix)]
        for prefix in ("chart:", "lab:", "gas:")
    )
    stays = tables["icustays"]
    lab_results = tables["labevents"].unionByName(tables["labevents_extra"])
    charts = bedside.Charts(
        stays, tables["chartevents"].unionByName(tables["chartevents_extra"])
    )
    charts = bedside.StoredCharts(
        stays, pin(charts.readings({*labels, *bedside.BEST_RESPONSES, "urine", "fio2"}))
    )
    assessments = pin(bedside.coma_assessments(charts))
    chart_values = charts.values(set(labels) - set(bedside.BEST_RESPONSES)).filter(
        bedside.ON_FIRST_DAY
    )
    item_filter = sql_in(
        "itemid", (int(item_id) for item_id in item_ids if item_id.isdecimal())
    )
    lab_values = join_first_day_results(
        stays,
        lab_results.filter(
            f"{item_filter} AND valuenum > 0 AND {is_finite('valuenum')}"
        ),
    )
    inputs_by_name_expr = {
        "'chart:' || label": chart_values,
        "'chart:' || variable": _unpivot_by_timestamp(assessments),
        "'lab:' || itemid": lab_values.withColumn("value", F.col("valuenum")),
        "'gas:' || variable": _unpivot_by_timestamp(
            _get_gas_values(charts, tables["labevents"], measures)
        ),
        "variable": to_long(
            _get_stay_attributes(tables, charts, assessments),
            ["icustay_id"],
            STAY_ATTRIBUTES,
        ),
    }
    return union_by_name(
        df.selectExpr(
            "icustay_id",
            f"{name_expr} AS input",
            "value",
            *{"moment"}.intersection(df.columns),
        )
        for name_expr, df in inputs_by_name_expr.items()
    )


def _unpivot_by_timestamp(df: DataFrame) -> DataFrame:
    renamed = df.withColumnRenamed("charttime", "moment")
    return to_long(
        renamed, ["icustay_id", "moment"], renamed.drop("icustay_id", "moment").columns
    )


def _get_gas_values(
    charts: bedside.Charts, labevents: DataFrame, measures: Sequence[str]
) -> DataFrame:
    panel_measures = [
        name for name in gases.MEASURES if name in {*measures, "po2"} - {"fio2"}
    ]
    arterial = pin(gases.patient_gases(labevents, [*panel_measures, "fio2"]))
    join_keys = ["icustay_id", "charttime"]
    oxygenation = bedside.first_day_oxygenation(charts, arterial).select(
        *join_keys, "fio2", "pao2fio2"
    )
    return (
        join_first_day_results(charts.stays, arterial)
        .select(*join_keys, *panel_measures)
        .join(oxygenation, join_keys, "left")
    )


def _get_stay_attributes(
    tables: Tables, charts: bedside.Charts, assessments: DataFrame
) -> DataFrame:
    stays = charts.stays
    admissions = tables["admissions"]
    comorbidities = diagnoses.comorbidity_flags(
        admissions, tables["diagnoses_icd"], tables["d_icd_diagnoses"]
    )
    features = [
        diagnoses.join_to_stays(stays, comorbidities),
        diagnoses.join_to_stays(stays, tables["admission_flags"]),
        therapy.organ_support(stays, tables["therapyevents"]),
        bedside.first_day_vitals(charts),
        bedside.first_day_coma_score(assessments),
    ]
    attributes = assemble_features(
        build_stay_profile(stays, admissions, tables["patients"]),
        features,
        "icustay_id",
    )
    return attributes.fillna(therapy.NO_SUPPORT).withColumn(
        "elective", F.expr("INT(admission_type = 'ELECTIVE')")
    )
