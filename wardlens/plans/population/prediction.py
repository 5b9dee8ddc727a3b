"""ICU mortality model that is trained on earlier stays and scores later ones.

The model is a lightly regularised logistic regression. Each feature is clipped to its extreme training
quantiles, imputed with the training median where missing, and paired with a missing-value indicator, since
the fact that a test was not ordered is informative. All parameters are saved in one small model table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from wardlens.functions.expressions import as_columns, literal
from wardlens.functions.numbers import is_finite
from wardlens.models.design import Formula
from wardlens.models.effects import INTERCEPT
from wardlens.models.logistic import fitted_probability, logistic_regression
from wardlens.operators.joins import assemble_features
from wardlens.operators.quantiles import numeric_summary, value_counts
from wardlens.operators.reshape import to_long
from wardlens.plans.concepts import diagnoses, gas_history, gases, labs
from wardlens.plans.concepts.stays import build_stay_profile, normalize_masked_ages
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import pin
from wardlens.sources.tables import Tables

FEATURES = (
    "admission_age",
    "sofa",
    "sapsii",
    "comorbidity_liver",
    "comorbidity_cancer",
    "lactate_max_firstday",
    "ph_min_firstday",
    "bicarbonate_min_firstday",
    "bilirubin_max_firstday",
    "creatinine_max_firstday",
)
RANGE_QUANTILES = {"low": 0.002, "fill": 0.5, "high": 0.998}
RIDGE_PENALTY = 10.0

MODEL_SCHEMA = "input STRING, low DOUBLE, fill DOUBLE, high DOUBLE, coefficient DOUBLE, missing_coefficient DOUBLE"


class ModelFeature(NamedTuple):
    """A row of the saved model. The intercept has only a coefficient."""

    input: str
    low: float | None
    fill: float | None
    high: float | None
    coefficient: float = 0.0
    missing_coefficient: float = 0.0


def build_prediction_features(tables: Tables) -> DataFrame:
    """Return ``intime``, ``death_icu`` and the ``FEATURES`` columns for every stay."""
    stays = tables["icustays"]
    labevents = tables["labevents"]
    comorbidities = diagnoses.comorbidity_flags(
        tables["admissions"], tables["diagnoses_icd"], tables["d_icd_diagnoses"]
    )
    feature_dfs = [
        gas_history.first_day_gases(
            stays,
            pin(
                gases.patient_gases(labevents, list(gas_history.WORST_VALUE_AGGREGATES))
            ),
        ),
        labs.first_day_labs(
            stays,
            labevents,
            [
                labs.LAB_COLUMN_SPECS[name]
                for name in FEATURES
                if name in labs.LAB_COLUMN_SPECS
            ],
        ),
        diagnoses.join_to_stays(stays, diagnoses.comorbidity_groups(comorbidities)),
    ]
    profile = normalize_masked_ages(
        build_stay_profile(stays, tables["admissions"], tables["patients"])
    )
    return assemble_features(profile, feature_dfs, "icustay_id").select(
        "icustay_id", "intime", "death_icu", *FEATURES
    )


def train(stays: DataFrame, feature_names: Sequence[str] = FEATURES) -> DataFrame:
    """Fit the model on the given stays and return the model table. With no stays, every coefficient is 0."""
    finite_values = to_long(stays, [], feature_names).filter(is_finite("value"))
    quantiles = numeric_summary(
        value_counts(finite_values), ["variable"], RANGE_QUANTILES
    )
    features = sorted(
        ModelFeature(*row)
        for row in quantiles.select("variable", *RANGE_QUANTILES).collect()
    )
    terms = _build_model_terms(features)
    fits = logistic_regression(
        stays.withColumns(terms),
        {"death": Formula("death_icu", list(terms))},
        ridge=RIDGE_PENALTY,
    )
    estimates = fits["death"].estimates
    rows = [
        feature._replace(
            coefficient=estimates[feature.input],
            missing_coefficient=estimates[f"{feature.input}_missing"],
        )
        for feature in features
    ]
    intercept = ModelFeature(INTERCEPT, None, None, None, estimates.get(INTERCEPT, 0.0))
    return create_literal_df(stays.sparkSession, [intercept, *rows], MODEL_SCHEMA)


def score(stays: DataFrame, model: DataFrame) -> DataFrame:
    """Return each stay's observed ``death_icu`` and the ``probability`` predicted from a model table."""
    rows = sorted(ModelFeature(*row) for row in model.collect())
    features = [row for row in rows if row.input != INTERCEPT]
    estimates = {row.input: row.coefficient for row in rows} | {
        f"{feature.input}_missing": feature.missing_coefficient for feature in features
    }
    return stays.withColumns(_build_model_terms(features)).select(
        "icustay_id", "death_icu", fitted_probability(estimates).alias("probability")
    )


def _build_model_terms(features: Sequence[ModelFeature]) -> dict[str, Column]:
    terms = {}
    for feature in features:
        is_present = is_finite(feature.input)
        imputed = f"IF({is_present}, {feature.input}, {literal(feature.fill)})"
        terms[feature.input] = (
            f"least(greatest({imputed}, {literal(feature.low)}), {literal(feature.high)})"
        )
        terms[f"{feature.input}_missing"] = f"IF({is_present}, 0, 1)"
    return as_columns(terms)
