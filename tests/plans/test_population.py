"""Tests for population-level queries that have no plain SQL equivalent."""

import numpy as np
import pandas as pd
import pytest

from tests import textbook
from tests.support import assert_same_rows, get_data_dir, expected
from wardlens.plans.population import prediction, queries
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables


@pytest.fixture(params=["typical", "awkward"])
def folder(request):
    return (
        get_data_dir("sf0.1")
        if request.param == "typical"
        else request.getfixturevalue("awkward_folder")
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def test_lab_mortality_screen(spark, folder):
    labs_by_item = dict(
        list(expected("first_values", folder).to_pandas().groupby("itemid"))
    )
    rows = queries.lab_mortality_screen(spark, folder).collect()
    assert sorted(row.itemid for row in rows) == sorted(labs_by_item)
    for row in rows:
        value = labs_by_item[row.itemid].valuenum
        died = labs_by_item[row.itemid].death_icu
        overlap = (
            value[died == 1].max() > value[died == 0].min()
            and value[died == 0].max() > value[died == 1].min()
        )
        assert (row.n, row.n_events, row.converged) == (len(died), died.sum(), overlap)
        if overlap:
            (_, slope), (_, se), _ = textbook.fit_logistic(
                textbook.with_intercept(value), died.to_numpy()
            )
            assert row[3:6] == pytest.approx(
                (slope, se, textbook.two_sided_p(slope / se)), rel=1e-5, abs=1e-10
            )
        else:
            assert row[3:6] == (None, None, None)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    labs = pd.read_parquet(
        f"{folder}/labevents.parquet", columns=["itemid", "valuenum"]
    )
    values_by_item = {
        item: np.sort(values)
        for item, values in labs[np.isfinite(labs.valuenum)].groupby("itemid").valuenum
    }
    rows = queries.lab_quantiles_approx(spark, folder).collect()
    assert {row.itemid: row.n for row in rows} == {
        item: len(values) for item, values in values_by_item.items()
    }
    for row in rows:
        for p, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[2:]):
            ranks = np.flatnonzero(values_by_item[row.itemid] == value) + 1
            assert np.abs(ranks - p * row.n).min() <= 0.001 * row.n + 1


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    diagnoses_by_code = pd.read_parquet(f"{folder}/diagnoses_icd.parquet").groupby(
        "icd9_code"
    )
    estimates = (
        queries.patients_per_code_approx(spark, folder)
        .toPandas()
        .set_index("icd9_code")
        .sort_index()
    )
    assert estimates.n_rows.to_dict() == diagnoses_by_code.size().to_dict()
    for column, exact_counts in (
        ("approx_patients", diagnoses_by_code.subject_id.nunique()),
        ("approx_admissions", diagnoses_by_code.hadm_id.nunique()),
    ):
        error = (estimates[column] - exact_counts).abs()
        assert (error <= 0.05 * exact_counts + 1).mean() >= 0.95 and (
            error <= 0.15 * exact_counts + 2
        ).all()


def test_prediction_outperforms_sofa_on_holdout_stays(spark):
    folder = get_data_dir("sf0.1")
    stays = (
        pd.read_parquet(f"{folder}/icustays.parquet")
        .set_index("icustay_id")
        .query("intime >= '2212-01-01'")
    )
    scored = (
        queries.icu_mortality_prediction(spark, folder)
        .toPandas()
        .set_index("icustay_id")
    )

    assert sorted(scored.index) == sorted(stays.index)
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(scored.death_icu.mean(), abs=0.02)
    sofa_auc = area_under_curve(stays.sofa.fillna(0)[scored.index], scored.death_icu)
    assert area_under_curve(scored.probability, scored.death_icu) > max(0.6, sofa_auc)


def test_saved_model_is_fit_on_training_split_only(spark, awkward_folder, tmp_path):
    scored_df = queries.icu_mortality_prediction(spark, awkward_folder, tmp_path)
    features_df = prediction.build_prediction_features(
        Tables.from_folder(spark, awkward_folder)
    ).checkpoint()
    saved_model = Store(spark, tmp_path).read("icu_mortality_model")
    assert_same_rows(
        saved_model, prediction.train(features_df.where("year(intime) < 2212"))
    )
    assert_same_rows(
        scored_df,
        prediction.score(features_df.where("year(intime) >= 2212"), saved_model),
    )


@pytest.mark.parametrize(
    "training",
    [
        [],
        [(1, 0, 4.0, None)],
        [(1, 0, None, None), (2, 1, None, None)],
        [(1, 0, 1e308, 1.0), (2, 1, 2.0, 2.0)],
    ],
)
def test_prediction_scores_all_rows_with_degenerate_training_data(spark, training):
    schema = "icustay_id LONG, death_icu INT, a DOUBLE, b DOUBLE"
    model = prediction.train(spark.createDataFrame(training, schema), ["a", "b"])
    holdout_df = spark.createDataFrame(
        [(8, 0, None, None), (9, 1, float("inf"), 1e300)], schema
    )
    assert all(
        0 < row.probability < 1 for row in prediction.score(holdout_df, model).collect()
    )
