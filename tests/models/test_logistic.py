import math

import numpy as np
import pandas as pd
import pytest

from tests import textbook
from wardlens.models import passes
from wardlens.models.design import Formula, design_matrix
from wardlens.models.effects import coefficient_table, effect_table
from wardlens.models.logistic import (
    fit_statistics,
    fitted_probability,
    logistic_regression,
)
from wardlens.models.screening import univariate_odds_ratios
from wardlens.operators.kinds import declare_kinds


@pytest.fixture(scope="module")
def trial(spark):
    cell_counts = {(1, 1): 30, (1, 0): 70, (0, 1): 20, (0, 0): 80}
    return spark.createDataFrame(
        [cell for cell, n in cell_counts.items() for _ in range(n)],
        "exposed INT, died INT",
    )


def test_single_binary_predictor_matches_contingency_table(spark, trial):
    fits = logistic_regression(
        trial, {"death": Formula("died", ["exposed"])}, profile=["exposed"]
    )
    intercept, slope = coefficient_table(spark, fits).collect()
    statistics = fit_statistics(spark, fits).first()

    assert (intercept.estimate, intercept.std_error) == pytest.approx(
        (-1.386294, 0.25), abs=1e-6
    )
    assert intercept.high == pytest.approx(
        math.exp(-1.386294 + 1.959964 * 0.25), abs=1e-6
    )
    assert (slope.estimate, slope.std_error, slope.p_value) == pytest.approx(
        (0.538997, 0.331842, 0.104321), abs=1e-6
    )
    assert (slope.low, slope.high) == pytest.approx((0.899768, 3.321816), abs=1e-6)
    assert (
        statistics.deviance,
        statistics.null_deviance,
        statistics.aic,
    ) == pytest.approx((222.253345, 224.934058, 226.253345))
    assert tuple(
        effect_table(coefficient_table(spark, fits), {"exposed": "Exposure"}).first()
    ) == ((1, 1, "Exposure", 1.71, "[0.9-3.32]", 0.104))


def test_fitted_probabilities_sum_to_event_count(trial):
    fit = logistic_regression(trial, {"death": Formula("died", ["exposed"])})["death"]
    assert trial.select(fitted_probability(fit.estimates).alias("p")).groupBy().sum(
        "p"
    ).first()[0] == pytest.approx(50)


def test_non_converging_models_do_not_affect_other_fits(trial):
    df = trial.selectExpr(
        "*",
        "7.1 AS constant",
        "2 * exposed AS twice",
        "died * exposed AS fatal",
        "DOUBLE(NULL) AS blank",
    )
    terms = {
        "fine": ["exposed"],
        "constant": ["constant"],
        "collinear": ["exposed", "twice"],
        "separated": ["died"],
        "partly separated": ["fatal"],
        "no rows": ["blank"],
    }
    fits = logistic_regression(
        df,
        {name: Formula("died", columns) for name, columns in terms.items()},
        profile=["exposed"],
    )
    assert [name for name, fit in fits.items() if fit.converged] == ["fine"]
    assert (fits["no rows"].n, fits["separated"].n, fits["separated"].n_events) == (
        0,
        200,
        50,
    )


def test_each_model_uses_its_own_complete_cases_across_partitions(spark, monkeypatch):
    rng = np.random.default_rng(1)
    data = pd.DataFrame(
        {
            "a": rng.normal(7.3, 0.05, 300),
            "b": rng.normal(0, 900, 300),
            "y": rng.integers(0, 2, 300),
        }
    )
    data.loc[::7, "a"] = np.nan
    monkeypatch.setattr(passes, "MAX_COLLECTED_SUMS", 2)

    fits = logistic_regression(
        spark.createDataFrame(data).repartition(7),
        {name: Formula("y", [name]) for name in "ab"},
    )

    for name, fit in fits.items():
        complete_cases = data.dropna(subset=name)
        estimates, std_errors, _ = textbook.fit_logistic(
            textbook.with_intercept(complete_cases[name]), complete_cases.y.to_numpy()
        )
        assert fit.n == len(complete_cases)
        assert [*fit.estimates.values(), *fit.std_errors.values()] == pytest.approx(
            [*estimates, *std_errors], rel=1e-6
        )


def test_design_matrix_dummy_encodes_against_reference_level(spark):
    df = spark.createDataFrame(
        [(1, "low", 3), (2, "mid", 4), (3, "top", 5), (4, None, 6), (5, "low", None)],
        "id INT, dose STRING, age INT",
    )
    design_df = design_matrix(
        declare_kinds(df, ["age"], ["dose"], {"dose": "mid"}),
        ["dose", "age"],
        keep=["id"],
    )
    assert design_df.columns == ["doselow", "dosetop", "age", "id"]
    assert sorted(map(tuple, design_df.collect())) == [
        (0, 0, 4, 2),
        (0, 1, 5, 3),
        (1, 0, 3, 1),
    ]


def test_screening_converges_for_keys_with_overlapping_outcomes(spark, either_path):
    rng = np.random.default_rng(2)
    samples_by_key = {
        "large": (rng.normal(size=300).round(1), rng.integers(0, 2, 300)),
        "outlier": ([1, 2, 3, 4, 5, 1e7], [0, 1, 0, 1, 1, 1]),
        "small": ([1, 2, 3], [0, 1, 0]),
        "touching": ([1, 2, 2, 3], [0, 0, 1, 1]),
        "one outcome": ([1, 2], [1, 1]),
        "one value": ([4, 4], [0, 1]),
    }
    rows = [
        (key, float(x), int(y))
        for key, columns in samples_by_key.items()
        for x, y in zip(*columns)
    ] + [("small", None, 1)]

    results = univariate_odds_ratios(
        spark.createDataFrame(rows, "key STRING, x DOUBLE, y INT"), "key", "x", "y"
    ).collect()

    assert {row.key for row in results if row.converged} == {
        "large",
        "outlier",
        "small",
    }
    for row in results:
        x, y = map(np.array, samples_by_key[row.key])
        estimates, std_errors, _ = textbook.fit_logistic(textbook.with_intercept(x), y)
        assert (row.n, row.n_events) == (len(y), y.sum())
        assert (row.estimate, row.std_error) == (
            pytest.approx((estimates[1], std_errors[1]), abs=1e-6)
            if row.converged
            else (None, None)
        )


def test_screening_handles_extreme_outliers(spark, either_path):
    rng = np.random.default_rng(7)
    x = rng.normal(size=400)
    y = (0.4 * x + rng.logistic(size=400) > 0).astype(int)
    rows = [
        (outlier, *row)
        for outlier in (1e9, 1e20)
        for row in [*zip(x.tolist(), y.tolist()), (outlier, 1)]
    ]
    result_df = univariate_odds_ratios(
        spark.createDataFrame(rows, "key DOUBLE, x DOUBLE, y INT"), "key", "x", "y"
    )
    estimates, std_errors, _ = textbook.fit_logistic(textbook.with_intercept(x), y)
    actual = [
        (row.converged, row.estimate, row.std_error) for row in result_df.collect()
    ]
    assert (
        actual
        == [(True, pytest.approx(estimates[1]), pytest.approx(std_errors[1]))] * 2
    )
