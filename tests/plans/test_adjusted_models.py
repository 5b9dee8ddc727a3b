"""Compare the model queries with reference fits on model inputs derived in plain SQL."""

import numpy as np
import pytest

from tests import textbook
from tests.models.test_counts import assert_maximises_truncated_likelihood
from tests.models.test_cox import assert_matches_efron
from tests.support import get_data_dir, expected, run_queries
from wardlens.plans.analysis.adjusted import TERMS

MODEL_QUERIES = """
    mortality_models mortality_model_fit mortality_effect_table fitted_icu_risk risk_exposure_curve
    cutoff_sweep_adjusted crude_odds_ratios crude_effect_table stay_length_models stay_length_model_fit
    cox_model cox_model_tests cox_effect_table propensity_balance proportional_hazards_check
""".split()


@pytest.fixture(scope="module", params=["typical", "awkward"])
def folder(request):
    return (
        get_data_dir("sf0.01")
        if request.param == "typical"
        else request.getfixturevalue("awkward_folder")
    )


@pytest.fixture(scope="module")
def result(spark, folder):
    futures = run_queries(spark, folder, MODEL_QUERIES)
    return lambda name: spark.createDataFrame(futures[name].result())


@pytest.fixture(scope="module")
def design(folder):
    return expected("model_design_matrix", folder).to_pandas().set_index("icustay_id")


@pytest.fixture(scope="module")
def x(design):
    return textbook.with_intercept(design[list(TERMS)])


@pytest.fixture(scope="module")
def icu_risk(design, x):
    return 1 / (
        1 + np.exp(-x @ textbook.fit_logistic(x, design.death_icu.to_numpy())[0])
    )


def assert_profiled_effect(row, x, y, term_idx):
    estimates, std_errors, _ = textbook.fit_logistic(x, y)
    assert np.log([row.ratio, row.low, row.high]) == pytest.approx(
        [estimates[term_idx], *textbook.profile_limits(x, y, term_idx)], abs=1e-6
    )
    assert row.p_value == pytest.approx(
        textbook.two_sided_p(estimates[term_idx] / std_errors[term_idx]), rel=1e-5
    )


def test_mortality_models(result, design, x):
    rows = result("mortality_models").collect()
    assert len(rows) == 33
    for row in rows:
        assert_profiled_effect(
            row,
            x,
            design[row.outcome].to_numpy(),
            ("intercept", *TERMS).index(row.term),
        )


def test_mortality_model_fit(result, folder, design, x):
    for row in result("mortality_model_fit").collect():
        y, n = design[row.outcome].to_numpy(), len(design)
        loglik = textbook.fit_logistic(x, y)[2]
        null_loglik = textbook.fit_logistic(x[:, :1], y)[2]
        n_dropped = expected("analysis_cohort", folder).num_rows - n
        assert row[1:-1] == pytest.approx(
            (
                n,
                y.sum(),
                n_dropped,
                -2 * null_loglik,
                n - 1,
                -2 * loglik,
                n - 11,
                loglik,
                22 - 2 * loglik,
            )
        )


def test_mortality_effect_table(result, design, x):
    rows = sorted(result("mortality_effect_table").collect())
    labels = [
        "Hyperoxemia",
        "SOFA score",
        "Hepatic comorbidity",
        "Cancer",
        "Serum lactate",
        "pH",
        "Bicarbonate",
    ]
    labels += ["Bilirubin", "Creatinine", "Other/unknown infection source"]
    assert [row[:3] for row in rows] == [
        (position, 11 - position, label) for position, label in enumerate(labels, 1)
    ]
    estimates, std_errors, _ = textbook.fit_logistic(x, design.death_icu.to_numpy())
    for row, estimate, se in zip(rows, estimates[1:], std_errors[1:]):
        assert (row.ratio, row.p_value) == (
            np.exp(estimate).round(2),
            round(textbook.two_sided_p(estimate / se), 3),
        )
        limits = np.exp(
            textbook.profile_limits(x, design.death_icu.to_numpy(), row.position)
        )
        assert row.ci_95 == "[{}-{}]".format(
            *(np.format_float_positional(limit.round(2), trim="-") for limit in limits)
        )


def test_fitted_icu_risk(result, design, icu_risk):
    risks_df = result("fitted_icu_risk").select("icustay_id", "probability")
    assert dict(risks_df.collect()) == pytest.approx(dict(zip(design.index, icu_risk)))


def test_risk_exposure_curve(result, design, icu_risk):
    po2 = design.twavg_po2.to_numpy()
    curve = sorted(result("risk_exposure_curve").collect())
    assert [row.smoothed for row in curve] == pytest.approx(
        [
            textbook.loess_at(po2, icu_risk, grid_point)
            for grid_point in np.linspace(po2.min(), po2.max(), 80)
        ]
    )
    assert all(row.low < row.smoothed < row.high for row in curve)


def test_cutoff_sweep_adjusted(result, design, x):
    rows = result("cutoff_sweep_adjusted").collect()
    assert sorted(row.cutoff for row in rows) == [100, 200, 300]
    for row in rows:
        x_cutoff = np.column_stack([x[:, 0], design.twavg_po2 > row.cutoff, x[:, 2:]])
        assert (row.n, row.n_exposed) == (len(design), x_cutoff[:, 1].sum())
        assert_profiled_effect(row, x_cutoff, design.death_icu.to_numpy(), 1)


def test_crude_odds_ratios(result, folder):
    cohort = expected("analysis_cohort", folder).to_pandas()
    rows = result("crude_odds_ratios").collect()
    assert [row.ratio for row in sorted(result("crude_effect_table").collect())] == [
        round(r.ratio, 2) for r in rows
    ]
    assert len(rows) == 5
    for row in rows:
        non_null = cohort.dropna(subset=row.outcome)
        x = textbook.with_intercept(non_null[row.outcome])
        exposed = (non_null.hypero2 == "hyper").to_numpy(float)
        assert row.n == len(non_null)
        if row.outcome.startswith("los"):
            assert_profiled_effect(row, x, exposed, 1)
        else:
            (_, estimate), (_, se), _ = textbook.fit_logistic(x, exposed)
            assert np.log([row.low, row.ratio, row.high]) == pytest.approx(
                estimate + 1.959964 * se * np.array([-1, 0, 1])
            )


def test_stay_length_models(result, design, x):
    table = result("stay_length_models").toPandas().set_index(["outcome", "term"])
    for summary in result("stay_length_model_fit").collect():
        fit, mask = (
            table.loc[summary.outcome].loc[["intercept", *TERMS, "log_size"]],
            design[summary.outcome] >= 1,
        )
        days, estimates = (
            np.floor(design[summary.outcome][mask]),
            fit.estimate.to_numpy(),
        )
        assert set(fit.n) == {summary.n} == {mask.sum()}
        assert_maximises_truncated_likelihood(
            x[mask], days, estimates, fit.std_error.to_numpy()
        )
        margin = 1.959964 * fit.std_error.to_numpy()
        assert np.log([fit.low, fit.ratio, fit.high]) == pytest.approx(
            estimates + np.outer([-1, 0, 1], margin)
        )
        assert list(fit.p_value) == pytest.approx(
            [textbook.two_sided_p(z) for z in estimates / fit.std_error]
        )
        assert summary.aic == pytest.approx(
            24 - 2 * textbook.truncated_negbin_log_likelihood(x[mask], days, estimates)
        )


def test_cox_model(result, design, x):
    fit = result("cox_model").toPandas().set_index("term").loc[list(TERMS)]
    time_and_event = design.los_icu.to_numpy(), design.death_icu.to_numpy()
    summary = result("cox_model_tests").first()
    assert_matches_efron(
        x[:, 1:],
        *time_and_event,
        fit.estimate.to_numpy(),
        fit.std_error.to_numpy(),
        summary
    )
    assert [row.ratio for row in sorted(result("cox_effect_table").collect())] == list(
        fit.ratio.round(2)
    )


def test_proportional_hazards_check(result):
    *term_rows, global_row = result("proportional_hazards_check").collect()
    assert [row[:2] for row in (*term_rows, global_row)] == [
        *((term, 1) for term in TERMS),
        ("global", 10),
    ]
    for row in term_rows:
        assert 0 < row.statistic < global_row.statistic
        assert row.p_value == pytest.approx(textbook.two_sided_p(row.statistic**0.5))


def test_propensity_balance(result, design, x):
    exposed = x[:, 1] == 1
    covariates = np.delete(x, 1, axis=1)
    propensity = 1 / (
        1 + np.exp(-covariates @ textbook.fit_logistic(covariates, x[:, 1])[0])
    )
    weights = 1 / np.where(exposed, propensity, 1 - propensity)
    rows = result("propensity_balance").collect()
    assert len(rows) == 12
    for row in rows:
        values, groups = design[row.variable].to_numpy(), (~exposed, exposed)
        pooled_sd = np.sqrt(
            np.mean(
                [
                    values[group].var(ddof=0 if set(values) <= {0, 1} else 1)
                    for group in groups
                ]
            )
        )
        means = [values[group].mean() for group in groups]
        ipw_means = [
            np.average(values[group], weights=weights[group]) for group in groups
        ]
        assert row[1:] == pytest.approx(
            (
                *means,
                *ipw_means,
                np.ptp(means) / pooled_sd,
                np.ptp(ipw_means) / pooled_sd,
            )
        )
