from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import textbook
from wardlens.models.cox import cox_regression, cox_summary, proportional_hazards_test


def assert_matches_efron(x, time, event, estimates, std_errors, summary):
    log_likelihood = partial(textbook.efron_log_likelihood, x, time, event)
    steps = textbook.orthogonal_steps(x - x.mean(axis=0))
    null_params = np.zeros(len(estimates))
    score, information = textbook.numerical_derivatives(
        log_likelihood, estimates, steps
    )
    null_score, null_information = textbook.numerical_derivatives(
        log_likelihood, null_params, steps
    )
    concordant, discordant, tied = textbook.count_concordance_pairs(
        time, event, (x * estimates).sum(axis=1)
    )

    assert np.linalg.solve(information, score) / std_errors == pytest.approx(
        0, abs=1e-4
    )
    assert std_errors == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-4
    )
    assert (summary.n, summary.n_events) == (len(time), event.sum())
    assert summary.lr_statistic == pytest.approx(
        2 * (log_likelihood(estimates) - log_likelihood(null_params))
    )
    assert summary.wald_statistic == pytest.approx(
        estimates @ information @ estimates, rel=1e-4
    )
    assert summary.score_statistic == pytest.approx(
        null_score @ np.linalg.solve(null_information, null_score), rel=1e-4
    )
    assert summary.concordance == pytest.approx(
        (concordant + tied / 2) / (concordant + discordant + tied)
    )


def test_tied_events_use_efron_not_breslow(spark, either_path):
    outcomes = {
        0: [(1, 1), (2, 1), (2, 0), (4, 1), (6, 1)],
        1: [(2, 1), (3, 0), (4, 1), (5, 1), (7, 0)],
        None: [(1, 1)],
    }
    df = spark.createDataFrame(
        [(arm, *outcome) for arm in outcomes for outcome in outcomes[arm]],
        "arm INT, time INT, event INT",
    )
    fit = cox_regression(df, "time", "event", ["arm"])
    assert (fit.n, fit.estimates["arm"], fit.std_errors["arm"]) == pytest.approx(
        (10, -0.589217, 0.769084), abs=1e-6
    )


def test_matches_efron_reference_with_heavy_ties(spark, either_path):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(7.3, 0.1, 450), rng.integers(0, 2, 450)])
    time = rng.exponential(5 * np.exp(-x[:, 1] + 3 * (x[:, 0] - 7.3))).round(1)
    time[::3] = 2
    event = rng.integers(0, 2, 450)
    df = spark.createDataFrame(
        pd.DataFrame({"ph": x[:, 0], "arm": x[:, 1], "time": time, "event": event})
    )

    fit = cox_regression(df, "time", "event", ["ph", "arm"])

    estimates, std_errors = (
        np.array(list(values.values())) for values in (fit.estimates, fit.std_errors)
    )
    assert_matches_efron(
        x,
        time,
        event,
        estimates,
        std_errors,
        cox_summary(df, "time", "event", fit).first(),
    )


@pytest.mark.parametrize(
    "event, term",
    [("0", "id % 2"), ("1", "3"), ("1", "id"), ("id % 2", "id % 2")],
    ids=[
        "no events",
        "constant",
        "ordered",
        "immune",
    ],
)
def test_does_not_converge_on_degenerate_data(spark, event, term):
    df = spark.range(30).selectExpr("id AS time", f"{event} AS event", f"{term} AS x")
    fit = cox_regression(df, "time", "event", ["x"])
    assert not fit.converged
    assert set(cox_summary(df, "time", "event", fit).first()[2:]) == {None}


def make_study_with_ties() -> pd.DataFrame:
    """Generate survival data with tied times and a treatment effect that diminishes over time."""
    rng = np.random.default_rng(8)
    dose = rng.normal(3, 1, 200)
    arm = rng.integers(0, 2, 200)
    time = (1 + rng.weibull(1 + arm) * 9 * np.exp(-0.3 * dose)).round()
    time += 0.5 * (dose > 4)
    return pd.DataFrame(
        {"dose": dose, "arm": arm, "time": time, "event": rng.integers(0, 2, 200)}
    )


def test_outlier_at_earliest_event_does_not_change_estimates(spark, either_path):
    study = make_study_with_ties()
    baseline = cox_regression(
        spark.createDataFrame(study), "time", "event", ["dose", "arm"]
    )
    study.loc[len(study)] = 1e12, 1, 0.5, 1
    fit = cox_regression(spark.createDataFrame(study), "time", "event", ["dose", "arm"])
    assert baseline.estimates["dose"] > 0
    assert (fit.estimates, fit.std_errors) == (
        pytest.approx(baseline.estimates),
        pytest.approx(baseline.std_errors),
    )


def test_proportional_hazards_matches_score_test_of_extended_model(spark, either_path):
    study = make_study_with_ties()
    x = study[["dose", "arm"]].to_numpy()
    time = study.time.to_numpy()
    event = study.event.to_numpy()
    fit = cox_regression(spark.createDataFrame(study), "time", "event", ["dose", "arm"])

    def add_time_interactions(eval_time: float) -> np.ndarray:
        survival = np.prod(
            [
                1 - event[time == t].sum() / (time >= t).sum()
                for t in set(time[time < eval_time])
            ]
        )
        return np.hstack([x, x * (1 - survival)])

    log_likelihood = partial(
        textbook.efron_log_likelihood, add_time_interactions, time, event
    )
    null_params = np.array([*fit.estimates.values(), 0, 0])
    score, information = textbook.numerical_derivatives(
        log_likelihood, null_params, np.eye(4) / 1e3
    )

    def compute_score_statistic(indices: list[int]) -> float:
        return score[indices] @ np.linalg.solve(
            information[np.ix_(indices, indices)], score[indices]
        )

    expected = [
        (
            term,
            len(indices) - 2,
            pytest.approx(compute_score_statistic(indices), rel=1e-4),
        )
        for term, indices in (
            ("dose", [0, 1, 2]),
            ("arm", [0, 1, 3]),
            ("global", [0, 1, 2, 3]),
        )
    ]
    results = proportional_hazards_test(
        spark.createDataFrame(study), "time", "event", fit
    ).collect()
    assert [row[:3] for row in results] == expected
    assert results[2].p_value == pytest.approx(np.exp(-results[2].statistic / 2))


def test_proportional_hazards_statistic_is_null_for_single_event_time(spark):
    df = spark.createDataFrame(make_study_with_ties().assign(time=3.0))
    fit = cox_regression(df, "time", "event", ["dose"])
    results = proportional_hazards_test(df, "time", "event", fit).collect()
    assert fit.converged and {row.statistic for row in results} == {None}
