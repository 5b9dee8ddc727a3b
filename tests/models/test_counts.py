import numpy as np
import pandas as pd
import pytest

from tests import textbook
from wardlens.models.counts import fit_truncated_negbin
from wardlens.models.design import Formula


def assert_maximises_truncated_likelihood(
    x: np.ndarray, y: np.ndarray, estimates: np.ndarray, std_errors: np.ndarray
):
    steps = np.eye(len(estimates)) * 1e-3
    steps[:-1, :-1] = textbook.orthogonal_steps(x)
    score, information = textbook.numerical_derivatives(
        lambda params: textbook.truncated_negbin_log_likelihood(x, y, params),
        estimates,
        steps,
    )
    covariance = np.linalg.inv(information)
    assert covariance @ score / std_errors == pytest.approx(0, abs=1e-4)
    assert std_errors == pytest.approx(np.sqrt(np.diag(covariance)), rel=1e-4)


def test_fits_floored_positive_counts_and_converges_only_if_overdispersed(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=600)
    mean = np.exp(1.2 + 0.5 * x)
    days = {
        "spread": rng.negative_binomial(2, 2 / (2 + mean)) + rng.uniform(0, 0.99, 600),
        "tight": rng.binomial(8, 0.6, 600).astype(float),
        "ones": np.full(600, 1.5),
        "none": np.full(600, -2.0),
    }
    days["spread"][:3] = np.nan, -4, 0.99

    fits = fit_truncated_negbin(
        spark.createDataFrame(pd.DataFrame({"x": x, **days})),
        {name: Formula(name, ["x"]) for name in days},
    )

    assert {name: (fit.converged, fit.n) for name, fit in fits.items()} == {
        name: (name == "spread", (values >= 1).sum()) for name, values in days.items()
    }
    fit = fits["spread"]
    valid_mask = days["spread"] >= 1
    assert fit.estimates == pytest.approx(
        {"intercept": 1.2, "x": 0.5, "log_size": np.log(2)}, abs=0.3
    )
    estimates, std_errors = (
        np.array(list(values.values())) for values in (fit.estimates, fit.std_errors)
    )
    design = textbook.with_intercept(x[valid_mask])
    counts = np.floor(days["spread"][valid_mask])
    assert_maximises_truncated_likelihood(design, counts, estimates, std_errors)
    assert fit.log_likelihood == pytest.approx(
        textbook.truncated_negbin_log_likelihood(design, counts, estimates)
    )
