import numpy as np
import pandas as pd
import pytest

from tests import textbook
from wardlens.models.loess import loess


def run_loess(spark, x, y):
    return loess(
        spark.createDataFrame(pd.DataFrame({"x": x, "y": y}), "x DOUBLE, y DOUBLE"),
        "x",
        "y",
        points=20,
    ).collect()


def test_curve_and_confidence_band_match_local_least_squares(spark, either_path):
    rng = np.random.default_rng(5)
    x = np.append(rng.uniform(0, 10, 400).round(1), np.full(200, 3.0))
    noise = rng.normal(0, 2, (400, 600))

    curve = run_loess(spark, x, x**2 + noise[0])

    assert [row.x for row in curve] == pytest.approx(np.linspace(x.min(), x.max(), 20))
    for row in curve:
        assert row.smoothed == pytest.approx(
            textbook.loess_at(x, x**2 + noise[0], row.x)
        )
        std_error = np.std(
            [textbook.loess_at(x, noise_sample, row.x) for noise_sample in noise]
        )
        assert row.smoothed - row.low == pytest.approx(row.high - row.smoothed)
        assert row.high - row.smoothed == pytest.approx(1.96 * std_error, rel=0.2)


@pytest.mark.parametrize(
    "x", [[5.0], [1.0, 1.0, 2.0, 2.0], [1.0, 2.0, 3.0, 9.0, 9.0, 9.0, 9.0, 9.0]]
)
def test_points_with_fewer_than_three_distinct_neighbours_are_null(spark, x):
    x = np.array(x)
    curve = run_loess(spark, x, np.sin(x))
    assert len(curve) == 20
    assert [row.smoothed for row in curve] == pytest.approx(
        [textbook.loess_at(x, np.sin(x), row.x) for row in curve]
    )
    assert all((row.low is None) == (row.smoothed is None) for row in curve)


def test_returns_empty_curve_without_complete_cases(spark):
    assert run_loess(spark, [1.0], [np.nan]) == []
