import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import textbook
from wardlens.operators.concordance import concordance, count_pairs


@given(
    st.lists(
        st.tuples(
            st.integers(0, 5), st.integers(0, 1), st.integers(-9, 9), st.integers(1, 3)
        ),
        min_size=1,
    )
)
def test_count_pairs_matches_brute_force(cells):
    time, event, risk, n = np.array(cells).T
    assert count_pairs(
        time, event == 0, risk, n, n * event
    ) == textbook.count_concordance_pairs(*np.repeat([time, event, risk], n, axis=1))


def test_count_pairs_does_not_overflow_int64():
    n = np.array([10**10, 10**10])
    assert count_pairs(
        np.array([1, 2]), np.array([False, False]), np.array([2, 1]), n, n
    ) == (10**20, 0, 0)


def test_grouped_concordance_handles_heavy_ties_in_time_and_risk(spark, either_path):
    rng = np.random.default_rng(6)
    input_pdf = pd.DataFrame(
        {
            "score": rng.choice(["a", "b"], 900),
            "time": np.where(
                rng.random(900) < 0.35, 3, rng.exponential(4, 900).round(1)
            ),
            "event": rng.integers(0, 2, 900),
            "risk": np.where(rng.random(900) < 0.35, 0, rng.normal(size=900).round(2)),
        }
    )
    input_pdf.loc[::50, "risk"] = np.nan
    input_pdf.loc[1::50, "time"] = np.nan

    result = concordance(
        spark.createDataFrame(input_pdf), "time", "event", "risk", ["score"]
    ).collect()

    assert len(result) == 2
    for row in result:
        group = input_pdf[input_pdf.score == row.score].dropna()
        pairs = textbook.count_concordance_pairs(
            group.time.to_numpy(), group.event.to_numpy(), group.risk.to_numpy()
        )
        assert (row.concordant, row.discordant, row.tied) == pairs
        assert row.concordance == pytest.approx((pairs[0] + pairs[2] / 2) / sum(pairs))
