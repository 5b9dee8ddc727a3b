import numpy as np
import pandas as pd
import pytest

from wardlens.models.imputation import impute, pool_estimates


def test_imputation_conditions_on_covariates_and_preserves_observed_values(spark):
    rng = np.random.default_rng(9)
    complete = pd.DataFrame({"id": range(1500), "a": rng.normal(size=1500)})
    complete["b"], complete["flag"] = 2 * complete.a + rng.normal(size=1500), (
        rng.random(1500) < 0.3
    ).astype(float)
    observed = complete.assign(
        b=complete.b.mask((complete.a > 0) & (complete.id % 2 == 1)),
        flag=complete.flag.mask(complete.id % 3 == 1),
    )
    observed.loc[0, "b"] = 1e12

    result, repartitioned_result = (
        impute(
            spark.createDataFrame(observed).repartition(num_partitions),
            "id",
            ["a", "b", "flag"],
            ["flag"],
            copies=4,
        )
        .orderBy("imputation", "id")
        .toPandas()
        for num_partitions in (1, 3)
    )

    pd.testing.assert_frame_equal(result, repartitioned_result)
    stacked_input = pd.concat([observed] * 4, ignore_index=True)
    pd.testing.assert_frame_equal(
        result[stacked_input.columns].mask(stacked_input.isna()), stacked_input
    )
    assert result.imputed.map(list).tolist() == [
        list(row.index[row]) for _, row in stacked_input.isna().iterrows()
    ]
    residuals = (result.b - 2 * result.a)[stacked_input.b.isna()].to_numpy()
    assert (residuals.mean(), residuals.std()) == pytest.approx((0, 1), abs=0.2)
    assert abs(np.corrcoef(residuals.reshape(4, -1)) - np.eye(4)).max() < 0.2
    assert set(result.flag) == {0, 1} and result.flag[
        stacked_input.flag.isna()
    ].mean() == pytest.approx(0.3, abs=0.05)


def test_pooling_adds_between_imputation_variance():
    assert pool_estimates([1, 2, 3], [1, 1, 2]) == pytest.approx(
        (2, (2 + 4 / 3) ** 0.5)
    )
    assert pool_estimates([1, None], [1, None]) == (None, None)
