"""Compare jobs that combine or repeat model fits against reference fits on the same cohort."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import textbook
from tests.support import get_data_dir, expected, make_source_table, write_sources
from wardlens.plans.analysis import queries, report
from wardlens.plans.analysis.adjusted import TERMS
from wardlens.sources.store import Store


@pytest.fixture(scope="module")
def design():
    return (
        expected("model_design_matrix", get_data_dir("sf0.01"))
        .to_pandas()
        .sort_values("icustay_id")
    )


def reference_exposure_effect(
    design_matrix, outcome: str
) -> tuple[float, float, list[float]]:
    x = textbook.with_intercept(design_matrix[list(TERMS)])
    y = design_matrix[outcome].to_numpy()
    estimates, std_errors, _ = textbook.fit_logistic(x, y)
    return estimates[1], std_errors[1], textbook.profile_limits(x, y, 1)


def test_effect_tables_row_order_and_rounding(spark, design, tmp_path):
    rows = (
        queries.report_effect_tables(spark, get_data_dir("sf0.01"), tmp_path)
        .toPandas()
        .sort_values("position")
    )
    order = rows.groupby(["analysis", "outcome"]).term.agg(tuple)
    assert (
        len(rows) == 77
        and order["cox_model", "death_icu"]
        == order["mortality_models", "death_icu"]
        == TERMS
    )
    assert order["stay_length_models", "los_icu"] == ("intercept", "log_size", *TERMS)
    assert order["cutoff_sweep_crude", "death_icu"] == (
        "hypero2_100",
        "hypero2_200",
        "hypero2_300",
    )
    crude = rows[rows.analysis == "crude_odds_ratios"]
    assert list(crude.outcome) == [
        "death_icu",
        "death_hosp",
        "death_thirtydays",
        "los_icu",
        "los_hospital",
    ]
    assert crude.p_value.isna().all()

    markdown = Path(
        Store(spark, tmp_path).location("report_effect_tables_md"), report.DOCUMENT
    ).read_text()
    assert markdown.count("## ") == 9 and "| <0.001 |" in markdown
    effects = rows.set_index(["analysis", "outcome", "term"])
    for outcome, position, digits in (("death_icu", 1, 3), ("death_hosp", 2, 5)):
        estimate, std_error, ci_bounds = reference_exposure_effect(design, outcome)
        ratio = round(np.exp(estimate), 2)
        p_value = round(textbook.two_sided_p(estimate / std_error), digits)
        interval = "[{:g}-{:g}]".format(*np.exp(ci_bounds).round(2))
        assert tuple(effects.loc["mortality_models", outcome, "hypero2_bin"]) == (
            position,
            ratio,
            interval,
            p_value,
        )
        assert (
            f"| Hyperoxemia | {ratio:.2f} | {interval} | {p_value:.{digits}f} |"
            in markdown
        )


def test_all_fits_succeed_with_extreme_lab_outlier(spark, design, tmp_path):
    """The outlier stay's death is perfectly predicted, so the estimate matches a fit on the remaining stays."""
    folder = shutil.copytree(
        get_data_dir("sf0.01"), tmp_path / "in", copy_function=shutil.copyfile
    )
    deceased_stay_id = design[design.death_icu == 1].icustay_id.iloc[0]
    (stay,) = pq.read_table(
        folder / "icustays.parquet", filters=[("icustay_id", "=", deceased_stay_id)]
    ).to_pylist()
    # Inject a synthetic bilirubin outlier.
    outlier = {
        **stay,
        "row_id": -1,
        "itemid": 50885,
        "charttime": stay["intime"],
        "valuenum": 99_999_999,
    }
    labs = pq.read_table(folder / "labevents.parquet")
    pq.write_table(
        pa.concat_tables([labs, make_source_table("labevents", [outlier])]),
        folder / "labevents.parquet",
    )

    effects = (
        queries.outcome_analysis_run(spark, str(folder))
        .toPandas()
        .set_index(["analysis", "outcome"])
    )

    assert (
        len(effects) == 17
        and ((effects.low < effects.ratio) & (effects.ratio < effects.high)).all()
    )
    estimate, _, _ = reference_exposure_effect(
        design[design.icustay_id != deceased_stay_id], "death_icu"
    )
    assert effects.sort_index().ratio[
        "mortality_models", "death_icu"
    ].item() == pytest.approx(np.exp(estimate))


def test_imputation_retains_all_stays_and_agrees_with_complete_case_analysis(
    spark, design, tmp_path
):
    pooled, *imputations = sorted(
        queries.multiple_imputation_effect(
            spark, get_data_dir("sf0.01"), tmp_path
        ).collect()
    )
    n = expected("analysis_cohort", get_data_dir("sf0.01")).num_rows
    assert [row[:3] for row in (pooled, *imputations)] == [
        (i, n, n - len(design)) for i in range(21)
    ]
    estimates, std_errors = np.array([row[3:] for row in imputations]).T
    assert pooled[3:] == pytest.approx(
        (
            estimates.mean(),
            np.sqrt(np.mean(std_errors**2) + 1.05 * estimates.var(ddof=1)),
        )
    )
    estimate, std_error, _ = reference_exposure_effect(design, "death_icu")
    assert len(set(estimates)) == 20 and abs(pooled.estimate - estimate) < 2 * std_error
    imputed_cohort = (
        Store(spark, tmp_path)
        .read("imputed_cohorts")
        .where("imputation = 7")
        .toPandas()
    )
    assert imputations[6][3:] == pytest.approx(
        reference_exposure_effect(imputed_cohort, "death_icu")[:2]
    )


def test_failed_fits_return_rows_with_null_estimates(spark, tmp_path):
    folder = write_sources(tmp_path, {})
    assert [
        row[4:] for row in queries.report_effect_tables(spark, folder).collect()
    ] == [(None, None, None)] * 77
    assert [
        row[1:] for row in queries.multiple_imputation_effect(spark, folder).collect()
    ] == [(0, 0, None, None)] * 21
