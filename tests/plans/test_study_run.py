"""End-to-end study tests on edge-case data: mid-run failure, restart, rerun and changed sources."""

import csv
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, expected, make_source_table, write_sources
from wardlens import cli
from wardlens.operators.kinds import CATEGORICAL, CONTINUOUS, select_columns
from wardlens.plans.analysis import exploration
from wardlens.plans.cohort import selection
from wardlens.plans.plain_sql import load_sql_queries
from wardlens.plans.study_run import STAGES, study_run
from wardlens.sources.store import Store
from wardlens.sources.tables import SchemaError


def get_completed_stages(store: Store) -> list[str]:
    return [label.split()[0] for label in store.labels()]


@pytest.fixture(scope="module")
def store(spark, awkward_folder, tmp_path_factory):
    """Return the store of a run that failed while writing its fourth stage and was then restarted."""
    output_dir = tmp_path_factory.mktemp("study")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exploration, "mortality_by_exposure_bin", lambda cohort: 1 / 0)
        study_run(spark, awkward_folder, output_dir)
    assert get_completed_stages(Store(spark, output_dir)) == list(STAGES)[:3]
    assert (output_dir / "cohort_histograms").exists() and not Store(
        spark, output_dir
    ).exists("cohort_histograms")
    study_run(spark, awkward_folder, output_dir)
    return Store(spark, output_dir)


def test_each_stage_is_committed_once_across_reruns(spark, awkward_folder, store):
    summary_df = study_run(spark, awkward_folder, store.root)
    assert get_completed_stages(store) == list(STAGES)
    assert_same_rows(summary_df, expected("study_run", awkward_folder))


def test_stored_tables_match_reference_sql(awkward_folder, store):
    tables_with_sql = set(store.names()) & set(load_sql_queries())
    assert len(tables_with_sql) > 40
    for name in tables_with_sql:
        expected_table = expected(name, awkward_folder)
        assert_same_rows(
            store.read(name).select(*expected_table.column_names), expected_table
        )


@pytest.mark.parametrize(
    "name, statement, width",
    [
        ("cohort_features", "all_stay_features", 61),
        ("sepsis_cohort", "whole_sepsis_cohort", 67),
        ("analysis_cohort", "whole_analysis_cohort", 69),
    ],
)
def test_wide_tables_are_stored_with_all_columns(
    awkward_folder, store, name, statement, width
):
    stored_df = store.read(name)
    assert len(stored_df.columns) == width
    assert_same_rows(
        stored_df, expected(statement, awkward_folder).select(stored_df.columns)
    )


def test_csv_exports_have_header_and_round_trip_losslessly(store):
    for export, table in (
        (selection.SEPSIS_EXPORT, "sepsis_cohort"),
        (selection.SHOCK_EXPORT, "shock_cohort"),
    ):
        assert_same_rows(
            selection.read_exported_cohort(store, export),
            store.read(table),
            tolerance=0,
        )
        files = Path(store.location(export)).glob("*.csv")
        exported_rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text("utf-8").splitlines())
        ]
        assert (
            sum(row["bmi_firstday"] == "NA" for row in exported_rows)
            == store.read(table).where("bmi_firstday IS NULL").count()
            > 0
        )


def test_saved_cohorts_preserve_column_metadata_and_category_levels(store):
    for name, groups in (
        ("exposure_cohort", ["normo", "hyper", "hypo"]),
        ("analysis_cohort", ["normo", "hyper"]),
    ):
        cohort_df = store.read(name)
        assert (
            len(select_columns(cohort_df, CONTINUOUS))
            == len(select_columns(cohort_df, CATEGORICAL))
            == 32
        )
        assert cohort_df.schema["hypero2"].metadata == {
            "kind": CATEGORICAL,
            "baseline": "normo",
        }
        levels = (
            store.read(f"{name}_levels")
            .orderBy("position")
            .toPandas()
            .groupby("variable")["level"]
            .agg(list)
        )
        assert (len(levels), levels.hypero2, levels.first_wardid) == (
            32,
            groups,
            ["7", "12", "52"],
        )


def test_stored_template_is_sorted_by_subject_id(store):
    files = sorted(Path(store.location("infection_source_template")).glob("*.parquet"))
    subject_ids = [
        subject_id
        for file in files
        for subject_id in pq.read_table(file)["subject_id"].to_pylist()
    ]
    assert subject_ids and subject_ids == sorted(subject_ids)


def test_summary_effects_match_source_analysis_rows(store):
    effects = store.read("outcome_analysis_run").collect()
    assert len({row[:3] for row in effects}) == len(effects) == 17
    for effect in effects:
        lookup_key = {
            "term": "hypero2_bin",
            "outcome": effect.outcome,
            "cutoff": effect.cutoff,
        }
        rows = (row.asDict() for row in store.read(effect.analysis).collect())
        (source,) = (
            row
            for row in rows
            if all(row.get(name, value) == value for name, value in lookup_key.items())
        )
        assert effect[4:] == (
            source["ratio"],
            source["low"],
            source["high"],
            source["p_value"],
        )
        assert effect.low < effect.ratio < effect.high


def test_report_prints_every_manuscript_table(store, capsys):
    cli.main(["report", "--out", store.root])
    output = capsys.readouterr().out
    assert output.count("## ") == 14 and output.count("| Hyperoxemia") == 6
    assert "| **Primary outcome** |  |  |  |\n| Death in the ICU | " in output
    hazard = store.read("cox_model").where("term = 'hypero2_bin'").first()
    interval = f"[{round(hazard.low, 2):g}-{round(hazard.high, 2):g}]"
    assert (
        f"| Hyperoxemia | {hazard.ratio:.2f} | {interval} | {hazard.p_value:.5f} |"
        in output
    )


def test_rerun_with_changed_sources_overwrites_all_tables(spark, store, tmp_path):
    shutil.copytree(store.root, tmp_path / "out")

    summary_df = study_run(spark, write_sources(tmp_path / "in", {}), tmp_path / "out")

    assert sorted(summary_df.collect()) == [
        (group, 0, 0, 0, 0, None) for group in ("hyper", "normo")
    ]
    rerun = Store(spark, tmp_path / "out")
    row_counts = {
        name: rerun.read(name).count()
        for name in rerun.names()
        if not name.endswith(("_csv", "_list"))
    }
    assert {name: count for name, count in row_counts.items() if count} == {
        "attrition_funnel": 10,
        "cohort_flowchart": 18,
        "cohort_missing_profile": 69,
        "cohort_selection_run": 8,
        "covariate_correlations": 121,
        "cox_model": 10,
        "cox_model_tests": 1,
        "crude_odds_ratios": 5,
        "cutoff_sweep_adjusted": 3,
        "cutoff_sweep_crude": 3,
        "diagnosis_categories": 1,
        "exploratory_summary": 32,
        "log_rank_test": 2,
        "mortality_effect_table": 10,
        "mortality_model_fit": 3,
        "mortality_models": 33,
        "number_at_risk": 14,
        "outcome_analysis_run": 17,
        "stay_length_model_fit": 2,
        "stay_length_models": 24,
        "table_biology": 60,
        "table_demographics": 15,
        "table_infection_sources": 3,
        "table_outcomes": 10,
        "table_survivors": 48,
    }


def test_study_fails_before_writing_on_missing_source_column(spark, tmp_path):
    folder = write_sources(tmp_path / "in", {})
    pq.write_table(
        make_source_table("chart_reviews", []).drop_columns("not_sepsis"),
        f"{folder}/chart_reviews.parquet",
    )
    with pytest.raises(SchemaError, match="not_sepsis"):
        study_run(spark, folder, tmp_path / "out")
    assert not (tmp_path / "out").exists()
