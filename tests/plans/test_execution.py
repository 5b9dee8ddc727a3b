"""Tests for query execution: table scans, shuffle counts and fault tolerance."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, expected
from wardlens.models import passes
from wardlens.models.design import Formula
from wardlens.models.logistic import logistic_regression
from wardlens.plans.catalog import QUERIES
from wardlens.plans.cohort.selection import select_cohorts
from wardlens.session import settings_applied
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables, read_tables


@pytest.fixture
def plan(spark, awkward_folder, capsys):
    """Return a function that captures a query's physical plan as if every table were too large to broadcast."""

    def explain(name: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings_applied(spark, settings):
            QUERIES[name](spark, awkward_folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "echo_report_fields": 0,
        "lab_result_changes": 1,
        "therapy_episodes": 1,
        "norepinephrine_dose_intervals": 1,
        "lab_quantiles_approx": 1,
        "time_weighted_vitals": 2,
        "weight_intervals": 2,
        "first_day_vitals": 3,
        "first_day_coma_score": 3,
        "organ_support": 3,
        "first_day_labs": 4,
    }.items(),
)
def test_aggregations_joins_and_windows_reuse_partitioning(plan, name, shuffles):
    physical_plan = plan(name)
    assert physical_plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", physical_plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    (scan,) = (
        line for line in plan("first_day_labs").splitlines() if "labevents" in line
    )
    assert re.search(r"PushedFilters: \[.*In\(itemid", scan)
    assert scan.endswith(
        "struct<subject_id:bigint,itemid:int,charttime:timestamp_ntz,valuenum:double>"
    )


def test_query_runs_when_unused_tables_are_missing(spark, awkward_folder, tmp_path):
    for table_path in Path(awkward_folder).iterdir():
        if table_path.stem not in (
            "chartevents",
            "diagnoses_icd",
            "d_icd_diagnoses",
            "noteevents",
        ):
            (tmp_path / table_path.name).symlink_to(table_path)
    assert_same_rows(
        QUERIES["table_biology"](spark, str(tmp_path)),
        expected("table_biology", awkward_folder),
    )


def test_cohort_selection_scans_each_event_table_at_most_three_times(
    spark, awkward_folder, tmp_path
):
    scan_counters = {
        name: spark.sparkContext.accumulator(0)
        for name in ("labevents", "chartevents", "therapyevents")
    }

    def read_with_scan_counter(name: str) -> DataFrame:
        (df,), counter = read_tables(spark, awkward_folder, name), scan_counters.get(
            name
        )
        return (
            df.mapInArrow(lambda batches: counter.add(1) or batches, df.schema)
            if counter
            else df
        )

    with Store(spark, tmp_path).commit("selection") as commit:
        select_cohorts(Tables(spark, read_with_scan_counter), commit)
    assert [counter.value for counter in scan_counters.values()] == [3, 2, 3]


def test_model_fit_is_unaffected_by_cache_eviction(spark, monkeypatch):
    df = spark.range(500).selectExpr("id", "INT(id % 7 < id / 100) AS y")
    formulas = {"y": Formula("y", ["id"])}
    baseline_fit = logistic_regression(df, formulas)["y"]
    original_evaluate = passes.ModelRows.evaluate

    def clear_cache_and_evaluate(*args):
        spark.catalog.clearCache()
        return original_evaluate(*args)

    monkeypatch.setattr(passes.ModelRows, "evaluate", clear_cache_and_evaluate)
    assert logistic_regression(df, formulas)["y"].estimates == pytest.approx(
        baseline_fit.estimates
    )
    assert baseline_fit.converged
