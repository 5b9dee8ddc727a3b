"""End-to-end study pipeline, from source tables to stored report tables, in resumable stages."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.joins import assemble_features
from wardlens.plans.analysis import exploration, outcomes
from wardlens.plans.cohort import reviews, rules, selection
from wardlens.sources.files import compute_fingerprint
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.store import Commit, Store
from wardlens.sources.tables import Tables, table_path
from wardlens.sources.text_files import read_id_list

log = logging.getLogger(__name__)


def _select_cohorts(
    tables: Tables, store: Store, commit: Commit, exclusion_file: str | None = None
) -> None:
    selection.select_cohorts(tables, commit, exclusion_file)


def _build_analysis_cohort(tables: Tables, store: Store, commit: Commit) -> None:
    selection.save_analysis_cohort(
        store, commit, store.read("sepsis_gases"), "icustay_id"
    )


def _build_cohort_flowchart(tables: Tables, store: Store, commit: Commit) -> None:
    features = store.read("cohort_features")
    excluded_ids = read_id_list(
        store.spark, store.location(selection.EXCLUSION_LIST), "subject_id"
    )
    flag_dfs = [
        reviews.ruled_out_stays(features, excluded_ids),
        store.read("exposure_cohort").select("icustay_id", "hypero2"),
    ]
    commit.replace(
        "cohort_flowchart",
        rules.cohort_flowchart(assemble_features(features, flag_dfs, "icustay_id")),
    )


def _run_exploratory_analysis(tables: Tables, store: Store, commit: Commit) -> None:
    exploration.write_exploratory_tables(store.read("analysis_cohort"), commit)


def _analyse_outcomes(tables: Tables, store: Store, commit: Commit) -> None:
    outcomes.analyse_outcomes(store.read("analysis_cohort"), commit)


def _rank_diagnoses(tables: Tables, store: Store, commit: Commit) -> None:
    top_diagnoses = exploration.top_diagnoses(
        store.read("analysis_cohort"),
        tables["diagnoses_icd"],
        tables["d_icd_diagnoses"],
    )
    commit.replace("top_diagnoses", top_diagnoses)


STAGES: dict[str, Callable[[Tables, Store, Commit], None]] = {
    "cohort_selection_run": _select_cohorts,
    "analysis_cohort": _build_analysis_cohort,
    "cohort_flowchart": _build_cohort_flowchart,
    "exploratory_summary": _run_exploratory_analysis,
    "outcome_analysis_run": _analyse_outcomes,
    "top_diagnoses": _rank_diagnoses,
}
# Stages from this index onwards depend only on the stages before it, so they run concurrently.
FIRST_INDEPENDENT_STAGE = 2


def study_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclusion_file: str | None = None,
) -> DataFrame:
    """Run the stages not yet committed to ``out_dir`` and return the mortality of each exposure group.

    Each stage is one commit, labelled with a fingerprint of the source files. A restart resumes after the
    last commit, or starts over if the sources have changed. A manually maintained ``exclusion_file`` is
    included in the fingerprint and replaces the exclusions derived from chart reviews.
    """
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, out_dir)
    tables.check()
    fingerprint = compute_fingerprint(
        spark,
        filter(
            None, [*(table_path(data_dir, name) for name in SCHEMAS), exclusion_file]
        ),
    )
    configured_stages = STAGES | {
        "cohort_selection_run": partial(_select_cohorts, exclusion_file=exclusion_file)
    }
    stages = {
        f"{name} of {fingerprint}": partial(stage, tables, store)
        for name, stage in configured_stages.items()
    }
    labels = list(stages)
    last_commit = next(reversed(store.labels()), None)
    n_completed = labels.index(last_commit) + 1 if last_commit in stages else 0
    for batch in filter(
        None,
        [
            *zip(labels[n_completed:FIRST_INDEPENDENT_STAGE]),
            labels[max(n_completed, FIRST_INDEPENDENT_STAGE) :],
        ],
    ):
        log.info("Running %s", ", ".join(batch))
        store.commit_together({label: stages[label] for label in batch})
    return exploration.mortality_by_group(store.read("analysis_cohort"))
