"""Cohort selection and exposure queries over a directory of source tables.

Queries that accept ``out_dir`` write their tables there, defaulting to a new directory under ``spark.checkpoint.dir``.
An ``exclusion_file`` lists the patients to exclude, one ID per line, and replaces the chart review exclusions.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.cohort import (
    exposure,
    packets,
    reviews,
    rules,
    selection,
    sensitivity,
)
from wardlens.plans.cohort.columns import (
    ANALYSIS_OVERVIEW,
    COHORT_OVERVIEW,
    FEATURE_COLUMNS,
    FEATURE_OVERVIEW,
    IDS,
)
from wardlens.plans.cohort.study import Study
from wardlens.plans.concepts.gases import arterial_gases
from wardlens.plans.ingest.snapshot import run_sql_query
from wardlens.sources.loads import split_loads_by_size
from wardlens.sources.scratch import pin
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables, read_tables
from wardlens.sources.text_files import write_csv

SHOCK_OXYGEN_EXTRACT = """
    SELECT icustay_id, charttime, STRING(charttime) AS charttime_text, po2
    FROM sepsis_gases JOIN sepsis_cohort USING (icustay_id)
    WHERE sepsis_cohort.flag_shock = 1 AND po2 IS NOT NULL AND charttime >= intime
"""


def cohort_selection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclusion_file: str | None = None,
) -> DataFrame:
    """Write all cohort selection tables in a single commit and return row and stay counts for the main tables."""
    tables = Tables.from_folder(spark, data_dir)
    store = Store(spark, out_dir)
    tables.check()
    with store.commit("cohort_selection") as commit:
        selection.select_cohorts(tables, commit, exclusion_file)
    return store.read("cohort_selection_run")


def cohort_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 61 features and flags for every stay and return the overview columns."""
    features = Study.from_folder(spark, data_dir).features().select(*FEATURE_COLUMNS)
    return (
        Store(spark, out_dir)
        .replace("cohort_features", features)
        .select(*FEATURE_OVERVIEW)
    )


def sepsis_gases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the arterial blood gases for eligible sepsis stays."""
    study = Study.from_folder(spark, data_dir)
    sepsis_stays = study.sepsis_cohort([*IDS, "flag_shock"])
    gases = arterial_gases(
        sepsis_stays, study.tables["labevents"], carry=["flag_shock"]
    )
    return Store(spark, out_dir).replace("sepsis_gases", gases)


def sepsis_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and export the 67 cohort columns for eligible sepsis stays and return the overview columns."""
    study = Study.from_folder(spark, data_dir)
    with Store(spark, out_dir).commit("sepsis_cohort") as commit:
        cohort = commit.replace("sepsis_cohort", study.sepsis_cohort())
        selection.export_cohort(commit, selection.SEPSIS_EXPORT, cohort)
    return cohort.select(*COHORT_OVERVIEW)


def cohort_sql_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    question: str = SHOCK_OXYGEN_EXTRACT,
) -> DataFrame:
    """Write the sepsis cohort and its blood gases, then run SQL on them. The default selects PaO2 for shock stays."""
    study = Study.from_folder(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit("sepsis tables") as commit:
        sepsis_stays = commit.replace("sepsis_cohort", study.sepsis_cohort())
        commit.replace(
            "sepsis_gases",
            arterial_gases(
                sepsis_stays, study.tables["labevents"], carry=["flag_shock"]
            ),
        )
    return run_sql_query(store, question)


def review_packets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a review packet for each eligible septic shock stay and export the stays that still need review."""
    study = Study.from_folder(spark, data_dir)
    stays = pin(study.shock_stays(packets.STAY_COLUMNS))
    with Store(spark, out_dir).commit(packets.PACKET_TABLE) as commit:
        packets_df = packets.review_packets(
            stays, study.tables["noteevents"], study.reviews
        )
        stored_df = commit.replace(packets.PACKET_TABLE, packets_df)
        write_csv(
            stored_df.filter(packets.NEEDS_VERDICT).select(*IDS, "status"),
            commit.folder(packets.WORKLIST),
        )
    return stored_df


def infection_source_template(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a blank template for annotating the infection source of each eligible septic shock stay."""
    template = reviews.build_infection_source_template(
        Study.from_folder(spark, data_dir).features(IDS)
    )
    return Store(spark, out_dir).replace("infection_source_template", template)


def review_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all chart reviews in batches, keeping the latest valid review for each stay."""
    store = Store(spark, out_dir)
    for label, batch in split_loads_by_size(
        *read_tables(spark, data_dir, "chart_reviews"), "review_id", batches
    ).items():
        reviews.merge_reviews(store, batch, label)
    return store.read(reviews.CURRENT_TABLE)


def shock_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclusion_file: str | None = None,
) -> DataFrame:
    """Export the septic shock stays of patients not on the exclusion list and return the overview columns."""
    store = Store(spark, out_dir)
    _export_shock_cohort(Study.from_folder(spark, data_dir), store, exclusion_file)
    return selection.read_exported_cohort(store, selection.SHOCK_EXPORT).select(
        *COHORT_OVERVIEW
    )


def analysis_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclusion_file: str | None = None,
) -> DataFrame:
    """Export the shock cohort, run the exposure job on the export, and return the saved cohort's overview columns."""
    study = Study.from_folder(spark, data_dir)
    store = Store(spark, out_dir)
    _export_shock_cohort(study, store, exclusion_file)
    with store.commit("analysis_cohort") as commit:
        selection.save_analysis_cohort(store, commit, study.gases, "subject_id")
    return store.read("analysis_cohort").select(*ANALYSIS_OVERVIEW)


def _export_shock_cohort(
    study: Study, store: Store, exclusion_file: str | None
) -> None:
    with store.commit("shock_cohort") as commit:
        excluded_patients = selection.save_exclusion_list(
            commit, study.excluded_patients, exclusion_file
        )
        selection.export_cohort(
            commit,
            selection.SHOCK_EXPORT,
            study.shock_cohort(excluded=excluded_patients),
        )


def attrition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays remaining after each cumulative selection criterion."""
    return rules.attrition_funnel(
        Study.from_folder(spark, data_dir).features(["ruled_out"])
    )


def cohort_flowchart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flowchart counts: stage totals, exclusions by first failed rule, and the two group sizes."""
    return rules.cohort_flowchart(
        Study.from_folder(spark, data_dir).features(["ruled_out", "hypero2"])
    )


def exposure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PaO2 samples for each shock stay with their time weights."""
    study = Study.from_folder(spark, data_dir)
    return exposure.exposure_samples(
        pin(study.shock_cohort([*IDS, "intime"])), study.gases
    )


def exposure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shock stay's time-weighted PaO2, classified as low, normal or high."""
    columns = ["icustay_id", "n_samples", "twavg_po2", "hypero2"]
    return (
        Study.from_folder(spark, data_dir)
        .shock_cohort(columns)
        .fillna({"n_samples": 0})
    )


def exposure_closed_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exposure with and without the interval from the last day-one sample to hour 24; flag group changes."""
    columns = ["icustay_id", "twavg_po2", "hypero2", "twavg_closed", "hypero2_closed"]
    exposure_df = Study.from_folder(spark, data_dir).shock_cohort(columns)
    return exposure_df.selectExpr(
        "*", "IF(hypero2 <=> hypero2_closed, 0, 1) AS regrouped"
    )


def definition_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crude odds ratio of ICU death under stricter definitions of infection, gas count and exposure."""
    return sensitivity.definition_sensitivity(Study.from_folder(spark, data_dir))
