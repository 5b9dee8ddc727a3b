"""Apply a clinician-maintained exclusion file to the shock cohort and audit the effect of each entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import assemble_features
from wardlens.plans.cohort import reviews, rules
from wardlens.plans.cohort.columns import COHORT_COLUMNS
from wardlens.plans.cohort.study import Study
from wardlens.sources.scratch import pin
from wardlens.sources.store import Store
from wardlens.sources.text_files import read_list_entries

ENTRY_TABLE = "exclusion_entries"
DOUBTFUL_TABLE = "doubtful_exclusions"

_STATUS = """CASE
    WHEN n_removed > 0 THEN 'excluded' WHEN registered THEN 'not_in_cohort' ELSE 'unknown_patient'
END"""


def select_cohort_with_exclusions(study: Study, store: Store, path: str) -> DataFrame:
    """Write the shock cohort and attrition funnel without the listed patients, and return each entry's status.

    The file replaces the chart review exclusions and is never modified. Malformed entries and unknown patients are
    written to a separate table for correction.
    """
    lines = read_list_entries(store.spark, path, "subject_id")
    entries = pin(
        lines.groupBy("entry", "subject_id").agg(F.count("*").alias("n_lines"))
    )
    excluded_stays = reviews.ruled_out_stays(
        study.stays, entries.select("subject_id").dropna()
    )
    features = pin(
        assemble_features(
            study.features(COHORT_COLUMNS), [excluded_stays], "icustay_id"
        )
    )
    shock_stays = features.filter(rules.IN_SHOCK)
    with store.commit("exclusion list") as commit:
        builders = {
            "shock_cohort": lambda: shock_stays.filter(rules.NOT_RULED_OUT).select(
                *COHORT_COLUMNS
            ),
            "attrition_funnel": lambda: rules.attrition_funnel(features),
            ENTRY_TABLE: lambda: with_exclusion_status(
                entries, shock_stays, study.tables["patients"]
            ),
        }
        status_df = commit.replace_all(builders)[ENTRY_TABLE]
        commit.replace(
            DOUBTFUL_TABLE,
            status_df.filter("status IN ('malformed', 'unknown_patient')"),
        )
    return status_df


def with_exclusion_status(
    entries: DataFrame, shock_stays: DataFrame, patients: DataFrame
) -> DataFrame:
    """Add the number of shock stays removed and an explanatory ``status`` to each distinct entry."""
    stay_counts = shock_stays.groupBy("subject_id").agg(F.count("*").alias("n_removed"))
    parsed_entries = (
        entries.filter("subject_id IS NOT NULL")
        .join(stay_counts, "subject_id", "left")
        .join(
            patients.selectExpr("subject_id", "true AS registered"),
            "subject_id",
            "left",
        )
        .selectExpr(
            *entries.columns,
            "coalesce(n_removed, 0) AS n_removed",
            f"{_STATUS} AS status",
        )
    )
    malformed_entries = entries.filter("subject_id IS NULL").selectExpr(
        "*", "0L AS n_removed", "'malformed' AS status"
    )
    return parsed_entries.unionByName(malformed_entries)
