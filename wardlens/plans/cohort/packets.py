"""Chart review packets: each stay's notes concatenated into one document for a clinician to review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import assemble_features, salted_join
from wardlens.plans.cohort.columns import IDS
from wardlens.sources.schemas import INFECTION_SOURCES

PACKET_TABLE = "review_packets"
WORKLIST = "review_worklist_csv"
STAY_COLUMNS = (*IDS, "intime", "outtime")
NEEDS_VERDICT = "status IN ('open', 'incomplete')"

_STATUS = f"""CASE
    WHEN review_id IS NULL THEN 'open'
    WHEN not_sepsis = 1 THEN 'ruled_out'
    WHEN not_sepsis = 0 AND 1 IN ({', '.join(INFECTION_SOURCES)}) THEN 'done'
    ELSE 'incomplete'
END"""


def review_packets(
    stays: DataFrame, notes: DataFrame, latest_reviews: DataFrame
) -> DataFrame:
    """Return each stay's review ``status`` with the count, IDs and text of its deduplicated notes in date order."""
    # Deduplicate first so that collect_list only holds text that appears in the output.
    grouped_notes = _get_stay_notes(stays, notes).groupBy(
        "icustay_id", "chartdate", "category", "text"
    )
    sorted_notes_sql = (
        "sort_array(collect_list(struct(chartdate IS NULL, chartdate, row_id, text)))"
    )
    notes_by_stay = (
        grouped_notes.agg(F.min("row_id").alias("row_id"))
        .groupBy("icustay_id")
        .agg(F.expr(f"{sorted_notes_sql} AS notes"))
    )
    return assemble_features(
        stays, [latest_reviews, notes_by_stay], "icustay_id"
    ).selectExpr(
        *IDS,
        f"{_STATUS} AS status",
        "BIGINT(coalesce(array_size(notes), 0)) AS n_notes",
        "array_join(CAST(notes.row_id AS ARRAY<STRING>), ',') AS note_ids",
        r"array_join(notes.text, '\n\n') AS dossier",
    )


def _get_stay_notes(stays: DataFrame, notes: DataFrame) -> DataFrame:
    """Join non-empty notes to stays by patient and admission, or by patient and stay dates if ``hadm_id`` is null."""
    non_empty_notes = notes.filter("text != ''")
    admission_matches = salted_join(
        non_empty_notes.filter("hadm_id IS NOT NULL"), stays, ["subject_id", "hadm_id"]
    )
    patient_matches = salted_join(
        non_empty_notes.filter("hadm_id IS NULL").drop("hadm_id"), stays, ["subject_id"]
    )
    during_stay = (
        "DATE(chartdate) >= DATE(intime) AND (outtime IS NULL OR chartdate <= outtime)"
    )
    return admission_matches.unionByName(patient_matches.filter(during_stay))
