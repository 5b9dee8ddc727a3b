"""Validate and merge manually entered chart reviews, which record infection sources and patient exclusions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.selection import annotation_template
from wardlens.plans.cohort.columns import IDS
from wardlens.plans.cohort.rules import IN_SHOCK
from wardlens.plans.concepts.stays import join_stays
from wardlens.sources.schemas import INFECTION_SOURCES
from wardlens.sources.store import Store, hash_partition_expr

CURRENT_TABLE = "review_merge"
INVALID_TABLE = "invalid_reviews"

REVIEW_FLAG_COLUMNS = ("not_sepsis", *INFECTION_SOURCES)
_IS_VALID = " AND ".join(
    f"coalesce({name}, 0) IN (0, 1)" for name in REVIEW_FLAG_COLUMNS
)


def build_infection_source_template(features: DataFrame) -> DataFrame:
    """Build a blank template for annotating the infection source of each eligible septic shock stay."""
    return annotation_template(features.filter(IN_SHOCK), IDS, INFECTION_SOURCES)


def get_invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a flag other than 0, 1 or null, adding a ``reason`` that lists each invalid value."""
    error_exprs = ", ".join(
        f"IF({name} NOT IN (0, 1), '{name} is ' || {name}, NULL)"
        for name in REVIEW_FLAG_COLUMNS
    )
    return reviews.filter(f"NOT ({_IS_VALID})").selectExpr(
        "*", f"concat_ws('; ', {error_exprs}) AS reason"
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review record per stay. Null timestamps rank oldest; the highest ID breaks ties."""
    latest = F.max(
        F.struct(
            "reviewed_at", "review_id", "subject_id", "hadm_id", *REVIEW_FLAG_COLUMNS
        )
    ).alias("latest")
    columns = (
        "subject_id",
        "hadm_id",
        "review_id",
        "reviewed_at",
        *REVIEW_FLAG_COLUMNS,
    )
    latest_reviews = reviews.filter(_IS_VALID).groupBy("icustay_id").agg(latest)
    return latest_reviews.select("icustay_id", *(f"latest.{name}" for name in columns))


def excluded_patients(latest_reviews: DataFrame) -> DataFrame:
    """Return the distinct ``subject_id`` of patients with a stay whose latest review rules out sepsis."""
    return latest_reviews.filter("not_sepsis = 1").select("subject_id").distinct()


def ruled_out_stays(stays: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return all stays of the excluded patients, flagged as ``ruled_out``."""
    return join_stays(stays, excluded_ids, "subject_id", "left_semi").selectExpr(
        "icustay_id", "true AS ruled_out"
    )


def merge_reviews(store: Store, batch: DataFrame, label: str = "reviews") -> None:
    """Upsert a batch into the current reviews table and quarantine its invalid reviews.

    Only stays in the batch are processed. The merge is idempotent, and batches may arrive in any order.
    """
    candidates = batch
    if store.exists(CURRENT_TABLE):
        batch_keys = batch.select("icustay_id").distinct()
        candidates = batch.unionByName(
            store.read(CURRENT_TABLE, near=batch).join(
                batch_keys, "icustay_id", "left_semi"
            )
        )
    with store.commit(label) as commit:
        commit.merge(
            CURRENT_TABLE,
            get_latest_reviews(candidates),
            ["icustay_id"],
            hash_partition_expr("icustay_id"),
        )
        commit.merge(
            INVALID_TABLE,
            get_invalid_reviews(batch).dropDuplicates(["review_id"]),
            ["review_id"],
        )
