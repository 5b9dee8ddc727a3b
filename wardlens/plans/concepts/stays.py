"""ICU stay attributes derived from patients and admissions: age, length of stay and mortality."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.categories import replace_where
from wardlens.functions.flags import deadline_flags
from wardlens.functions.times import days_between, shift_time
from wardlens.operators.joins import spread_join
from wardlens.operators.ordered import with_dense_rank
from wardlens.operators.skew import Split, plan_split
from wardlens.operators.temporal import interval_join

# The first day ends this many hours after ICU admission. The lab window also covers a few hours before admission.
FIRST_DAY_HOURS = 24
LAB_LEAD_HOURS = 6
END_OF_FIRST_DAY = f"intime + INTERVAL {FIRST_DAY_HOURS} HOURS"

DAYS_PER_YEAR = 365.242

# For privacy, the ages of patients over 89 are recorded as just over 300.
MASKED_AGE, OLDEST_AGE = 300, 89.0

DETAIL_COLUMNS = (
    "gender",
    "admission_type",
    "admission_age",
    "los_icu",
    "los_hospital",
    "icustay_seq",
)
DEATH_FLAGS = ("death_icu", "death_hosp", "death_thirtydays")


def join_stays(
    stays: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join stays to patient-level or admission-level rows, handling skew in the join key."""
    return spread_join(stays, other, plan_split(stays, [key], "icustay_id"), how)


def join_first_day_results(
    stays: DataFrame, results: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join lab results to each stay whose first-day lab window contains them, adding its ID and ``extra_columns``."""
    stay_starts = stays.select("icustay_id", "subject_id", "intime", *extra_columns)
    return interval_join(
        stay_starts,
        results,
        "subject_id",
        "intime",
        "charttime",
        LAB_LEAD_HOURS,
        FIRST_DAY_HOURS,
    )


def with_icu_outcome(
    stays: DataFrame, patients: DataFrame, patient_split: Split | None = None
) -> DataFrame:
    """Add the patient columns, the ICU length of stay in days (``los_icu``) and the ICU mortality flag."""
    if patient_split is None:
        patient_split = plan_split(stays, ["subject_id"], "icustay_id")
    return spread_join(
        stays, patients.withColumnRenamed("expire_flag", "death"), patient_split, "left"
    ).withColumns(
        {
            "los_icu": days_between("intime", "outtime"),
            **deadline_flags("dod", {"death_icu": "outtime"}),
        }
    )


def build_stay_profile(
    stays: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Add ``DETAIL_COLUMNS``, ``death`` and ``DEATH_FLAGS`` to every stay."""
    n_stays = stays.count()
    admission_split, patient_split = (
        plan_split(stays, [key], "icustay_id", n_stays)
        for key in ("hadm_id", "subject_id")
    )
    ranked = with_dense_rank(stays, admission_split, "intime", "icustay_seq")
    with_admissions = spread_join(
        ranked, admissions.drop("subject_id"), admission_split, "left"
    )
    derived_columns = {
        "admission_age": days_between("dob", "admittime") / DAYS_PER_YEAR,
        "los_hospital": days_between("admittime", "dischtime"),
        **deadline_flags(
            "dod",
            {
                "death_hosp": "dischtime",
                "death_thirtydays": shift_time("admittime", 30 * 24),
            },
        ),
    }
    profile = with_icu_outcome(with_admissions, patients, patient_split).withColumns(
        derived_columns
    )
    return profile.drop("dob", "dod", "admittime", "dischtime")


def normalize_masked_ages(df: DataFrame) -> DataFrame:
    """Replace masked ages with 89 if the DataFrame has an ``admission_age`` column."""
    if "admission_age" not in df.columns:
        return df
    age = replace_where(
        "admission_age", F.col("admission_age") > MASKED_AGE, OLDEST_AGE
    )
    return df.withColumn("admission_age", age).withMetadata(
        "admission_age", df.schema["admission_age"].metadata
    )


def fill_missing_stays(
    stays: DataFrame, summary: DataFrame, defaults: Mapping[str, float] | None = None
) -> DataFrame:
    """Left join all stays to a per-stay summary, filling nulls with ``defaults`` where provided."""
    joined = stays.select("icustay_id").join(summary, "icustay_id", "left")
    return joined.fillna(dict(defaults)) if defaults else joined
