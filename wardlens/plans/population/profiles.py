"""Data profiles computed over entire source tables."""

from pyspark.sql import DataFrame

from wardlens.functions.expressions import as_aliased_columns
from wardlens.functions.numbers import finite_or_null, is_finite
from wardlens.operators.quantiles import numeric_summary, value_counts
from wardlens.operators.reshape import crosstab
from wardlens.plans.concepts.stays import join_stays

ADMISSION_TYPES = ("ELECTIVE", "EMERGENCY", "URGENT", "NEWBORN")

# A sketch's rank error is at most the number of values divided by its accuracy.
APPROX_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 2_500

DISTINCT_RELATIVE_SD = 0.02


def lab_value_profile(labevents: DataFrame) -> DataFrame:
    """Compute counts, exact quartiles and spread of each item's finite values, deduplicating redelivered results."""
    lab_results = labevents.selectExpr(
        "row_id", "itemid", f"{finite_or_null('valuenum')} AS value"
    )
    summary = numeric_summary(
        value_counts(lab_results.distinct().drop("row_id")), ["itemid"]
    )
    return summary.select(
        "itemid",
        "n",
        "n_missing",
        "minimum",
        "q1",
        "median",
        "mean",
        "q3",
        "maximum",
        "sd",
    )


def lab_quantiles_approx(labevents: DataFrame) -> DataFrame:
    """Estimate each item's quantiles with mergeable sketches, in one scan and without shuffling raw rows."""
    percentages = ", ".join(map(str, APPROX_QUANTILES.values()))
    aggregates = {
        "n": "count(*)",
        "quantiles": f"percentile_approx(valuenum, array({percentages}), {QUANTILE_ACCURACY})",
    }
    summary = (
        labevents.filter(is_finite("valuenum"))
        .groupBy("itemid")
        .agg(*as_aliased_columns(aggregates))
    )
    return summary.selectExpr(
        "itemid",
        "n",
        *(
            f"quantiles[{index}] AS {name}"
            for index, name in enumerate(APPROX_QUANTILES)
        ),
    )


def patients_per_code_approx(diagnoses: DataFrame) -> DataFrame:
    """Return each code's row count and HyperLogLog estimates of its distinct patients and admissions."""
    aggregates = {
        "n_rows": "count(*)",
        "approx_patients": f"approx_count_distinct(subject_id, {DISTINCT_RELATIVE_SD})",
        "approx_admissions": f"approx_count_distinct(hadm_id, {DISTINCT_RELATIVE_SD})",
    }
    return (
        diagnoses.filter("icd9_code IS NOT NULL")
        .groupBy("icd9_code")
        .agg(*as_aliased_columns(aggregates))
    )


def unit_admission_crosstab(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count stays by first care unit and admission type."""
    stays_with_type = join_stays(
        stays, admissions.select("hadm_id", "admission_type"), "hadm_id"
    )
    pivot_columns = {
        f"n_{admission_type.lower()}": admission_type
        for admission_type in ADMISSION_TYPES
    }
    return crosstab(
        stays_with_type,
        "first_careunit",
        "admission_type",
        pivot_columns,
        other="n_other",
    )
