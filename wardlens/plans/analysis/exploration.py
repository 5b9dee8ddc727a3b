"""Exploratory analysis of the cohort: distributions, missing values, crude mortality and frequent diagnoses."""

from pyspark.sql import DataFrame

from wardlens.functions.expressions import literal
from wardlens.functions.numbers import round_quotient
from wardlens.functions.text import format_count
from wardlens.operators.joins import salted_join
from wardlens.operators.kinds import CONTINUOUS, select_columns
from wardlens.operators.profile import (
    binned_event_rate,
    describe,
    histogram,
    missing_profile,
)
from wardlens.operators.reshape import aggregate_rows, top_k_counts
from wardlens.plans.cohort.exposure import GROUPS
from wardlens.plans.concepts.diagnoses import with_titles
from wardlens.plans.concepts.stays import DEATH_FLAGS, normalize_masked_ages
from wardlens.sources.store import Commit

PROFILE_COLUMNS = (
    "variable",
    "kind",
    "level",
    "n",
    "n_missing",
    "percent",
    "minimum",
    "q1",
    "median",
    "mean",
    "q3",
    "maximum",
)


def write_exploratory_tables(cohort: DataFrame, commit: Commit) -> None:
    """Write the exploratory tables for a saved cohort. Its columns must be annotated with their kinds."""
    normalized_df = normalize_masked_ages(cohort)
    commit.replace_all(
        {
            "exploratory_summary": lambda: describe(normalized_df).select(
                *PROFILE_COLUMNS
            ),
            "cohort_histograms": lambda: cohort_histograms(
                cohort, select_columns(cohort, CONTINUOUS)
            ),
            "cohort_missing_profile": lambda: missing_profile(cohort),
            "mortality_by_exposure_bin": lambda: mortality_by_exposure_bin(cohort),
        }
    )


def cohort_histograms(
    cohort: DataFrame, columns: list[str], bins: int = 30
) -> DataFrame:
    """Compute a histogram for each column, treating masked ages as 89."""
    return histogram(normalize_masked_ages(cohort), columns, bins)


def exposure_histogram(cohort: DataFrame, bins: int = 75) -> DataFrame:
    """Compute a histogram of time-weighted PaO2, with counts per exposure group."""
    return histogram(
        cohort,
        ["twavg_po2"],
        bins,
        "hypero2",
        {f"n_{group}": group for group in GROUPS},
    ).drop("variable")


def mortality_by_exposure_bin(cohort: DataFrame, bin_width: int = 10) -> DataFrame:
    """Count ICU deaths and survivors per PaO2 bin of ``bin_width`` mmHg."""
    rates_df = binned_event_rate(cohort, "twavg_po2", "death_icu", bin_width)
    return rates_df.withColumnsRenamed(
        {"events": "deaths", "non_events": "survivors", "rate": "death_ratio"}
    )


def mortality_by_group(cohort: DataFrame) -> DataFrame:
    """Count stays and deaths per exposure group, including empty groups."""
    group_aggs = (
        {
            "hypero2": group,
            "n_stays": f"count_if(hypero2 = {group})",
            **{
                flag.replace(
                    "death", "deaths"
                ): f"count_if(hypero2 = {group} AND {flag} = 1)"
                for flag in DEATH_FLAGS
            },
        }
        for group in map(literal, GROUPS)
    )
    return aggregate_rows(cohort, group_aggs).selectExpr(
        "*", "try_divide(deaths_icu, n_stays) AS icu_mortality"
    )


def top_diagnoses(
    cohort: DataFrame, diagnoses_df: DataFrame, icd_lookup_df: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` diagnosis codes across all admissions of cohort patients, with rates per 100 cohort stays."""
    n_stays = cohort.count()
    cohort_codes_df = salted_join(
        diagnoses_df,
        cohort.select("subject_id").distinct(),
        ["subject_id"],
        "left_semi",
    )
    top_codes_df = top_k_counts(cohort_codes_df, ["icd9_code"], k)
    percent = round_quotient(
        f"try_divide(100 * n, {n_stays})",
        "100 * n",
        str(n_stays),
        digits=1,
        half_even=True,
    )
    return (
        with_titles(top_codes_df, icd_lookup_df)
        .select("position", "icd9_code", "short_title", "n", percent.alias("percent"))
        .withColumn("label", format_count("n", "percent"))
    )
