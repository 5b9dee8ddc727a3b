"""Profiling, screening and prediction queries over all stays in a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numbers import checked_bigint
from wardlens.functions.times import parse_time
from wardlens.operators.concordance import PAIR_COUNT_COLUMNS
from wardlens.plans.cohort.columns import IDS, SEVERITY_SCORES
from wardlens.plans.concepts.stays import with_icu_outcome
from wardlens.plans.population import prediction, profiles, screens
from wardlens.sources.scratch import pin
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables, read_tables


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = with_icu_outcome(*read_tables(spark, data_dir, "icustays", "patients"))
    return pin(
        outcomes.select(*IDS, "intime", "los_icu", "death_icu", *SEVERITY_SCORES)
    )


def lab_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, missing counts, exact quartiles and spread for each lab item."""
    return profiles.lab_value_profile(*read_tables(spark, data_dir, "labevents"))


def lab_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each lab item, with a rank error of at most 0.1%."""
    return profiles.lab_quantiles_approx(*read_tables(spark, data_dir, "labevents"))


def patients_per_code_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients and admissions per diagnosis code."""
    return profiles.patients_per_code_approx(
        *read_tables(spark, data_dir, "diagnoses_icd")
    )


def unit_admission_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stays by first care unit and admission type."""
    return profiles.unit_admission_crosstab(
        *read_tables(spark, data_dir, "icustays", "admissions")
    )


def lab_unit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lab item, test whether the first result of a stay differs between care units."""
    return screens.lab_unit_comparison(
        *read_tables(spark, data_dir, "icustays", "labevents")
    )


def lab_mortality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lab item, fit a logistic regression of ICU death on the first result of a stay."""
    return screens.lab_mortality_screen(
        _read_outcomes(spark, data_dir), *read_tables(spark, data_dir, "labevents")
    )


def diagnosis_mortality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unadjusted association between each diagnosis code and ICU death."""
    diagnoses, code_lookup = read_tables(
        spark, data_dir, "diagnoses_icd", "d_icd_diagnoses"
    )
    return screens.diagnosis_mortality_screen(
        _read_outcomes(spark, data_dir), diagnoses, code_lookup
    )


def survival_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ICU survival at 7, 14 and 28 days for each diagnosis code."""
    return screens.survival_by_diagnosis(
        _read_outcomes(spark, data_dir), *read_tables(spark, data_dir, "diagnoses_icd")
    )


def severity_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each severity score's concordance index for time to ICU death."""
    concordance_df = screens.severity_concordance(_read_outcomes(spark, data_dir))
    return concordance_df.withColumns(
        {name: checked_bigint(name) for name in PAIR_COUNT_COLUMNS}
    )


def icu_mortality_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2212-01-01",
) -> DataFrame:
    """Train a mortality model on stays that began before ``train_before``, save it, and score the later stays."""
    stays = pin(
        prediction.build_prediction_features(Tables.from_folder(spark, data_dir))
    )
    is_training = F.col("intime") < parse_time(F.lit(train_before))
    store = Store(spark, out_dir)
    store.replace("icu_mortality_model", prediction.train(stays.filter(is_training)))
    return prediction.score(
        stays.filter(~is_training), store.read("icu_mortality_model")
    )
