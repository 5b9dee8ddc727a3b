"""Models of the effect of hyperoxemia, adjusted for nine covariates."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.expressions import as_columns, sql_in
from wardlens.functions.flags import flag, threshold_flags
from wardlens.models.counts import fit_truncated_negbin
from wardlens.models.cox import (
    CoxFit,
    cox_regression,
    cox_summary,
    proportional_hazards_test,
)
from wardlens.models.design import Formula, design_matrix
from wardlens.models.effects import INTERCEPT, Fit, coefficient_table, effect_table
from wardlens.models.imputation import impute, pool_estimates
from wardlens.models.loess import loess
from wardlens.models.logistic import (
    fit_statistics,
    fitted_probability,
    logistic_regression,
)
from wardlens.operators.compare import standardized_difference
from wardlens.operators.profile import correlation_matrix
from wardlens.operators.reshape import to_long
from wardlens.plans.analysis.crude import CUTOFFS, cutoff_tables
from wardlens.plans.cohort.columns import LENGTHS_OF_STAY
from wardlens.plans.cohort.exposure import EXPOSED
from wardlens.plans.concepts.stays import DEATH_FLAGS
from wardlens.sources.literals import create_literal_df

# Covariates and their report labels. Binary flags are dummy-encoded with 0 as the reference level.
COVARIATES = {
    "sofa": "SOFA score",
    "comorbidity_liver": "Hepatic comorbidity",
    "comorbidity_cancer": "Cancer",
    "lactate_max_firstday": "Serum lactate",
    "ph_min_firstday": "pH",
    "bicarbonate_min_firstday": "Bicarbonate",
    "bilirubin_max_firstday": "Bilirubin",
    "creatinine_max_firstday": "Creatinine",
    "source_other": "Other/unknown infection source",
}
FLAG_TERMS = {
    name: f"{name}1"
    for name in ("comorbidity_liver", "comorbidity_cancer", "source_other")
}

EXPOSURE = "hypero2_bin"
TERM_LABELS = {
    EXPOSURE: "Hyperoxemia",
    **{FLAG_TERMS.get(name, name): label for name, label in COVARIATES.items()},
}
TERMS = tuple(TERM_LABELS)
COVARIATE_TERMS = TERMS[1:]

IMPUTATIONS = 20

# Cohort columns required by the models.
MODEL_COLUMNS = (*COVARIATES, *DEATH_FLAGS, *LENGTHS_OF_STAY)


def model_design_matrix(cohort: DataFrame, complete_only: bool = True) -> DataFrame:
    """Build the design matrix of ten terms, exposure and outcomes per stay. Drops incomplete cases by default."""
    passthrough_cols = ["twavg_po2", *DEATH_FLAGS, *LENGTHS_OF_STAY]
    flagged_df = cohort.withColumn(EXPOSURE, flag(EXPOSED))
    levels = dict.fromkeys(FLAG_TERMS, (0, 1))
    design = design_matrix(
        flagged_df,
        [EXPOSURE, *COVARIATES],
        levels,
        ["icustay_id", *passthrough_cols],
        complete_only,
    )
    return design.select("icustay_id", *TERMS, *passthrough_cols)


def covariate_correlations(cohort: DataFrame) -> DataFrame:
    """Compute the correlation matrix used for covariate selection. Includes SAPS II, which was also a candidate."""
    return correlation_matrix(
        cohort.withColumn(EXPOSURE, flag(EXPOSED)), ["sapsii", EXPOSURE, *COVARIATES]
    )


def fit_mortality(
    design: DataFrame,
    outcomes: Sequence[str] = DEATH_FLAGS,
    profile: Collection[str] = (INTERCEPT, *TERMS),
) -> dict[str, Fit]:
    """Fit a logistic regression per outcome, with profile-likelihood intervals for the terms in ``profile``."""
    return logistic_regression(
        design, {outcome: Formula(outcome, TERMS) for outcome in outcomes}, profile
    )


def mortality_models(spark: SparkSession, fits: Mapping[str, Fit]) -> DataFrame:
    """Return the odds ratio for each term in the mortality models."""
    return (
        coefficient_table(spark, fits).withColumnRenamed("model", "outcome").drop("n")
    )


def mortality_model_fit(cohort: DataFrame, fits: Mapping[str, Fit]) -> DataFrame:
    """Return the fit statistics and the number of cohort stays dropped for missing values."""
    stats_df = fit_statistics(cohort.sparkSession, fits)
    return stats_df.selectExpr(
        "model AS outcome",
        "n",
        "n_events",
        f"{cohort.count()} - n AS n_dropped",
        *stats_df.columns[3:],
    )


def mortality_effect_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Format one mortality model as a labelled, rounded effect table."""
    return effect_table(coefficient_table(spark, {"": fit}), TERM_LABELS)


def fitted_icu_risk(design: DataFrame, fit: Fit) -> DataFrame:
    """Predict the probability of ICU death for each complete case; null if the model did not converge."""
    return design.select(
        "icustay_id",
        "twavg_po2",
        "death_icu",
        fitted_probability(fit.estimates).alias("probability"),
    )


def risk_exposure_curve(risks_df: DataFrame) -> DataFrame:
    """Fit a LOESS curve of ``fitted_icu_risk`` against time-weighted PaO2."""
    return loess(risks_df, "twavg_po2", "probability")


def fit_stay_lengths(design: DataFrame) -> dict[str, Fit]:
    """Fit a truncated negative binomial model for each length-of-stay outcome, in whole days."""
    return fit_truncated_negbin(
        design, {outcome: Formula(outcome, TERMS) for outcome in LENGTHS_OF_STAY}
    )


def stay_length_models(spark: SparkSession, fits: Mapping[str, Fit]) -> DataFrame:
    """Return the ratio of means for each term in the length-of-stay models."""
    return coefficient_table(spark, fits).withColumnRenamed("model", "outcome")


def stay_length_model_fit(spark: SparkSession, fits: Mapping[str, Fit]) -> DataFrame:
    """Return the sample size, log-likelihood and AIC of each length-of-stay model."""
    rows = [
        (outcome, fit.n, len(fit.terms), fit.log_likelihood, fit.converged)
        for outcome, fit in fits.items()
    ]
    schema = "outcome STRING, n BIGINT, n_terms INT, log_likelihood DOUBLE, converged BOOLEAN"
    stats_df = create_literal_df(spark, rows, schema)
    return stats_df.selectExpr(
        "outcome",
        "n",
        "log_likelihood",
        "2 * (n_terms - log_likelihood) AS aic",
        "converged",
    )


def fit_hazard(design: DataFrame) -> CoxFit:
    """Fit a Cox proportional-hazards model of ICU death. Survivors are censored at ICU discharge."""
    return cox_regression(design, "los_icu", "death_icu", TERMS)


def cox_model(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Return the hazard ratio for each term in the Cox model."""
    return coefficient_table(spark, {"": fit}).drop("model", "n")


def cox_model_tests(design: DataFrame, fit: CoxFit) -> DataFrame:
    """Compute the global tests and concordance of the Cox model."""
    return cox_summary(design, "los_icu", "death_icu", fit)


def proportional_hazards_check(design: DataFrame, fit: CoxFit) -> DataFrame:
    """Test the proportional-hazards assumption, per term and globally."""
    return proportional_hazards_test(design, "los_icu", "death_icu", fit)


def imputed_cohorts(cohort: DataFrame, n_imputations: int = IMPUTATIONS) -> DataFrame:
    """Run multiple imputation on the cohort, drawing missing terms conditional on the other terms and ICU death."""
    design = model_design_matrix(cohort, complete_only=False)
    flags = (EXPOSURE, *FLAG_TERMS.values(), "death_icu")
    return impute(design, "icustay_id", [*TERMS, "death_icu"], flags, n_imputations)


def pooled_exposure_effect(
    imputed_df: DataFrame, n_imputations: int = IMPUTATIONS
) -> DataFrame:
    """Estimate the adjusted log odds ratio of ICU death per imputed cohort; ``imputation`` 0 is the pooled estimate."""
    outcomes = {
        f"death_{i}": f"IF(imputation = {i}, death_icu, NULL)"
        for i in range(1, n_imputations + 1)
    }
    fits = fit_mortality(
        imputed_df.withColumns(as_columns(outcomes)), list(outcomes), profile=()
    )
    effects = [
        (fit.estimates.get(EXPOSURE), fit.std_errors.get(EXPOSURE))
        for fit in fits.values()
    ]
    counts = (
        imputed_df.filter("imputation = 1")
        .selectExpr("count(*)", "count_if(size(imputed) > 0)")
        .first()
    )
    rows = [
        (i, *counts, *effect)
        for i, effect in enumerate([pool_estimates(*zip(*effects)), *effects])
    ]
    schema = "imputation INT, n BIGINT, n_incomplete BIGINT, estimate DOUBLE, std_error DOUBLE"
    return create_literal_df(imputed_df.sparkSession, rows, schema)


def cutoff_sweep_adjusted(
    design: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Estimate the adjusted odds ratio of ICU death for PaO2 above each cutoff."""
    cutoff_flags = {
        f"above_{cutoff}": exposed
        for cutoff, exposed in threshold_flags("twavg_po2", cutoffs).items()
    }
    formulas = {
        term: Formula("death_icu", (term, *COVARIATE_TERMS)) for term in cutoff_flags
    }
    fits = logistic_regression(
        design.withColumns(cutoff_flags), formulas, profile=cutoff_flags
    )
    return (
        cutoff_tables(design, cutoffs)
        .selectExpr("cutoff", "'above_' || cutoff AS term", "a + b AS n_exposed")
        .join(coefficient_table(design.sparkSession, fits), "term")
        .select(
            "cutoff", "n", "n_exposed", "ratio", "low", "high", "p_value", "converged"
        )
    )


def propensity_balance(design: DataFrame) -> DataFrame:
    """Compare covariates and mortality by exposure group, before and after inverse-probability weighting."""
    fit = logistic_regression(design, {EXPOSURE: Formula(EXPOSURE, COVARIATE_TERMS)})[
        EXPOSURE
    ]
    weighted_df = design.withColumn(
        "propensity", fitted_probability(fit.estimates)
    ).selectExpr(
        "*",
        f"INT({EXPOSURE}) AS group",
        f"try_divide(1, IF({EXPOSURE} = 1, propensity, 1 - propensity)) AS weight",
    )
    variables = [*COVARIATE_TERMS, *DEATH_FLAGS]
    is_flag = sql_in("variable", [*FLAG_TERMS.values(), *DEATH_FLAGS])
    long_df = to_long(weighted_df, ["group", "weight"], variables)
    balance_df = standardized_difference(
        long_df, ["variable"], groups=(0, 1), is_flag=is_flag, weight="weight"
    )
    return (
        create_literal_df(design.sparkSession, zip(variables), "variable STRING")
        .join(balance_df, "variable", "left")
        .selectExpr(
            "variable",
            "mean_0 AS mean_normo",
            "mean_1 AS mean_hyper",
            "weighted_0 AS weighted_normo",
            "weighted_1 AS weighted_hyper",
            "smd AS smd_before",
            "weighted_smd AS smd_after",
        )
    )
