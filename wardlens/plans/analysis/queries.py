"""Analysis cohort queries. Each runs on a directory of source tables and builds only the columns it needs.

Queries that accept ``out_dir`` write their tables there, defaulting to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.effects import effect_table
from wardlens.operators.profile import missing_profile
from wardlens.plans.analysis import (
    adjusted,
    crude,
    descriptive,
    exploration,
    outcomes,
    report,
)
from wardlens.plans.cohort.columns import (
    ANALYSIS_COLUMNS,
    CONTINUOUS_COLUMNS,
    LENGTHS_OF_STAY,
)
from wardlens.plans.cohort.selection import with_kinds
from wardlens.plans.cohort.study import Study
from wardlens.plans.concepts.stays import DEATH_FLAGS
from wardlens.session import run_concurrently
from wardlens.sources.scratch import pin
from wardlens.sources.store import Store
from wardlens.sources.tables import read_tables


def _load_cohort(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = ()
) -> DataFrame:
    return Study.from_folder(spark, data_dir).analysis_cohort(
        [*columns, *DEATH_FLAGS, *LENGTHS_OF_STAY]
    )


def _load_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted.model_design_matrix(
        _load_cohort(spark, data_dir, adjusted.MODEL_COLUMNS)
    )


def _build_descriptive_table(
    spark: SparkSession, data_dir: str, layout: descriptive.TableLayout
) -> DataFrame:
    return descriptive.descriptive_table(
        _load_cohort(spark, data_dir, [*layout.continuous, *layout.categorical]), layout
    )


def _save_cohort(store: Store, data_dir: str) -> DataFrame:
    return store.replace(
        "analysis_cohort",
        with_kinds(_load_cohort(store.spark, data_dir, ANALYSIS_COLUMNS)),
    )


def exploratory_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the cohort, run the exploratory job and return summary statistics for each variable."""
    store = Store(spark, out_dir)
    cohort = _save_cohort(store, data_dir)
    with store.commit("exploratory_summary") as commit:
        exploration.write_exploratory_tables(cohort, commit)
    return store.read("exploratory_summary")


def outcome_analysis_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the cohort, run the outcome analysis job and return the hyperoxemia effect from each analysis."""
    store = Store(spark, out_dir)
    cohort = _save_cohort(store, data_dir)
    with store.commit("outcome_analysis") as commit:
        outcomes.analyse_outcomes(cohort, commit)
    return store.read("outcome_analysis_run")


def mortality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays and deaths in the normoxemia and hyperoxemia groups (the study's main result)."""
    return exploration.mortality_by_group(_load_cohort(spark, data_dir))


def cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each continuous variable."""
    return exploration.cohort_histograms(
        _load_cohort(spark, data_dir, CONTINUOUS_COLUMNS), list(CONTINUOUS_COLUMNS)
    )


def cohort_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cohort's columns by number of missing values."""
    return missing_profile(_load_cohort(spark, data_dir, ANALYSIS_COLUMNS))


def exposure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 75-bin histogram of time-weighted PaO2, with counts per exposure group."""
    return exploration.exposure_histogram(_load_cohort(spark, data_dir))


def mortality_by_exposure_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ICU mortality per 10 mmHg bin of time-weighted PaO2."""
    return exploration.mortality_by_exposure_bin(_load_cohort(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent diagnosis codes among cohort patients."""
    diagnoses_df, icd_lookup_df = read_tables(
        spark, data_dir, "diagnoses_icd", "d_icd_diagnoses"
    )
    return exploration.top_diagnoses(
        _load_cohort(spark, data_dir, ["subject_id"]), diagnoses_df, icd_lookup_df
    )


def table_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demographics, severity and comorbidities, overall and by exposure group."""
    return _build_descriptive_table(spark, data_dir, descriptive.DEMOGRAPHICS)


def table_demographics_printed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the demographics table for the manuscript, with one column per stratum."""
    return report.format_descriptive_table(
        "table_demographics", table_demographics(spark, data_dir)
    )


def table_infection_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize infection sources, overall and by exposure group."""
    return _build_descriptive_table(spark, data_dir, descriptive.SOURCES)


def table_biology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-day blood gases and lab values, overall and by exposure group."""
    return _build_descriptive_table(spark, data_dir, descriptive.BIOLOGY)


def table_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ICU survivors and non-survivors on 36 variables."""
    return _build_descriptive_table(spark, data_dir, descriptive.SURVIVORS)


def table_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes by exposure group, with tests and standardized differences."""
    return _build_descriptive_table(spark, data_dir, descriptive.OUTCOMES)


def report_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Format the five descriptive tables for the manuscript and write them as rows and as a Markdown document."""
    cohort = _load_cohort(spark, data_dir, ANALYSIS_COLUMNS)

    def build_table(layout: descriptive.TableLayout) -> DataFrame:
        return pin(descriptive.descriptive_table(cohort, layout))

    tables = run_concurrently(
        spark,
        {
            name: partial(build_table, layout)
            for name, layout in descriptive.LAYOUTS.items()
        },
    )
    report_df = report.descriptive_report(tables)
    return report.store_report(
        Store(spark, out_dir), "report_tables", report_df, report.descriptive_pages
    )


def report_effect_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nine effect tables, ordered and rounded for publication, as rows and as a Markdown document."""
    report_df = report.effect_report(
        outcomes.effect_analyses(_load_cohort(spark, data_dir, adjusted.MODEL_COLUMNS))
    )
    return report.store_report(
        Store(spark, out_dir), "report_effect_tables", report_df, report.effect_pages
    )


def group_comparison_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all variables between the exposure groups using chi-square, Kruskal-Wallis and F tests."""
    return descriptive.group_comparison_tests(
        _load_cohort(spark, data_dir, ANALYSIS_COLUMNS)
    )


def crude_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unadjusted odds ratios for the association of hyperoxemia with mortality and length of stay."""
    return crude.crude_odds_ratios(_load_cohort(spark, data_dir))


def crude_effect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, rounded unadjusted odds ratios for the forest plot."""
    return report.crude_effect_table(crude_odds_ratios(spark, data_dir))


def cutoff_sweep_crude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unadjusted odds ratio of ICU death at alternative hyperoxemia thresholds."""
    return crude.cutoff_sweep_crude(_load_cohort(spark, data_dir))


def kaplan_meier_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ICU survival curves per exposure group, with numbers at risk and confidence intervals."""
    return crude.kaplan_meier_curves(_load_cohort(spark, data_dir))


def number_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ongoing ICU stays per exposure group at 10-day intervals."""
    return crude.number_at_risk(_load_cohort(spark, data_dir))


def log_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ICU survival between the exposure groups with a log-rank test."""
    return crude.log_rank_test(_load_cohort(spark, data_dir))


def covariate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the candidate covariates on complete cases."""
    return adjusted.covariate_correlations(
        _load_cohort(spark, data_dir, ["sapsii", *adjusted.COVARIATES])
    )


def model_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix for the adjusted models: exposure, nine covariates and outcomes per complete case."""
    return _load_design_matrix(spark, data_dir)


def mortality_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit adjusted logistic models of ICU, hospital and 30-day mortality, with profile-likelihood intervals."""
    return adjusted.mortality_models(
        spark, adjusted.fit_mortality(_load_design_matrix(spark, data_dir))
    )


def mortality_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviances, log-likelihood and AIC of each mortality model."""
    cohort = _load_cohort(spark, data_dir, adjusted.MODEL_COLUMNS)
    return adjusted.mortality_model_fit(
        cohort, adjusted.fit_mortality(adjusted.model_design_matrix(cohort), profile=())
    )


def mortality_effect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, rounded odds ratios for the ICU mortality forest plot."""
    fits = adjusted.fit_mortality(
        _load_design_matrix(spark, data_dir), ["death_icu"], profile=adjusted.TERMS
    )
    return adjusted.mortality_effect_table(spark, fits["death_icu"])


def fitted_icu_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure and adjusted probability of ICU death for each modelled stay."""
    design = _load_design_matrix(spark, data_dir)
    return adjusted.fitted_icu_risk(
        design, adjusted.fit_mortality(design, ["death_icu"], profile=())["death_icu"]
    )


def risk_exposure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of the adjusted probability of ICU death against PaO2, with a 95% confidence band."""
    return adjusted.risk_exposure_curve(fitted_icu_risk(spark, data_dir))


def stay_length_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit adjusted count models of ICU and hospital length of stay, in days."""
    return adjusted.stay_length_models(
        spark, adjusted.fit_stay_lengths(_load_design_matrix(spark, data_dir))
    )


def stay_length_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-likelihood and AIC of each length-of-stay model."""
    return adjusted.stay_length_model_fit(
        spark, adjusted.fit_stay_lengths(_load_design_matrix(spark, data_dir))
    )


def cutoff_sweep_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted odds ratio of ICU death at alternative hyperoxemia thresholds."""
    return adjusted.cutoff_sweep_adjusted(_load_design_matrix(spark, data_dir))


def cox_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted hazard ratios for ICU death."""
    return adjusted.cox_model(
        spark, adjusted.fit_hazard(_load_design_matrix(spark, data_dir))
    )


def cox_effect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, rounded hazard ratios for the Cox model forest plot."""
    return effect_table(cox_model(spark, data_dir), adjusted.TERM_LABELS, p_digits=5)


def cox_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three global tests and the concordance of the Cox model."""
    design = _load_design_matrix(spark, data_dir)
    return adjusted.cox_model_tests(design, adjusted.fit_hazard(design))


def proportional_hazards_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the assumption that each term's hazard ratio is constant over the ICU stay."""
    design = _load_design_matrix(spark, data_dir)
    return adjusted.proportional_hazards_check(design, adjusted.fit_hazard(design))


def multiple_imputation_effect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write 20 imputed cohorts and pool their adjusted estimates of the effect of hyperoxemia on ICU death."""
    imputed_df = adjusted.imputed_cohorts(
        _load_cohort(spark, data_dir, adjusted.MODEL_COLUMNS)
    )
    return adjusted.pooled_exposure_effect(
        Store(spark, out_dir).replace("imputed_cohorts", imputed_df)
    )


def propensity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare covariates and mortality by exposure group, before and after inverse-probability weighting."""
    return adjusted.propensity_balance(_load_design_matrix(spark, data_dir))
