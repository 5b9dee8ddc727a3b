"""Outcome analysis job that builds all tables and models for a saved cohort."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from wardlens.operators.reshape import union_by_name
from wardlens.plans.analysis import adjusted, crude, descriptive, exploration
from wardlens.plans.cohort.exposure import HIGH_OXYGEN
from wardlens.session import run_concurrently
from wardlens.sources.store import Commit

# Effect measure for each table that reports a hyperoxemia effect estimate.
MEASURES = {
    "crude_odds_ratios": "odds_ratio",
    "mortality_models": "odds_ratio",
    "stay_length_models": "mean_ratio",
    "cox_model": "hazard_ratio",
    "cutoff_sweep_crude": "odds_ratio",
    "cutoff_sweep_adjusted": "odds_ratio",
}


def analyse_outcomes(cohort: DataFrame, commit: Commit) -> None:
    """Write all descriptive tables, models and curves, and summarize the exposure effects in ``outcome_analysis_run``.

    A model with no finite estimates produces nulls and does not block the other models.
    """
    spark = cohort.sparkSession
    design = adjusted.model_design_matrix(cohort)
    fit_fns = {
        "mortality": adjusted.fit_mortality,
        "lengths": adjusted.fit_stay_lengths,
        "hazard": adjusted.fit_hazard,
    }
    jobs = {name: partial(fit_fn, design) for name, fit_fn in fit_fns.items()}
    results = run_concurrently(
        spark, {**jobs, "tables": lambda: _write_tables(cohort, design, commit)}
    )
    mortality_fits, los_fits, cox_fit, written_tables = results.values()

    risks_df = adjusted.fitted_icu_risk(design, mortality_fits["death_icu"])
    written_tables |= commit.replace_all(
        {
            "risk_exposure_curve": lambda: adjusted.risk_exposure_curve(risks_df),
            "fitted_icu_risk": lambda: risks_df,
            "mortality_models": lambda: adjusted.mortality_models(
                spark, mortality_fits
            ),
            "mortality_model_fit": lambda: adjusted.mortality_model_fit(
                cohort, mortality_fits
            ),
            "mortality_effect_table": lambda: adjusted.mortality_effect_table(
                spark, mortality_fits["death_icu"]
            ),
            "stay_length_models": lambda: adjusted.stay_length_models(spark, los_fits),
            "stay_length_model_fit": lambda: adjusted.stay_length_model_fit(
                spark, los_fits
            ),
            "cox_model": lambda: adjusted.cox_model(spark, cox_fit),
            "cox_model_tests": lambda: adjusted.cox_model_tests(design, cox_fit),
        }
    )
    commit.replace("outcome_analysis_run", exposure_effects(written_tables))


def _write_tables(
    cohort: DataFrame, design: DataFrame, commit: Commit
) -> dict[str, DataFrame]:
    return commit.replace_all(
        {
            "cutoff_sweep_adjusted": lambda: adjusted.cutoff_sweep_adjusted(design),
            "crude_odds_ratios": lambda: crude.crude_odds_ratios(cohort),
            **{
                name: partial(descriptive.descriptive_table, cohort, layout)
                for name, layout in descriptive.LAYOUTS.items()
            },
            "exposure_histogram": lambda: exploration.exposure_histogram(cohort),
            "covariate_correlations": lambda: adjusted.covariate_correlations(cohort),
            "cutoff_sweep_crude": lambda: crude.cutoff_sweep_crude(cohort),
            "kaplan_meier_curves": lambda: crude.kaplan_meier_curves(cohort),
            "number_at_risk": lambda: crude.number_at_risk(cohort),
            "log_rank_test": lambda: crude.log_rank_test(cohort),
        }
    )


def effect_analyses(cohort: DataFrame) -> dict[str, DataFrame]:
    """Run only the analyses in ``MEASURES``, concurrently on the same cohort."""
    spark = cohort.sparkSession
    design = adjusted.model_design_matrix(cohort)
    analyses = {
        "crude_odds_ratios": lambda: crude.crude_odds_ratios(cohort),
        "mortality_models": lambda: adjusted.mortality_models(
            spark, adjusted.fit_mortality(design)
        ),
        "stay_length_models": lambda: adjusted.stay_length_models(
            spark, adjusted.fit_stay_lengths(design)
        ),
        "cox_model": lambda: adjusted.cox_model(spark, adjusted.fit_hazard(design)),
        "cutoff_sweep_crude": lambda: crude.cutoff_sweep_crude(cohort),
        "cutoff_sweep_adjusted": lambda: adjusted.cutoff_sweep_adjusted(design),
    }
    return run_concurrently(spark, analyses)


def exposure_effects(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exposure effect rows from the tables in ``MEASURES``."""
    defaults = {
        "outcome": "'death_icu'",
        "cutoff": str(HIGH_OXYGEN),
        "term": f"'{adjusted.EXPOSURE}'",
    }

    def select_effects(name: str) -> DataFrame:
        default_exprs = (
            f"{value} AS {col}"
            for col, value in defaults.items()
            if col not in tables[name].columns
        )
        exposure_df = (
            tables[name]
            .selectExpr("*", *default_exprs)
            .filter(f"term = {defaults['term']}")
        )
        return exposure_df.selectExpr(
            f"'{name}' AS analysis",
            "outcome",
            "cutoff",
            f"'{MEASURES[name]}' AS measure",
            *crude.EFFECT_COLUMNS,
        )

    return union_by_name(map(select_effects, MEASURES))
