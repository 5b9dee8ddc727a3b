"""Unadjusted associations between hyperoxemia and the outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.functions.flags import flag
from wardlens.models.design import Formula
from wardlens.models.effects import coefficient_table
from wardlens.models.logistic import logistic_regression
from wardlens.operators import survival
from wardlens.operators.odds import odds_ratio, build_contingency_tables
from wardlens.plans.cohort.columns import LENGTHS_OF_STAY
from wardlens.plans.cohort.exposure import EXPOSED, GROUPS
from wardlens.plans.concepts.stays import DEATH_FLAGS

# Alternative PaO2 thresholds for hyperoxemia, in mmHg.
CUTOFFS = (100, 200, 300)

RISK_TABLE_DAYS = tuple(range(0, 61, 10))
EFFECT_COLUMNS = ("ratio", "low", "high", "p_value")


def crude_odds_ratios(cohort: DataFrame) -> DataFrame:
    """Compute the odds ratio for each mortality outcome, and the odds ratio of exposure per ICU or hospital day."""
    mortality_df = odds_ratio(
        build_contingency_tables(
            cohort, {name: (EXPOSED, f"{name} = 1") for name in DEATH_FLAGS}, "outcome"
        )
    )
    formulas = {los_col: Formula("exposed", [los_col]) for los_col in LENGTHS_OF_STAY}
    fits = logistic_regression(
        cohort.withColumn("exposed", flag(EXPOSED)), formulas, profile=LENGTHS_OF_STAY
    )
    los_df = coefficient_table(cohort.sparkSession, fits).filter("term = model")
    return mortality_df.selectExpr(
        "outcome", "a + b + c + d AS n", *EFFECT_COLUMNS
    ).unionByName(los_df.selectExpr("model AS outcome", "n", *EFFECT_COLUMNS))


def cutoff_tables(cohort: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Build a 2x2 contingency table of exposure (PaO2 above the cutoff) and ICU death for each cutoff."""
    return build_contingency_tables(
        cohort,
        {cutoff: (f"twavg_po2 > {cutoff}", "death_icu = 1") for cutoff in cutoffs},
        "cutoff",
    )


def cutoff_sweep_crude(
    cohort: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute the unadjusted odds ratio of ICU death for PaO2 above each cutoff."""
    cell_names = {
        "a": "exposed_deaths",
        "b": "exposed_survivors",
        "c": "other_deaths",
        "d": "other_survivors",
    }
    return odds_ratio(cutoff_tables(cohort, cutoffs)).withColumnsRenamed(cell_names)


def kaplan_meier_curves(cohort: DataFrame) -> DataFrame:
    """Estimate ICU survival curves per exposure group. Survivors are censored at ICU discharge."""
    curves_df = survival.kaplan_meier(cohort, "los_icu", "death_icu", ["hypero2"])
    return curves_df.selectExpr(
        "hypero2",
        "step",
        "los_icu AS days",
        "n_risk",
        "n_event",
        "n_censor",
        "survival",
        "std_error",
        "low",
        "high",
    )


def number_at_risk(
    cohort: DataFrame, days: Sequence[int] = RISK_TABLE_DAYS
) -> DataFrame:
    """Count the ongoing ICU stays per exposure group on each of the given days."""
    return survival.number_at_risk(
        cohort, "los_icu", "hypero2", GROUPS, days
    ).withColumnRenamed("at", "days")


def log_rank_test(cohort: DataFrame) -> DataFrame:
    """Compare ICU survival between the exposure groups with a log-rank test."""
    return survival.log_rank(
        cohort, "los_icu", "death_icu", "hypero2", GROUPS
    ).withColumnRenamed("n", "n_stays")
