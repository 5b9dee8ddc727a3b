"""One analysis for each laboratory item, diagnosis code or severity score.

``outcomes`` are stays with ``los_icu`` and ``death_icu``, as ``with_icu_outcome`` gives them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.functions.expressions import as_aliased_columns
from wardlens.models.screening import univariate_odds_ratios
from wardlens.operators.compare import anova, kruskal_wallis
from wardlens.operators.concordance import PAIR_COUNT_COLUMNS, concordance
from wardlens.operators.odds import odds_ratio
from wardlens.operators.profile import null_counts
from wardlens.operators.quantiles import value_counts
from wardlens.operators.reshape import to_long
from wardlens.operators.survival import survival_at
from wardlens.plans.cohort.columns import SEVERITY_SCORES
from wardlens.plans.concepts.diagnoses import admission_codes, with_titles
from wardlens.plans.concepts.labs import first_values
from wardlens.plans.concepts.stays import join_stays
from wardlens.sources.scratch import pin

SURVIVAL_DAYS = (7, 14, 28)


def lab_unit_comparison(stays: DataFrame, labevents: DataFrame) -> DataFrame:
    """Per item, the rank test and the F test of stays' first values between care units."""
    first = first_values(
        stays.filter("first_careunit IS NOT NULL"), labevents, carry="first_careunit"
    )
    counts = value_counts(
        first.selectExpr("itemid", "first_careunit AS group", "valuenum AS value")
    )
    ranks = kruskal_wallis(counts, ["itemid"]).withColumnsRenamed(
        {"statistic": "kruskal_h", "p_value": "kruskal_p"}
    )
    means = anova(counts, ["itemid"]).selectExpr(
        "itemid", "statistic AS anova_f", "p_value AS anova_p"
    )
    return ranks.drop("df").join(means, "itemid")


def lab_mortality_screen(outcomes: DataFrame, labevents: DataFrame) -> DataFrame:
    """Per item, the log odds ratio of ICU death per unit of a stay's first value."""
    slopes = univariate_odds_ratios(
        first_values(outcomes, labevents, carry="death_icu"),
        "itemid",
        "valuenum",
        "death_icu",
    )
    return slopes.select(
        "itemid", "n", "n_events", "estimate", "std_error", "p_value", "converged"
    )


def diagnosis_mortality_screen(
    outcomes: DataFrame, diagnoses: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Per code, the odds ratio of ICU death for the stays that have it against all others."""
    sizes = as_aliased_columns(
        {"deaths": "count_if(death_icu = 1)", "survivors": "count_if(death_icu = 0)"}
    )
    deaths, survivors = outcomes.agg(*sizes).first()
    tables = (
        admission_codes(diagnoses)
        .join(outcomes.groupBy("hadm_id").agg(*sizes), "hadm_id")
        .groupBy("icd9_code")
        .agg(*as_aliased_columns({"a": "sum(deaths)", "b": "sum(survivors)"}))
        .selectExpr("*", f"{deaths} - a AS c", f"{survivors} - b AS d")
    )
    titled = with_titles(tables, dictionary).select(
        "icd9_code", "short_title", "a", "b", "c", "d"
    )
    cells = {
        "a": "code_deaths",
        "b": "code_survivors",
        "c": "other_deaths",
        "d": "other_survivors",
    }
    return odds_ratio(titled).withColumnsRenamed(cells)


def survival_by_diagnosis(
    outcomes: DataFrame, diagnoses: DataFrame, days: Sequence[int] = SURVIVAL_DAYS
) -> DataFrame:
    """Per code, survival in the ICU at the chosen days."""
    coded = join_stays(
        outcomes.filter("los_icu >= 0"), admission_codes(diagnoses), "hadm_id"
    )
    curves = survival_at(
        pin(coded.select("icd9_code", "los_icu", "death_icu")),
        "los_icu",
        "death_icu",
        ["icd9_code"],
        days,
    )
    return curves.withColumnsRenamed({"at": "days", "n": "n_stays"})


def severity_concordance(
    outcomes: DataFrame, scores: Sequence[str] = SEVERITY_SCORES
) -> DataFrame:
    """Per score, how often the stay that dies first has the higher one. The counts of pairs are decimals."""
    timed = outcomes.filter("los_icu >= 0")
    pairs = concordance(
        to_long(timed, ["los_icu", "death_icu"], scores),
        "los_icu",
        "death_icu",
        "value",
        ["variable"],
    )
    return (
        null_counts(timed.select(*scores))
        .join(pairs, "variable", "left")
        .selectExpr(
            "variable AS score",
            "n_rows - n_missing AS n_stays",
            *(f"coalesce({name}, 0) AS {name}" for name in PAIR_COUNT_COLUMNS),
            "concordance",
        )
    )
