"""The study's five descriptive tables and their group comparison tests."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.compare import anova, chi_square, kruskal_wallis
from wardlens.operators.quantiles import value_counts
from wardlens.operators.reshape import union_by_name, to_long
from wardlens.operators.skew import plan_split
from wardlens.operators.table_one import OVERALL, table_one
from wardlens.plans.cohort.columns import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    LENGTHS_OF_STAY,
    NOREPINEPHRINE,
)
from wardlens.plans.cohort.exposure import GROUPS
from wardlens.plans.concepts.diagnoses import COMORBIDITY_GROUPS
from wardlens.plans.concepts.gas_history import FIRST_DAY_PO2, WORST_GASES
from wardlens.plans.concepts.labs import LAB_COLUMN_SPECS
from wardlens.plans.concepts.stays import DEATH_FLAGS, normalize_masked_ages
from wardlens.sources.literals import create_literal_df
from wardlens.sources.schemas import INFECTION_SOURCES


class TableLayout(NamedTuple):
    """Configuration for a descriptive table. ``by`` is the SQL expression that assigns each stay to a group."""

    continuous: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    normal: tuple[str, ...] = ()
    by: str = "hypero2"
    groups: tuple[str, str] = GROUPS
    overall: str | None = OVERALL
    smd: bool = False


DEMOGRAPHICS = TableLayout(
    continuous=("admission_age", "bmi_firstday", "sapsii", "sofa"),
    categorical=("gender", "first_careunit", "admission_type", *COMORBIDITY_GROUPS),
)
SOURCES = TableLayout(categorical=INFECTION_SOURCES)
BIOLOGY = TableLayout(
    continuous=("twavg_po2", *FIRST_DAY_PO2, *WORST_GASES, *LAB_COLUMN_SPECS)
)
SURVIVORS = TableLayout(
    continuous=(
        *DEMOGRAPHICS.continuous,
        "twavg_po2",
        *WORST_GASES,
        "bicarbonate_min_firstday",
        "albumin_min_firstday",
        "bilirubin_max_firstday",
        "creatinine_max_firstday",
        "hemoglobin_min_firstday",
        *NOREPINEPHRINE,
    ),
    categorical=(*DEMOGRAPHICS.categorical, "hypero2", *INFECTION_SOURCES),
    normal=NOREPINEPHRINE,
    by="IF(death_icu = 1, 'deceased', 'survived')",
    groups=("survived", "deceased"),
)
OUTCOMES = TableLayout(
    continuous=(*LENGTHS_OF_STAY, *NOREPINEPHRINE),
    categorical=(*DEATH_FLAGS, "noso_vap", "noso_urinary", "noso_cvc_other"),
    overall=None,
    smd=True,
)
LAYOUTS = {
    "table_demographics": DEMOGRAPHICS,
    "table_infection_sources": SOURCES,
    "table_biology": BIOLOGY,
    "table_survivors": SURVIVORS,
    "table_outcomes": OUTCOMES,
}


def descriptive_table(cohort: DataFrame, layout: TableLayout) -> DataFrame:
    """Summarize the layout's variables by stratum, with comparison tests. Values are not rounded."""
    return table_one(
        normalize_masked_ages(cohort).withColumn("stratum", F.expr(layout.by)),
        "stratum",
        layout.groups,
        layout.continuous,
        layout.categorical,
        layout.normal,
        baselines={"hypero2": GROUPS[0]},
        overall=layout.overall,
        smd=layout.smd,
    )


def group_comparison_tests(cohort: DataFrame) -> DataFrame:
    """Compare each variable between the exposure groups using all applicable tests."""
    stays_df = normalize_masked_ages(cohort).withColumnRenamed("hypero2", "group")
    categorical_cols = [name for name in CATEGORICAL_COLUMNS if name != "hypero2"]
    level_counts_df = value_counts(
        to_long(stays_df, ["group"], categorical_cols, "string")
    )
    numeric_counts_df = value_counts(to_long(stays_df, ["group"], CONTINUOUS_COLUMNS))
    split = plan_split(numeric_counts_df, ["variable"], "value")
    tests = {
        "chi_square": (categorical_cols, chi_square(level_counts_df, ["variable"])),
        "kruskal": (
            CONTINUOUS_COLUMNS,
            kruskal_wallis(numeric_counts_df, ["variable"], split),
        ),
        "anova": (CONTINUOUS_COLUMNS, anova(numeric_counts_df, ["variable"], split)),
    }
    expected_pairs = [
        (variable, test)
        for test, (variables, _) in tests.items()
        for variable in variables
    ]
    results_df = union_by_name(
        result.withColumn("test", F.lit(test)) for test, (_, result) in tests.items()
    )
    return (
        create_literal_df(
            cohort.sparkSession, expected_pairs, "variable STRING, test STRING"
        )
        .join(results_df, ["variable", "test"], "left")
        .selectExpr(
            "variable", "test", "coalesce(n, 0) AS n", "statistic", "df", "p_value"
        )
    )
