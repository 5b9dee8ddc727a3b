"""Table 1 of a clinical study: baseline characteristics by group, with significance tests."""

from collections.abc import Collection, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.categories import recode
from wardlens.functions.expressions import literal, sql_in, quoted
from wardlens.functions.text import format_fixed, format_p_value
from wardlens.operators.compare import (
    anova,
    chi_square,
    kruskal_wallis,
    standardized_difference,
)
from wardlens.operators.features import pivot_measurements
from wardlens.operators.quantiles import QUARTILES, numeric_summary, value_counts
from wardlens.operators.reshape import aggregate_rows, union_by_name, to_long
from wardlens.operators.skew import plan_split
from wardlens.session import run_concurrently
from wardlens.sources.literals import create_literal_df

OVERALL = "all"

_COLUMNS = (
    "variable",
    "level",
    "stratum",
    "n",
    "percent",
    "median",
    "q1",
    "q3",
    "mean",
    "sd",
    "p_value",
)


def table_one(
    df: DataFrame,
    by: str,
    groups: Sequence[str],
    continuous: Sequence[str] = (),
    categorical: Sequence[str] = (),
    normal: Collection[str] = (),
    baselines: Mapping[str, str] | None = None,
    overall: str | None = OVERALL,
    smd: bool = False,
) -> DataFrame:
    """Summarize each of the ``groups`` of the string column ``by``, plus an ``overall`` stratum, in long format.

    Every ``stratum`` has a row for the variable ``n``, its size. Continuous variables report ``n``, ``median``,
    ``q1``, ``q3`` and a Kruskal-Wallis test; those also in ``normal`` report ``mean``, ``sd`` and an ANOVA instead.
    Categorical variables report ``n`` and ``percent`` per ``level`` and a chi-square test; binary variables
    omit the baseline level. Nulls are dropped per variable. ``smd`` adds the standardized mean
    difference between two groups for continuous variables and 0/1 flags. Unused columns are omitted.
    """
    cohort_df = df.withColumn("group", F.col(by)).filter(sql_in("group", groups))
    strata = {group: f"group = {literal(group)}" for group in groups}
    if overall in strata:
        raise ValueError(
            f"A group is named {overall!r}, so give the overall stratum another name"
        )
    if overall:
        strata[overall] = "true"
    numeric_cols = [
        name
        for name, dtype in cohort_df.dtypes
        if name in categorical and dtype != "string"
    ]

    jobs = {"sizes": lambda: _stratum_size_rows(cohort_df, strata)}
    if continuous:
        jobs["continuous"] = lambda: _continuous_rows(
            cohort_df, continuous, strata, normal, overall
        )
    if categorical:
        jobs["categorical"] = lambda: _categorical_rows(
            cohort_df, categorical, strata, numeric_cols, baselines or {}
        )
    table_df = union_by_name(run_concurrently(df.sparkSession, jobs).values())
    table_df = table_df.select(*(name for name in _COLUMNS if name in table_df.columns))
    if smd:
        long_df = to_long(cohort_df, ["group"], [*continuous, *numeric_cols])
        smd_df = standardized_difference(
            long_df, ["variable"], groups, sql_in("variable", numeric_cols)
        )
        table_df = table_df.join(smd_df.select("variable", "smd"), "variable", "left")
    return table_df


def _stratum_size_rows(df: DataFrame, strata: Mapping[str, str]) -> DataFrame:
    row_exprs = (
        {"stratum": literal(name), "n": f"count_if({predicate})"}
        for name, predicate in strata.items()
    )
    return aggregate_rows(df, row_exprs).withColumn("variable", F.lit("n"))


def _continuous_rows(
    df: DataFrame,
    variables: Sequence[str],
    strata: Mapping[str, str],
    normal: Collection[str],
    overall: str | None,
) -> DataFrame:
    counts_df = value_counts(to_long(df, ["group"], variables))
    split = plan_split(counts_df, ["variable"], "value")
    is_normal = sql_in("variable", normal)
    tests_df = kruskal_wallis(counts_df.filter(f"NOT {is_normal}"), ["variable"], split)
    if normal:
        tests_df = tests_df.unionByName(
            anova(counts_df.filter(is_normal), ["variable"], split)
        )
    stratum = f"explode(array({literal(overall)}, group))" if overall else "group"
    stats_df = numeric_summary(
        counts_df.selectExpr("*", f"{stratum} AS stratum"),
        ["variable", "stratum"],
        split=split,
    )
    return (
        create_literal_df(
            df.sparkSession,
            product(variables, strata),
            "variable STRING, stratum STRING",
        )
        .join(stats_df, ["variable", "stratum"], "left")
        .join(tests_df.select("variable", "p_value"), "variable", "left")
        .selectExpr(
            "variable",
            "stratum",
            "coalesce(n, 0) AS n",
            *(f"IF({is_normal}, NULL, {name}) AS {name}" for name in QUARTILES),
            *(
                f"IF({is_normal}, {name}, NULL) AS {name}"
                for name in ("mean", "sd")
                if normal
            ),
            "p_value",
        )
    )


def _categorical_rows(
    df: DataFrame,
    variables: Sequence[str],
    strata: Mapping[str, str],
    numeric_cols: Sequence[str],
    baselines: Mapping[str, str],
) -> DataFrame:
    counts_df = value_counts(
        to_long(df, ["group"], variables, "string").filter("value IS NOT NULL")
    )
    row_exprs = (
        {"stratum": literal(name), "n": f"sum(IF({predicate}, n, 0))"}
        for name, predicate in strata.items()
    )
    window = Window.partitionBy("variable", "stratum")
    baseline_first = window.orderBy(
        ~F.col("level").eqNullSafe(recode("variable", baselines, keep_unmatched=False)),
        F.expr(
            f"IF({sql_in('variable', numeric_cols)}, try_cast(level AS DOUBLE), NULL)"
        ),
        "level",
    )
    is_redundant = (F.count("*").over(window) == 2) & (
        F.row_number().over(baseline_first) == 1
    )
    return (
        aggregate_rows(
            counts_df.withColumnRenamed("value", "level"),
            row_exprs,
            by=["variable", "level"],
        )
        .withColumns(
            {
                "percent": F.try_divide(F.expr("100 * n"), F.sum("n").over(window)),
                "implied": is_redundant,
            }
        )
        .filter("NOT implied")
        .join(
            chi_square(counts_df, ["variable"]).select("variable", "p_value"),
            "variable",
        )
    )


def format_table_one(df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Format ``table_one`` output for display: one row per variable and level, one column per stratum, and ``p``.

    Cells are strings formatted as ``median [q1, q3]``, ``mean (sd)`` or ``n (percent)``.
    """
    decimals = {"percent": 1, "median": 2, "q1": 2, "q3": 2, "mean": 2, "sd": 2}
    df = df.selectExpr(
        "*",
        *(f"STRING(NULL) AS {name}" for name in {"level", *decimals} - set(df.columns)),
    )
    count = F.col("n").cast("string")
    percent, median, q1, q3, mean, sd = map(format_fixed, decimals, decimals.values())
    cell = F.coalesce(
        F.when(F.col("variable") == "n", count),
        F.concat(count, F.lit(" ("), percent, F.lit(")")),
        F.concat(median, F.lit(" ["), q1, F.lit(", "), q3, F.lit("]")),
        F.concat(mean, F.lit(" ("), F.coalesce(sd, F.lit("NA")), F.lit(")")),
    )
    pivot_cols = pivot_measurements(
        "stratum", {stratum: (stratum, "cell") for stratum in strata}
    )
    return (
        df.withColumn("cell", cell)
        .groupBy("variable", "level")
        .agg(*pivot_cols, F.max("p_value").alias("p_value"))
        .select(
            "variable",
            "level",
            *map(quoted, strata),
            format_p_value("p_value").alias("p"),
        )
    )
