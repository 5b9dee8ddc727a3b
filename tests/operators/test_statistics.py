import math

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_sorted_rows
from wardlens.operators.compare import (
    anova,
    chi_square,
    kruskal_wallis,
    standardized_difference,
)
from wardlens.operators.odds import odds_ratio, build_contingency_tables
from wardlens.operators.quantiles import numeric_summary, order_statistic, value_counts
from wardlens.operators.survival import (
    kaplan_meier,
    log_rank,
    number_at_risk,
    survival_at,
)
from wardlens.operators.table_one import format_table_one, table_one

TRIAL = {"a": [1] * 30 + [0] * 70, "b": [1] * 20 + [0] * 80}
MEASUREMENTS = {"a": [1, 2, 2, 4, None], "b": [2, 5, 7, 10], None: [3]}


def make_grouped_df(spark, groups):
    rows = [("x", group, value) for group, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "variable STRING, group STRING, value INT")


def outcome(stat_test, spark, groups, **options):
    return (
        stat_test(value_counts(make_grouped_df(spark, groups)), ["variable"], **options)
        .select("n", "statistic", "df", "p_value")
        .first()
    )


def test_numeric_summary_matches_numpy(spark, either_path):
    rng = np.random.default_rng(7)
    samples = {
        "wide": rng.normal(1e9, 1, 700),
        "tied": rng.integers(0, 4, 300).astype(float),
        "one": np.array([2.5]),
    }
    rows = [
        (key, float(value)) for key, values in samples.items() for value in values
    ] + [("one", None), ("none", None)]
    counts_df = value_counts(spark.createDataFrame(rows, "key STRING, value DOUBLE"))

    summary = {row.key: row for row in numeric_summary(counts_df, ["key"]).collect()}

    assert summary.pop("none")[1:] == (0, 1, *[None] * 7)
    for key, row in summary.items():
        values = samples[key]
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert (row.minimum, row.q1, row.median, row.q3, row.maximum) == pytest.approx(
            quantiles, rel=1e-14
        )
        assert (row.n, row.mean, row.sd) == pytest.approx(
            (len(values), values.mean(), values.std(ddof=1) if row.n > 1 else None)
        )
    assert (
        dict(order_statistic(counts_df.dropna(), ["key"], 500).collect())["wide"]
        == np.sort(samples["wide"])[499]
    )


def test_chi_square(spark):
    assert outcome(chi_square, spark, TRIAL) == pytest.approx(
        (200, 2.16, 1, 0.141645), abs=1e-6
    )
    assert outcome(chi_square, spark, TRIAL, correct=False).statistic == pytest.approx(
        8 / 3
    )
    assert outcome(chi_square, spark, {"a": [0, 1], "b": [0, 1, 1]})[1:] == (0, 1, 1)
    assert outcome(
        chi_square, spark, {"a": [1, 1, 2], "b": [2, 3, 3]}
    ) == pytest.approx((6, 4, 2, math.exp(-2)))


def test_kruskal_wallis_and_anova(spark, either_path):
    assert outcome(kruskal_wallis, spark, MEASUREMENTS) == pytest.approx(
        (8, 3.15, 1, 0.075927), abs=1e-6
    )
    assert outcome(anova, spark, MEASUREMENTS) == pytest.approx(
        (8, 4.354839, 1, 0.081957), abs=1e-6
    )


@pytest.mark.parametrize("test", [chi_square, kruskal_wallis, anova])
@pytest.mark.parametrize(
    "groups", [{"a": [1, 2, 3], "b": [None]}, {"a": [4, 4], "b": [4]}]
)
def test_statistic_is_null_for_single_group_or_constant_values(spark, test, groups):
    assert outcome(test, spark, groups) == (3, None, None, None)


def test_anova_is_null_without_within_group_variance(spark):
    assert outcome(anova, spark, {"a": [1, 1], "b": [2, 2]}) == (4, None, None, None)


def test_standardized_difference(spark):
    assert standardized_difference(
        make_grouped_df(spark, MEASUREMENTS), [], "ab"
    ).first().smd == pytest.approx(1.475608)
    assert standardized_difference(
        make_grouped_df(spark, TRIAL), [], "ab", "true"
    ).first().smd == pytest.approx(0.232495, abs=1e-6)
    assert (
        standardized_difference(
            make_grouped_df(spark, {"a": [1, 2], "b": [3]}), [], "ab"
        )
        .first()
        .smd
        is None
    )


def test_odds_ratio(spark):
    table_specs = {
        "full": ("group = 'a'", "value = 1"),
        "nobody": ("group = 'z'", "value = 1"),
    }
    full, none_exposed = odds_ratio(
        build_contingency_tables(
            make_grouped_df(spark, {**TRIAL, None: [1]}), table_specs, "name"
        )
    ).collect()
    assert full[1:] == pytest.approx(
        (30, 70, 20, 80, 1.714286, 0.894579, 3.285092, 0.104321), abs=1e-6
    )
    assert none_exposed[1:] == (0, 0, 50, 150, None, None, None, None)


def test_format_table_one(spark):
    columns = {
        "arm": [*"aaaabbbb", "other"],
        "age": [1, 2, 2, 4, 2, 5, 7, 10, 99],
        "ward": [9, 9, 9, 10, 10, 10, 10, 10, 11],
        "class": ["up", "up", "down", None, "up", "down", "down", "down", "up"],
        "blood": [*"AAABBBBOA"],
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).selectExpr("*", "age AS dose")
    table_df = table_one(
        df,
        "arm",
        "abc",
        ["age", "dose"],
        ["ward", "class", "blood"],
        ["dose"],
        {"class": "up"},
    )
    assert collect_sorted_rows(format_table_one(table_df, ["all", "a", "b", "c"])) == [
        (
            "age",
            None,
            "3.00 [2.00, 5.50]",
            "2.00 [1.75, 2.50]",
            "6.00 [4.25, 7.75]",
            None,
            "0.076",
        ),
        ("blood", "A", "3 (37.5)", "3 (75.0)", "0 (0.0)", None, "0.082"),
        ("blood", "B", "4 (50.0)", "1 (25.0)", "3 (75.0)", None, "0.082"),
        ("blood", "O", "1 (12.5)", "0 (0.0)", "1 (25.0)", None, "0.082"),
        ("class", "down", "4 (57.1)", "1 (33.3)", "3 (75.0)", None, "0.741"),
        ("dose", None, "4.12 (3.09)", "2.25 (1.26)", "6.00 (3.37)", None, "0.082"),
        ("n", None, "8", "4", "4", "0", None),
        ("ward", "10", "5 (62.5)", "1 (25.0)", "4 (100.0)", None, "0.144"),
    ]


@pytest.fixture
def endings(spark):
    by_arm = {
        0: [(1, 1), (2, 1), (2, 0), (4, 1), (6, 1), (None, 1)],
        1: [(2, 1), (3, 0), (4, 1), (5, 1), (7, 0)],
    }
    return spark.createDataFrame(
        [(arm, *obs) for arm in by_arm for obs in by_arm[arm]],
        "arm INT, time INT, event INT",
    )


def test_kaplan_meier(endings, either_path):
    curve = collect_sorted_rows(
        kaplan_meier(endings, "time", "event", ["arm"]).where("arm = 0"),
        "step",
        "n_risk",
        "survival",
        "std_error",
        "high",
    )
    assert curve == [
        pytest.approx((1, 5, 0.8, 0.8 * math.sqrt(1 / 20), 1)),
        pytest.approx((2, 4, 0.6, 0.6 * math.sqrt(1 / 20 + 1 / 12), 1)),
        pytest.approx((3, 2, 0.3, 0.3 * math.sqrt(1 / 20 + 1 / 12 + 1 / 2), 1)),
        (4, 1, 0, None, None),
    ]


def test_survival_and_number_at_risk_at_given_times(endings, either_path):
    survival_df = (
        survival_at(endings, "time", "event", ["arm"], [1, 4, 5])
        .where("arm = 1")
        .drop("arm")
    )
    assert collect_sorted_rows(survival_df) == [
        (1, 5, 5, 0, 1),
        pytest.approx((4, 5, 3, 2, 8 / 15)),
        pytest.approx((5, 5, 2, 3, 4 / 15)),
    ]
    assert collect_sorted_rows(
        number_at_risk(endings, "time", "arm", [1, 2], [0, 4])
    ) == [
        (1, 0, 5),
        (1, 4, 3),
        (2, 0, 0),
        (2, 4, 0),
    ]


def test_log_rank(endings, either_path):
    first_arm, second_arm, empty_arm = collect_sorted_rows(
        log_rank(endings, "time", "event", "arm", [0, 1, 2])
    )
    assert first_arm == pytest.approx(
        (0, 5, 4, 3.022222, 1.514321, 0.631339, 0.426865), abs=1e-6
    )
    assert second_arm == pytest.approx(
        (1, 5, 3, 3.977778, 1.514321, 0.631339, 0.426865), abs=1e-6
    )
    assert empty_arm == (2, 0, 0, 0, 0, None, None)


def test_group_name_must_not_collide_with_overall_stratum(spark):
    df = spark.createDataFrame(
        [("all", 1.0), ("none", 2.0), ("none", 6.0)], "dose STRING, age DOUBLE"
    )
    with pytest.raises(ValueError, match="overall"):
        table_one(df, "dose", ["all", "none"], ["age"])
    table_df = table_one(df, "dose", ["all", "none"], ["age"], overall="both").where(
        "variable = 'age'"
    )
    assert collect_sorted_rows(table_df, "stratum", "median") == [
        ("all", 1),
        ("both", 2),
        ("none", 4),
    ]
