import math

import pytest

from tests.support import collect_sorted_rows
from wardlens.operators import kinds, profile
from wardlens.operators.features import (
    ReportField,
    code_flags,
    extract_fields,
    first_measurement,
    pivot_measurements,
)
from wardlens.operators.reshape import crosstab, to_long, top_k_counts
from wardlens.operators.selection import (
    annotation_template,
    attrition,
    cohort_flow,
    first_failed_rule,
)
from wardlens.session import settings_applied


@pytest.fixture
def people(spark):
    rows = [
        (1, 10.0, 10, "b"),
        (2, 20.0, 9, ""),
        (3, 20.01, 10, None),
        (4, 30.0, 9, "b"),
        (5, None, None, "B"),
    ]
    return spark.createDataFrame(rows, "id INT, size DOUBLE, ward INT, word STRING")


def test_column_kinds_and_category_levels(people):
    typed_df = kinds.declare_kinds(
        people, ["size"], ["ward", "word"], {"word": "b", "ward": 99}
    )
    assert typed_df.schema["ward"].metadata == {"kind": "categorical", "baseline": 9}
    assert collect_sorted_rows(
        kinds.category_levels(typed_df), "variable", "position", "level"
    ) == [
        *[("ward", 1, "9"), ("ward", 2, "10")],
        *[("word", 1, "b"), ("word", 2, ""), ("word", 3, "B")],
    ]
    assert kinds.select_columns(typed_df, kinds.CONTINUOUS) == ["size"]
    assert kinds.select_columns(typed_df, prefix="w", between=("id", "ward")) == [
        "ward"
    ]


def test_category_levels_handles_high_cardinality(spark):
    typed_df = kinds.declare_kinds(spark.range(1, 150_001).toDF("ward"), [], ["ward"])
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        levels_df = kinds.category_levels(typed_df)
    assert tuple(
        levels_df.selectExpr("count(*)", "count_if(level = STRING(position))").first()
    ) == (150_000, 150_000)


def test_describe_counts_null_as_a_level(people):
    summary_df = profile.describe(kinds.declare_kinds(people, ["size"], ["ward"]))
    assert collect_sorted_rows(
        summary_df, "variable", "level", "n", "n_missing", "percent", "maximum"
    ) == [
        ("size", None, 4, 1, None, 30),
        ("ward", None, 1, None, 20, None),
        ("ward", "10", 2, None, 40, None),
        ("ward", "9", 2, None, 40, None),
    ]


def test_missing_profile(people):
    assert collect_sorted_rows(profile.missing_profile(people)) == [
        ("id", 0, 4),
        ("size", 1, 1),
        ("ward", 1, 2),
        ("word", 1, 3),
    ]
    assert profile.missing_profile(people, only_nonzero=True).count() == 3


def test_histogram_bins_are_centred_on_multiples_of_bin_width(spark):
    df = spark.createDataFrame(
        [(x,) for x in (0.0, 5.0, 5.1, 30.0, math.nan, math.inf)], "x DOUBLE"
    )
    bins_df = profile.histogram(
        df.selectExpr("x", "7 AS constant", "DOUBLE(NULL) AS blank"),
        ["x", "constant", "blank"],
        4,
    )
    assert collect_sorted_rows(bins_df) == [
        ("constant", 1, 7, 0, 6),
        ("x", 1, 0, 10, 2),
        ("x", 2, 10, 10, 1),
        ("x", 3, 20, 10, 0),
        ("x", 4, 30, 10, 1),
    ]


def test_first_bin_includes_lower_edge(people):
    df = people.selectExpr("size", "INT(id = 4) AS died")
    assert collect_sorted_rows(profile.binned_event_rate(df, "size", "died", 10)) == [
        (10, 20, 0, 2, None),
        (20, 30, 1, 1, 0.5),
    ]
    assert collect_sorted_rows(
        profile.binned_event_rate(df, "size", "died", 10, fill_zero=True), "rate"
    ) == [(0,), (0.5,)]


def test_extreme_outlier_is_counted_in_bin_with_null_edges(spark):
    df = spark.createDataFrame([(75.0, 0), (1e300, 1)], "size DOUBLE, died INT")
    assert collect_sorted_rows(profile.binned_event_rate(df, "size", "died", 10)) == [
        (None, None, 1, 0, None),
        (70, 80, 0, 1, None),
    ]


def test_correlations_use_complete_rows_and_skip_constants(people):
    matrix_df = profile.correlation_matrix(
        people.selectExpr("id + 1e9 AS id", "ward", "0.1 AS flat"),
        ["id", "ward", "flat"],
    )
    correlations = {
        (row.variable_a, row.variable_b): row.correlation
        for row in matrix_df.filter("n = 4").collect()
    }
    assert len(correlations) == 9 and correlations["id", "id"] == 1
    assert (
        correlations["id", "ward"]
        == correlations["ward", "id"]
        == pytest.approx(-1 / math.sqrt(5))
    )
    assert {value for pair, value in correlations.items() if "flat" in pair} == {None}


def test_correlations_use_ordinal_encoding_for_categorical_columns(people):
    typed_df = kinds.declare_kinds(
        people.filter("id != 4"), [], ["word"], {"word": "b"}
    )
    assert profile.correlation_matrix(typed_df, ["size", "word"]).select(
        "correlation"
    ).distinct().collect() == [(1,)]


def test_reshaping(people):
    assert collect_sorted_rows(
        to_long(people.filter("id = 5"), ["id"], ["id", "ward"])
    ) == [(5, "id", 5), (5, "ward", None)]
    assert to_long(people, ["id"], []).isEmpty()
    assert collect_sorted_rows(
        crosstab(people, "ward", "word", {"b": "b", "z": "z"}, "other")
    ) == [(9, 1, 0, 1, 2), (10, 1, 0, 0, 1)]
    assert collect_sorted_rows(
        top_k_counts(people, ["word"], 3), "position", "word"
    ) == [(1, "b"), (2, ""), (3, "B")]


def test_pivots_events_into_feature_columns(spark):
    rows = [
        (1, "a", 5, 90),
        (1, "a", 5, 95),
        (1, "b", 6, 99),
        (1, "a", None, 1),
        (1, "b", 1, None),
        (2, None, 1, 7),
    ]
    events_df = spark.createDataFrame(rows, "key INT, item STRING, time INT, value INT")
    wide_df = events_df.groupBy("key").agg(
        *pivot_measurements("item", {"a": ("a", "value")}),
        *code_flags("item", {"has": "bz"}),
    )
    assert collect_sorted_rows(wide_df) == [(1, 95, 1), (2, None, 0)]
    assert collect_sorted_rows(
        first_measurement(events_df, ["key"], "time", "value")
    ) == [(1, 95), (2, 7)]


def test_extract_fields_parses_only_first_labelled_line_at_any_offset(spark):
    # Synthetic report texts.
    expected = {
        "Rate (x): 61 ": 61,
        "words\n" * 30_000 + "\rRATE (X):7": 7,
        "Rate (x): fast\nRate (x): 8": None,
        "a Rate (x): 9": None,
        None: None,
    }
    notes_df = spark.createDataFrame(list(zip(expected)), "text STRING")
    assert (
        dict(
            extract_fields(
                notes_df, "text", {"rate": ReportField("Rate (x)", "([0-9]+)", "int")}
            ).collect()
        )
        == expected
    )


def test_attrition_and_cohort_flow_counts_match(spark):
    remaining = [
        61_532,
        53_330,
        49_694,
        42_080,
        23_239,
        13_408,
        4_320,
        2_813,
        645,
        515,
        488,
    ]
    rules = {
        f"rule {step}": f"IF(id < {n}, true, NULL)"
        for step, n in enumerate(remaining[1:], 1)
    }
    df = spark.range(remaining[0])

    funnel = sorted(attrition(df, rules).collect())
    parents = {
        "all": None,
        "kept": "all",
        "dropped": "all",
        **dict.fromkeys(rules, "dropped"),
        "unused": "all",
    }
    flow = dict(
        cohort_flow(df, first_failed_rule(rules, "'kept'"), parents)
        .select("node", "n")
        .collect()
    )

    assert [step.n_remaining for step in funnel] == remaining
    exclusions = {step.criterion: step.n_excluded for step in funnel[1:]}
    assert flow == {
        "all": 61_532,
        "kept": 488,
        "dropped": 61_044,
        "unused": 0,
        **exclusions,
    }


def test_annotation_template(people):
    template_df = annotation_template(people.repartition(3), ["id"], ["verdict"])
    assert template_df.dtypes == [("id", "int"), ("verdict", "int")]
    assert template_df.collect() == [(n, None) for n in range(1, 6)]
