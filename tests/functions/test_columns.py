import math
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import hour
from wardlens.functions.categories import Bands, cut, recode, replace_where
from wardlens.functions.distributions import chi_square_p, f_p
from wardlens.functions.expressions import as_column, literal, sql_in
from wardlens.functions.flags import (
    any_of_flags,
    contains_keyword,
    deadline_flags,
    flag,
    is_non_empty,
    threshold_flags,
    is_within_time_window,
)
from wardlens.functions.numbers import (
    checked_bigint,
    finite_or_null,
    round_quotient,
    round_to,
)
from wardlens.functions.text import (
    format_count,
    format_interval,
    format_number,
    format_p_value,
)
from wardlens.functions.times import (
    days_between,
    hours_between,
    micros_between,
    parse_time,
    shift_time,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``x`` and collects the results in input order."""

    def evaluate_expression(expression, inputs, data_type="DOUBLE"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(as_column(expression)).collect()]

    return evaluate_expression


ANCHOR = f"TIMESTAMP_NTZ '{hour(0)}'"


def test_literals_round_trip_through_sql(spark):
    values = ["it's", "back\\slash", "", "é\n", 1e-9, -2.5, 2**40, -math.inf, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(3).filter(sql_in("id", [])).isEmpty()


def test_time_arithmetic_ignores_dst_transition(evaluate):
    times = [hour(6.5), hour(12), hour(-1.5), None]
    assert evaluate(hours_between(ANCHOR, "x"), times, "TIMESTAMP_NTZ") == [
        6.5,
        12,
        -1.5,
        None,
    ]
    assert evaluate(days_between(ANCHOR, "x"), [hour(36)], "TIMESTAMP_NTZ") == [1.5]
    assert evaluate(
        micros_between(ANCHOR, "x"), [hour(24).replace(microsecond=1)], "TIMESTAMP_NTZ"
    ) == [86_400_000_001]
    assert evaluate(shift_time("x", 6.5), [hour(0)], "TIMESTAMP_NTZ") == [hour(6.5)]


def test_parse_time(evaluate):
    texts = ["2207-03-08 02:30:00", "2207-02-30 10:00", ""]
    assert evaluate(parse_time("x"), texts, "STRING") == [
        datetime(2207, 3, 8, 2, 30),
        None,
        None,
    ]


def test_finite_or_null(evaluate):
    assert evaluate(
        finite_or_null("x"), [math.nan, math.inf, -math.inf, None, -1e308]
    ) == [None, None, None, None, -1e308]


def test_round_to(evaluate):
    assert evaluate(round_to("x", 2), [1.005, -0.125]) == [1.01, -0.13]
    assert evaluate(round_to("x", 2, half_even=True), [0.125, 0.375]) == [0.12, 0.38]


@pytest.mark.parametrize("denominator", [1000, 3 * 10**17])
@pytest.mark.parametrize("half_even", [False, True])
def test_round_quotient_matches_exact_fraction_rounding(
    evaluate, denominator, half_even
):
    midpoints = [
        Fraction(2 * hundredths + 1, 200) * denominator
        for hundredths in (-1201, -2, -1, 0, 1, 100, 700, 1201)
    ]
    numerators = [
        int(midpoint) + offset for midpoint in midpoints for offset in (-1, 0, 1)
    ]

    def round_fraction(exact: Fraction) -> float:
        half_up = (
            math.copysign(math.floor(abs(exact) * 100 + Fraction(1, 2)), exact) / 100
        )
        return float(round(exact, 2)) if half_even else half_up

    expression = round_quotient(
        f"x / {denominator}", "x", str(denominator), 2, half_even
    )
    assert evaluate(expression, numerators, "BIGINT") == [
        round_fraction(Fraction(n, denominator)) for n in numerators
    ]


def test_round_quotient_leaves_very_large_values_unchanged(evaluate):
    assert evaluate(round_quotient("x", "NULL", "1", 2), [1e300, 2.125, None]) == [
        1e300,
        2.13,
        None,
    ]


def test_null_input_yields_zero_for_rule_flags_and_null_for_threshold_flags(evaluate):
    values = [100.0, 100.1, None]
    assert (
        evaluate(flag("x > 100"), values)
        == evaluate(flag(F.col("x") > 100), values)
        == [0, 1, 0]
    )
    assert evaluate(threshold_flags("x", [100])[100], [*values, math.nan]) == [
        0,
        1,
        None,
        None,
    ]
    assert evaluate(deadline_flags("x", {"in_time": "100"})["in_time"], values) == [
        1,
        0,
        0,
    ]
    assert evaluate(any_of_flags({"any": ["x"]})["any"], [1, 0, 2, None], "INT") == [
        1,
        0,
        0,
        0,
    ]


def test_is_non_empty(evaluate):
    assert evaluate(is_non_empty("x"), [" ", "", None], "STRING") == [
        True,
        False,
        False,
    ]


def test_keywords_match_anywhere_and_fold_only_ascii_case(evaluate):
    texts = [
        "IV AmiKacin",
        "x" * 100_000 + "\namikacin",
        "ami\N{KELVIN SIGN}acin",
        "a.b",
        "axb",
        None,
    ]
    matches = evaluate(contains_keyword("x", ["amikacin", "a.b"]), texts, "STRING")
    assert matches == [True, True, False, True, False, None]


@pytest.mark.parametrize("include_equal", [False, True])
def test_is_within_time_window(evaluate, include_equal):
    times = [hour(hours) for hours in (-25, -24, 0, 72, 73)]
    in_window = evaluate(
        is_within_time_window("x", ANCHOR, 24, 72, include_equal),
        times,
        "TIMESTAMP_NTZ",
    )
    assert in_window == [False, True, include_equal, True, False]


def test_cut_uses_right_closed_bins(evaluate):
    labels = evaluate(
        cut("x", (0, 70, 120, math.inf), "abc"),
        [-0.1, 0.0, 70.0, 70.01, 120.0, 120.01, math.nan, None],
    )
    assert labels == [None, "a", "a", "b", "b", "c", None, None]


def test_recode_and_replace(evaluate):
    assert evaluate(recode("x", {"a": "A"}), ["a", "b", None], "STRING") == [
        "A",
        "b",
        None,
    ]
    assert evaluate(
        recode("x", {"a": 1}, keep_unmatched=False), ["a", "b"], "STRING"
    ) == [1, None]
    assert evaluate(replace_where("x", "x > 300", 89), [300.0, 300.1, None]) == [
        300,
        89,
        None,
    ]


def test_bands(evaluate):
    points = evaluate(
        Bands([1.2, 2], [0, None, 4]).score("x"),
        [1.19, 1.2, 2.0, math.inf, math.nan, None],
    )
    assert points == [0, None, 4, 4, None, None]
    for edges, points in (([2, 1], [0, 1, 2]), ([1], [0]), ([], [0])):
        with pytest.raises(ValueError):
            Bands(edges, points)


def test_number_formatting(evaluate):
    assert evaluate(format_number("x", 2), [0.9, 100.0, 0.001, 1e7, None]) == [
        "0.9",
        "100",
        "0",
        "10000000",
        None,
    ]
    assert evaluate(format_interval("x", "2.049"), [1.0, None]) == ["[1-2.05]", None]
    assert evaluate(format_count("61", "x"), [12.5, 25.0]) == ["61 (12.5)", "61 (25)"]
    assert evaluate(format_p_value("x"), [0.0004, 0.04, None]) == [
        "<0.001",
        "0.040",
        None,
    ]


def test_p_values_match_closed_forms(evaluate):
    statistics = [0.0, 0.5, 3.841459, 40.0]
    assert evaluate(chi_square_p("x", "1"), statistics) == pytest.approx(
        [math.erfc((x / 2) ** 0.5) for x in statistics]
    )
    assert evaluate(chi_square_p("x", "2"), statistics) == pytest.approx(
        [math.exp(-x / 2) for x in statistics]
    )
    assert evaluate(f_p("x", "2", "10"), statistics) == pytest.approx(
        [(1 + x / 5) ** -5 for x in statistics]
    )


def test_p_values_with_large_statistics_and_degrees_of_freedom(evaluate):
    assert evaluate(chi_square_p("x", "1"), [60.0, 1e300, math.inf, None]) == [
        0,
        0,
        0,
        None,
    ]
    p_values = evaluate(f_p("x", "1", "50000000000"), [1.0, 3.841459, 1e9, None])
    assert p_values == pytest.approx([0.3173105, 0.05, 0, None], abs=1e-5)


def test_checked_bigint_raises_on_overflow(spark):
    counts = spark.sql(f"SELECT {2**63 - 1}BD AS fits, {2**63}BD AS huge")
    assert counts.select(checked_bigint("fits")).first()[0] == 2**63 - 1
    with pytest.raises(Exception, match="huge doesn't fit"):
        counts.select(checked_bigint("huge")).first()
