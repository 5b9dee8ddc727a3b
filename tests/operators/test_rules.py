"""Tests for rule-based scoring, using synthetic rules."""

import pytest

from tests.support import collect_sorted_rows, make_source_df
from wardlens.operators.rules import score_rules


@pytest.fixture
def points(spark):
    """Return a function that scores two entities.

    Entity 1 has many values and both inputs are low at the same time; entity 2's are low at different times.
    """
    low_conditions = [{"input": name, "high": 1} for name in "ab"]
    rules = [
        {"rule_id": 1, "variable": "x", "points": 9, "conditions": low_conditions},
        {"rule_id": 2, "variable": "x", "points": 2, "conditions": low_conditions[:1]},
    ]
    rows = [(1, name, float(n), n) for name in "ab" for n in range(50)] + [
        (2, "a", 0.0, 1),
        (2, "b", 0.0, 2),
    ]
    values_df = spark.createDataFrame(
        rows, "entity INT, input STRING, value DOUBLE, moment INT"
    )
    return lambda: score_rules(
        values_df, make_source_df(spark, "score_rules", rules), "entity", ["variable"]
    )


def test_rule_conditions_must_hold_simultaneously(points, either_path):
    assert collect_sorted_rows(points()) == [(1, "x", 9), (2, "x", 2)]


def test_scoring_shuffles_only_once(points, capsys):
    points().explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
