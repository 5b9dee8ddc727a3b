import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import hour, collect_sorted_rows
from wardlens.operators import ordered
from wardlens.operators.joins import assemble_features, null_safe_join, spread_join
from wardlens.operators.skew import (
    BLOCK,
    Split,
    get_max_block_rows,
    transform_with_skew_handling,
    plan_split,
)


@pytest.fixture(scope="module")
def series():
    """Return skewed rows: a third share one key, a sixth have a null key, and the rest have three rows per key."""
    rng = random.Random(0)
    keys = [0] * 600 + [None] * 300 + [1 + i // 3 for i in range(900)]
    sort_values = rng.sample(range(-5000, 5000), len(keys))
    return [
        (key, sort_value, rng.choice([None, *range(-5, 50)]))
        for key, sort_value in zip(keys, sort_values)
    ]


@pytest.fixture
def rows(spark, series):
    return spark.createDataFrame(series, "key INT, place INT, value INT")


def test_small_or_unskewed_input_is_not_split(spark, rows):
    assert not plan_split(rows, ["key"], "place")
    assert not plan_split(
        spark.range(500_000).selectExpr("id % 1000 AS key", "id"), ["key"], "id"
    )


def test_hot_key_splits_evenly_when_timestamps_cluster_in_one_second(spark):
    time_expr = f"TIMESTAMP_NTZ '{hour(0)}' + make_dt_interval(0, 0, 0, IF(id % 3 = 0 AND id > 99, id / 1e6, id))"
    events_df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", f"{time_expr} AS time"
    )

    split = plan_split(events_df, ["key"], "time")

    block_sizes_df = split.assign(events_df).groupBy("key", BLOCK).count()
    assert len(split.hot) == 1
    assert block_sizes_df.agg(F.max("count")).first()[0] < 1.5 * get_max_block_rows(
        spark, 900_000
    )
    assert block_sizes_df.where(f"key != -1 AND {BLOCK} != 0").isEmpty()


def test_scan_matches_sequential_reference_per_key(rows, series, either_path):
    outputs = {
        "number": ordered.row_number(),
        "previous": ordered.lag("value"),
        "following": ordered.lead("value"),
        "before": ordered.agg_preceding(F.max, "value"),
        "through": ordered.agg_cumulative(F.sum, "value"),
        "onward": ordered.agg_reverse_cumulative(F.min, "value"),
        "overall": ordered.overall(F.sum, "value"),
    }

    def agg(agg_fn, values):
        non_null = [value for value in values if value is not None]
        return agg_fn(non_null) if non_null else None

    expected = []
    for key in {row[0] for row in series}:
        key_rows = sorted(row for row in series if row[0] == key)
        values = [None, *(row[2] for row in key_rows), None]
        for n, row in enumerate(key_rows, 1):
            aggregates = (
                agg(max, values[:n]),
                agg(sum, values[: n + 1]),
                agg(min, values[n:]),
                agg(sum, values),
            )
            expected.append((*row, n, values[n - 1], values[n + 1], *aggregates))

    assert Counter(
        collect_sorted_rows(ordered.scan(rows, ["key"], "place", outputs))
    ) == Counter(expected)


def test_tied_rows_share_running_total_and_dense_rank(rows, series, either_path):
    tied_df = rows.selectExpr(
        "coalesce(key, -1) AS key", "floor(place / 500) AS place", "place AS id"
    )
    counts_df = ordered.scan(
        tied_df, ["key"], "place", {"at_most": ordered.agg_cumulative(F.sum, "1")}
    )

    result = ordered.with_dense_rank(
        counts_df, plan_split(tied_df, ["key"], "id"), "place", "number"
    ).toPandas()

    grouped = result.groupby("key").place
    assert len(result) == len(series)
    pd.testing.assert_series_equal(
        result.at_most, grouped.rank(method="max"), check_dtype=False, check_names=False
    )
    pd.testing.assert_series_equal(
        result.number,
        grouped.rank(method="dense"),
        check_dtype=False,
        check_names=False,
    )


def test_split_preserves_sort_order_of_null_and_non_finite_values(spark):
    sort_values = [None, float("-inf"), -1.0, -0.0, 2.0, float("inf"), float("nan")]
    df = spark.createDataFrame(
        list(enumerate(sort_values, 1)), "rank LONG, place DOUBLE"
    )
    numbered_df = ordered.scan(
        df,
        [],
        "place",
        {"number": ordered.row_number()},
        Split((), "place", (0,), (-1.0, 0.0, 5.0)),
    )
    assert collect_sorted_rows(numbered_df, "rank", "number") == [
        (rank, rank) for rank in range(1, 8)
    ]


def test_scan_rejects_split_with_mismatched_keys(rows):
    with pytest.raises(ValueError):
        ordered.scan(
            rows,
            [],
            "place",
            {"number": ordered.row_number()},
            Split(("key",), "place"),
        )


def test_skew_handling_processes_each_row_once(rows, either_path):
    assert collect_sorted_rows(
        transform_with_skew_handling(rows, ["key"], "place", lambda df, split: df)
    ) == collect_sorted_rows(rows)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_matches_regular_join(spark, rows, how, either_path):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-7, "e")], "key INT, name STRING"
    )
    joined_df = spread_join(rows, right_df, plan_split(rows, ["key"], "place"), how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(right_df, "key", how)
    )


def test_null_safe_join_and_feature_assembly(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key INT, name STRING"
    )
    right_df = spark.createDataFrame(
        [(1, "x", 10), (None, "y", 30)], "key INT, name STRING, size INT"
    )
    assert collect_sorted_rows(
        null_safe_join(left_df, right_df.drop("name"), ["key"], "inner")
    ) == [(None, "c", 30), (1, "a", 10)]
    assert collect_sorted_rows(assemble_features(left_df, [right_df], "key")) == [
        (None, "c", None),
        (1, "a", 10),
        (2, "b", None),
    ]
