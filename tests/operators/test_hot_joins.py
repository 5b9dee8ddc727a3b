"""Tests for skewed joins, where a third of the rows share one key and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from wardlens.operators.joins import salted_join
from wardlens.operators.skew import (
    BLOCK,
    BLOCK_ROWS_SETTING,
    get_max_array_rows,
    plan_array_split,
    plan_split,
)
from wardlens.operators.temporal import interval_join, range_join
from wardlens.session import settings_applied

NUM_ROWS = 30_000
MIDNIGHT = "TIMESTAMP_NTZ '2207-03-07 00:00:00'"


@pytest.fixture(autouse=True)
def shuffled(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        BLOCK_ROWS_SETTING: "100",
    }
    with settings_applied(spark, settings):
        yield


@pytest.fixture
def events(spark):
    key_expr = "IF(id % 3 = 0, 0, id % 500)"
    time_expr = f"{MIDNIGHT} + id * INTERVAL 1 SECOND"
    return spark.range(NUM_ROWS).selectExpr(f"{key_expr} AS key", f"{time_expr} AS at")


def assert_balanced_and_equal(actual_df, expected_df):
    partition_sizes = (
        actual_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.max() < 0.15 * partition_sizes.sum()
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


@pytest.mark.parametrize(
    "how, first_key", [("inner", 0), ("left", 1), ("left_semi", 0), ("left_anti", 1)]
)
def test_salted_join_balances_hot_key(spark, events, how, first_key):
    lookup_df = spark.range(first_key, 400).selectExpr(
        "id AS key", "'made up' AS title"
    )
    assert_balanced_and_equal(
        salted_join(events, lookup_df, ["key"], how), events.join(lookup_df, "key", how)
    )


def test_temporal_joins_balance_hot_key_within_one_day(spark, events):
    anchors_df = spark.range(500).selectExpr(
        "id AS key", f"{MIDNIGHT} AS start", "start + INTERVAL 6 HOURS AS end"
    )
    expected_df = events.join(anchors_df, "key").where("at BETWEEN start AND end")
    assert_balanced_and_equal(
        interval_join(anchors_df, events, "key", "start", "at", 0, 6), expected_df
    )
    assert_balanced_and_equal(
        range_join(anchors_df, events, "key", "start", "end", "at"), expected_df
    )


def test_salt_count_scales_with_key_frequency(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 22 = 1 THEN 1 ELSE id END AS key"
    )
    num_salts = plan_split(df, ["key"], "id").salts()
    high_skew, low_skew, no_skew = (
        count for (count,) in spark.range(3).toDF("key").select(num_salts).collect()
    )
    assert high_skew >= 32 and 2 <= low_skew <= 4 and no_skew == 1


def test_in_memory_block_size_stays_bounded_as_input_grows(spark):
    assert get_max_array_rows(spark, 10**6) == get_max_array_rows(spark, 10**12) == 500
    df = spark.range(100_000)
    block_sizes = (
        plan_array_split(df, "id", 100_000)
        .assign(df)
        .groupBy(BLOCK)
        .count()
        .toPandas()["count"]
    )
    assert block_sizes.sum() == 100_000 and block_sizes.max() < 1000
