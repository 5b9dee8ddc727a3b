import random

import pytest

from tests.support import hour, collect_sorted_rows
from wardlens.operators.intervals import merge_intervals, with_validity_intervals
from wardlens.operators.temporal import as_of_join, condensed_join, interval_join
from wardlens.operators.weighting import rounded_weighted_mean, time_weighted_average


def make_timestamp_df(spark, rows, schema):
    """Create a DataFrame whose timestamp columns are given as hour offsets."""
    timestamp_mask = ["TIME" in column.split()[1] for column in schema.split(",")]
    return spark.createDataFrame(
        [
            [
                hour(v) if is_timestamp else v
                for v, is_timestamp in zip(row, timestamp_mask)
            ]
            for row in rows
        ],
        schema,
    )


def test_interval_join_includes_both_bounds_and_handles_overlapping_windows(spark):
    anchors_df = make_timestamp_df(
        spark,
        [(1, 0, "early"), (1, 30, "late"), (2, None, "undated")],
        "key INT, at TIMESTAMP_NTZ, name STRING",
    )
    events_df = make_timestamp_df(
        spark,
        [(1, t, t) for t in (-7, -6, 24, 25, None)] + [(2, 0, 0)],
        "key INT, time TIMESTAMP_NTZ, id INT",
    )
    pairs = collect_sorted_rows(
        interval_join(anchors_df, events_df, "key", "at", "time", 6, 24), "name", "id"
    )
    assert pairs == [("early", -6), ("early", 24), ("late", 24), ("late", 25)]


def test_interval_join_matches_either_timestamp_without_duplicates(spark):
    times = [
        (1, 2),
        (-20, 20),
        (None, 3),
        (99, 3),
        (3, 99),
        (25, 24),
        (99, None),
        (None, None),
    ]
    events_df = make_timestamp_df(
        spark,
        [(1, *pair, n) for n, pair in enumerate(times)],
        "key INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, id INT",
    )
    joined_df = interval_join(
        make_timestamp_df(spark, [(1, 0)], "key INT, at TIMESTAMP_NTZ"),
        events_df,
        "key",
        "at",
        ["a", "b"],
        24,
        24,
    )
    assert collect_sorted_rows(joined_df, "id") == [(n,) for n in range(6)]


def test_condensed_join_sums_match_full_history(spark):
    rng = random.Random(1)
    events = [
        (rng.randrange(3), rng.choice([None, *range(400)]), rng.randrange(99))
        for _ in range(3000)
    ]
    anchors = [
        (n % 4, n, rng.randrange(200), rng.choice([None, *range(150, 400, 50)]))
        for n in range(40)
    ]

    history_df = condensed_join(
        make_timestamp_df(
            spark, anchors, "key INT, id INT, opens TIMESTAMP_NTZ, closes TIMESTAMP_NTZ"
        ),
        make_timestamp_df(spark, events, "key INT, time TIMESTAMP_NTZ, value LONG"),
        "key",
        "time",
        edges=["opens", "closes"],
        merge={"value": "sum(value)"},
    )

    sums_df = (
        history_df.filter("time >= opens AND (closes IS NULL OR time <= closes)")
        .groupBy("id")
        .sum("value")
    )
    assert dict(sums_df.collect()) == {
        n: sum(
            value
            for k, time, value in events
            if k == key and time is not None and start <= time <= (end or time)
        )
        for key, n, start, end in anchors
        if key < 3 and start <= (end or start)
    }
    assert history_df.filter("id = 0").groupBy().sum("value").first()[0] == sum(
        value for k, _, value in events if k == 0
    )
    assert history_df.count() < 30 * 1000 / 5


def test_condensed_join_limits_rows_per_anchor_for_hot_key(spark):
    def timestamp_expr(hours: str) -> str:
        return (
            f"TIMESTAMP_NTZ '1965-01-01 00:00:00' + make_dt_interval(0, INT({hours}))"
        )

    events_df = spark.range(87_600).selectExpr(
        "1 AS key", f"{timestamp_expr('id')} AS time", "id AS value"
    )
    anchors_df = spark.range(400).selectExpr(
        "1 AS key",
        "id",
        f"{timestamp_expr('101 * id')} AS opens",
        f"{timestamp_expr('211 * id')} AS closes",
    )

    history_df = condensed_join(
        anchors_df,
        events_df,
        "key",
        "time",
        ["opens", "closes"],
        {"value": "sum(value)"},
    )

    sums_df = (
        history_df.filter("time BETWEEN opens AND closes").groupBy("id").sum("value")
    )
    assert dict(sums_df.collect()) == {
        n: sum(range(101 * n, 211 * n + 1)) for n in range(400)
    }
    assert history_df.count() < 400 * 250


def test_as_of_join_returns_latest_reading_within_tolerance(spark, either_path):
    left_df = make_timestamp_df(
        spark,
        [(1, t, t) for t in range(-1, 30)] + [(2, 1, 99)],
        "key INT, time TIMESTAMP_NTZ, id INT",
    )
    readings_df = make_timestamp_df(
        spark,
        [(1, 0, 10), (1, 2, 20), (1, 2, 25), (1, 3, None), (1, 20, 30)],
        "key INT, time TIMESTAMP_NTZ, v INT",
    )
    actual = dict(
        as_of_join(left_df, readings_df, ["key"], "time", hours=4)
        .select("id", "v")
        .collect()
    )
    expected = {
        0: 10,
        1: 10,
        **dict.fromkeys(range(2, 7), 25),
        **dict.fromkeys(range(20, 25), 30),
    }
    assert actual == {n: expected.get(n) for n in (*range(-1, 30), 99)}


def test_merge_intervals_matches_sequential_merge(spark, either_path):
    rng = random.Random(2)
    records = [
        (n % 2, start, start + rng.choice([1, 2, 3, 90]))
        for n in range(300)
        for start in [rng.randrange(5000)]
    ]
    records += [records[0]] * 100

    merged = []
    for key, start, end in sorted(records):
        if merged and merged[-1][0] == key and start <= merged[-1][3] + 8:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append(
                [key, 1 + sum(episode[0] == key for episode in merged), start, end]
            )

    df = make_timestamp_df(
        spark, records, "key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"
    )
    actual = collect_sorted_rows(
        merge_intervals(df, ["key"], "start", "end", "INTERVAL 8 HOURS")
    )
    assert actual == [
        (key, episode_num, hour(start), hour(end))
        for key, episode_num, start, end in merged
    ]


def test_validity_interval_ends_at_next_reading_or_explicit_end(spark):
    readings_df = make_timestamp_df(
        spark,
        [(1, 0, 9), (1, 2, 3), (1, 5, None)],
        "key INT, time TIMESTAMP_NTZ, until TIMESTAMP_NTZ",
    )
    intervals_df = with_validity_intervals(readings_df, ["key"], "time", "until")
    assert collect_sorted_rows(intervals_df, "interval_num", "endtime") == [
        (1, hour(2)),
        (2, hour(3)),
        (3, None),
    ]


@pytest.mark.parametrize(
    "close_tail, means",
    [
        (False, [103, 100, 130, 120, None]),
        (True, [2860 / 24, 6800 / 24, 130, 120, None]),
    ],
)
def test_time_weighted_average_weights_samples_by_preceding_interval(
    spark, close_tail, means
):
    stays = [
        [(2, 100), (8, 150), (20, 80), (30, 200), (40, 900)],
        [(2, 100), (24, 300)],
        [(30, 130), (31, 500)],
        [(-3, 400), (4, None), (6, 120)],
        [(0, 110)],
        [(-1, 90), (None, 90)],
    ]
    rows = [
        (key, 0, *sample) for key, samples in enumerate(stays) for sample in samples
    ]
    samples = make_timestamp_df(
        spark, rows, "key INT, anchor TIMESTAMP_NTZ, time TIMESTAMP_NTZ, value INT"
    )
    averages_df = time_weighted_average(
        samples, ["key"], "time", "value", "anchor", close_tail=close_tail
    )
    assert [
        mean for _, mean in collect_sorted_rows(averages_df, "key", "weighted_mean")
    ] == pytest.approx(means)


def test_rounded_weighted_mean_includes_extreme_values_at_rounding_ties(spark):
    rows = [
        (1, 1e10, 1),
        (1, 5.0, 999),
        (2, 1e10, 1),
        (2, 15.0, 999),
        (3, 2.0**90, 2**30),
        (4, 1e300, 1),
    ]
    grouped = spark.createDataFrame(
        rows, "key INT, value DOUBLE, weight BIGINT"
    ).groupBy("key")
    expected = [(1, 10_000_005.00), (2, 10_000_014.98), (3, 2.0**90), (4, 1e300)]
    assert (
        collect_sorted_rows(grouped.agg(rounded_weighted_mean("value", "weight", 2)))
        == expected
    )
