"""Streaming tests that stop each job after every batch and restart it from stored state. All records are synthetic."""

import itertools
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    expected,
    hour,
    collect_sorted_rows,
    make_source_df,
    make_source_table,
    count_written_rows,
)
from wardlens.sources import store as store_module
from wardlens.sources.store import Store
from wardlens.streaming import exposure, infection, oxygen, ventilation
from wardlens.streaming.feeds import read_feed


class StreamHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = itertools.count()

    def deliver(self, table, rows):
        (self.folder / table).mkdir(exist_ok=True)
        pq.write_table(
            make_source_table(table, rows),
            self.folder / table / f"{next(self.numbers)}.parquet",
        )

    def stream(self, table):
        return read_feed(self.spark, table, str(self.folder / table), files_per_batch=1)

    def run(self, start_query, *inputs):
        start_query(*inputs, Store(self.spark, self.folder / "out")).awaitTermination()
        return Store(self.spark, self.folder / "out")


@pytest.fixture
def feeds(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def result(row_id, hours, value, subject_id=1):
    """Build a lab result row: a specimen type if ``value`` is a string, otherwise a PO2 measurement."""
    fields = (
        {"itemid": 50800, "value": value}
        if isinstance(value, str)
        else {"itemid": 50821, "valuenum": value}
    )
    return {
        "row_id": row_id,
        "subject_id": subject_id,
        "charttime": hour(hours),
        **fields,
    }


def make_ventilation_episode(start, end):
    return {
        "icustay_id": 1,
        "therapy": "ventilation",
        "starttime": hour(start),
        "endtime": hour(end),
    }


def test_late_results_insert_update_and_delete_panel(feeds):
    for batch, expected_panels in (
        ([result(1, 0, 90), result(9, None, "ART")], []),
        ([result(2, 0, "ART"), result(1, 0, 90)], [(90, 2)]),
        ([result(3, 0, 95), result(3, 0, 95)], [(95, 3)]),
        ([result(4, 0, "VEN")], []),
        ([result(2, 0, "ART")], []),
    ):
        feeds.deliver("labevents", batch)
        store = feeds.run(oxygen.track_gas_panels, feeds.stream("labevents"))
        assert (
            collect_sorted_rows(store.read(oxygen.PANEL_TABLE), "po2", "n_results")
            == expected_panels
        )


def test_unused_lab_values_are_nulled_before_shuffle(spark, monkeypatch):
    remark = result(3, 0, "a remark") | {"itemid": 50807}
    sodium = result(4, 0, 140) | {"itemid": 50824}
    rows = [result(1, 0, "ART"), result(2, 0, 90) | {"value": "90"}, remark, sodium]
    results_df = make_source_df(spark, "labevents", rows)
    shuffled_dfs = []
    monkeypatch.setattr(
        type(results_df), "dropDuplicates", lambda df, _: shuffled_dfs.append(df) or df
    )
    monkeypatch.setattr(oxygen, "maintain", lambda panels_df, *_: panels_df)

    assert collect_sorted_rows(
        oxygen.track_gas_panels(results_df, Store(spark)), "po2", "n_results"
    ) == [(90, 4)]
    assert collect_sorted_rows(*shuffled_dfs, "value", "valuenum") == [
        (None, None),
        (None, None),
        (None, 90),
        ("ART", None),
    ]


def test_late_samples_update_and_delete_stay_exposure(spark, feeds):
    stays_df = make_source_df(
        spark,
        "icustays",
        [{"icustay_id": n, "subject_id": n, "intime": hour(0)} for n in (1, 2)],
    )
    unchanged_row = (2, 1, 60, "hypo")
    for batch, expected_exposures in (
        (
            [
                result(1, 8, 150),
                result(2, 8, "ART"),
                result(3, 1, 60, 2),
                result(4, 1, "ART", 2),
            ],
            [(1, 1, 150, "hyper"), unchanged_row],
        ),
        (
            [result(5, 6, 100), result(6, 6, "ART"), result(1, 8, 150)],
            [(1, 2, 112.5, "normo"), unchanged_row],
        ),
        (
            [result(9, 9000, 80), result(10, 9000, "ART")],
            [(1, 3, 112.5, "normo"), unchanged_row],
        ),
        (
            [result(7, 6, "VEN"), result(8, 8, "MIX")],
            [(1, 1, 80, "normo"), unchanged_row],
        ),
        ([result(11, 9000, "VEN")], [unchanged_row]),
    ):
        feeds.deliver("labevents", batch)
        store = feeds.run(
            exposure.track_first_day_exposure, feeds.stream("labevents"), stays_df
        )
        assert (
            collect_sorted_rows(exposure.read_current_exposure(store))
            == expected_exposures
        )


@pytest.mark.parametrize(
    "few_stays", [True, False], ids=["few stays", "too many stays to broadcast"]
)
def test_first_sample_lookup_filters_to_affected_patients_when_broadcasting(
    spark, feeds, monkeypatch, few_stays
):
    stays_df = make_source_df(
        spark,
        "icustays",
        [{"icustay_id": n, "subject_id": n, "intime": hour(0)} for n in (1, 2)],
    )
    lab_rows = itertools.product((1, 2, 3), ("ART", 100), (1, 2))
    feeds.deliver(
        "labevents", [result(row_id, *row) for row_id, row in enumerate(lab_rows)]
    )
    feeds.run(exposure.track_first_day_exposure, feeds.stream("labevents"), stays_df)
    feeds.deliver("labevents", [result(-1, 1, "VEN")])
    original_join = exposure.condensed_join
    joined_subject_ids = []

    def spy_join(anchors_df, samples_df, *args):
        joined_subject_ids.append(collect_sorted_rows(samples_df, "subject_id"))
        return original_join(anchors_df, samples_df, *args)

    monkeypatch.setattr(exposure, "condensed_join", spy_join)
    if not few_stays:
        monkeypatch.setattr(exposure, "MAX_BROADCAST_STAYS", 0)
    store = feeds.run(
        exposure.track_first_day_exposure, feeds.stream("labevents"), stays_df
    )

    assert collect_sorted_rows(exposure.read_current_exposure(store)) == [
        (1, 2, 100, "normo"),
        (2, 3, 100, "normo"),
    ]
    assert joined_subject_ids[-1] == [(1,)] * 2 + [(2,)] * (0 if few_stays else 3)


def test_batch_io_does_not_grow_with_history(spark, tmp_path_factory, monkeypatch):
    stays_df = make_source_df(
        spark, "icustays", [{"icustay_id": 1, "subject_id": 1, "intime": hour(0)}]
    )
    original_read = Store.read
    io_counts = []
    rows_read = []

    def spy_read(*args):
        df = original_read(*args)
        rows_read.append(
            sum(pq.read_metadata(file).num_rows for file in df.inputFiles())
        )
        return df

    for days in (200, 2000):
        feeds = StreamHarness(spark, tmp_path_factory.mktemp("history"))
        feeds.deliver(
            "labevents",
            [result(n, 6 * (n // 2), ("ART", 100)[n % 2]) for n in range(8 * days)],
        )
        feeds.run(
            exposure.track_first_day_exposure, feeds.stream("labevents"), stays_df
        )
        initial_row_count = count_written_rows(feeds.folder / "out")
        feeds.deliver("labevents", [result(-1, 6, 190)])
        with monkeypatch.context() as patch:
            patch.setattr(Store, "read", spy_read)
            store = feeds.run(
                exposure.track_first_day_exposure, feeds.stream("labevents"), stays_df
            )
        assert collect_sorted_rows(exposure.read_current_exposure(store)) == [
            (1, 4 * days, 130, "hyper")
        ]
        io_counts.append(
            (
                sum(rows_read),
                count_written_rows(feeds.folder / "out") - initial_row_count,
            )
        )
        rows_read.clear()
    assert (
        io_counts[0] == io_counts[1] and io_counts[0][0] < 800 and io_counts[0][1] == 2
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_daily_counts_are_updated_exactly_once_after_crash(
    feeds, monkeypatch, committed
):
    feeds.deliver(
        "labevents", [result(1, 0, 70), result(2, 6.5, 120), result(3, 0, -1)]
    )
    feeds.run(oxygen.track_daily_po2, feeds.stream("labevents"))
    feeds.deliver("labevents", [result(1, 0, 70), result(4, 3, 130)])
    original_create_marker = store_module.create_marker

    def simulate_crash(spark, path):
        if committed:
            original_create_marker(spark, path)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(store_module, "create_marker", simulate_crash)
        feeds.run(oxygen.track_daily_po2, feeds.stream("labevents"))

    daily_df = feeds.run(oxygen.track_daily_po2, feeds.stream("labevents")).read(
        oxygen.DAILY_TABLE
    )
    assert collect_sorted_rows(daily_df) == [
        (date(2207, 3, 7), 1, 0, 1, 100),
        (date(2207, 3, 8), 0, 1, 0, 120),
    ]


def test_late_record_merges_two_episodes(feeds):
    for batch, expected_episodes in (
        (
            [
                make_ventilation_episode(0, 5),
                make_ventilation_episode(30, 35),
                make_ventilation_episode(9, 9),
            ],
            [(0, 5, 0), (30, 5, 0)],
        ),
        (
            [make_ventilation_episode(13, 22), make_ventilation_episode(0, 5)],
            [(0, 35, 1)],
        ),
        (
            [make_ventilation_episode(-9, -8), make_ventilation_episode(44, 45)],
            [(-9, 44, 1), (44, 1, 0)],
        ),
    ):
        feeds.deliver("therapyevents", batch)
        store = feeds.run(
            ventilation.track_ventilation_episodes, feeds.stream("therapyevents")
        )
        actual = collect_sorted_rows(
            store.read(ventilation.EPISODE_TABLE),
            "starttime",
            "duration_hours",
            "reached_24h",
        )
        assert actual == [(hour(start), *rest) for start, *rest in expected_episodes]


def test_streaming_episodes_match_batch_results_for_skewed_stays(
    feeds, awkward_folder, tiny_blocks
):
    records = pq.read_table(f"{awkward_folder}/therapyevents.parquet").to_pylist()
    for batch_index in range(3):
        feeds.deliver("therapyevents", records[batch_index::3])

    store = feeds.run(
        ventilation.track_ventilation_episodes, feeds.stream("therapyevents")
    )

    streamed_df = store.read(ventilation.EPISODE_TABLE).drop("reached_24h")
    batch_table = expected("therapy_episodes", awkward_folder)
    is_ventilation = [
        therapy == "ventilation" for therapy in batch_table["therapy"].to_pylist()
    ]
    assert_same_rows(
        streamed_df, batch_table.filter(is_ventilation).select(streamed_df.columns)
    )


def test_infection_signals_are_written_once_regardless_of_arrival_order(feeds):
    def make_prescriptions(*times, drug="Vancomycin"):
        return [
            {
                "hadm_id": 1,
                "startdate": hour(t),
                "drug": drug,
                "drug_type": "MAIN",
                "route": "IV",
            }
            for t in times
        ]

    timed_culture = {"hadm_id": 1, "charttime": hour(0)}
    date_only_culture = {"hadm_id": 1, "chartdate": hour(96)}
    for cultures, prescriptions, expected_gaps in (
        (
            [],
            make_prescriptions(-25, -24, 0, None)
            + make_prescriptions(5, drug="saline"),
            [],
        ),
        ([timed_culture, timed_culture, {"charttime": hour(0)}], [], [-24]),
        ([timed_culture], make_prescriptions(-24, 72, 73), [-24, 72]),
        ([date_only_culture], [], [-24, -24, -23, 72]),
    ):
        feeds.deliver("microbiologyevents", cultures)
        feeds.deliver("prescriptions", prescriptions)
        store = feeds.run(
            infection.track_infection_signals,
            feeds.stream("microbiologyevents"),
            feeds.stream("prescriptions"),
        )
        assert collect_sorted_rows(
            infection.read_signals(store), "hours_to_antibiotic"
        ) == list(zip(expected_gaps))
