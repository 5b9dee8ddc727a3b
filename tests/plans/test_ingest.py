"""Tests for ingestion job output, idempotency and failure recovery. All records are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    expected,
    hour,
    collect_sorted_rows,
    make_source_df,
    make_source_table,
    write_sources,
    count_written_rows,
)
from wardlens.plans.cohort import reviews
from wardlens.plans.concepts.gases import arterial_gases
from wardlens.plans.ingest import gas_refresh, lab_feed, queries, snapshot
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.store import Store
from wardlens.sources.tables import SchemaError, read_tables
from wardlens.sources.text_files import write_csv


def corrupt_file(path: Path) -> None:
    """Corrupt a file but preserve its size and mtime, so only a job that rereads it can detect the change."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_snapshot_rerun_overwrites_tables_and_preserves_values(
    spark, awkward_folder, tmp_path
):
    for _ in range(2):
        queries.source_extract(spark, awkward_folder, tmp_path)
    store = Store(spark, tmp_path)
    for name in SCHEMAS:
        assert_same_rows(
            store.read(name),
            pq.read_table(f"{awkward_folder}/{name}.parquet"),
            tolerance=0,
        )
    count_df = snapshot.run_sql_query(
        store, "SELECT count(*) FROM ICUSTAYS LEFT JOIN patients USING (subject_id)"
    )
    assert count_df.first()[0] == store.read("icustays").count()


def test_snapshot_fails_before_writing_on_schema_mismatch(spark, tmp_path):
    folder = write_sources(tmp_path / "in", {})
    pq.write_table(make_source_table("patients", []), f"{folder}/noteevents.parquet")
    with pytest.raises(SchemaError):
        queries.source_extract(spark, folder, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_validation_stores_each_failing_row_with_its_rule(spark, tmp_path):
    stay = {"icustay_id": 1, "subject_id": 1, "hadm_id": 1, "intime": hour(5)}
    rows_by_table = {
        "patients": [{"subject_id": 1, "dod": hour(3), "expire_flag": 1}],
        "admissions": [
            {"hadm_id": 1, "subject_id": 2, "admittime": hour(0), "dischtime": hour(0)}
        ],
        "icustays": [stay],
        "prescriptions": [
            {"hadm_id": 1, "icustay_id": stay_id} for stay_id in (1, None, 7, 7)
        ],
    }
    queries.source_validation(
        spark, write_sources(tmp_path / "in", rows_by_table), tmp_path / "out"
    )
    store = Store(spark, tmp_path / "out")
    assert collect_sorted_rows(store.read("invalid_icustays"), "rule") == [
        ("stay_admission",),
        ("stay_after_death",),
        ("stay_times",),
    ]
    assert collect_sorted_rows(store.read("invalid_prescriptions"), "icustay_id") == [
        (None,),
        (7,),
        (7,),
    ]


def test_lab_feed_quarantines_malformed_records_and_deduplicates(spark, tmp_path):
    valid = '1,5,50807,2207-03-08 02:30:00," two\nlines ",NA,NA'
    malformed = [
        "bad,5,1,NA,NA,NA,NA",
        "3,NA,1,NA,NA,NA,NA",
        "4,5,1,soon,NA,NA,NA",
        "5,5,1,NA,NA,high,NA",
        "6,5,1",
    ]
    (tmp_path / "feed").mkdir()
    header = "row_id,subject_id,itemid,charttime,value,valuenum,storetime"
    (tmp_path / "feed" / "first.csv").write_text(
        "\n".join([header, valid, *malformed, valid])
    )
    lab_feed.load_lab_feed(Store(spark, tmp_path / "out"), str(tmp_path / "feed"))
    corrupt_file(tmp_path / "feed" / "first.csv")
    (tmp_path / "feed" / "second.csv").write_text(
        "\n".join([header, valid, '2,5,50821,NA,"",1.5,NA'])
    )

    store = Store(spark, tmp_path / "out")
    loaded_df = lab_feed.load_lab_feed(store, str(tmp_path / "feed"))

    assert collect_sorted_rows(loaded_df) == [
        (1, 5, 50807, hour(6.5), " two\nlines ", None, None),
        (2, 5, 50821, None, "", 1.5, None),
    ]
    reasons = collect_sorted_rows(store.read(lab_feed.MALFORMED_TABLE), "reason")
    assert reasons == [("a field does not fit its type",)] * 4 + [
        ("subject_id is missing",)
    ]


def test_incremental_gas_loads_are_correct_and_idempotent(spark, tmp_path):
    stays_df = make_source_df(
        spark, "icustays", [{"icustay_id": n, "subject_id": 1} for n in (1, 2)]
    )
    batches = [
        (
            [
                (None, 50821, None, 80),
                (0, 50807, "note", None),
                (1, 50800, "ART", None),
            ],
            [(hour(1), None, None)],
        ),
        ([], [(hour(1), None, None)]),
        (
            [
                (None, 50800, "ART", None),
                (0, 50800, "ART", None),
                (1, 50800, "VEN", None),
            ],
            [(None, 80, None), (hour(0), None, "note")],
        ),
        (
            [(None, 50821, None, 85), (0, 50807, "a", None), (1, 50800, "ART", None)],
            [(None, 85, None), (hour(0), None, "note")],
        ),
    ]
    for batch_id, (rows, expected_gases) in enumerate(batches):
        lab_events = [
            {
                "subject_id": 1,
                "charttime": hour(t),
                "itemid": i,
                "value": v,
                "valuenum": n,
            }
            for t, i, v, n in rows
        ]
        store, batch_df = Store(spark, tmp_path), make_source_df(
            spark, "labevents", lab_events
        )
        assert [
            gas_refresh.apply_load(store, stays_df, batch_df, f"load {batch_id}")
            for _ in range(2)
        ] == [True, False]
        stored_rows = collect_sorted_rows(
            store.read(gas_refresh.GAS_TABLE),
            "icustay_id",
            "charttime",
            "po2",
            "comments",
        )
        assert stored_rows == [
            (stay_id, *gas) for stay_id in (1, 2) for gas in expected_gases
        ]


def test_refresh_resumes_from_first_unapplied_load(
    spark, awkward_folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gas_refresh, "_completed", lambda *dfs: 1 / 0)
        queries.arterial_gases_refresh(spark, awkward_folder, tmp_path)
    assert len(Store(spark, tmp_path).labels()) == 1

    queries.arterial_gases_refresh(spark, awkward_folder, tmp_path)
    assert len(Store(spark, tmp_path).labels()) == 3

    replayed_df = queries.arterial_gases_refresh(
        spark, awkward_folder, tmp_path, cuts=["2210-01-01"]
    )
    assert_same_rows(replayed_df, expected("arterial_gases", awkward_folder))


def test_refresh_reads_and_writes_incrementally_and_applies_stay_changes(
    spark, tmp_path
):
    def make_lab_event(subject_id, hours, **overrides):
        return {
            "subject_id": subject_id,
            "charttime": hour(hours),
            "itemid": 50800,
            "value": "ART",
            **overrides,
        }

    def run_refresh(new_events, subject_by_stay) -> int:
        if new_events:
            pq.write_table(
                make_source_table("labevents", new_events),
                feed_dir / f"{len(all_events)}.parquet",
            )
        all_events.extend(new_events)
        stays_df = spark.createDataFrame(
            list(subject_by_stay.items()), "icustay_id LONG, subject_id LONG"
        )
        count_before = count_written_rows(output_dir / gas_refresh.GAS_TABLE)
        stored_df = gas_refresh.refresh_gases(
            Store(spark, output_dir), stays_df, str(feed_dir)
        )
        assert_same_rows(
            stored_df,
            arterial_gases(stays_df, make_source_df(spark, "labevents", all_events)),
        )
        for file in feed_dir.iterdir():
            corrupt_file(file)
        return count_written_rows(output_dir / gas_refresh.GAS_TABLE) - count_before

    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    all_events = []
    feed_dir.mkdir()
    assert (
        run_refresh(
            [
                make_lab_event(patient, hours)
                for patient in (1, 2)
                for hours in (0, 9000, patient)
            ],
            {1: 1, 2: 2},
        )
        == 6
    )
    assert run_refresh([make_lab_event(1, 0)], {1: 1, 2: 2}) == 0
    assert (
        run_refresh([make_lab_event(1, 9000, itemid=50821, valuenum=90)], {1: 1, 2: 2})
        == 1
    )
    assert run_refresh([], {2: 1, 3: 2}) == 3 + 4 + 3


def test_review_merge_is_order_independent_and_idempotent(
    spark, awkward_folder, tmp_path
):
    (reviews_df,) = read_tables(spark, awkward_folder, "chart_reviews")
    for batch in (2, 0, 2, 1):
        reviews.merge_reviews(
            Store(spark, tmp_path), reviews_df.filter(f"review_id % 3 = {batch}")
        )

    store = Store(spark, tmp_path)
    assert_same_rows(
        store.read(reviews.CURRENT_TABLE), expected("review_merge", awkward_folder)
    )
    expected_errors = {
        row.review_id: "; ".join(
            f"{name} is {row[name]}"
            for name in reviews.REVIEW_FLAG_COLUMNS
            if row[name] not in (0, 1, None)
        )
        for row in reviews_df.collect()
    }
    assert collect_sorted_rows(
        store.read(reviews.INVALID_TABLE), "review_id", "reason"
    ) == sorted(e for e in expected_errors.items() if e[1])


def test_compressed_lab_feed_loads_with_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    lab_events = [
        {"row_id": n % 40, "subject_id": 1, "itemid": 1, "charttime": hour(500 * n)}
        for n in range(50)
    ]
    write_csv(
        make_source_df(spark, "labevents", lab_events),
        str(tmp_path / "feed"),
        compression="gzip",
    )
    assert {file.suffix for file in (tmp_path / "feed").glob("part-*")} == {".gz"}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if f"/{lab_feed.RESULTS_TABLE}/" in path:
            writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr("wardlens.sources.store.pin", lambda df: df)
    loaded_df = lab_feed.load_lab_feed(
        Store(spark, tmp_path / "out"), str(tmp_path / "feed")
    )
    assert collect_sorted_rows(loaded_df, "row_id") == [(n,) for n in range(40)]
    assert capsys.readouterr().out.count("Exchange") == 1
