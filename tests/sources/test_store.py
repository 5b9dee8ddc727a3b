import random

import pytest

from tests.support import collect_sorted_rows, count_written_rows
from wardlens.sources import store as store_module
from wardlens.sources.literals import create_literal_df
from wardlens.sources.store import DELETED, Store
from wardlens.sources.text_files import read_csv, write_csv


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit("first: 1/2") as commit:
        commit.replace_all({"a": lambda: spark.range(1), "b": lambda: spark.range(2)})

    with pytest.raises(Exception, match="stopped"), store.commit("second") as commit:
        commit.replace("a", spark.range(10))
        commit.replace("new", spark.range(10))
        commit.replace(
            "b",
            spark.range(20).selectExpr("IF(id < 19, id, raise_error('stopped')) AS id"),
        )

    reopened = Store(spark, tmp_path)
    assert (reopened.labels(), reopened.names()) == (["first: 1/2"], ["a", "b"])
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 2)
    with pytest.raises(KeyError):
        reopened.read("new")


def test_replace_overwrites_table_without_affecting_existing_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    old_df = store.replace("table", spark.range(5))
    old_location = store.location("table")

    store.replace(
        "table",
        spark.range(0)
        .selectExpr("STRING(id) AS name")
        .withMetadata("name", {"levels": ["x"]}),
    )

    current_df = Store(spark, tmp_path).read("table")
    assert current_df.isEmpty() and current_df.schema["name"].metadata == {
        "levels": ["x"]
    }
    assert old_df.count() == 5 and store.superseded("table") == [old_location]


def test_append_accumulates_rows_across_commits(spark, tmp_path):
    store = Store(spark, tmp_path)
    for row_count in (2, 0, 3):
        with store.commit("load") as commit:
            commit.append("table", spark.range(row_count))
    assert collect_sorted_rows(store.read("table")) == [(0,), (0,), (1,), (1,), (2,)]


def test_merge_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    rng, expected = random.Random(3), {}
    for step in range(10):
        changes = [
            (key, step, rng.random() < 0.3)
            for key in rng.sample([None, *range(6)], step % 5)
        ]
        expected = {
            key: value
            for key, value, deleted in [(*row, False) for row in expected.items()]
            + changes
        }
        expected = {
            key: value
            for key, value in expected.items()
            if (key, step, True) not in changes
        }

        with Store(spark, tmp_path).commit(f"step {step}") as commit:
            commit.merge(
                "table",
                create_literal_df(
                    spark, changes, f"key INT, value INT, {DELETED} BOOLEAN"
                ),
                ["key"],
            )

        merged_df = Store(spark, tmp_path).read("table")
        assert set(collect_sorted_rows(merged_df)) == set(
            expected.items()
        ) and merged_df.count() == len(expected)
    assert len(Store(spark, tmp_path).superseded("table")) == 8


def test_compaction_and_reads_prune_unaffected_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 1)
    store = Store(spark, tmp_path)
    for start, end, deleted in ((0, 1000, False), (250, 251, False), (900, 1000, True)):
        with store.commit("merge") as commit:
            changes_df = spark.range(start, end).selectExpr(
                "id", f"{start} AS value", f"{deleted} AS {DELETED}"
            )
            commit.merge("table", changes_df, ["id"], part="id DIV 100")

    assert count_written_rows(tmp_path) == 1000 + 1 + 100
    assert collect_sorted_rows(store.read("table")) == [
        (key, 250 * (key == 250)) for key in range(900)
    ]
    assert collect_sorted_rows(
        store.read("table", near=spark.range(299, 301)), "id"
    ) == [(key,) for key in range(200, 400)]
    superseded_suffixes = [
        path.rpartition(".")[2] for path in store.superseded("table")
    ]
    assert superseded_suffixes == ["whole/_part=2", "whole/_part=9", "changed"]


def test_store_path_can_contain_glob_characters(spark, tmp_path):
    store = Store(spark, tmp_path / "res[1] {a,b} *?")
    with store.commit("all kinds") as commit:
        commit.replace("plain", spark.range(2))
        commit.merge("keyed", spark.range(2), ["id"])
        write_csv(spark.range(2), commit.folder("export"))
    tables = (
        store.read("plain"),
        store.read("keyed"),
        read_csv(spark, store.location("export"), "id LONG"),
    )
    assert [collect_sorted_rows(table) for table in tables] == [[(0,), (1,)]] * 3
