import zlib

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, generate_text, stored
from tests.support import get_data_dir, collect_sorted_rows
from wardlens.llm import queries
from wardlens.llm.sharding import assign_shards, place_by_dot_product, write_shards


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_places_item_in_shard_with_most_capacity_in_dominant_dimension():
    capacity = np.array([[5.0, 1.0], [1.0, 5.0]])
    assert place_by_dot_product(
        np.array([[1.0, 3.0], [3.0, 0.0], [0.0, 1.0]]), capacity, np.ones(2)
    ).tolist() == [1, 0, 1]
    assert capacity.tolist() == [[2, 1], [0, 1]]


def test_query_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark):
    assignments = (
        queries.balanced_shards(spark, get_data_dir("sf0.1"))
        .toPandas()
        .sort_values("doc_id")
    )
    assignments["text"] = [
        row["text"].encode()
        for row in sorted(stored(scale="sf0.1"), key=lambda row: row["doc_id"])
    ]
    assert (assignments["size"] == assignments.text.map(len) + 8).all()
    assert (assignments.text_crc32 == assignments.text.map(zlib.crc32)).all()
    assert assignments.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(assignments)
    loads = assignments.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert loads.index.tolist() == list(range(24))
    assert ((loads.max() / loads.min()).to_numpy() < [1.01, 1.03, 1.05]).all()


def test_isolates_hot_key_and_balances_remaining_shards(spark):
    rows = [
        (doc_id, generate_text(doc_id % 3 and doc_id, 30 + doc_id % 3 * doc_id % 50))
        for doc_id in range(1500)
    ]
    assignments = assign_shards(
        make_documents_df(spark, rows), 8, groups_per_lane=200
    ).toPandas()
    assert_contiguous_slots(assignments)
    (hot_shard,) = assignments[assignments.doc_id % 3 == 0].shard.unique()
    assert (assignments.shard == hot_shard).sum() == 500
    other_sizes = (
        assignments[assignments.shard != hot_shard].groupby("shard")["size"].sum()
    )
    assert len(other_sizes) == 7 and other_sizes.max() / other_sizes.min() < 1.05


def test_query_balances_shards_under_heavy_skew(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id // 3 + 1, 30 + doc_id // 3 % 50))
        for doc_id in range(6000)
        if doc_id % 3
    ]
    rows += [(doc_id, generate_text(0, 50)) for doc_id in range(0, 6000, 3)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assignments = queries.balanced_shards(spark, str(tmp_path)).toPandas()
    assert sorted(assignments.doc_id) == list(range(6000))
    assert_contiguous_slots(assignments)
    loads = assignments.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert len(loads) == 24 and (loads.max() / loads.min() < 1.05).all()
    duplicate_pairs = assignments[assignments.doc_id % 3 > 0]
    assert (
        duplicate_pairs.groupby(duplicate_pairs.doc_id // 3).shard.nunique().max() == 1
    )


@pytest.mark.parametrize("max_overfill", [None, 0.1])
def test_handles_edge_case_rows(spark, max_overfill):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "é"),
        (4, "word " * 400_000),
    ]
    sharded_df = assign_shards(
        make_documents_df(spark, rows),
        3,
        carry=["group", "size"],
        max_overfill=max_overfill,
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "n_tokens", "group") == [
        (None, 10, 1, "extra"),
        (1, 8, 0, "extra"),
        (2, 8, 0, "extra"),
        (3, 11, 2, "extra"),
        (3, 11, 2, "extra"),
        (4, 2_000_008, 400_000, "extra"),
    ]
    assert_contiguous_slots(sharded_df.toPandas())
    assert (
        assign_shards(
            make_documents_df(spark, []), 3, max_overfill=max_overfill
        ).collect()
        == []
    )


def test_write_shards_preserves_rows_and_colocates_groups(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 20), None, f"s{doc_id % 12}")
            for doc_id in range(120)
        ],
    )
    write_shards(
        docs_df,
        4,
        str(tmp_path / "shards"),
        rows_per_file=10,
        group_col="source",
        tokens_col="n_chars",
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        docs_df, "doc_id", "text"
    )
    assert collect_sorted_rows(
        written_df.select("shard", "source").distinct().groupBy("shard").count()
    ) == [(n, 3) for n in range(4)]
