import math

import numpy as np
import pytest

from tests.llm.corpora import run_reference_sql
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows
from wardlens.llm import queries, top_k
from wardlens.llm.top_k import Rotation, search_block, top_inner_products
from wardlens.sources.literals import create_literal_df


def make_vectors_df(spark, rows, element_type="long"):
    schema = f"vec_id long, embedding array<{element_type}>, id string, vector string, score string"
    return create_literal_df(
        spark, [(*row, "extra", "extra", "extra") for row in rows], schema
    )


def test_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.1")
    assert_same_rows(
        queries.inner_product_search(spark, data_dir),
        run_reference_sql("inner_product_search", data_dir),
    )


def test_blocked_search_matches_brute_force_with_many_ties(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-2, 3, (900, 5)) * rng.integers(0, 4, (900, 1))
    matrix[::3] = matrix[0]
    items_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 900, 20):
        ranked = sorted(
            (-score, item_id)
            for item_id, score in enumerate((matrix @ matrix[query_id]).tolist())
            if item_id != query_id
        )
        expected += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(ranked[:4], 1)
        ]
    result_df = top_inner_products(
        items_df.filter("vec_id % 20 = 0"), items_df, 4, query_block=16, item_block=400
    )
    assert collect_sorted_rows(result_df) == expected


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    items = (
        rng.normal(size=(5000, 32))
        * 0.85 ** np.arange(32)
        * rng.lognormal(size=(5000, 1))
    )
    scored_counts = []
    exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2])) or exact_scores(*args),
    )
    rotation = Rotation(np.linalg.svd(items.T @ items)[0], 8)
    _, top_ids, _ = search_block(
        np.arange(50), items[:50], np.arange(5000), items, rotation, 3, False
    )
    assert (
        top_ids.reshape(50, 3).tolist()
        == np.argsort(-items[:50] @ items.T)[:, :3].tolist()
    )
    assert sum(scored_counts) < 0.03 * 50 * 5000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, None),
    ]
    rows += [(5, [None, 1.0]), (6, [math.nan, 1.0]), (7, [1.0, -math.inf])]
    items_df = make_vectors_df(spark, rows, "double")
    assert collect_sorted_rows(top_inner_products(items_df, items_df, 5)) == [
        *[(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)],
        *[(2, 1, 1, 3.0), (2, 2, 3, 0.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 2, 0.0)],
    ]


def test_large_integer_scores_are_exact_or_saturate(spark):
    items_df = make_vectors_df(
        spark, [(1, [2**40, 1]), (2, [2**40, 0]), (3, [2**20, 1])]
    )
    result_df = top_inner_products(items_df.filter("vec_id = 1"), items_df, 2)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 2**60 + 1),
    ]


@pytest.mark.parametrize("empty", [0, 1])
def test_returns_no_rows_when_either_input_is_empty(spark, empty):
    input_dfs = [
        make_vectors_df(spark, [] if side == empty else [(side, [1])])
        for side in range(2)
    ]
    assert top_inner_products(*input_dfs, 3).collect() == []
