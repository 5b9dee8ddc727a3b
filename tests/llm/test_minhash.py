import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, generate_text, stored
from tests.support import get_data_dir, collect_sorted_rows
from wardlens.llm import queries
from wardlens.llm.components import connected_components
from wardlens.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from wardlens.sources.literals import create_literal_df


def reference_components(nodes, edges) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for node in sorted(nodes):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in roots:
                roots[current] = node
                stack += neighbours[current]
    return roots


def brute_force_near_duplicates(rows, shingle_size: int) -> list[tuple]:
    words_by_doc = {
        doc_id: tuple(text.encode().lower().split()) for doc_id, text in rows
    }
    starts = {
        doc_id: range(max(len(words) - shingle_size + 1, bool(words)))
        for doc_id, words in words_by_doc.items()
    }
    shingles = {
        doc_id: {words[start : start + shingle_size] for start in starts[doc_id]}
        for doc_id, words in words_by_doc.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_components(shingles, edges).items()
    )


def test_query_matches_brute_force(spark):
    expected = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in stored(scale="sf0.001")], 4
    )
    assert (
        collect_sorted_rows(queries.minhash_dedup(spark, get_data_dir("sf0.001")))
        == expected
    )


def test_large_clusters_near_threshold_match_brute_force_with_small_blocks(spark):
    rng = random.Random(3)
    texts = [generate_text(seed, 120).split() for seed in range(3)]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = f"new{rng.random()}"
        texts.append(words)
    rows = list(zip(rng.sample(range(10_000), 400), map(" ".join, texts)))
    expected = brute_force_near_duplicates(rows, 5)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 300
    assert (
        collect_sorted_rows(
            near_duplicate_components(
                make_documents_df(spark, rows), signature_block=16, text_block=12
            )
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        *[(5, "two\tWORDS ")] * 2,
        (None, "two words"),
    ]
    rows += [(6, "É"), (6, "É"), (7, "é"), (8, long_text), (9, f"{long_text} more")]
    # Docs 10 and 11 have Jaccard similarity 4/5, exactly the threshold; docs 11 and 12 fall below it at 5/7.
    rows += [
        (10, "a b c d e f g h"),
        (11, "a b c d e f g h i"),
        (12, "a b c d e f g h i j k"),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        near_duplicate_components(docs), "doc_id", "n_shingles", "component_id"
    ) == [
        *[
            (None, 1, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (6, 1, 6),
        ],
        *[
            (7, 1, 7),
            (8, 149_996, 8),
            (9, 149_997, 8),
            (10, 4, 10),
            (11, 5, 10),
            (12, 7, 12),
        ],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 1, 2, 3, 4, 6, 7, 8, 10, 12)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimate_corrects_for_hash_collisions(bits):
    config = SimilarityConfig(bits=bits)
    shingle_hashes = (
        np.random.default_rng(4).integers(0, 2**63, (200, 300)).astype(np.uint64)
    )
    left, right = (
        config.pack(config.minima(list(subset)))
        for subset in (shingle_hashes[:, :200], shingle_hashes[:, 100:])
    )
    assert left[0].nbytes == 32 * bits
    assert config.estimate(left, right).mean() == pytest.approx(1 / 3, abs=0.015)


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    nodes = random.Random(5).sample(range(-500, 500), 300)
    chain_edges = zip(nodes[:99], nodes[1:100])
    star_edges = ((nodes[100], node) for node in nodes[101:250])
    edges = [*chain_edges, *star_edges, *zip(nodes[250::2], nodes[251::2])]
    components = connected_components(
        create_literal_df(spark, edges, "id long, root long"), links_per_task=40
    )
    expected_roots = reference_components(nodes, edges)
    assert collect_sorted_rows(components) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
