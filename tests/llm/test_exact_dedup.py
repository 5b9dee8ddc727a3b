import hashlib

import pyarrow as pa
import pytest

from tests.llm.corpora import run_reference_sql, make_documents_df, generate_text
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows
from wardlens.llm import exact_dedup, queries
from wardlens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from wardlens.session import settings_applied


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        queries.exact_dedup(spark, data_dir), run_reference_sql("exact_dedup", data_dir)
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20])
def test_edge_case_rows_with_small_and_large_filter_limits(spark, max_filter_bytes):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "Ab"),
        (2, "aB"),
        (2, "aB"),
        (None, "AB"),
        (3, None),
        (4, ""),
        (5, "É"),
        (6, "é"),
    ]
    rows += [
        (7, long_text),
        (8, long_text + "x"),
        (9, long_text.upper()),
        (None, "alone"),
    ]
    marked = mark_exact_duplicates(
        make_documents_df(spark, rows), max_filter_bytes=max_filter_bytes
    )
    assert collect_sorted_rows(marked, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 9, 2, False),
        (8, 8, 1, True),
        (9, 9, 2, True),
    ]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = make_documents_df(
        spark,
        [(doc_id, "same" if doc_id % 3 else str(doc_id)) for doc_id in range(300)],
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id % 3 = 0 OR doc_id = 299")
    )


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    digests = pa.array(
        [
            hashlib.sha256(b"%d" % number).digest()
            for number in [*range(20_000), *range(100)]
        ]
    )
    num_words = len(digests) // exact_dedup.ROWS_PER_WORD
    duplicate_filter = exact_dedup._build_duplicate_filter(
        spark.createDataFrame(pa.table({"digest": digests})).repartition(5), num_words
    )
    word_indices, bit_masks = exact_dedup._filter_positions(digests[:20_000], num_words)
    is_candidate = duplicate_filter[word_indices] & bit_masks == bit_masks
    assert is_candidate[:100].all() and is_candidate[100:].mean() < 0.02


def test_filter_stays_selective_at_50x_capacity(spark):
    digests = pa.array(
        [
            hashlib.sha256(b"%d" % number).digest()
            for number in [*range(200_000), *range(1000)]
        ]
    )
    num_words, num_layers = exact_dedup._filter_shape(len(digests), 8000)
    digests_df = spark.createDataFrame(pa.table({"digest": digests})).repartition(5)
    # Use a small Arrow batch size so that the parts of a slice span multiple batches.
    with settings_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        duplicate_filter = exact_dedup._build_duplicate_filter(
            digests_df, num_words, num_layers
        )
    word_indices, bit_masks = exact_dedup._filter_positions(
        digests[:200_000], num_words
    )
    is_candidate = duplicate_filter[word_indices] & bit_masks == bit_masks
    assert duplicate_filter.nbytes == 8000
    assert is_candidate[:1000].all() and is_candidate[1000:].mean() < 0.002


def test_empty_table(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []
