import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, get_final_plan, generate_text, stored
from tests.support import get_data_dir, collect_sorted_rows
from wardlens.llm import queries, repeats
from wardlens.llm.batches import flatten_bytes
from wardlens.llm.substring_dedup import remove_repeated_substrings
from wardlens.llm.suffix_array import suffix_arrays
from wardlens.session import settings_applied


def brute_force_substring_dedup(
    texts: list[bytes], length: int
) -> list[tuple[bytes, int]]:
    """Return the deduplicated bytes and the number of removed spans for each text."""
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    results = []
    for text, text_windows in zip(texts, windows):
        removed = np.zeros(len(text), bool)
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                removed[start : start + length] = True
        results.append(
            (
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
                sum(is_removed for is_removed, _ in groupby(removed)),
            )
        )
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.binary(max_size=20) | st.text("ab", max_size=60).map(str.encode), min_size=1
    )
)
def test_suffix_arrays_are_sorted(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    suffixes = [
        sorted((text[start:], start) for start in range(len(text))) for text in texts
    ]
    expected = [
        offset + start
        for text_suffixes, offset in zip(suffixes, offsets)
        for _, start in text_suffixes
    ]
    assert suffix_arrays(data, offsets).tolist() == expected


def test_query_matches_brute_force(spark):
    rows = stored(scale="sf0.001")
    texts = [row["text"].encode() for row in rows]
    expected = [
        (
            row["doc_id"],
            len(text),
            len(text) - len(deduped),
            num_spans,
            hashlib.sha256(deduped).hexdigest(),
        )
        for row, text, (deduped, num_spans) in zip(
            rows, texts, brute_force_substring_dedup(texts, 200)
        )
    ]
    assert collect_sorted_rows(
        queries.suffix_array_dedup(spark, get_data_dir("sf0.001"))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("length", "passages_per_key"), [(1, 1024), (18, 4), (40, 4), (40, 1024)]
)
def test_deduplicates_frequent_passages_and_periodic_texts(
    spark, monkeypatch, length, passages_per_key
):
    monkeypatch.setattr(repeats, "PASSAGE_BYTES_AT_ONCE", 2000)
    rng = random.Random(length)
    shared_text = generate_text(0, 20)
    excerpts = [
        shared_text[rng.randrange(60) :][: rng.randint(10, 70)] for _ in range(299)
    ]
    texts = [
        generate_text(n, 6) + excerpt + generate_text(n, 3, "xy")
        for n, excerpt in enumerate(excerpts, 1)
    ]
    texts += ["".join(rng.choices("01", k=200)) for _ in range(20)] + [
        generate_text(7, 30)
    ] * 100
    texts += [
        "q" * length,
        "r" * (length + 1),
        "st" * (length // 2 + 1),
        "uvw" * 500,
        f"<{generate_text(8, 9, 'yz') * 2}>",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    with settings_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        deduped_df = remove_repeated_substrings(
            docs_df, length, whole_characters=False, passages_per_key=passages_per_key
        )
        actual = [
            (row.text, len(row.removed_spans)) for row in sorted(deduped_df.collect())
        ]
    assert actual == brute_force_substring_dedup(
        [text.encode() for text in texts], length
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    shared = generate_text(2, 50)
    duplicate = generate_text(3, 50)
    # The repeated span starts and ends mid-character: é and ĩ share their last UTF-8 byte, ä and ö their first.
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, duplicate),
        (4, duplicate),
        (4, "same id"),
    ]
    rows += [
        (None, f"<é{shared}ä>"),
        (5, f"{long_text}ĩ{shared}ö"),
        (6, duplicate[:150]),
        (7, duplicate[150:]),
    ]
    deduped_df = remove_repeated_substrings(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "removed_spans", "key"
    ) == [
        (None, "<>", [(1, len(shared) + 4)], "extra"),
        *[
            (1, None, [], "extra"),
            (2, "", [], "extra"),
            (3, "short", [], "extra"),
            (3, "short", [], "extra"),
        ],
        *[(4, "", [(0, len(duplicate))], "extra")] * 2,
        (4, "same id", [], "extra"),
        (5, long_text, [(len(long_text), len(shared) + 4)], "extra"),
        *[(6, duplicate[:150], [], "extra"), (7, duplicate[150:], [], "extra")],
    ]
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "ReusedExchange" in get_final_plan(
            queries.suffix_array_dedup(spark, get_data_dir("sf0.001"))
        )
