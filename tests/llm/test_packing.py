import zlib
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, generate_text, stored
from tests.support import get_data_dir, collect_sorted_rows
from wardlens.llm import packing, queries
from wardlens.llm.packing import TruncationCosts, choose_cuts, pack_documents
from wardlens.llm.token_ids import TextEncoder, tokenizer_path

TOKENIZER_PATH = tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = TextEncoder(Path(TOKENIZER_PATH).read_text("utf-8"))
FRAGMENTS = st.sampled_from(
    [*"aZé.,' \n\x0b\x1c\xa0́Σİ7", "'s", "<|endoftext|>", "the"]
) | st.text(max_size=2)


def ids_of(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.lists(FRAGMENTS).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    (encoded,) = ENCODER.encode([pa.array(texts, pa.string())])
    assert encoded.to_pylist() == [ids_of(text)[:-1] for text in texts]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces,\n\n\nthree lines."
    (encoded,) = TextEncoder(Path(path).read_text("utf-8")).encode([pa.array([text])])
    assert encoded.to_pylist() == [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    ]


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_choose_cuts_matches_brute_force_minimum_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    penalty_at = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty_at[end] + min(
            cost + 8 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 8
        )
    segments = list(pairwise(choose_cuts(positions, penalties, 8)))
    assert all(end - start <= 8 for start, end in segments)
    assert (
        sum(8 - (end - start) + penalty_at[end] for start, end in segments)
        == min_cost[positions[-1]]
    )


def test_query_packs_each_token_once_in_order_with_low_padding(spark):
    expected_ids = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in stored()
    }
    chunks = (
        queries.sequence_packing(spark, get_data_dir("sf0.01"))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    chunks_by_doc = [
        (doc_id, list(group))
        for doc_id, group in groupby(chunks, lambda chunk: chunk.doc_id)
    ]
    assert [doc_id for doc_id, _ in chunks_by_doc] == sorted(expected_ids)
    for doc_id, group in chunks_by_doc:
        ids = expected_ids[doc_id]
        assert [0, *accumulate(chunk.length for chunk in group)] == [
            *(chunk.start for chunk in group),
            len(ids),
        ]
        assert all(
            chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length])
            for chunk in group
        )
        assert {chunk.doc_tokens for chunk in group} == {len(ids)}
    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for group in sequences:
        *offsets, total = accumulate((chunk.length for chunk in group), initial=0)
        assert [chunk.offset for chunk in group] == offsets and total <= 2048
    assert sum(map(len, expected_ids.values())) / (2048 * len(sequences)) > 0.98


@pytest.mark.parametrize(
    ("costs", "lengths"),
    [(TruncationCosts(1, 50, 1), [10, 8]), (TruncationCosts(50, 50, 1), [6, 6, 6])],
)
def test_truncation_costs_trade_off_against_padding(spark, costs, lengths):
    docs_df = make_documents_df(
        spark, [(doc_id, "one two three. four") for doc_id in range(3)]
    )
    packed_df = pack_documents(docs_df, TOKENIZER_PATH, 10, costs=costs)
    assert collect_sorted_rows(packed_df, "sequence_id", "n_tokens") == list(
        enumerate(lengths)
    )


def test_packs_edge_case_rows_across_ranges_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 300)
    rows = [
        (None, "first"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "endless " * 100_000),
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(3, 200)]
    packed = [
        sorted(
            pack_documents(
                make_documents_df(spark, rows, num_partitions),
                TOKENIZER_PATH,
                64,
                docs_per_range=32,
            ).collect()
        )
        for num_partitions in (1, 4)
    ]
    assert packed[0] == packed[1] and len(
        {row.sequence_id for row in packed[0]}
    ) == len(packed[0])
    assert all(0 < row.n_tokens == len(row.ids) / 4 <= 64 for row in packed[0])
    token_stream = np.frombuffer(b"".join(row.ids for row in packed[0]), "<u4")
    assert token_stream.tolist() == [
        token_id for _, text in rows for token_id in ids_of(text)
    ]


def test_empty_table(spark):
    assert pack_documents(make_documents_df(spark, []), TOKENIZER_PATH).collect() == []
