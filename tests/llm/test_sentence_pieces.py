from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import make_documents_df, generate_text, stored
from tests.support import get_data_dir, collect_sorted_rows
from wardlens.llm import queries
from wardlens.llm.piece_model import UNIGRAM, PieceModel
from wardlens.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from wardlens.llm.token_ids import tokenizer_path

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)
MODEL = PieceModel.read(MODEL_PATH)
LIBRARY = SentencePieceProcessor(model_file=MODEL_PATH)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)
FRAGMENTS = st.sampled_from(
    [*" \n\t\0▁=-aé字🦩\U0010ffff", "   ", "the", "ing", "<s>", "<0x41>"]
) | st.text(max_size=3)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1))
def test_encoding_matches_sentencepiece_and_round_trips(texts):
    (ids,) = ENCODER.encode([pa.array(texts)])
    assert ids.to_pylist() == LIBRARY.encode(texts, num_threads=1)
    assert DECODER.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_query_matches_sentencepiece_and_round_trips(spark):
    expected = [
        (row["doc_id"], LIBRARY.encode(row["text"]), True)
        for row in stored(scale="sf0.001")
    ]
    result_df = queries.sentencepiece_round_trip(spark, get_data_dir("sf0.001"))
    assert collect_sorted_rows(result_df, "doc_id", "ids", "restored") == sorted(
        expected
    )


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    # Synthetic model: reuse the vocabulary and append a field that sets the model type to unigram.
    (path := tmp_path / "unigram.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + bytes([0x12, 2, 0x18, UNIGRAM])
    )
    scores = dict(zip(MODEL.pieces, MODEL.scores))
    text = " unbelievably " + generate_text(1, 40)
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores[text[start:end]]
                for start in range(end)
                if text[start:end] in scores
            )
        )
    (ids,) = PieceEncoder(PieceModel.read(str(path))).encode(
        [pa.array([text[1:], "a🦩"])]
    )
    assert sum(MODEL.scores[token_id] for token_id in ids[0].as_py()) == best_scores[-1]
    assert DECODER.decode(ids).to_pylist() == [text[1:], "a🦩"]


def test_rejects_model_with_lossy_normalization(tmp_path):
    # Synthetic model: append a normalizer setting that collapses repeated spaces.
    (path := tmp_path / "lossy.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + bytes([0x1A, 2, 0x20, 1])
    )
    with pytest.raises(ValueError, match="lossless"):
        PieceModel.read(str(path))


def test_decodes_null_special_and_invalid_ids():
    id_lists = pa.array(
        [None, [], [1, *LIBRARY.encode("hi"), 2], [3 + 0xFF], [None, -1, 10**6]],
        pa.list_(pa.int32()),
    )
    assert DECODER.decode(id_lists).to_pylist() == [None, "", "hi", "�", "⁇  ⁇  ⁇ "]


def test_handles_edge_case_rows(spark):
    rows = [(None, "no id"), (1, None), (2, ""), (3, " "), (3, " ")]
    rows += [(4, "a" * 100_000), (5, " " * 999 + generate_text(1, 60_000))]
    decoded_df = decode_pieces(
        encode_pieces(make_documents_df(spark, rows), MODEL), MODEL
    )
    expected = [
        (doc_id, text, None if text is None else LIBRARY.encode(text), "extra")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "ids", "id") == expected
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), MODEL), MODEL
        ).collect()
        == []
    )
