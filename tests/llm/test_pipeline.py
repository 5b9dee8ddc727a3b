import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, generate_text
from tests.llm.test_packing import ids_of
from tests.support import collect_sorted_rows

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(120)}
FOOTER = generate_text(500, 8)
PASSAGE = generate_text(501, 60)
LONG = generate_text(502, 60_000)


def run(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return {
        name: spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }, packed_df


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    texts = CLEAN_TEXTS | {
        doc_id: f"{CLEAN_TEXTS[doc_id]}\n{FOOTER}" for doc_id in range(6)
    }
    texts |= {
        10: f"{CLEAN_TEXTS[10]}({PASSAGE}",
        11: f"{CLEAN_TEXTS[11]}[{PASSAGE}",
        200: None,
        201: "",
        202: "чужой язык " * 30,
    }
    texts |= {
        203: FOOTER,
        204: CLEAN_TEXTS[20],
        205: f"{CLEAN_TEXTS[21]} ab",
        206: LONG,
    }
    rows = [
        (doc_id, text, None if doc_id == 202 else "xx", f"s{doc_id % 7}")
        for doc_id, text in texts.items()
    ]
    return run(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[30], (None, generate_text(503, 50))],
    )


def test_each_stage_drops_expected_documents(results):
    input_ids = {None, *CLEAN_TEXTS, *range(200, 207)}
    for stage_df, dropped_ids in zip(
        results[0].values(), [{200, 201, 202}, {203}, {204, 205}, set()], strict=True
    ):
        output_ids = {doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")}
        assert input_ids - output_ids == dropped_ids
        input_ids = output_ids


def test_stages_preserve_input_columns(spark, results):
    for stage_df in results[0].values():
        assert stage_df.dtypes == make_documents_df(spark, []).dtypes
        assert stage_df.filter(
            "n_chars != length(text) OR rejected != 'extra' OR n_lines != 'extra'"
        ).isEmpty()


def test_packed_tokens_match_cleaned_text(results):
    expected = (
        {None: generate_text(503, 50)}
        | CLEAN_TEXTS
        | {10: f"{CLEAN_TEXTS[10]}(", 11: f"{CLEAN_TEXTS[11]}[", 206: LONG}
    )
    assert collect_sorted_rows(
        results[0]["suffix_array_dedup"], "doc_id", "text"
    ) == list(expected.items())
    packed = b"".join(
        ids
        for *_, ids in collect_sorted_rows(results[1], "sequence_id", "offset", "ids")
    )
    assert np.frombuffer(packed, "<u4").tolist() == [
        token_id for text in expected.values() for token_id in ids_of(text)
    ]


def test_cleaning_stages_preserve_null_and_blank_texts(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (3, " ")])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert collect_sorted_rows(stage(spark, docs_df, "")) == collect_sorted_rows(
            docs_df
        )


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, [])[1].collect() == []
