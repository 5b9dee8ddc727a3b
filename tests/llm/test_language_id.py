import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df, generate_text, stored
from tests.support import get_data_dir, collect_sorted_rows
from wardlens.llm import queries
from wardlens.llm.kneser_ney import (
    NUM_CODE_POINTS,
    CharacterModel,
    character_ngrams,
    cross_entropies,
    ngram_probabilities,
)
from wardlens.llm.language_id import fit_language_identifier, identify_languages


def fit_character_model(text: str, order: int) -> CharacterModel:
    ngrams, ngram_indices, _ = character_ngrams(pa.array([text]), order)
    return CharacterModel.estimate(ngrams, np.bincount(ngram_indices))


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / NUM_CODE_POINTS
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropy_matches_reference_kneser_ney():
    training_text = generate_text(1, 150, "abcd")
    text = "abba zed dab"
    counts = Counter(
        f"  {training_text}"[start : start + 3] for start in range(len(training_text))
    )
    bits = [
        -np.log2(reference_probability(counts, f"  {text}"[start : start + 3]))
        for start in range(len(text))
    ]
    entropies, lengths = cross_entropies(
        [fit_character_model(training_text, 3)], pa.array(["", text.upper(), None])
    )
    assert entropies[:, 0] == pytest.approx(
        [0, np.mean(bits), 0], rel=1e-6
    ) and lengths.tolist() == [0, 12, 0]


def test_probabilities_sum_to_one():
    ngrams = np.column_stack(
        [np.full(NUM_CODE_POINTS, ord("a")), np.arange(NUM_CODE_POINTS)]
    ).astype(np.uint32)
    assert ngram_probabilities(
        [fit_character_model(generate_text(1, 100), 2)], ngrams
    ).sum() == pytest.approx(1, abs=1e-5)


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in stored()}
    rows = queries.language_id(spark, get_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert np.mean(is_correct) > 0.95
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        np.mean(is_correct), abs=0.05
    )


def test_rejects_language_missing_from_training_data(spark):
    docs = queries.read_table(spark, get_data_dir("sf0.01"))
    predictions = identify_languages(
        docs, fit_language_identifier(docs.where("lang != 'es'"))
    ).toPandas()
    assert predictions[predictions.lang == "es"].rejected.mean() > 0.85
    assert predictions[predictions.lang != "es"].rejected.mean() < 0.03


def test_edge_case_rows(spark):
    training_rows = [
        (n, generate_text(n, 60, alphabet), alphabet)
        for n in range(80)
        for alphabet in ("abcde", "vwxyz")
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "dab"),
        (4, "dab"),
        (5, "яйцо " * 9),
    ]
    edge_cases.append((None, generate_text(0, 300_000, "vwxyz")))
    identifier = fit_language_identifier(
        make_documents_df(
            spark, [*training_rows, *edge_cases, (6, None, "abcde"), (7, "...", "dots")]
        )
    )
    predictions = collect_sorted_rows(
        identify_languages(make_documents_df(spark, edge_cases), identifier),
        "doc_id",
        "rejected",
        "lang_pred",
        "key",
    )
    assert predictions[:-1] == [
        (None, False, "vwxyz", "extra"),
        *[(doc_id, True, "und", "extra") for doc_id in (1, 2, 3)],
        *[(4, False, "abcde", "extra")] * 2,
    ]
    assert predictions[-1][:2] == (5, True)


def test_breaks_language_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert (
        collect_sorted_rows(
            identify_languages(docs, fit_language_identifier(docs)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_empty_training_set(spark):
    identifier = fit_language_identifier(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), identifier).collect() == []
    predictions = identify_languages(
        make_documents_df(spark, [(1, "text")]), identifier
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score", "rejected") == [
        ("und", 0.0, False)
    ]
