"""Language identification by lowest character-model cross-entropy, with a rejection threshold for poor fits."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    as_binaries,
    as_lists,
    flatten_bytes,
    to_bool_mask,
    flatten_lists,
    row_chunks,
    text_chunks,
)
from wardlens.llm.frames import pack_columns, column, share, text_column, unpack_columns
from wardlens.llm.kneser_ney import CharacterModel, character_ngrams, cross_entropies
from wardlens.sources.scratch import pin

UNDETERMINED = "und"
CALIBRATION_MODULUS = 8
MIN_CALIBRATION_ROWS = 8
MAX_CALIBRATION_CELLS = 1_000_000
# To be rejected, a text must exceed its language's typical entropy by this fraction of the gap to foreign text.
FOREIGN_SHARE = 0.75
# It must also exceed the typical entropy by this many standard deviations for texts of its length.
MIN_DEVIATIONS = 6
TEMPERATURES = np.geomspace(0.25, 16, 25)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class Calibration:
    """Cross-entropy statistics for each language model, in bits per character, estimated on held-out texts."""

    typical: np.ndarray
    foreign: np.ndarray
    # Standard deviation for a one-character text. Divide by sqrt(length) for longer texts.
    spread: float
    temperature: float

    @classmethod
    def fit(
        cls, entropies: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Fit using medians, since labelled corpora are noisy. With too few texts, the thresholds are infinite."""
        languages = np.arange(entropies.shape[1])
        if len(labels) < MIN_CALIBRATION_ROWS:
            return cls(
                np.zeros(len(languages)), np.full(len(languages), np.inf), 0.0, 1.0
            )
        observed_labels = np.unique(labels)
        medians = np.array(
            [np.median(entropies[labels == label], axis=0) for label in observed_labels]
        )
        foreign = np.where(observed_labels[:, None] == languages, np.inf, medians).min(
            axis=0
        )
        typical = foreign.copy()
        typical[observed_labels] = medians[
            np.arange(len(observed_labels)), observed_labels
        ]
        true_label_indices = np.arange(len(labels)), labels
        robust_std = 1.4826 * np.median(
            abs(entropies[true_label_indices] - typical[labels]) * np.sqrt(lengths)
        )
        errors = [
            np.mean(
                (1 - _posteriors(entropies, lengths, temperature)[true_label_indices])
                ** 2
            )
            for temperature in TEMPERATURES
        ]
        foreign = np.where(np.isinf(foreign), 2 * typical, foreign)
        return cls(
            typical, foreign, float(robust_std), float(TEMPERATURES[np.argmin(errors)])
        )

    def limits(self, languages: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum accepted cross-entropy, in bits per character, for each (language, length) pair."""
        margin = FOREIGN_SHARE * (self.foreign - self.typical)[languages]
        noise = MIN_DEVIATIONS * self.spread / np.sqrt(lengths.clip(min=1))
        return self.typical[languages] + np.maximum(margin, noise)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated language classifier with one character model per language, in alphabetical order."""

    models: Mapping[str, CharacterModel]
    calibration: Calibration | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct array of the prediction columns described in ``identify_languages``."""
        has_no_letters = ~to_bool_mask(pc.match_substring_regex(texts, r"\pL"))
        labels = np.array([*self.models, UNDETERMINED], object)
        best_indices = np.full(len(texts), -1)
        score = 0.0
        entropy = np.zeros(len(texts))
        exceeds_threshold = False
        if self.models:
            entropies, lengths = cross_entropies(list(self.models.values()), texts)
            best_indices = entropies.argmin(axis=1)
            entropy = entropies.min(axis=1)
            score = _posteriors(entropies, lengths, self.calibration.temperature).max(
                axis=1
            )
            exceeds_threshold = entropy > self.calibration.limits(best_indices, lengths)
        columns = {
            "lang_pred": pa.array(
                labels[np.where(has_no_letters, -1, best_indices)], pa.string()
            ),
            "score": np.where(has_no_letters, 0.0, score),
            "cross_entropy": pa.array(
                entropy, mask=has_no_letters | (best_indices < 0)
            ),
            "rejected": has_no_letters | exceeds_threshold,
        }
        return pa.record_batch(columns).to_struct_array()


def fit_language_identifier(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    order: int = 4,
    rows_per_language: int = 4000,
    max_grams: int = 1_000_000,
) -> LanguageIdentifier:
    """Train a language identifier on a deduplicated sample of labelled rows that contain at least one letter.

    Each language is downsampled by text hash to about ``rows_per_language`` rows. Spark counts n-grams over the full
    sampled texts, and only the ``max_grams`` most frequent are kept to bound model size. One text in eight is held
    out to calibrate scores and rejection thresholds, but is still included in the final models.
    """
    rows = labelled.select(
        column(label_col).cast("string").alias("label"), text_column(text_col)
    )
    rows = rows.filter(F.col("label").isNotNull())
    label_counts = rows.groupBy("label").count().collect()
    if not label_counts:
        return LanguageIdentifier({}, None)
    sample_rates = F.create_map(
        *(
            F.lit(item)
            for label, count in label_counts
            for item in (label, rows_per_language / count)
        )
    )
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.try_element_at(
        sample_rates, F.col("label")
    ) * (1 << 40)
    sample = rows.filter(is_sampled & F.col("text").rlike(r"\p{L}")).distinct()
    sample = pin(
        sample.withColumn(
            "held_out", F.pmod(F.hash("text"), F.lit(CALIBRATION_MODULUS)) == 0
        )
    )

    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, order),
        "label string, gram binary, total long, held_in long",
    )
    counts = partial_counts.groupBy("label", "gram").agg(
        *(F.sum(name).alias(name) for name in ("total", "held_in"))
    )
    counts = counts.orderBy(F.desc("total"), "label", "gram").limit(max_grams).toArrow()
    models = _estimate_models(counts, "total", order)
    if not models:
        return LanguageIdentifier({}, None)
    calibration = _calibrate(
        sample.filter("held_out"), models | _estimate_models(counts, "held_in", order)
    )
    return LanguageIdentifier(models, calibration)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add or replace four prediction columns based only on each row's full text, preserving rows and other columns.

    ``lang_pred`` is the language with the lowest ``cross_entropy`` (bits per character), with ties broken
    alphabetically. ``score`` is its posterior probability among the trained languages. ``rejected`` is true when the
    cross-entropy exceeds that language's threshold. Null texts and texts without letters are labelled ``und``, scored
    0 and rejected. If no languages were trained, all other texts are also ``und`` but are not rejected. Empty input
    produces empty output.
    """
    broadcast_identifier = share(docs, identifier)

    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_identifier.value.predict, text_chunks(arrays))

    # Mark the UDF as nondeterministic so that Spark doesn't re-evaluate it when filtering on its result.
    prediction = F.arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(
        text_column(text_col)
    )
    rows = docs.select(pack_columns(docs.columns), prediction.alias("prediction"))
    return unpack_columns(
        rows,
        docs.columns,
        {name: F.col("prediction")[name] for name in rows.schema[1].dataType.names},
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            for chunk in row_chunks([batch.filter(pc.equal(batch["label"], label))]):
                ngrams, ngram_indices, offsets = character_ngrams(chunk["text"], order)
                train_mask = ~to_bool_mask(chunk["held_out"]).repeat(np.diff(offsets))
                columns = {
                    "label": pa.repeat(label, len(ngrams)),
                    "gram": as_binaries(
                        ngrams.ravel(), np.arange(len(ngrams) + 1) * order
                    ),
                    "total": np.bincount(ngram_indices),
                    "held_in": np.bincount(
                        ngram_indices[train_mask], minlength=len(ngrams)
                    ),
                }
                yield pa.record_batch(columns)


def _estimate_models(
    counts: pa.Table, count_col: str, order: int
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("label") == label)
        ngrams = (
            flatten_bytes(language_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[label] = CharacterModel.estimate(
            ngrams, language_counts[count_col].to_numpy()
        )
    return models


def _calibrate(held_out: DataFrame, models: dict[str, CharacterModel]) -> Calibration:
    languages = list(models)
    broadcast_models = share(held_out, list(models.values()))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches):
            entropies, lengths = cross_entropies(broadcast_models.value, chunk["text"])
            columns = {
                "draw": chunk["draw"],
                "label": pc.index_in(chunk["label"], pa.array(languages)),
                "length": lengths,
                "entropies": as_lists(
                    entropies.ravel(), np.arange(len(chunk) + 1) * len(languages)
                ),
            }
            yield pa.record_batch(columns)

    rows = held_out.filter(F.col("label").isin(languages)).withColumn(
        "draw", F.xxhash64("label", "text")
    )
    scored = rows.mapInArrow(
        score_batches, "draw long, label int, length long, entropies array<double>"
    )
    scored = (
        scored.orderBy("draw").limit(MAX_CALIBRATION_CELLS // len(languages)).toArrow()
    )
    entropies = flatten_lists(scored["entropies"].combine_chunks())[0].reshape(
        -1, len(languages)
    )
    return Calibration.fit(
        entropies, scored["length"].to_numpy(), scored["label"].to_numpy()
    )


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return language posteriors. Logits scale only with sqrt(length) because characters are highly correlated."""
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * np.sqrt(lengths)[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)
