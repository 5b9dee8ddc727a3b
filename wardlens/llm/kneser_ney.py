"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardlens.llm.batches import code_points, concat_ranges
from wardlens.llm.hashing import hash_rows
from wardlens.llm.words import is_space

NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class HashArray:
    """Lookup table from 64-bit hashes to floats, stored as parallel arrays sorted by hash."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        order = keys.argsort()
        return cls(keys[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = self.keys.searchsorted(keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    orders: tuple[tuple[HashArray, HashArray], ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from counts of distinct highest-order n-grams. Lower orders use continuation counts."""
        orders = []
        while ngrams.shape[1]:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_indices = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs = HashArray.of(
                hash_rows(ngrams), (counts - discount) / totals[context_indices]
            )
            orders.append(
                (
                    discounted_probs,
                    HashArray.of(
                        contexts, discount * np.bincount(context_indices) / totals
                    ),
                )
            )
            _, first_indices, counts = np.unique(
                hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(tuple(reversed(orders)))


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return P(last character | preceding characters) as an array of shape (models, n-grams)."""
    probs = np.full((len(models), len(ngrams)), 1 / NUM_CODE_POINTS)
    for order in range(ngrams.shape[1]):
        suffixes = ngrams[:, -order - 1 :]
        keys, key_indices = np.unique(hash_rows(suffixes), return_inverse=True)
        contexts, context_indices = np.unique(
            hash_rows(suffixes[:, :-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            discounted_probs, backoff_weights = model.orders[order]
            model_probs *= backoff_weights.get(contexts, 1)[context_indices]
            model_probs += discounted_probs.get(keys, 0)[key_indices]
    return probs


def character_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and per-text character offsets.

    Text is lowercased, digits are mapped to "0" and ASCII whitespace to a space. Each text is left-padded with spaces.
    """
    codes, offsets = code_points(pc.utf8_lower(texts))
    codes = np.where(
        is_space(codes), ord(" "), np.where(codes - ord("0") < 10, ord("0"), codes)
    )
    starts = concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(len(texts)), np.diff(offsets)
    )
    padded = np.full(len(codes) + (order - 1) * len(texts) + order, ord(" "), np.uint32)
    padded[order - 1 :][starts] = codes
    ngrams = sliding_window_view(padded, order)
    ngram_indices, unique_hashes = pd.factorize(
        hash_rows(ngrams)[starts], size_hint=1 << 16
    )
    representative_starts = np.empty(len(unique_hashes), np.int64)
    representative_starts[ngram_indices] = starts
    return ngrams[representative_starts], ngram_indices, offsets


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each (text, model) pair, and text lengths in characters. Empty texts score 0."""
    ngrams, ngram_indices, offsets = character_ngrams(texts, len(models[0].orders))
    lengths = np.diff(offsets)
    non_empty = lengths > 0
    entropies = np.zeros((len(texts), len(models)))
    for model_index, bits in enumerate(-np.log2(ngram_probabilities(models, ngrams))):
        entropies[non_empty, model_index] = (
            np.add.reduceat(bits[ngram_indices], offsets[:-1][non_empty])
            / lengths[non_empty]
        )
    return entropies, lengths
