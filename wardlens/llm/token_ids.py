"""Encode text as token ids using a ``tokenizers`` definition file."""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlens.llm.batches import as_lists, flatten_bytes, to_bool_mask
from wardlens.llm.words import encode_by_word, is_space, split_at

WORDS_PER_CALL = 64

# Word-by-word encoding is only enabled if it matches full-text encoding on this sample.
_PROBE_TEXT = "One, two.\n\tIt's  3.14, naïve É ß... (x), y.z, <a|b>, ΟΔΟΣ, 字, end. "


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    If the tokenizer drops whitespace and uses an end-of-word suffix, words can be encoded independently. In that case
    only distinct words are encoded, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary = self._tokenizer.get_vocab()
        self.size = max(self._vocabulary.values()) + 1
        self._suffix = re.escape(
            getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        )
        self._ends_word = self._tokens_matching(f"{self._suffix}$")
        probe = pa.array([_PROBE_TEXT])
        encoded_by_word = encode_by_word([probe], _split_words, self._encode_words)
        self._by_word = bool(self._suffix) and next(
            encoded_by_word
        ) == self._encode_whole(probe)

    def encode(self, chunks: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids for each chunk of texts. Nulls are treated as empty strings."""
        if self._by_word:
            return encode_by_word(chunks, _split_words, self._encode_words)
        return map(self._encode_whole, chunks)

    def ends_sentence(self) -> np.ndarray:
        """Return a boolean mask of sentence-ending tokens, indexed by token id."""
        return self._tokens_matching(rf"""[.!?]["')\]]*{self._suffix}$""")

    def _tokens_matching(self, pattern: str) -> np.ndarray:
        search = re.compile(pattern).search
        matches = np.zeros(self.size, bool)
        matches[
            [token_id for token, token_id in self._vocabulary.items() if search(token)]
        ] = True
        return matches

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self._ids(texts.fill_null("").to_pylist()), pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Latin-only words are batched, then separated at each one's single end-of-word token."""
        is_latin = to_bool_mask(
            pc.match_substring_regex(words, r"^\s?[A-Za-zÀ-ÖØ-öø-ÿ]+$")
        )
        latin_words = pc.ascii_ltrim_whitespace(words.filter(is_latin)).to_numpy(
            zero_copy_only=False
        )
        joined_words = [
            " ".join(batch) for batch in batched(latin_words, WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(joined_words)), np.int32)
        word_ends = self._ends_word[ids].nonzero()[0] + 1
        if len(word_ends) != len(latin_words):
            return self._encode_whole(words)
        encoded_words = pa.concat_arrays(
            [
                as_lists(ids, np.append(0, word_ends)),
                self._encode_whole(words.filter(~is_latin)),
            ]
        )
        return encoded_words.take(
            np.where(is_latin, is_latin.cumsum(), len(word_ends) + (~is_latin).cumsum())
            - 1
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace, and between a letter and a following period or comma."""
    data, offsets = flatten_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_trailing_punct = ((prev_bytes | 32) - ord("a") < 26) & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return split_at(data, offsets, is_space(next_bytes) | is_trailing_punct)
