"""Word splitting for batches of texts, and tokenization that encodes each distinct word only once."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from wardlens.llm.batches import as_binaries, as_lists, text_chunks

POOL_BYTES = 16 << 20
WORD_BATCH_BYTES = 1 << 18

# Returns a flat array of the texts' words, and the offsets that delimit each text in that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
WordEncoder = Callable[[pa.Array], pa.ListArray]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace in an array of unsigned bytes or code points."""
    return (data == 32) | (data - 9 < 5)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace. Words never cross text boundaries."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (in_word & ~continues_word[:-1]).nonzero()[0], (
        in_word & ~continues_word[1:]
    ).nonzero()[0] + 1


def split_at(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Build a ``Splitter`` result from a mask of the word boundaries between adjacent bytes."""
    starts_word = np.zeros(len(data) + 1, bool)
    starts_word[1:-1] = is_boundary
    starts_word[offsets] = True
    bounds = starts_word.nonzero()[0]
    return as_binaries(data, bounds).view(pa.string()), bounds.searchsorted(offsets)


def encode_by_word(
    chunks: Iterable[pa.Array], split: Splitter, encode: WordEncoder
) -> Iterator[pa.ListArray]:
    """Yield the token ids for each chunk of texts, encoding each distinct word once per ``POOL_BYTES`` of text."""
    buffer, buffered_bytes = [], 0
    for texts in chunks:
        buffer.append(split(texts))
        buffered_bytes += texts.nbytes
        if buffered_bytes >= POOL_BYTES:
            yield from _encode_pool(buffer, encode)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _encode_pool(buffer, encode)


def _encode_pool(
    buffer: list[tuple[pa.Array, np.ndarray]], encode: WordEncoder
) -> Iterator[pa.ListArray]:
    dict_encoded = (
        pa.chunked_array([words for words, _ in buffer], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    # Release the freed hash table: it is the task's largest allocation, and the encoder can't reuse Arrow's memory.
    pa.default_memory_pool().release_unused()
    encoded_chunks = [
        encode(words)
        for words in text_chunks([dict_encoded.dictionary], WORD_BATCH_BYTES)
    ]
    token_lookup = pa.chunked_array(
        encoded_chunks, pa.list_(pa.int32())
    ).combine_chunks()
    word_offset = 0
    for words, offsets in buffer:
        word_tokens = token_lookup.take(
            dict_encoded.indices.slice(word_offset, len(words))
        )
        word_offset += len(words)
        yield as_lists(word_tokens.values, word_tokens.offsets.to_numpy()[offsets])
