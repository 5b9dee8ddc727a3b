"""SentencePiece encoding over a lattice that is found with a suffix array, and decoding.

The distinct words of a batch are concatenated and their suffixes sorted. A binary search for every piece gives the
range of its occurrences. These are the lattice's edges, which are sorted by position and relaxed in one sweep.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    as_binaries,
    as_lists,
    flatten_bytes,
    code_points,
    to_bool_mask,
    list_sizes,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    stable_argsort,
    text_chunks,
)
from wardlens.llm.frames import column, share, text_column
from wardlens.llm.piece_model import BPE, BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from wardlens.llm.words import encode_by_word, split_at

DECODE_BATCH_SIZE = 1 << 18
MAX_CACHED_PAIRS = 1 << 19
# In a unigram model, a character without a piece scores this much below the worst piece.
UNKNOWN_PENALTY = 10


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Every row with all its columns, and its whole text's piece ids as ``ids_col``, in place of a namesake.

    The ids are those of the SentencePiece library: the best-scoring path of a unigram model, the result of the merges
    of a BPE model, where ties go to the left. An empty text has no ids, a null text null ones. Rows are independent,
    so repeated rows and empty tables need no rule.
    """
    shared = share(docs, model)

    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return PieceEncoder(shared.value).encode(text_chunks(arrays))

    ids = F.arrow_udf(encode, "array<int>").asNondeterministic()(text_column(text_col))
    return docs.withColumn(ids_col, F.when(column(text_col).isNotNull(), ids))


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Every row with all its columns, and the text of its piece ids as ``text_col``, in place of a namesake.

    It restores what ``encode_pieces`` was given, except that the space mark U+2581 becomes a space. Null ids give a
    null text. A null or unlisted id reads as the unknown piece, and bytes that aren't UTF-8 as U+FFFD.
    """
    shared = share(docs, PieceDecoder(model))

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in arrays:
            yield from (
                shared.value.decode(lists[piece])
                for piece in slice_by_size(list_sizes(lists), DECODE_BATCH_SIZE)
            )

    return docs.withColumn(text_col, F.arrow_udf(decode, "string")(column(ids_col)))


class PieceEncoder:
    """Encodes texts inside a task."""

    def __init__(self, model: PieceModel):
        self._model = model
        ids = sorted(model.ids_of(NORMAL), key=model.pieces.__getitem__)
        pieces = [model.pieces[number] for number in ids]
        self._ids = np.array(ids)
        self._lengths = np.array([len(piece) for piece in pieces])
        self._longest = int(self._lengths.max())
        self._lowest = np.array(pieces, f"<U{self._longest}")
        self._highest = np.array(
            [piece.ljust(self._longest, "\U0010ffff") for piece in pieces]
        )
        self._spans_words = any(" " in piece.lstrip(" ") for piece in pieces)
        self._byte_ids, (self._unknown,) = np.array(model.ids_of(BYTE)), model.ids_of(
            UNKNOWN
        )
        self._neighbours = _BpePairCache(model)

    def encode(self, chunks: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """For each chunk, the ids of its texts. Null counts as empty."""
        return encode_by_word(chunks, self._split, self._encode_words)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Cut before each run of spaces, unless some piece reaches across such a place."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._model.adds_space:
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], ord(" "))
            offsets = offsets + sizes_to_offsets(filled)
        spaces = data == ord(" ")
        return split_at(
            data, offsets, spaces[1:] & ~spaces[:-1] & (not self._spans_words)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        codes, offsets = code_points(words)
        relax = (
            self._relax_by_merges
            if self._model.algorithm == BPE
            else self._relax_by_score
        )
        last_pieces = np.array(
            relax(len(codes), zip(*map(memoryview, self._edges(codes, offsets))))
        )
        ends = self._trace_back(last_pieces, offsets)

        ids = last_pieces[ends]
        counts = np.ones(len(ends), np.int64)
        unknown = ids == self._unknown
        spelt = [chr(code).encode() for code in codes[ends[unknown] - 1].tolist()]
        counts[unknown] = [len(character) for character in spelt]
        ids = ids.repeat(counts).astype(np.int32)
        ids[unknown.repeat(counts)] = self._byte_ids[
            np.frombuffer(b"".join(spelt), np.uint8)
        ]
        return as_lists(
            ids, sizes_to_offsets(counts)[ends.searchsorted(offsets, "right")]
        )

    def _edges(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of each match within a word, by end and then longest first. Words start at node 0."""
        padded = np.pad(codes, (0, self._longest))
        heads = np.ndarray(
            len(codes), self._lowest.dtype, padded, strides=padded.strides
        )
        suffixes = sort_suffixes(codes, self._longest)
        firsts = heads.searchsorted(self._lowest, "left", suffixes)
        counts = heads.searchsorted(self._highest, "right", suffixes) - firsts
        starts = suffixes[concat_ranges(firsts, counts)]
        lengths = self._lengths.repeat(counts)
        ids = self._ids.repeat(counts)

        bare = np.delete(np.arange(len(codes)), starts[lengths == 1])
        within = starts + lengths <= offsets[1:].repeat(np.diff(offsets))[starts]
        starts, ends = np.append(starts[within], bare), np.append(
            (starts + lengths)[within], bare + 1
        )
        ids = np.append(ids[within], np.full(len(bare), self._unknown))
        order = stable_argsort(ends * self._longest + starts)
        nodes = np.arange(len(codes))
        nodes[offsets[:-1]] = 0
        return nodes[starts[order]], ends[order], ids[order]

    def _relax_by_score(
        self, size: int, edges: Iterable[tuple[int, int, int]]
    ) -> list[int]:
        """The last piece of the best path to each position."""
        scores = list(self._model.scores)
        scores[self._unknown] = (
            min(scores[number] for number in self._ids) - UNKNOWN_PENALTY
        )
        best = [0.0] + [-math.inf] * size
        last = [self._unknown] * (size + 1)
        for start, end, piece in edges:
            if (score := best[start] + scores[piece]) > best[end]:
                best[end], last[end] = score, piece
        return last

    def _relax_by_merges(
        self, size: int, edges: Iterable[tuple[int, int, int]]
    ) -> list[int]:
        """The last piece of the one path to each position on which all pieces are valid neighbours."""
        valid = self._neighbours
        stride = len(self._model.pieces)
        if len(valid) > MAX_CACHED_PAIRS:
            valid.clear()
        last, reached = [self._unknown] * (size + 1), 0
        for start, end, piece in edges:
            if end != reached and valid[last[start] * stride + piece]:
                last[end], reached = piece, end
        return last

    def _trace_back(self, last_pieces: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces on each word's path end."""
        lengths = np.ones(len(self._model.pieces), np.int64)
        lengths[self._ids] = self._lengths
        on_path = np.zeros(len(last_pieces), bool)
        on_path[offsets] = True
        ends = offsets[1:]
        while len(ends):
            ends = ends - lengths[last_pieces[ends]]
            ends = ends[~on_path[ends]]
            on_path[ends] = True
        return on_path.nonzero()[0][1:]


class _BpePairCache(dict):
    """By ``left * pieces + right``: whether merging the characters of two pieces gives just these two.

    A sequence of pieces is the BPE encoding of its text exactly if that holds for all its neighbours, since the first
    merge across a boundary would also happen between these two alone. Nothing merges with the unknown piece.
    """

    def __init__(self, model: PieceModel):
        self._texts = [
            piece if kind == NORMAL else ""
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._scores = {
            piece: score for piece, score in zip(self._texts, model.scores) if piece
        }

    def __missing__(self, pair: int) -> bool:
        left, right = (self._texts[number] for number in divmod(pair, len(self._texts)))
        self[pair] = valid = self._merged(left + right) == [
            piece for piece in (left, right) if piece
        ]
        return valid

    def _merged(self, text: str) -> list[str]:
        parts, score = list(text), self._scores.get
        gains = [score(left + right, -math.inf) for left, right in pairwise(parts)]
        while gains and (best := max(gains)) > -math.inf:
            at = gains.index(best)
            parts[at] += parts.pop(at + 1)
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], -math.inf)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], -math.inf)
        return parts


class PieceDecoder:
    """Decodes ids inside a task."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        (self._unknown,) = model.ids_of(UNKNOWN)
        self._added = " " if model.adds_space else ""

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        ids = lists.flatten().fill_null(self._unknown).to_numpy()
        listed = (ids >= 0) & (ids < len(self._surfaces))
        data, offsets = flatten_bytes(
            self._surfaces.take(np.where(listed, ids, self._unknown))
        )
        joined = as_binaries(data, offsets[sizes_to_offsets(list_sizes(lists))])
        texts = [
            text.decode(errors="replace").removeprefix(self._added)
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=to_bool_mask(lists.is_null()))


def sort_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """A suffix array that is in order over at least the first ``depth`` characters, by prefix multiplying.

    Each step packs as many consecutive ranks as fit into 63 bits, and ranks the result.
    """
    keys, covered = codes, 1
    while covered < depth:
        distinct, ranks = np.unique(keys, return_inverse=True)
        bits = len(distinct).bit_length()
        parts = min(63 // bits, math.ceil(depth / covered))
        ranks = np.pad(ranks + 1, (0, parts * covered))
        keys = np.zeros(len(codes), np.int64)
        for part in range(parts):
            keys = keys << bits | ranks[part * covered :][: len(codes)]
        covered *= parts
    return keys.argsort()
