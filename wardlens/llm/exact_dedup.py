"""Exact deduplication in two passes, using a Bloom filter to avoid shuffling unique documents."""

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.batches import as_binaries, flatten_bytes, find_runs, text_chunks
from wardlens.llm.frames import (
    pack_columns,
    column,
    id_column,
    add_salt,
    salted_join,
    salt_bitmask,
    share,
    unpack_columns,
)
from wardlens.sources.scratch import pin

ROWS_PER_WORD = 4
BITS_PER_HASH = 5
SLICE_WORDS = 1 << 8
MAX_FILTER_BYTES = 256 << 20
MERGE_BATCH_BYTES = 16 << 20

_WORD_DTYPE = np.dtype([("index", "<i8"), ("once", "<u8"), ("twice", "<u8")])


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    passthrough_cols: Sequence[str] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each input row's ID, ``passthrough_cols``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after ASCII lowercasing, with nulls treated as empty. Exactly one row per group is kept: one with
    the largest ID, even if that row is repeated. Null IDs sort lowest. Empty input produces empty output.

    The first pass builds a Bloom filter of hashes seen at least twice. In the second, rows not in the filter are
    guaranteed unique and skip the shuffle; only the rest are grouped. The filter uses two bytes per row, up to
    ``max_filter_bytes``, which bounds the data collected and broadcast. Above that limit it is built in layers that are
    then collapsed, so that only duplicates fill it. A fuller filter has more false positives but gives the same result.
    """
    column_names = list(dict.fromkeys([id_col, *passthrough_cols]))
    digest = F.arrow_udf(_compute_digests, "binary")(column(text_col).cast("string"))
    hashed_docs = pin(
        docs.select(
            id_column(id_col), digest.alias("digest"), pack_columns(column_names)
        )
    )
    words, layers = _filter_shape(hashed_docs.count(), max_filter_bytes)
    duplicate_filter = share(
        docs, _build_duplicate_filter(hashed_docs.select("digest"), words, layers)
    )

    @F.arrow_udf("boolean")
    def might_be_duplicate(digests: pa.Array) -> pa.Array:
        word_indices, masks = _filter_positions(digests, words)
        return pa.array(duplicate_filter.value[word_indices] & masks == masks)

    unique_docs = hashed_docs.filter(~might_be_duplicate("digest")).withColumns(
        {
            "keep_id": F.col("id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    marked_docs = unique_docs.unionByName(
        _resolve_duplicate_groups(hashed_docs.filter(might_be_duplicate("digest")))
    )
    outputs = {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    return unpack_columns(
        marked_docs, column_names, {**outputs, "text_sha256": F.lower(F.hex("digest"))}
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate documents using ``mark_exact_duplicates``, preserving all input columns."""
    packed_docs = docs.select(
        id_column(id_col), column(text_col).alias("text"), pack_columns(docs.columns)
    )
    return (
        mark_exact_duplicates(packed_docs, "id", "text", ["carried"])
        .filter("kept")
        .select("carried.*")
    )


def _resolve_duplicate_groups(candidates: DataFrame) -> DataFrame:
    candidates = pin(add_salt(candidates, "id"))
    group_stats = candidates.groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"), salt_bitmask()
    )
    is_first_for_id = (
        F.row_number().over(Window.partitionBy("digest", "id").orderBy("salt")) == 1
    )
    should_keep = F.col("id").eqNullSafe(F.col("keep_id")) & is_first_for_id
    return (
        salted_join(candidates, group_stats, ["digest"])
        .withColumn("kept", should_keep)
        .drop("salt")
    )


def _filter_shape(num_rows: int, max_bytes: int) -> tuple[int, int]:
    """Return the filter's word and layer counts. Collisions grow quadratically with rows per word, so layers do too."""
    target_words = max(1, num_rows // ROWS_PER_WORD)
    words = min(target_words, max(1, max_bytes // 8))
    return words, math.ceil((target_words / words) ** 2)


def _build_duplicate_filter(
    digests: DataFrame, words: int, layers: int = 1
) -> np.ndarray:
    """Build a Bloom filter of the bits set by at least two rows in the same layer.

    Tasks emit only the words they update, and each slice is merged independently.
    """
    partial_filters = digests.mapInArrow(
        partial(_build_partial_filters, words, layers), "slice long, words binary"
    )
    sorted_filters = partial_filters.repartition("slice").sortWithinPartitions("slice")
    merged = sorted_filters.mapInArrow(
        partial(_merge_filter_slices, layers), "slice long, twice binary"
    )
    slices = np.zeros((words // SLICE_WORDS + 1, SLICE_WORDS), np.uint64)
    for slice_id, duplicate_bits in merged.collect():
        slices[slice_id] = np.frombuffer(duplicate_bits, np.uint64)
    return slices.ravel()[:words]


def _compute_digests(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in text_chunks(arrays):
        normalised = pc.ascii_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
        yield pa.array(
            [hashlib.sha256(text).digest() for text in normalised], pa.binary()
        )


def _split_digests(digests: pa.Array) -> np.ndarray:
    """Split each digest into four independent 64-bit hashes, returning an array of shape ``(4, len(digests))``."""
    return flatten_bytes(digests)[0].view("<u8").reshape(-1, 4).T


def _filter_positions(digests: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's word index in the filter and its bitmask within that word."""
    word_hashes, bit_hashes = _split_digests(digests)[:2]
    bits = [np.uint64(1) << ((bit_hashes >> 6 * i) & 63) for i in range(BITS_PER_HASH)]
    return word_hashes % words, np.bitwise_or.reduce(bits)


def _merge_filter_words(words: np.ndarray) -> np.ndarray:
    """Merge entries by word index. A bit is set in ``twice`` if any entry has it there or two entries have it in ``once``."""
    words = words[words["index"].argsort()]
    while True:
        starts, sizes = find_runs(words["index"])
        if len(starts) == len(words):
            return words
        is_odd = (np.arange(len(words)) - starts.repeat(sizes)) % 2 == 1
        sources = words[is_odd]
        target_indices = is_odd.nonzero()[0] - 1
        words["twice"][target_indices] |= sources["twice"] | (
            sources["once"] & words["once"][target_indices]
        )
        words["once"][target_indices] |= sources["once"]
        words = words[~is_odd]


def _build_partial_filters(
    words: int, layers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse partial filter per batch. A word's layers have consecutive indices, so they fall in the same slice."""
    for batch in batches:
        entries = np.zeros(len(batch), _WORD_DTYPE)
        word_indices, entries["once"] = _filter_positions(batch["digest"], words)
        entries["index"] = (
            word_indices * layers + _split_digests(batch["digest"])[2] % layers
        )
        entries = _merge_filter_words(entries)
        slice_ids = entries["index"] // (SLICE_WORDS * layers)
        starts, _ = find_runs(slice_ids)
        packed = as_binaries(
            entries.view(np.uint8),
            np.append(starts, len(entries)) * _WORD_DTYPE.itemsize,
        )
        yield pa.record_batch({"slice": slice_ids[starts], "words": packed})


def _merge_filter_slices(
    layers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial filters. The input is sorted by slice, so only the last slice needs to be buffered."""
    buffered = np.empty(0, _WORD_DTYPE)
    slice_size = SLICE_WORDS * layers
    for chunk in text_chunks((batch["words"] for batch in batches), MERGE_BATCH_BYTES):
        words = _merge_filter_words(
            np.concatenate((buffered, flatten_bytes(chunk)[0].view(_WORD_DTYPE)))
        )
        complete, buffered = np.split(
            words,
            [
                words["index"].searchsorted(
                    words["index"][-1] // slice_size * slice_size
                )
            ],
        )
        yield _collapse_layers(complete, layers)
    yield _collapse_layers(buffered, layers)


def _collapse_layers(words: np.ndarray, layers: int) -> pa.RecordBatch:
    """Return dense filter slices holding the bitwise OR of ``twice`` across all layers."""
    slice_ids, word_offsets = np.divmod(words["index"] // layers, SLICE_WORDS)
    unique_slice_ids, row_indices = np.unique(slice_ids, return_inverse=True)
    slices = np.zeros((len(unique_slice_ids), SLICE_WORDS), np.uint64)
    np.bitwise_or.at(slices, (row_indices, word_offsets), words["twice"])
    return pa.record_batch(
        {
            "slice": unique_slice_ids,
            "twice": pa.array([row.tobytes() for row in slices], pa.binary()),
        }
    )
