"""The repeated windows among passages, found with one suffix array per key. Runs inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardlens.llm.batches import (
    flatten_bytes,
    to_bool_mask,
    slice_by_size,
    concat_ranges,
    row_chunks,
    find_runs,
    stable_argsort,
    segments_from_breaks,
)
from wardlens.llm.frames import DOCUMENT_KEY_COLUMNS
from wardlens.llm.passages import KEY_LEVELS, PassageCutter
from wardlens.llm.suffix_array import suffix_arrays

PASSAGES_PER_ARRAY = 8
PASSAGE_BYTES_AT_ONCE = 6 << 20
SUFFIX_ARRAY_BATCH_BYTES = 3 << 19
WINDOW_BATCH_SIZE = 1 << 12


def find_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The repeated spans among passages that are sorted by key. A passage without text is a surplus copy."""
    cutter, held = PassageCutter(length), []
    for rows in row_chunks(batches):
        yield rows.filter(rows["text"].is_null()).select(
            [*DOCUMENT_KEY_COLUMNS, "start", "size"]
        )
        held.append(rows.filter(rows["text"].is_valid()).drop_columns("size"))
        if sum(part.nbytes for part in held[1:]) >= PASSAGE_BYTES_AT_ONCE:
            surplus, passages = _split_redundant_copies(pa.concat_batches(held))
            last_key = find_runs(passages["key"].to_numpy())[0][-1]
            yield surplus
            yield from _find_repeats_by_key(cutter, passages[:last_key])
            held = [passages[last_key:]]
    if held:
        surplus, passages = _split_redundant_copies(pa.concat_batches(held))
        yield surplus
        yield from _find_repeats_by_key(cutter, passages)


def is_redundant_copy(texts: pa.Array) -> np.ndarray:
    """Two copies of a passage show all that any number would. Further ones are repeats that needn't be indexed."""
    return count_occurrences(texts)[0] >= 2


def count_occurrences(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each value, how many equal ones come before it and how many there are in all."""
    codes = values.dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    numbers = np.empty(len(codes), np.int64)
    numbers[stable_argsort(codes)] = concat_ranges(np.zeros_like(counts), counts)
    return numbers, counts[codes]


def to_spans(passages: pa.RecordBatch, *also: str) -> pa.RecordBatch:
    """The bytes that each passage covers, and any further columns."""
    place = {name: passages[name] for name in (*DOCUMENT_KEY_COLUMNS, "start")}
    size = pc.binary_length(passages["text"]).cast(pa.int32())
    return pa.record_batch(
        {**place, "size": size, **{name: passages[name] for name in also}}
    )


def _split_redundant_copies(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    surplus = is_redundant_copy(passages["text"])
    return to_spans(passages.filter(surplus)), passages.filter(~surplus)


def _find_repeats_by_key(
    cutter: PassageCutter, passages: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Split keys until their passages are few enough for short suffix arrays, and search those of like length."""
    indexed = []
    for level in range(1, KEY_LEVELS):
        few = count_occurrences(passages["key"])[1] <= PASSAGES_PER_ARRAY
        indexed.append(passages.filter(few))
        surplus, passages = _split_redundant_copies(
            cutter.cut(passages.filter(~few), level)
        )
        yield surplus
    passages = pa.concat_batches([*indexed, passages])
    company = count_occurrences(passages["key"])[1]
    order = np.lexsort((passages["key"].to_numpy(), company))
    passages = passages.take(
        order[((company > 1) | to_bool_mask(passages["periodic"]))[order]]
    )
    firsts = np.append(find_runs(passages["key"].to_numpy())[0], len(passages))
    for keys in slice_by_size(
        np.diff(flatten_bytes(passages["text"])[1][firsts]), SUFFIX_ARRAY_BATCH_BYTES
    ):
        yield _find_repeated_windows(
            passages[firsts[keys.start] : firsts[keys.stop]], cutter.length
        )


def _find_repeated_windows(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Spans over the windows that equal their neighbour in the suffix array of their key's passages."""
    data, offsets = flatten_bytes(passages["text"])
    suffixes = suffix_arrays(
        data, np.append(offsets[find_runs(passages["key"].to_numpy())[0]], len(data))
    )
    starts_window = np.zeros(len(data), bool)
    starts_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffixes = suffixes[starts_window[suffixes]]

    windows = sliding_window_view(data, length)
    repeated = np.zeros(len(data), bool)
    for first in range(0, len(suffixes), WINDOW_BATCH_SIZE):
        some = suffixes[first : first + WINDOW_BATCH_SIZE + 1]
        strings = windows[some].view(f"S{length}").ravel()
        equal = strings[1:] == strings[:-1]
        repeated[some[1:][equal]] = repeated[some[:-1][equal]] = True

    found = repeated.nonzero()[0]
    if not len(found):
        return to_spans(passages[:0])
    owners = np.arange(len(passages)).repeat(np.diff(found.searchsorted(offsets)))
    firsts, counts = segments_from_breaks((np.diff(found) > 1) | (np.diff(owners) > 0))
    starts, owners = found[firsts], owners[firsts]
    columns = {
        **{name: passages[name].take(owners) for name in DOCUMENT_KEY_COLUMNS},
        "start": (
            passages["start"].to_numpy()[owners] + starts - offsets[owners]
        ).astype(np.int32),
        "size": (counts + length - 1).astype(np.int32),
    }
    return pa.record_batch(columns)
