"""Split texts into overlapping passages so that identical windows always get the same key."""

import math

import numpy as np
import pyarrow as pa

from wardlens.llm.batches import (
    flatten_bytes,
    concat_ranges,
    row_chunks,
    extract_substrings,
)
from wardlens.llm.hashing import RangeHasher, mix64

HASH_BATCH_SIZE = 1 << 16
KEY_LEVELS = 3


class PassageCutter:
    """Keys each window of ``length`` bytes by its minimiser, the smallest hash among its n-grams.

    Consecutive windows with the same minimiser form a passage. A passage can be split again at a deeper level, where
    longer n-grams make the keys more selective. At the last level the key is a hash of the whole window.
    """

    def __init__(self, length: int):
        self.length = length
        max_span = length - max(length // 5, 1) + 1
        self._substrings_per_window = max_span, math.isqrt(max_span), 1
        self._hasher = RangeHasher()

    def cut(self, rows: pa.RecordBatch, level: int) -> pa.RecordBatch:
        """Explode each row into passages, updating four columns and passing the others through.

        ``text`` and ``start`` hold the passage and its offset in the document, ``key`` refines the source row's key,
        and ``periodic`` flags passages that may contain two identical windows.
        """
        batches = [
            self._cut(chunk, self._substrings_per_window[level])
            for chunk in row_chunks([rows], HASH_BATCH_SIZE)
        ]
        return pa.concat_batches([rows[:0], *batches])

    def _cut(self, rows: pa.RecordBatch, span: int) -> pa.RecordBatch:
        data, offsets = flatten_bytes(rows["text"])
        if len(data) < self.length:
            return rows[:0]
        ngram_size = self.length - span + 1
        hashes = self._hasher(
            data, slice(len(data) - ngram_size + 1), slice(ngram_size, None)
        )
        minimisers = _sliding_minima(hashes, span)

        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(minimisers)] = minimisers[1:] != minimisers[:-1]
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = is_boundary.nonzero()[0]
        row_idx = offsets.searchsorted(boundaries[:-1], "right") - 1
        # Only periodic text has the same minimiser for more than ``span`` consecutive windows.
        n_passages = np.where(
            boundaries[:-1] < start_limits[row_idx], -(-np.diff(boundaries) // span), 0
        )
        starts = boundaries[:-1].repeat(n_passages) + span * concat_ranges(
            np.zeros_like(n_passages), n_passages
        )
        ends, row_idx = np.minimum(
            starts + span, boundaries[1:].repeat(n_passages)
        ), row_idx.repeat(n_passages)

        last_ngram_matches = (hashes[span - 1 :] == minimisers).nonzero()[0]
        updates = {
            "start": rows["start"].to_numpy()[row_idx] + starts - offsets[row_idx],
            "key": mix64(
                rows["key"].to_numpy().view(np.uint64)[row_idx] + minimisers[starts]
            ).view(np.int64),
            "periodic": last_ngram_matches.searchsorted(ends)
            > last_ngram_matches.searchsorted(starts, "right"),
            "text": extract_substrings(data, starts, ends + self.length - 1),
        }
        columns = [
            updates[name] if name in updates else rows[name].take(row_idx)
            for name in rows.column_names
        ]
        return pa.record_batch(columns, schema=rows.schema)


def uncut(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Append the zero-initialised columns that ``PassageCutter.cut`` expects to a batch of whole texts."""
    for name, dtype in (("start", np.int32), ("key", np.int64), ("periodic", bool)):
        rows = rows.append_column(name, pa.array(np.zeros(len(rows), dtype)))
    return rows


def _sliding_minima(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
