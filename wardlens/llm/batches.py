"""Helpers for processing Arrow batches and ragged NumPy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their boundary offsets. Nulls are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(list_sizes(lists))


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list. Nulls are treated as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_bool_mask(values: pa.Array) -> np.ndarray:
    """Convert Arrow booleans to a NumPy mask. Nulls are treated as false."""
    return values.fill_null(False).to_numpy(zero_copy_only=False)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. This is the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Copy the given byte ranges, which may overlap, into a binary array."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts like ``flatten_bytes``, but return Unicode code points and character offsets."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    ends = sizes.cumsum()
    shifts = (starts - ends + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    return (
        segments_from_breaks(values[1:] != values[:-1])
        if len(values)
        else (np.empty(0, np.int64),) * 2
    )


def segments_from_breaks(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each segment, given a mask of breaks between adjacent elements."""
    boundaries = np.concatenate(([True], breaks, [True])).nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of small integers. Sorting keys bit-packed with their index is several times faster."""
    index_bits = len(keys).bit_length()
    return np.sort(
        keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    ) & ((1 << index_bits) - 1)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed ``target_size``, but by less than the size of its last item."""
    starts, counts = find_runs(sizes_to_offsets(sizes)[:-1] // target_size)
    return map(slice, starts.tolist(), (starts + counts).tolist())


def text_chunks(
    arrays: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in chunks of about ``chunk_bytes``, so memory usage doesn't depend on Spark's batch size."""
    for texts in arrays:
        yield from (
            texts[chunk] for chunk in slice_by_size(_byte_lengths(texts), chunk_bytes)
        )


def row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches like ``text_chunks``, based on the size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(_byte_lengths(batch["text"]), chunk_bytes)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches. The caller must bound group sizes."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = find_runs(batch[key].to_numpy())[0][-1]
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
