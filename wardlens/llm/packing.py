"""Pack documents in order into training sequences, using dynamic programming to choose the cut points."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import tee
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    as_binaries,
    as_lists,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
    row_chunks,
)
from wardlens.llm.frames import id_column, share, text_column
from wardlens.llm.token_ids import TextEncoder

ID_BYTES = 4
SAMPLES_PER_RANGE = 16
MAX_SAMPLED_IDS = 1 << 21
STRETCH_TOKENS = 1 << 22

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, offset long"


@dataclass(frozen=True)
class TruncationCosts:
    """Penalties for splitting a document, measured in padding tokens. Cuts at document boundaries have no penalty."""

    between_sentences: int = 16
    within_sentence: int = 64
    # Number of tokens between candidate cuts within a long sentence.
    stride: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    costs: TruncationCosts = TruncationCosts(),
    docs_per_range: int = 1024,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` (32-bit little-endian) and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``. Sorting by ``sequence_id``, which may have gaps,
    yields all documents in ascending id order. Cut points minimise padding plus ``costs``. Null or empty text encodes
    to just ``end_id``, and long documents span multiple sequences. Null ids sort first; rows with duplicate ids are
    all packed, ordered by content. Empty input produces no sequences.

    Ranges of about ``docs_per_range`` ids are packed in parallel, in chunks of about ``STRETCH_TOKENS`` tokens, so
    the packing is optimal per chunk. The result is independent of the input partitioning.
    """
    if window < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = TextEncoder(tokenizer_json)
    ends_sentence = np.pad(
        encoder.ends_sentence(), (0, max(0, end_id + 1 - encoder.size))
    )
    id_type = np.min_scalar_type(len(ends_sentence) - 1)
    rows = docs.select(id_column(id_col), text_column(text_col))
    range_starts = _sample_range_boundaries(rows, docs_per_range)
    shared = share(docs, (tokenizer_json, range_starts))
    n_ranges = len(range_starts) + 1
    encoded_df = rows.mapInArrow(
        partial(_encode, shared, end_id, id_type), "range long, id long, ids binary"
    )
    n_partitions = min(
        n_ranges, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = encoded_df.repartitionById(
        n_partitions, F.expr(f"INT(range * {n_partitions} DIV {n_ranges})")
    )
    sorted_df = partitioned_df.sortWithinPartitions("id", "ids")
    schema = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
    return sorted_df.mapInArrow(
        partial(_pack, window, costs, ends_sentence, id_type), schema
    )


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document piece, with that piece's ``ids``.

    ``start`` is the piece's token offset in the document, ``offset`` is its token offset in the sequence, and
    ``doc_tokens`` is the document's total token count.
    """
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    token_ids = F.col("ids").substr(
        (ID_BYTES * F.col("offset") + 1).cast("int"),
        (ID_BYTES * F.col("length")).cast("int"),
    )
    return pieces_df.withColumn("ids", token_ids)


def choose_cuts(positions: list[int], penalties: list[int], window: int) -> list[int]:
    """Return the minimum-cost path from the first position to the last, in steps of at most ``window``.

    Padding up to a cut equals the allocated slots minus the cut position, so it is enough to minimise slots plus
    penalties. The best predecessor is then a sliding-window minimum, which a monotonic queue finds in amortised
    constant time.
    """
    min_costs = [0]
    predecessors = [0]
    queue = deque([0])
    for cut in range(1, len(positions)):
        window_start = positions[cut] - window
        while positions[queue[0]] < window_start:
            queue.popleft()
        cost = min_costs[queue[0]] + window + penalties[cut]
        min_costs.append(cost)
        predecessors.append(queue[0])
        while min_costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def find_candidate_cuts(
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    costs: TruncationCosts,
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions, at most ``window`` tokens apart, and their penalties."""
    penalty_at = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalty_at[sentence_ends] = costs.between_sentences
    penalty_at[doc_offsets] = 0
    boundaries = (penalty_at >= 0).nonzero()[0]
    stride = min(costs.stride, window)
    n_extra = (np.diff(boundaries) - 1) // stride
    penalty_at[
        boundaries[:-1].repeat(n_extra)
        + stride * concat_ranges(np.ones_like(n_extra), n_extra)
    ] = costs.within_sentence
    positions = (penalty_at >= 0).nonzero()[0]
    return positions.tolist(), penalty_at[positions].tolist()


def _sample_range_boundaries(rows: DataFrame, docs_per_range: int) -> np.ndarray:
    """Return boundary ids for evenly sized ranges. Hash sampling is deterministic, unlike Spark's range sampling."""
    modulus = max(
        docs_per_range // SAMPLES_PER_RANGE, rows.count() // MAX_SAMPLED_IDS + 1
    )
    sampled_df = rows.select("id").filter(
        F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(modulus)) == 0)
    )
    return np.sort(sampled_df.distinct().toArrow()["id"].to_numpy())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def _encode(
    shared: Broadcast, end_id: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer_json, range_starts = shared.value
    chunks, encoder_chunks = tee(row_chunks(batches))
    encoded = None
    for rows in chunks:
        encoded = encoded or TextEncoder(tokenizer_json).encode(
            chunk["text"] for chunk in encoder_chunks
        )
        ids, offsets = flatten_lists(next(encoded))
        ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
        columns = {
            "range": range_starts.searchsorted(
                rows["id"].fill_null(np.iinfo(np.int64).min).to_numpy(), "right"
            ),
            "id": rows["id"],
            "ids": as_binaries(ids_with_eos, offsets + np.arange(len(offsets))),
        }
        yield pa.record_batch(columns)


def _chunk_by_range(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of consecutive documents, flushing when the range changes or the ids reach ``target_bytes``."""
    buffer = []
    current_range = None
    buffered_bytes = 0
    for batch in batches:
        start = 0
        doc_sizes = pc.binary_length(batch["ids"]).to_numpy().tolist()
        for row_idx, (range_id, doc_size) in enumerate(
            zip(batch["range"].to_numpy().tolist(), doc_sizes)
        ):
            if buffered_bytes and (
                range_id != current_range or buffered_bytes >= target_bytes
            ):
                yield pa.concat_batches([*buffer, batch[start:row_idx]])
                buffer, start, buffered_bytes = [], row_idx, 0
            current_range = range_id
            buffered_bytes = buffered_bytes + doc_size
        buffer.append(batch[start:])
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _pack(
    window: int,
    costs: TruncationCosts,
    ends_sentence: np.ndarray,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_id = 0
    for chunk in _chunk_by_range(batches, STRETCH_TOKENS * id_type.itemsize):
        data, byte_offsets = flatten_bytes(chunk["ids"])
        ids = data.view(id_type)
        doc_offsets = byte_offsets // id_type.itemsize
        sentence_ends = ends_sentence[ids].nonzero()[0] + 1
        cuts = np.array(
            choose_cuts(
                *find_candidate_cuts(doc_offsets, sentence_ends, window, costs), window
            )
        )
        first_id = max(next_id, chunk["range"][0].as_py() << 32)
        next_id = first_id + len(cuts) - 1
        columns = {
            "sequence_id": np.arange(first_id, next_id),
            "n_tokens": np.diff(cuts),
            "ids": as_binaries(ids.astype("<u4"), cuts),
            "pieces": _build_pieces(chunk["id"], doc_offsets, cuts),
        }
        yield pa.record_batch(columns)


def _build_pieces(
    doc_ids: pa.Array, doc_offsets: np.ndarray, cuts: np.ndarray
) -> pa.ListArray:
    boundaries = np.union1d(doc_offsets, cuts)
    starts = boundaries[:-1]
    doc_idx = doc_offsets.searchsorted(starts, "right") - 1
    sequence_idx = cuts.searchsorted(starts, "right") - 1
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts - doc_offsets[doc_idx],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "offset": starts - cuts[sequence_idx],
    }
    return as_lists(
        pa.record_batch(columns).to_struct_array(), boundaries.searchsorted(cuts)
    )
