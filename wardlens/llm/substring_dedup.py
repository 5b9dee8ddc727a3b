"""Exact substring deduplication of a corpus using suffix arrays.

A suffix array over the whole corpus would not fit on one machine. Instead, the corpus is split into passages such that
identical windows share a key (see ``passages``), and a suffix array is built per key, in which identical windows are
adjacent (see ``repeats``). Hashes are only used for partitioning: duplicates are verified byte by byte before removal.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.llm.batches import (
    as_binaries,
    as_lists,
    flatten_bytes,
    to_bool_mask,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
    row_chunks,
    segments_from_breaks,
    extract_substrings,
)
from wardlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    pack_columns,
    column,
    document_key,
    share,
    unpack_columns,
)
from wardlens.llm.passages import KEY_LEVELS, PassageCutter, uncut
from wardlens.llm.repeats import (
    find_repeats,
    is_redundant_copy,
    count_occurrences,
    to_spans,
)

SAMPLE_HITS = 8
MAX_HOT_KEYS = 1 << 20
TEXT_BATCH_BYTES = 2 << 20

_SPAN_SCHEMA = "document long, digest int, start int, size int"
_LOCATION_SCHEMA = f"{_SPAN_SCHEMA}, key long, periodic boolean"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = True,
    passages_per_key: int = 1024,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once, keeping all rows and columns.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. The merged spans are returned in ``removed_spans`` (``start`` and ``size`` in bytes), which
    replaces any existing column of that name. If ``whole_characters`` is set, spans are expanded to character
    boundaries; otherwise the text is returned as binary. Null and short texts are unchanged. Duplicate rows count as
    repeated text, ids may be null or non-unique, and empty input yields empty output.

    Keys are shuffled without text first, so that only passages that may have a match are shuffled in full. A hot key
    with more than about ``passages_per_key`` distinct passages is split into finer keys, without affecting the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string must have at least one byte")
    passthrough = pack_columns([name for name in docs.columns if name != text_col])
    keyed_df = docs.select(
        *document_key(id_col, text_col),
        column(text_col).cast("binary").alias("text"),
        passthrough,
    )
    texts_df = keyed_df.drop("carried")
    hot_keys = share(docs, _find_hot_keys(texts_df, min_bytes, passages_per_key))

    flags_schema = "surplus boolean, known boolean, again boolean"
    locations_df = texts_df.mapInArrow(
        partial(_locate_passages, min_bytes, hot_keys),
        f"{_LOCATION_SCHEMA}, {flags_schema}",
    )
    # One row per key per batch is enough to detect cross-batch matches, so salt the rest to avoid skew.
    key_count = F.count("*").over(
        Window.partitionBy(
            "key", F.when(F.col("again"), F.hash(*DOCUMENT_KEY_COLUMNS, "start"))
        )
    )
    candidates_df = locations_df.withColumn("company", key_count).filter(
        "surplus OR known OR periodic OR company > 1"
    )

    # Both joins read all of ``keyed_df``, so Spark shuffles the texts once and reuses the exchange.
    joined_df = keyed_df.join(
        _group_by_document(
            candidates_df, "start", "size", "key", "periodic", "surplus"
        ),
        list(DOCUMENT_KEY_COLUMNS),
    )
    passages_df = (
        joined_df.mapInArrow(_fetch_passage_text, f"{_LOCATION_SCHEMA}, text binary")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    repeats_df = passages_df.mapInArrow(partial(find_repeats, min_bytes), _SPAN_SCHEMA)
    annotated_df = keyed_df.join(
        _group_by_document(repeats_df, "start", "size"),
        list(DOCUMENT_KEY_COLUMNS),
        "left",
    )
    schema = StructType.fromDDL(
        "text binary, spans array<struct<start long, size long>>"
    )
    cleaned_df = annotated_df.mapInArrow(
        partial(_remove_spans, whole_characters),
        schema.add("carried", keyed_df.schema[-1].dataType),
    )
    text = F.col("text").cast("string" if whole_characters else "binary")
    return unpack_columns(
        cleaned_df, docs.columns, {text_col: text, "removed_spans": F.col("spans")}
    )


def _group_by_document(df: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's rows into ``places``, bounded by document length and sorted for deterministic retries."""
    locations = F.sort_array(F.collect_set(F.struct(*fields)))
    return (
        df.repartition(*DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(locations.alias("places"))
    )


def _find_hot_keys(
    texts_df: DataFrame, length: int, passages_per_key: int
) -> np.ndarray:
    """Return the sorted keys, at any level, with many distinct passages in a sample. Only affects partitioning."""

    def split_at_each_level(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cutter = PassageCutter(length)
        for passages in map(uncut, row_chunks(batches, 1 << 18)):
            for level in range(KEY_LEVELS - 1):
                passages = cutter.cut(passages, level)
                yield pa.record_batch(
                    {"key": passages["key"], "text": passages["text"]}
                )

    sample_df = texts_df.filter(
        F.pmod(F.xxhash64("text"), F.lit(max(passages_per_key // SAMPLE_HITS, 1))) == 0
    )
    distinct_df = (
        sample_df.mapInArrow(split_at_each_level, "key long, text binary")
        .select("key", F.hash("text"))
        .distinct()
    )
    counts_df = (
        distinct_df.groupBy("key")
        .count()
        .filter(F.col("count") >= min(SAMPLE_HITS, passages_per_key))
    )
    return np.sort(
        counts_df.orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
    )


def _locate_passages(
    length: int, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield passage locations and keys, flagging keys duplicated (``known``) or already seen (``again``) in a batch."""
    cutter = PassageCutter(length)
    for batch in filter(len, batches):
        chunks = map(uncut, row_chunks([batch], TEXT_BATCH_BYTES))
        locations = pa.concat_batches(
            [
                part
                for chunk in chunks
                for part in _split_hot_passages(cutter, crowded.value, chunk)
            ]
        )
        prior_counts, total_counts = count_occurrences(locations["key"])
        yield locations.append_column(
            "known", pa.array(total_counts > 1)
        ).append_column("again", pa.array(prior_counts > 0))


def _split_hot_passages(
    cutter: PassageCutter, crowded: np.ndarray, passages: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Split passages until their keys are no longer hot. Known duplicates (``surplus``) are not split further."""
    for level in range(KEY_LEVELS):
        passages = cutter.cut(passages, level)
        keys = passages["key"].to_numpy()
        needs_split = (
            crowded.searchsorted(keys, "right") > crowded.searchsorted(keys)
        ) & (level < KEY_LEVELS - 1)
        is_redundant = np.zeros(len(passages), bool)
        is_redundant[needs_split] = is_redundant_copy(
            passages["text"].filter(needs_split)
        )
        needs_split &= ~is_redundant
        yield to_spans(passages, "key", "periodic").append_column(
            "surplus", pa.array(is_redundant)
        ).filter(~needs_split)
        passages = passages.filter(needs_split)


def _get_span_bounds(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets in the flattened text buffer, and the row index, of each span in ``places``."""
    spans = batch["places"].flatten()
    row_indices = np.arange(len(batch)).repeat(list_sizes(batch["places"]))
    starts = offsets[row_indices] + spans.field("start").to_numpy()
    return starts, starts + spans.field("size").to_numpy(), row_indices


def _fetch_passage_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of each candidate passage. Redundant copies get null text and are rekeyed to avoid skew."""
    for batch in row_chunks(batches, TEXT_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        starts, ends, row_indices = _get_span_bounds(batch, offsets)
        locations = batch["places"].flatten()
        texts = extract_substrings(data, starts, ends)
        columns = {
            name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS
        } | dict(zip(locations.type.names, locations.flatten()))
        is_redundant = to_bool_mask(columns.pop("surplus"))
        is_redundant[~is_redundant] = is_redundant_copy(texts.filter(~is_redundant))
        columns["key"] = np.where(
            is_redundant, columns["document"].to_numpy(), columns["key"].to_numpy()
        )
        yield pa.record_batch(
            {**columns, "text": pc.if_else(is_redundant, None, texts)}
        )


def _remove_spans(
    whole_characters: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in row_chunks(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, ends, row_indices = _get_span_bounds(batch, offsets)
        if whole_characters:
            starts, ends = _expand_to_char_boundaries(data, offsets, starts, ends)
        starts, sizes, row_indices = _merged(starts, ends, row_indices)
        span_offsets = row_indices.searchsorted(np.arange(len(batch) + 1))
        cleaned_texts = as_binaries(
            np.delete(data, concat_ranges(starts, sizes)),
            offsets - sizes_to_offsets(sizes)[span_offsets],
        )
        spans = pa.record_batch(
            {"start": starts - offsets[row_indices], "size": sizes}
        ).to_struct_array()
        text = pc.if_else(batch["text"].is_null(), None, cleaned_texts)
        yield pa.record_batch(
            {
                "text": text,
                "spans": as_lists(spans, span_offsets),
                "carried": batch["carried"],
            }
        )


def _expand_to_char_boundaries(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries, skipping up to three continuation bytes on each side."""
    is_continuation = np.append(data >> 6 == 2, False)
    is_continuation[offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def _merged(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and return their starts, sizes and row indices."""
    if not len(starts):
        return starts, ends, row_indices
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    row_indices = row_indices[order]
    first_spans, counts = segments_from_breaks(
        (starts[1:] > max_ends[:-1]) | (np.diff(row_indices) > 0)
    )
    return (
        starts[first_spans],
        max_ends[first_spans + counts - 1] - starts[first_spans],
        row_indices[first_spans],
    )
