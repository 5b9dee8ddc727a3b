"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), verified against the full word shingle sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    as_binaries,
    as_lists,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    row_chunks,
    find_runs,
    text_chunks,
)
from wardlens.llm.components import connected_components, link_within_groups
from wardlens.llm.frames import (
    pack_columns,
    column,
    id_column,
    add_salt,
    salted_join,
    salt_bitmask,
    prefilter_by_key,
)
from wardlens.llm.hashing import RangeHasher, hash_rows, mix64
from wardlens.llm.words import word_bounds
from wardlens.sources.scratch import pin

# Maximum probability that a pair exactly at the similarity threshold matches in no LSH band.
MAX_BAND_MISS = 1e-5
# Number of standard deviations by which a candidate pair's estimated similarity may fall below the threshold.
ESTIMATE_DEVIATIONS = 5.5
SHINGLE_BATCH_SIZE = 512
MAX_INCIDENCE_CELLS = 1 << 22
# Bytes of text per unit of document weight, used to size comparison blocks.
BYTES_PER_WEIGHT_UNIT = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash signature parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.hashes % 64
            or not 0 < self.bits <= 32
        ):
            raise ValueError(
                f"{self} needs a word, 1-100 percent, a multiple of 64 hashes and 1-32 bits"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that keeps the false negative rate within ``MAX_BAND_MISS``."""
        jaccard = self.min_percent / 100
        valid_sizes = (
            rows
            for rows in range(1, 33)
            if (1 - jaccard**rows) ** (self.hashes // rows) <= MAX_BAND_MISS
        )
        return max(valid_sizes, default=1)

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        jaccard = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = jaccard + (1 - jaccard) * collision_prob
        return jaccard - ESTIMATE_DEVIATIONS * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - collision_prob)

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return MinHash values as an array of shape (sets, hash functions)."""
        multipliers, offsets = (
            mix64(np.arange(1, 2 * self.hashes + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(2, -1)
        )
        multipliers |= 1
        minhashes = np.full(
            (len(sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                    * multipliers
                )
                hashes += offsets
                np.minimum(row, hashes.min(axis=0), out=row)
        return minhashes

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return LSH bucket keys as an array of shape (sets, bands)."""
        n_bands = self.hashes // self.band_rows
        keys = hash_rows(
            minhashes[:, : n_bands * self.band_rows].reshape(
                len(minhashes), n_bands, -1
            )
        )
        return mix64(keys + np.arange(n_bands, dtype=np.uint64)).view(np.int64)

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's MinHash values into bit planes, with 64 hash functions per uint64."""
        bit_planes = (
            minhashes[:, None, :] >> np.arange(self.bits, dtype=np.uint32)[:, None]
        ) & 1
        return np.packbits(bit_planes.astype(bool), axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions in the low bits."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.hashes - collision_prob) / (1 - collision_prob)


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    signature_block: int = 1024,
    text_block: int = 96,
) -> DataFrame:
    """Return each input row's ID, ``n_shingles``, ``component_id`` (the smallest ID in its component) and ``kept``.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle size becomes a single
    shingle. Documents are linked if the Jaccard similarity of their shingle sets is at or above the threshold. Rows
    with null text, no words or a null ID are never linked and always kept; a null ID gets a null component. Rows that
    share an ID are treated as one document and get the same component. Empty input produces empty output.

    Identical shingle sets are deduplicated first. Documents that share an LSH bucket and have an estimated similarity
    near or above the threshold form candidate groups, within which pairs are verified on the full sets. Regardless of
    their size, buckets and candidate groups are compared in blocks of about ``signature_block`` and ``text_block``
    documents, respectively.
    """
    texts = docs.select(
        id_column(id_col), column(text_col).cast("string").alias("text")
    )
    schema = "id long, n_shingles long, set_hash binary, buckets array<long>, signature binary"
    signatures = pin(texts.mapInArrow(partial(_compute_signatures, similarity), schema))
    valid_signatures = add_salt(
        signatures.filter("n_shingles > 0 AND id IS NOT NULL"), "id"
    )
    hash_groups = valid_signatures.groupBy("set_hash").agg(
        F.min("id").alias("root"), F.max("id").alias("last"), salt_bitmask()
    )
    exact_duplicates = salted_join(
        valid_signatures, hash_groups.filter("root < last"), ["set_hash"]
    ).filter("id != root")
    exact_duplicates = pin(exact_duplicates.select("id", "root", "set_hash"))
    deduplicated = pin(
        valid_signatures.join(exact_duplicates, ["id", "set_hash"], "left_anti").select(
            "id", "buckets", "signature"
        )
    )

    bucket_members = deduplicated.select(
        F.explode("buckets").alias("group"),
        "id",
        F.lit(1).alias("weight"),
        F.col("id").alias("priority"),
    )
    find_candidates = partial(_find_candidate_pairs, similarity)
    candidates = pin(
        link_within_groups(
            bucket_members,
            deduplicated.select("id", "signature"),
            find_candidates,
            signature_block,
        )
    )
    candidate_groups = pin(_build_candidate_groups(candidates, texts))
    verify_pairs = partial(_find_verified_pairs, similarity)
    edges = link_within_groups(
        candidate_groups.drop("text"),
        candidate_groups.select("id", "text"),
        verify_pairs,
        text_block,
    )

    components = connected_components(
        edges.union(exact_duplicates.select("id", "root"))
    )
    return signatures.join(components, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each component, with all its columns. Ties go to the smallest text."""
    rows = docs.select(id_column(id_col), pack_columns(docs.columns))
    text = F.col("carried").getField(text_col)
    components = near_duplicate_components(
        rows.withColumn("text", text), similarity, "id", "text"
    )
    representatives = rows.filter("id IS NOT NULL").join(
        components.filter("NOT kept"), "id", "left_anti"
    )
    ranked = representatives.withColumn(
        "number", F.row_number().over(Window.partitionBy("id").orderBy(text))
    )
    return (
        ranked.filter("number = 1")
        .select("carried.*")
        .union(docs.filter(column(id_col).isNull()))
    )


def shingle_sets(
    texts: pa.Array, shingle_words: int, hasher: RangeHasher
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = word_bounds(data, offsets)
    word_offsets = starts.searchsorted(offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = concat_ranges(word_offsets[:-1], shingle_counts)
    shingles = hasher(
        hasher(data, starts, ends),
        shingle_starts,
        shingle_starts + np.minimum(word_counts, shingle_words).repeat(shingle_counts),
    )
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(sizes_to_offsets(shingle_counts).tolist())
    )
    return [hashes[find_runs(hashes)[0]] for hashes in sorted_shingles]


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for chunk in row_chunks(batches):
        sets = shingle_sets(chunk["text"], similarity.shingle_words, hasher)
        minhashes = similarity.minima(sets)
        buckets = similarity.band_keys(minhashes)
        signatures = similarity.pack(minhashes)
        row_offsets = np.arange(len(sets) + 1)
        columns = {
            "id": chunk["id"],
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_hash": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": as_lists(buckets.ravel(), row_offsets * buckets[0].size),
            "signature": as_binaries(
                signatures.ravel(), row_offsets * signatures[0].size
            ),
        }
        yield pa.record_batch(columns)


def _build_candidate_groups(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidate components to their texts, prioritizing documents with more band matches as more representative."""
    leaves = connected_components(candidates)
    roots = leaves.select(F.col("root").alias("id"), "root").distinct()
    members = leaves.union(roots).join(candidates.groupBy("id").count(), "id", "left")
    member_ids = leaves.select(F.explode(F.array("id", "root")).alias("id"))
    return members.join(prefilter_by_key(texts, member_ids, "id"), "id").select(
        F.col("root").alias("group"),
        "id",
        (
            F.coalesce(
                F.floor(F.octet_length("text") / BYTES_PER_WEIGHT_UNIT), F.lit(0)
            )
            + 1
        ).alias("weight"),
        (F.shiftleft(F.coalesce("count", F.lit(0)), 32) + F.hash("id")).alias(
            "priority"
        ),
        "text",
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig,
    rows: pa.RecordBatch,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs by comparing rows 1, 2, ... apart, vectorized across tiles because most tiles are tiny."""
    signatures = (
        flatten_bytes(rows["signature"])[0]
        .view(np.uint64)
        .reshape(len(rows), similarity.bits, -1)
    )
    left = np.arange(len(rows))
    ends = (starts + sizes).repeat(sizes)
    min_estimate = similarity.min_estimate
    for distance in range(1, sizes.max()):
        left = left[left + distance < ends[left]]
        candidates = left[
            similarity.estimate(signatures[left], signatures[left + distance])
            >= min_estimate
        ]
        yield candidates, candidates + distance


def _find_verified_pairs(
    similarity: SimilarityConfig,
    rows: pa.RecordBatch,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hasher = RangeHasher()
    chunks = (
        shingle_sets(texts, similarity.shingle_words, hasher)
        for texts in text_chunks([rows["text"]])
    )
    all_sets = chain.from_iterable(chunks)
    for start, size in zip(starts.tolist(), sizes.tolist()):
        sets = list(islice(all_sets, size))
        set_sizes = np.array([len(shingles) for shingles in sets])
        intersection_sizes = _intersection_sizes(sets, set_sizes)
        union_sizes = set_sizes[:, None] + set_sizes - intersection_sizes
        left, right = (
            (100 * intersection_sizes >= similarity.min_percent * union_sizes)
            & (intersection_sizes > 0)
        ).nonzero()
        yield start + left, start + right


def _intersection_sizes(sets: list[np.ndarray], set_sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets as an incidence matrix product over shared shingles only."""
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    starts, counts = find_runs(shingles[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    set_indices = np.arange(len(sets)).repeat(set_sizes)[order]
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    batch_size = MAX_INCIDENCE_CELLS // len(sets) + 1
    for offset in range(0, len(starts), batch_size):
        batch_starts = starts[offset : offset + batch_size]
        batch_counts = counts[offset : offset + batch_size]
        incidence = np.zeros((len(batch_starts), len(sets)), np.float32)
        incidence[
            np.arange(len(batch_starts)).repeat(batch_counts),
            set_indices[concat_ranges(batch_starts, batch_counts)],
        ] = 1
        intersection_sizes += (incidence.T @ incidence).astype(np.int64)
    return intersection_sizes
