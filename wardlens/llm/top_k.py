"""Exact maximum inner product search, with pruning by vector norms and partial inner products.

Based on Li, Chan, Yiu and Mamoulis, "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardlens.llm.batches import flatten_lists, find_runs
from wardlens.llm.frames import column, id_column, share

HEAD_ENERGY = 0.85
ITEMS_PER_STEP = 256
PRODUCT_BATCH_SIZE = 1 << 20
# Bounds are relaxed by this fraction of the product of the two norms to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rotation:
    """The items' singular vectors by descending singular value, and the number of leading (head) components."""

    axes: np.ndarray
    head: int

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rotate each vector and return its head components and the norm of its tail."""
        rotated = vectors @ self.axes
        return rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    query_block: int = 4096,
    item_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product: ``query_id``, 1-based ``rank``, ``item_id`` and ``score``.

    Ties are broken by ascending id. Integer vectors yield exact long scores, which saturate instead of overflowing;
    other types yield doubles. Rows with a null id, a null vector, or a null or non-finite component are dropped, and
    shorter vectors are zero-padded. Duplicate items are separate candidates; queries are deduplicated by id, keeping
    the maximum vector. The result is empty if either input is empty.

    Neither side is broadcast: each pair of query and item blocks is processed in one task, which returns at most
    ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    element_type = "long" if is_integral else "double"
    items = _select_valid_vectors(items, id_col, vector_col, element_type)
    queries = (
        _select_valid_vectors(queries, id_col, vector_col, element_type)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    row_counts, widths = zip(
        *(
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, items)
        )
    )
    width = max(input_width or 1 for input_width in widths)
    rotation = share(items, _fit_rotation(items, width))
    block_counts = {
        "query_block": row_counts[0] // query_block + 1,
        "item_block": row_counts[1] // item_block + 1,
    }

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        df = df.withColumn(
            block_col,
            F.pmod(F.xxhash64("id"), F.lit(block_counts[block_col])).cast("int"),
        )
        return df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))),
        ).groupBy(*block_counts)

    def to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return rows["id"].to_numpy(), _to_matrix(rows["vector"].combine_chunks(), width)

    def search(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        matches = search_block(
            *to_arrays(query_rows),
            *to_arrays(item_rows),
            rotation.value,
            k,
            exclude_own_id,
        )
        return pa.table(list(matches), ["query_id", "item_id", "score"])

    block_pairs = group_by_block_pair(queries, "query_block", "item_block").cogroup(
        group_by_block_pair(items, "item_block", "query_block")
    )
    candidates_df = block_pairs.applyInArrow(
        search, f"query_id long, item_id long, score {element_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "item_id", "score"
    ).filter(F.col("rank") <= k)


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    rotation: Rotation,
    k: int,
    exclude_own_id: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, item ids and scores of each query's top ``k`` pairs, scanning items by descending norm.

    A query is pruned once the product of norms falls below its k-th best score. Until then, a pair is scored only if
    the inner product of its heads plus the Cauchy-Schwarz bound on its tails is at least that score.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    item_norms = np.linalg.norm(items, axis=1)
    query_heads, query_tail_norms = rotation.split(queries)
    order = np.lexsort((item_ids, -item_norms))
    active = np.arange(len(queries))
    kth_scores = np.full(len(queries), -np.inf)
    top_k = active[:0], item_ids[:0], np.empty(0, items.dtype)
    n_scanned = 0
    while n_scanned < len(items) and len(active):
        # Start with small batches, because nothing can be pruned until a query has k scores.
        batch_indices = order[
            n_scanned : n_scanned + min(n_scanned + k, ITEMS_PER_STEP)
        ]
        n_scanned += len(batch_indices)
        norm_bounds = query_norms * item_norms[batch_indices[0]]
        thresholds = kth_scores - ROUNDING_TOLERANCE * norm_bounds
        active = active[norm_bounds[active] >= thresholds[active]]
        item_heads, item_tail_norms = rotation.split(items[batch_indices])
        upper_bounds = query_heads[active] @ item_heads.T + np.outer(
            query_tail_norms[active], item_tail_norms
        )
        rows, columns = (upper_bounds >= thresholds[active, None]).nonzero()
        rows = active[rows]
        columns = batch_indices[columns]
        if exclude_own_id:
            ids_differ = query_ids[rows] != item_ids[columns]
            rows = rows[ids_differ]
            columns = columns[ids_differ]
        candidates = (
            rows,
            item_ids[columns],
            _exact_scores(queries, items, rows, columns),
        )
        top_k, is_kth = _select_top_k(*map(np.concatenate, zip(top_k, candidates)), k)
        kth_scores[top_k[0][is_kth]] = top_k[2][is_kth]
    return query_ids[top_k[0]], top_k[1], top_k[2]


def all_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf),
        F.lit(False),
    )


def _select_top_k(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[tuple, np.ndarray]:
    """Return the top ``k`` pairs per row and a mask of those ranked k-th."""
    order = np.lexsort((ids, -scores, rows))
    starts, sizes = find_runs(rows[order])
    ranks = np.arange(len(order)) - starts.repeat(sizes)
    top_indices = order[ranks < k]
    return (rows[top_indices], ids[top_indices], scores[top_indices]), ranks[
        ranks < k
    ] == k - 1


def _exact_scores(
    queries: np.ndarray, items: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), items.dtype)
    pairs_per_batch = PRODUCT_BATCH_SIZE // items.shape[1] + 1
    for start in range(0, len(rows), pairs_per_batch):
        batch = slice(start, start + pairs_per_batch)
        left = queries[rows[batch]]
        right = items[columns[batch]]
        scores[batch] = (left * right).sum(axis=1)
        if scores.dtype.kind == "i":
            approx_scores = np.einsum("ij,ij->i", left, right, dtype=float)
            saturated_scores = (
                np.sign(approx_scores).astype(np.int64) * np.iinfo(np.int64).max
            )
            scores[batch] = np.where(
                abs(approx_scores) < 2.0**63, scores[batch], saturated_scores
            )
    return scores


def _select_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str, number: str
) -> DataFrame:
    rows = rows.select(
        id_column(id_col), column(vector_col).cast(f"array<{number}>").alias("vector")
    )
    return rows.filter(F.col("id").isNotNull() & all_finite(F.col("vector")))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _fit_rotation(items: DataFrame, width: int) -> Rotation:
    """Compute the SVD of all items from their Gram matrix. It only affects pruning, never the results."""
    partial_grams_df = items.select("vector").mapInArrow(
        partial(_gram_matrix, width), "cell long, value double"
    )
    cells = (
        partial_grams_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    axes, energies, _ = np.linalg.svd(gram.reshape(width, width))
    return Rotation(
        axes, int(energies.cumsum().searchsorted(HEAD_ENERGY * energies.sum())) + 1
    )


def _gram_matrix(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero Gram matrix cells. Vectors are normalized so an outlier can't dominate the axes."""
    gram = np.zeros((width, width))
    for batch in batches:
        vectors = _to_matrix(batch["vector"], width)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit_vectors = vectors / np.where(norms > 0, norms, 1)
        gram += unit_vectors.T @ unit_vectors
    cells = np.flatnonzero(gram)
    yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})
