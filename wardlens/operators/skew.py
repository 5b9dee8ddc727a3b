"""Skew handling: detect hot keys that are too large for one task and range-partition their rows into blocks.

Sampling only affects *partitioning*. Every row is processed, and results are the same for any
split, so a split can be planned on a cheap DataFrame (a filtered scan) and reused on an expensive
one derived from it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, sql_in, quoted
from wardlens.functions.times import hours_between

BLOCK = "_block"

# A key with up to this many rows is processed by one task, however small the rest of the data is.
BLOCK_ROWS_SETTING = "spark.wardlens.minBlockRows"
DEFAULT_BLOCK_ROWS = 100_000

# In-memory blocks can't spill to disk, so they are capped at this multiple of the minimum block size.
MAX_ARRAY_GROWTH = 5

# Spark sizes tasks by compressed bytes, but rows take many times that space in hash tables and sort buffers. Stages
# that use several of these are repartitioned to about this many rows per task.
TASK_ROWS_SETTING = "spark.wardlens.rowsPerTask"
DEFAULT_TASK_ROWS = 300_000

MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 60


@dataclass(frozen=True)
class Split:
    """A plan for splitting hot keys: their hashes, the cut points on ``order``, and each key's size in blocks.

    A split without hot keys is falsy. ``rows`` is the estimated row count of the DataFrame it was planned on.
    """

    keys: tuple[str, ...]
    order: str
    hot: tuple[int, ...] = ()
    cuts: tuple[float, ...] = ()
    sizes: tuple[int, ...] = ()
    rows: int = field(default=0, compare=False)

    def __bool__(self) -> bool:
        return bool(self.hot)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot. A hash collision only routes an extra key through the split plan."""
        return F.expr(sql_in(_key_hash(self.keys), self.hot))

    def is_at_cut(self) -> Column:
        """Return whether a numeric ``order`` value is a cut point. A value that fills a whole block always is."""
        return F.expr(sql_in(quoted(self.order), self.cuts))

    def all_blocks(self) -> Column:
        """Return an array of all block IDs."""
        return F.sequence(F.lit(0), F.lit(len(self.cuts)))

    def salts(self) -> Column:
        """Return the number of salt buckets for a row's key: its size in blocks, rounded up to a power of two."""
        hashes_by_count = defaultdict(list)
        for key_hash, num_blocks in zip(self.hot, self.sizes):
            hashes_by_count[1 << (num_blocks - 1).bit_length()].append(key_hash)
        cases = (
            f"WHEN {sql_in(_key_hash(self.keys), hashes)} THEN {n}"
            for n, hashes in hashes_by_count.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK``: for hot keys, the number of cut points at or below the row's ``order`` value; otherwise 0."""
        if not self.cuts:
            return df.withColumn(BLOCK, F.lit(0))
        positions_df = df.withColumn(
            "_position", F.when(self.is_hot(), _position(df, self.order))
        )
        bucketizer = Bucketizer(
            splits=[-np.inf, *self.cuts, np.inf],
            inputCol="_position",
            outputCol="_bucket",
            handleInvalid="keep",
        )
        block_id = F.expr("coalesce(CAST(_bucket AS INT), 0)")
        return (
            bucketizer.transform(positions_df)
            .withColumn(BLOCK, block_id)
            .drop("_position", "_bucket")
        )


def get_max_block_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row limit per task: a quarter of an average shuffle partition, or the configured minimum if larger."""
    min_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    return max(min_rows, math.ceil(total_rows / _get_max_blocks(spark)))


def get_max_array_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows that one task may hold in arrays.

    Unlike ``get_max_block_rows``, this is capped, so larger inputs produce more blocks instead of larger ones.
    """
    return min(
        get_max_block_rows(spark, total_rows),
        MAX_ARRAY_GROWTH * get_max_block_rows(spark, 0),
    )


def _get_max_blocks(spark: SparkSession) -> int:
    return min(
        MAX_BLOCKS, max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def plan_split(
    df: DataFrame, keys: Sequence[str], order_col: str, total_rows: int | None = None
) -> Split:
    """Detect keys with more than ``get_max_block_rows`` rows and plan to split them at quantiles of ``order_col``.

    With no keys, the whole DataFrame is treated as one key. ``order_col`` must be numeric or a timestamp. Planning
    takes one pass, which is skipped if ``total_rows`` shows that the DataFrame is small.
    """
    spark = df.sparkSession
    if total_rows is not None and total_rows <= get_max_block_rows(spark, total_rows):
        return Split(tuple(keys), order_col)
    hashes, positions, estimated_rows = _sample(
        df, keys, order_col, _get_max_blocks(spark)
    )
    split = _cut(
        keys,
        order_col,
        hashes,
        positions,
        get_max_block_rows(spark, estimated_rows) / max(estimated_rows, 1),
    )
    return replace(split, rows=estimated_rows)


def plan_array_split(df: DataFrame, order_col: str, total_rows: int) -> Split:
    """Plan a split of all rows at quantiles of ``order_col`` into blocks of about ``get_max_array_rows`` rows."""
    num_blocks = math.ceil(total_rows / get_max_array_rows(df.sparkSession, total_rows))
    if num_blocks <= 1:
        return Split((), order_col)
    hashes, positions, _ = _sample(df, [], order_col, num_blocks)
    return _cut([], order_col, hashes, positions, 1 / num_blocks)


def _cut(
    keys: Sequence[str],
    order_col: str,
    hashes: np.ndarray,
    positions: np.ndarray,
    block_frac: float,
) -> Split:
    per_block = math.ceil(len(hashes) * block_frac) or 1
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    hot_hashes = unique_hashes[counts > per_block]
    sizes = -(-counts[counts > per_block] // per_block)
    cuts = np.sort(positions[np.isin(hashes, hot_hashes) & np.isfinite(positions)])[
        per_block // 2 :: per_block
    ]
    return Split(
        tuple(keys),
        order_col,
        *(tuple(values.tolist()) for values in (hot_hashes, np.unique(cuts), sizes)),
    )


def _sample(
    df: DataFrame, keys: Sequence[str], order_col: str, num_blocks: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the key hashes and positions of a bounded uniform sample, and the estimated total row count.

    Rows are sampled at the rate required for the smallest block size and randomly assigned to a fixed number of
    buckets, keeping one row per bucket. At most ``SAMPLES_PER_BLOCK * num_blocks`` rows are therefore collected,
    regardless of input size.
    """
    rate = min(1.0, SAMPLES_PER_BLOCK / get_max_block_rows(df.sparkSession, 0))
    buckets = SAMPLES_PER_BLOCK * num_blocks
    exprs = {
        "hash": _key_hash(keys),
        "position": _position(df, order_col),
        "lot": f"rand(1) * {buckets}",
    }
    aggs = {
        "hash": "min_by(hash, lot)",
        "position": "min_by(position, lot)",
        "n": "count(*)",
    }
    sample = (
        df.sample(rate, seed=2**20)
        .select(*as_aliased_columns(exprs))
        .groupBy(F.floor("lot"))
        .agg(*as_aliased_columns(aggs))
        .toArrow()
    )
    hashes, positions, counts = (sample[name].to_numpy() for name in aggs)
    return hashes, positions, round(counts.sum() / rate)


def transform_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    transform: Callable[[DataFrame, Split], DataFrame],
) -> DataFrame:
    """Apply a per-key transformation, using the more expensive split plan only for hot keys.

    The remaining rows are repartitioned by key once, and later aggregations, joins and windows reuse that shuffle.
    """
    return transform_with_split(df, plan_split(df, keys, order_col), transform)


def transform_with_split(
    df: DataFrame, split: Split, transform: Callable[[DataFrame, Split], DataFrame]
) -> DataFrame:
    """Apply a per-key transformation like ``transform_with_skew_handling``, using a precomputed split."""
    cold_df = transform(
        repartition_by_key(df.filter(~split.is_hot()), split.keys, split.rows),
        Split(split.keys, split.order),
    )
    return (
        cold_df.unionByName(transform(df.filter(split.is_hot()), split))
        if split
        else cold_df
    )


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``total_rows`` to keep task size stable."""
    spark = df.sparkSession
    num_partitions = math.ceil(
        total_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"


def _position(df: DataFrame, order_col: str) -> Column:
    if dict(df.dtypes)[order_col] == "timestamp_ntz":
        return hours_between("TIMESTAMP_NTZ '2000-01-01 00:00:00'", quoted(order_col))
    # Adding zero normalizes -0.0 to 0.0, which a binary search would otherwise treat as distinct values.
    return F.expr(f"CAST({quoted(order_col)} AS DOUBLE) + 0D")
