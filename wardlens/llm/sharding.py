"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.batches import flatten_bytes, find_runs, text_chunks
from wardlens.llm.frames import (
    pack_columns,
    column,
    id_column,
    add_salt,
    salted_join,
    salt_bitmask,
    unpack_columns,
)
from wardlens.llm.words import word_bounds
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import pin

LOAD_COLUMNS = ("bytes", "tokens", "rows")
ID_BYTES = 8
MAX_LANES = 1024
# A group is heavy if it exceeds 1 / PARTS_PER_BIN of the load that one lane contributes to a shard.
PARTS_PER_BIN = 8


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str | None = None,
    tokens_col: str | None = None,
    carry: Sequence[str] = (),
    priorities: tuple[float, float, float] = (64.0, 1.0, 1.0),
    groups_per_lane: int = 2048,
    max_overfill: float | None = None,
) -> DataFrame:
    """Assign each row to a shard and to a slot within that shard.

    Returns one row per input row: its id, the ``carry`` columns, ``size``, ``n_tokens``, ``shard`` and ``slot``.

    Rows with the same ``group_col`` value (the text by default) go to the same shard. Groups are assigned largest
    first, each to the shard whose remaining capacity has the highest dot product with the group's bytes, tokens and
    rows, weighted by ``priorities``; ties go to the first shard. A group larger than the average shard overfills its
    shard, and the remaining load is balanced across the others. Slots number a shard's rows from 0 in a deterministic
    pseudo-random order.

    Set ``max_overfill`` when balance matters more than keeping groups together. Hot groups, which have more rows than
    there are shards and exceed the average bytes per shard by more than this fraction, are then split by id hash.

    ``size`` is the text's UTF-8 byte length plus 8 for the id. Token counts come from ``tokens_col`` and default to
    word counts. Null text is treated as empty, null counts as 0, and null group keys as a single group. Duplicate rows
    and null ids get slots like any other row. Empty input produces empty output.

    Heavy groups, of which there are fewer than ``3 * PARTS_PER_BIN * shards * MAX_LANES``, are collected to the driver
    and assigned first. The rest are hashed into buckets (lanes), which fill their shares of the remaining capacity in
    parallel.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    if max_overfill is not None and max_overfill < 0:
        raise ValueError("max_overfill can't be negative")
    passthrough_cols = list(dict.fromkeys([id_col, *carry]))
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    n_tokens = (
        column(tokens_col) if tokens_col else F.arrow_udf(_count_words, "long")(text)
    )
    rows = docs.select(
        id_column(id_col),
        F.xxhash64(column(group_col) if group_col else text).alias("group"),
        (F.octet_length(text).cast("long") + ID_BYTES).alias("bytes"),
        F.coalesce(n_tokens.cast("long"), F.lit(0)).alias("tokens"),
        F.lit(1).alias("rows"),
        pack_columns(passthrough_cols),
    )
    rows = pin(add_salt(rows, "id"))
    groups = _loads_by_group(rows)
    if max_overfill is not None and (
        hot_keys := _find_hot_groups(groups, shards, max_overfill)
    ):
        salted_key = F.xxhash64(
            "group", F.pmod(F.hash("id"), F.lit(PARTS_PER_BIN * shards))
        )
        rows = rows.withColumn(
            "group",
            F.when(F.col("group").isin(hot_keys), salted_key).otherwise(F.col("group")),
        )
        groups = _loads_by_group(rows)
    assignments_df = _assign_groups_to_shards(
        groups, shards, np.array(priorities), groups_per_lane
    )
    sharded_df = _assign_slots(
        pin(salted_join(rows, assignments_df, ["group"])), shards
    )
    output_cols = {
        "size": "bytes",
        "n_tokens": "tokens",
        "shard": "shard",
        "slot": "slot",
    }
    return unpack_columns(
        sharded_df,
        passthrough_cols,
        {name: F.col(source) for name, source in output_cols.items()},
    )


def write_shards(
    docs: DataFrame, shards: int, path: str, rows_per_file: int = 100_000, **options
) -> None:
    """Write all columns as Parquet to the new directory ``path``, partitioned by shard.

    Each file holds consecutive slots.
    """
    sharded_df = assign_shards(docs, shards, carry=docs.columns, **options)
    output_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    output_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def place_by_dot_product(
    items: np.ndarray, capacity: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Greedily assign each item to the bin with the highest weighted dot product and return the bin indices.

    ``capacity`` has one row of remaining capacities per bin and is updated in place.
    """
    bins = np.empty(len(items), np.int32)
    for idx, (item, weighted_item) in enumerate(zip(items, items * priorities)):
        bins[idx] = best_bin = (capacity @ weighted_item).argmax()
        capacity[best_bin] -= item
    return bins


def _loads_by_group(rows: DataFrame) -> DataFrame:
    return pin(
        rows.groupBy("group").agg(
            *(F.sum(load).alias(load) for load in LOAD_COLUMNS), salt_bitmask()
        )
    )


def _find_hot_groups(groups: DataFrame, shards: int, max_overfill: float) -> list[int]:
    """Collect the keys of hot groups. Each exceeds the average shard size, so there are fewer than ``shards``."""
    avg_shard_bytes = (groups.agg(F.sum("bytes")).first()[0] or 0) / shards
    hot_df = groups.filter(
        (F.col("rows") > shards)
        & (F.col("bytes") > (1 + max_overfill) * avg_shard_bytes)
    )
    return [group for (group,) in hot_df.select("group").collect()]


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, priorities: np.ndarray, groups_per_lane: int
) -> DataFrame:
    """Assign each group to a shard. Loads are normalised to fractions of their totals."""
    n_groups, *load_sums = groups.agg(F.count("*"), *map(F.sum, LOAD_COLUMNS)).first()
    totals = np.array([total or 1 for total in load_sums], float)
    n_lanes = min(max(n_groups // groups_per_lane, 1), MAX_LANES)
    groups = groups.withColumn(
        "share",
        F.greatest(*(F.col(load) / total for load, total in zip(LOAD_COLUMNS, totals))),
    )
    is_heavy = F.col("share") > 1 / (PARTS_PER_BIN * shards * n_lanes)

    heavy_groups = sorted(
        groups.filter(is_heavy).collect(),
        key=lambda group: (-group.share, -group.bytes, group.group),
    )
    capacity = np.full((shards, len(LOAD_COLUMNS)), 1 / shards)
    items = (
        np.array(
            [[group[load] for load in LOAD_COLUMNS] for group in heavy_groups]
        ).reshape(-1, len(LOAD_COLUMNS))
        / totals
    )
    shard_ids = place_by_dot_product(items, capacity, priorities).tolist()
    schema = "group long, salts long, shard int"
    heavy_assignments = [
        (group.group, group.salts, shard)
        for group, shard in zip(heavy_groups, shard_ids)
    ]

    light_df = (
        groups.filter(~is_heavy)
        .withColumn("lane", F.pmod("group", F.lit(n_lanes)))
        .repartition(n_lanes, "lane")
    )
    light_df = light_df.withColumns(
        {
            f"lane_{load}": F.sum(load).over(Window.partitionBy("lane"))
            for load in LOAD_COLUMNS
        }
    )
    sorted_df = light_df.sortWithinPartitions(
        "lane", F.desc("share"), F.desc("bytes"), "group"
    )
    light_assignments_df = sorted_df.mapInArrow(
        partial(_fill_lanes, _compute_shard_shares(capacity), totals, priorities),
        schema,
    )
    return light_assignments_df.unionByName(
        create_literal_df(groups.sparkSession, heavy_assignments, schema)
    )


def _compute_shard_shares(capacity: np.ndarray) -> np.ndarray:
    """Return each shard's target fraction of every lane's load. Shards with no byte capacity left get none."""
    capacity = np.maximum(capacity * (capacity[:, :1] > 0), np.finfo(float).tiny)
    return capacity / capacity.sum(axis=0)


def _fill_lanes(
    portions: np.ndarray,
    totals: np.ndarray,
    priorities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_lane = capacity = None
    for batch in batches:
        for start, size in zip(*find_runs(batch["lane"].to_numpy())):
            groups = batch.slice(start, size)
            if groups["lane"][0].as_py() != current_lane:
                current_lane = groups["lane"][0].as_py()
                capacity = (
                    portions
                    * [groups[f"lane_{load}"][0].as_py() for load in LOAD_COLUMNS]
                    / totals
                )
            items = (
                np.column_stack([groups[load].to_numpy() for load in LOAD_COLUMNS])
                / totals
            )
            shard_ids = place_by_dot_product(items, capacity, priorities)
            yield pa.record_batch(
                {"group": groups["group"], "salts": groups["salts"], "shard": shard_ids}
            )


def _assign_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows block by block, so that no single task has to process a whole shard."""
    n_blocks = math.ceil(
        8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
    )
    row_hash = F.shiftrightunsigned(F.xxhash64("id", "group"), 32)
    rows = rows.withColumn("block", F.shiftright(row_hash * n_blocks, 32))
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("count")
    offsets_df = (
        rows.groupBy("shard", "block")
        .count()
        .select("shard", "block", block_offset.alias("first"))
    )
    window = Window.partitionBy("shard", "block").orderBy(row_hash, "id", "group")
    return rows.join(offsets_df, ["shard", "block"]).withColumn(
        "slot", F.col("first") + F.row_number().over(window) - 1
    )


def _count_words(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in text_chunks(arrays):
        data, offsets = flatten_bytes(texts)
        yield pa.array(np.diff(word_bounds(data, offsets)[0].searchsorted(offsets)))
