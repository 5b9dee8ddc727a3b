"""Connected components of a similarity graph, computed without materialising all pairs in a group."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import to_bool_mask, find_runs, rebatch_by_key
from wardlens.llm.frames import add_salt, salted_join, salt_bitmask
from wardlens.sources.scratch import pin

LINKS_PER_TASK = 500_000

# Takes a batch and the start and size of each tile in it, and yields the row indices of linked pairs within a tile.
Linker = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


class DisjointSets:
    """Vectorised union-find. The root of each set is its smallest node."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        current = nodes
        while not np.array_equal(
            grandparents := self._parents[self._parents[current]], current
        ):
            self._parents[current] = grandparents
            current = grandparents
        self._parents[nodes] = current
        return current

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given ``(id, root)`` links, map each node to the smallest node in its component as ``root``. Roots get no row.

    Each task contracts its partition of the links to star graphs. Overlapping stars are then merged by hooking to the
    minimum root and pointer jumping, until all are disjoint. Joins on high-degree roots are always salted to avoid skew.
    """
    links = pin(links.select("id", "root").filter("id != root").distinct())
    while True:
        num_partitions = math.ceil(links.count() / links_per_task)
        partitioned = (
            links.repartitionByRange(num_partitions, "root", "id")
            if num_partitions > 1
            else links.coalesce(1)
        )
        links = pin(partitioned.mapInArrow(_contract_to_stars, "id long, root long"))
        if num_partitions <= 1 or _are_stars_disjoint(links):
            return links
        links = pin(_jump_pointers(pin(_hook_to_min_root(links))))


def link_within_groups(
    members: DataFrame, payloads: DataFrame, linker: Linker, block_capacity: int
) -> DataFrame:
    """Return ``(id, root)`` links with the same connectivity as the full set of linked pairs within each group.

    ``members`` has ``group``, ``id``, ``weight`` and ``priority``; ``payloads`` holds the linker's input, keyed by ``id``.
    A group whose total weight exceeds ``block_capacity`` is split into blocks, and its highest-priority member is
    replicated to every block as the leader. Members connected to the leader within their block are transitively
    connected, so they need no further comparison with each other. The remaining members are then compared against
    every block in tiles (block pairs), so no link is missed and no tile holds more than two blocks.
    """
    members = add_salt(members, "id")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / block_capacity).alias("blocks"),
        F.max_by("id", "priority").alias("leader"),
        salt_bitmask(),
    )
    members = salted_join(
        members.drop("priority"), group_stats.filter("size > 1"), ["group"]
    )
    assigned_block = _assign_block(F.col("blocks"))
    is_leader = F.col("id") == F.col("leader")
    block_ids = F.when(is_leader, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(assigned_block)
    )
    assignments = members.withColumn("block", F.explode(block_ids)).select(
        F.xxhash64("group", "block").alias("tile"),
        "id",
        "group",
        "weight",
        is_leader.alias("leads"),
        ((F.col("blocks") > 1) & (F.col("block") == assigned_block)).alias(
            "unfinished"
        ),
    )
    linked = pin(
        _link_tiles(assignments, payloads, linker).filter("id != root OR unfinished")
    )
    links = linked.select("id", "root")
    if linked.filter("unfinished AND NOT with_leader").count():
        tiles = _tile_unlinked_members(linked.filter("unfinished"), block_capacity)
        links = links.union(_link_tiles(tiles, payloads, linker).select("id", "root"))
    return links.filter("id != root")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id"), num_blocks)


def _tile_unlinked_members(members: DataFrame, block_capacity: int) -> DataFrame:
    """Assign members not linked to the leader to their group's first blocks, and pair each of those with every block."""
    members = add_salt(members, "id")
    is_linked = F.col("with_leader")
    unlinked_blocks, linked_blocks = (
        F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_capacity)
        for condition in (~is_linked, is_linked)
    )
    block_counts = members.groupBy("group").agg(
        unlinked_blocks.alias("loose"), linked_blocks.alias("attached"), salt_bitmask()
    )
    members = salted_join(members, block_counts.filter("loose > 0"), ["group"])
    block_id = F.when(
        is_linked, F.col("loose") + _assign_block(F.col("attached"))
    ).otherwise(_assign_block(F.col("loose")))
    num_pairs = F.when(is_linked, F.col("loose")).otherwise(
        F.col("loose") + F.col("attached")
    )
    pairs = members.select(
        "group",
        "id",
        block_id.alias("own"),
        F.explode(F.sequence(F.lit(0), num_pairs - 1)).alias("other"),
    )
    tile_id = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.select(tile_id.alias("tile"), "id", F.lit(False).alias("leads"))


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, linker: Linker
) -> DataFrame:
    """Add each row's ``root`` within its tile, and a ``with_leader`` flag for rows connected to the tile's leader."""
    sorted_rows = (
        assignments.join(payloads, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    schema = assignments.withColumns(
        {"root": F.col("id"), "with_leader": F.col("leads")}
    ).schema.toNullable()
    return sorted_rows.mapInArrow(
        partial(_link_tile_batches, linker, assignments.columns), schema
    )


def _link_tile_batches(
    linker: Linker, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        union_find = DisjointSets(len(batch))
        for left, right in linker(batch, *find_runs(batch["tile"].to_numpy())):
            union_find.unite(left, right)
        roots = union_find.roots(np.arange(len(batch)))
        outputs = {
            "root": batch["id"].take(roots),
            "with_leader": np.isin(roots, roots[to_bool_mask(batch["leads"])]),
        }
        yield pa.record_batch({name: batch[name] for name in columns} | outputs)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        ids, nodes = np.unique(np.hstack(endpoints), return_inverse=True)
        union_find = DisjointSets(len(ids))
        union_find.unite(*nodes.reshape(2, -1))
        roots = ids[union_find.roots(np.arange(len(ids)))]
        yield pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a leaf and a root."""
    endpoints = stars.select("id", F.lit(True).alias("leaf")).union(
        stars.select("root", F.lit(False))
    )
    nodes = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.bool_or("leaf").alias("leaf")
    )
    return nodes.filter("leaf AND links > 1").isEmpty()


def _hook_to_min_root(links: DataFrame) -> DataFrame:
    """Link each node, and all its other roots, to its minimum root."""
    links = add_salt(links, "root")
    min_roots = links.groupBy("id").agg(F.min("root").alias("smallest"), salt_bitmask())
    node = F.when(F.col("root") == F.col("smallest"), F.col("id")).otherwise(
        F.col("root")
    )
    return (
        salted_join(links, min_roots, ["id"])
        .select(node.alias("id"), F.col("smallest").alias("root"))
        .distinct()
    )


def _jump_pointers(links: DataFrame) -> DataFrame:
    """Replace each root with its own minimum root, if it has one."""
    links = add_salt(links, "id")
    parents = links.groupBy(F.col("id").alias("root")).agg(F.min("root").alias("above"))
    roots = links.groupBy("root").agg(salt_bitmask()).join(parents, "root", "left")
    return (
        salted_join(links, roots, ["root"])
        .select("id", F.coalesce("above", "root").alias("root"))
        .distinct()
    )
