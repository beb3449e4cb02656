"""Find connected components under a similarity test in groups of any size, without enumerating pairs.

Each task builds a spanning forest, comparing a member only with unvisited members and emitting at most
one edge per member. Large groups are split into blocks, with a few pivots replicated to every block,
which connects a large cluster of near-duplicates in one linear pass. Only members left outside the
group's largest component (the core) are then compared with every block. The sizes configured below
affect performance only, not connectivity.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import Batches, map_batches, iter_sorted_groups
from fxtally.llm.components import connected_components, with_component
from fxtally.llm.prefix_sums import shuffle_partitions
from fxtally.workspace import ParquetCheckpointer

# Takes a batch of members and returns a function: (query row index, candidate indices) -> matching indices.
Test = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_ROWS = 64
_PIVOTS = 6
# Non-core rows are replicated once per block they are compared with, so the second pass uses larger blocks.
_STRAY_BLOCK_ROWS = 512
_BLOCK_BYTES = 8 << 20
_LINKS_PER_BATCH = 1 << 16


def components_within_groups(
    members: DataFrame, test: Test, scratch: ParquetCheckpointer
) -> DataFrame:
    """Return the ``connected_components`` of all pairs that share a group and pass ``test``.

    ``members`` is a materialized table with integer columns ``group``, ``node`` and ``bytes`` (row size),
    plus any columns that ``test`` reads. A node may belong to multiple groups.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    n_blocks = _block_count(F.col("rows"), F.col("bytes"), _BLOCK_ROWS).alias("blocks")
    large_groups, metrics = scratch.keep_measured(
        group_sizes.select("group", "rows", n_blocks).filter("blocks > 1"),
        n=F.count("*"),
    )

    is_pivot = F.pmod(F.xxhash64("group", "node"), F.col("rows")) < _PIVOTS
    block_id = F.coalesce(F.pmod(F.xxhash64("node"), F.col("blocks")), F.lit(0))
    tiles = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(block_id)
    )
    initial_members = members.join(large_groups, "group", "left").withColumn(
        "component", F.col("node")
    )
    components = connected_components(
        _find_edges(initial_members, tiles, test), scratch
    )
    if not metrics["n"]:
        return components

    unresolved_groups, metrics = scratch.keep_measured(
        _find_unresolved_groups(with_component(members, components)), n=F.count("*")
    )
    if not metrics["n"]:
        return components
    unresolved_members = with_component(
        members.join(unresolved_groups, "group"), components
    )
    new_edges, metrics = scratch.keep_measured(
        _find_edges(unresolved_members, _non_core_tiles(), test), n=F.count("*")
    )
    if not metrics["n"]:
        return components
    return connected_components(
        components.toDF("node", "parent").union(new_edges), scratch
    )


def _block_count(rows: Column, size: Column, block_rows: int) -> Column:
    return F.ceil(F.greatest(rows / block_rows, size / _BLOCK_BYTES))


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that were split into blocks and still contain multiple components."""
    component_sizes = members.groupBy("group", "component").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    groups = component_sizes.groupBy("group").agg(
        F.max(F.struct("rows", "bytes", "component")).alias("core"),
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
    )
    non_core_size = F.col("rows") - F.col("core.rows"), F.col("bytes") - F.col(
        "core.bytes"
    )
    return groups.filter(
        (non_core_size[0] > 0)
        & (_block_count(F.col("rows"), F.col("bytes"), _BLOCK_ROWS) > 1)
    ).select(
        "group",
        F.col("core.component").alias("core"),
        _block_count(F.col("core.rows"), F.col("core.bytes"), _STRAY_BLOCK_ROWS).alias(
            "core_blocks"
        ),
        _block_count(*non_core_size, _STRAY_BLOCK_ROWS).alias("stray_blocks"),
    )


def _non_core_tiles() -> Column:
    """Return a row's tile IDs, one per block pair except core-core pairs. Non-core blocks are numbered first."""
    n_non_core_blocks = F.col("stray_blocks")
    node_hash = F.xxhash64("node")
    n_blocks = n_non_core_blocks + F.col("core_blocks")
    is_non_core = F.col("component") != F.col("core")
    block_id = F.when(is_non_core, F.pmod(node_hash, n_non_core_blocks)).otherwise(
        n_non_core_blocks + F.pmod(node_hash, F.col("core_blocks"))
    )
    paired_blocks = F.array_remove(
        F.sequence(
            F.lit(0), F.when(is_non_core, n_blocks).otherwise(n_non_core_blocks) - 1
        ),
        block_id,
    )
    return F.transform(
        paired_blocks,
        lambda other_id: F.least(block_id, other_id) * n_blocks
        + F.greatest(block_id, other_id),
    )


def _find_edges(members: DataFrame, tiles: Column, test: Test) -> DataFrame:
    tiled = members.withColumn("tile", F.explode(tiles))
    # A tile's cost is not proportional to its size in bytes, so AQE must not coalesce these partitions.
    repartitioned = tiled.repartition(
        shuffle_partitions(members.sparkSession), "group", "tile"
    )
    sorted_members = repartitioned.sortWithinPartitions("group", "tile", "component")
    return map_batches(
        sorted_members,
        partial(_find_tile_spanning_edges, test),
        "node long, parent long",
    )


def _find_tile_spanning_edges(test: Test, batches: Batches) -> Batches:
    edges = []
    for tile in iter_sorted_groups(batches, ["group", "tile"]):
        edges += _spanning_forest(tile["component"].to_numpy(), test(tile))
        if len(edges) >= _LINKS_PER_BATCH:
            yield pa.record_batch(list(zip(*edges)), ["node", "parent"])
            edges = []
    if edges:
        yield pa.record_batch(list(zip(*edges)), ["node", "parent"])


def _spanning_forest(
    components: np.ndarray, find_matches: Callable[[int, np.ndarray], np.ndarray]
) -> list[tuple[int, int]]:
    """Return edges that merge a tile's ``components`` (sorted ascending) wherever their members match."""
    edges, unvisited = [], np.arange(len(components))
    while len(unvisited):
        root = int(components[unvisited[0]])
        is_reached = components[unvisited] == root
        frontier = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        while frontier and len(unvisited):
            if matched_components := set(
                components[find_matches(frontier.pop(), unvisited)].tolist()
            ):
                edges += [(component, root) for component in matched_components]
                is_reached = np.isin(components[unvisited], list(matched_components))
                frontier = frontier + unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
    return edges
