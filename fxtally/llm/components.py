"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.workspace import ParquetCheckpointer

_EDGES_PER_TASK = 1 << 18


def connected_components(
    edges: DataFrame, checkpointer: ParquetCheckpointer
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` point from a ``node`` to a smaller ``parent``. A parent may have any number of children,
    but a node's parents must fit in one row. Each iteration links a node's parents to the smallest one,
    then replaces every parent with its own smallest parent (the small-star and large-star steps of
    Kiveris et al., 2014). Path lengths halve until only stars remain. Each iteration is checkpointed.
    """
    changed = F.lit(True)
    num_partitions = None
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        parents = F.sort_array(F.collect_set("parent")).alias("parents")
        grouped = edges.groupBy("node").agg(parents, F.max(changed).alias("changed"))
        nodes, metrics = checkpointer.keep_measured(
            grouped.coalesce(num_partitions) if num_partitions else grouped,
            links=F.sum(F.size("parents")),
            unsettled=F.count_if(F.col("changed") | (F.size("parents") > 1)),
        )
        min_parent = F.col("parents")[0]
        if not metrics["unsettled"]:
            return nodes.select("node", min_parent.alias("component"))
        # The edge count never grows and is far below the row count that the session is tuned for.
        num_partitions = max(metrics["links"] // _EDGES_PER_TASK + 1, parallelism)
        children = F.array_append(
            F.slice("parents", 2, F.size("parents")), F.col("node")
        )
        relinked = nodes.select(
            F.explode(children).alias("node"),
            min_parent.alias("parent"),
            (F.size("parents") > 1).alias("retied"),
        )
        grandparents = nodes.select(
            F.col("node").alias("parent"), min_parent.alias("above")
        )
        edges = relinked.join(grandparents, "parent", "left").withColumn(
            "parent", F.coalesce("above", "parent")
        )
        changed = F.col("retied") | F.col("above").isNotNull()


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if it has no match."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node reachable via edges ``(left[i], right[i])``."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root
