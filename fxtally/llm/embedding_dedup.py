"""Near-duplicate detection on embeddings with an inverted multi-index.

Each distinct vector is indexed in its nearest cell and probes enough cells to meet the target recall.
The probe count is calibrated against brute-force search. Query vectors are compared with a cell's
indexed vectors by exact cosine similarity. Skewed cells are split into tiles, and each tile emits a
link count and one edge per vector instead of all matching pairs.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import (
    Batches,
    as_matrix,
    map_batches,
    matrix_to_list_array,
    sum_by,
    unique_counts,
)
from fxtally.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from fxtally.llm.multi_index import (
    MultiIndex,
    resize_and_normalise,
    split_into_chunks,
    normalise_rows,
)
from fxtally.llm.prefix_sums import shuffle_partitions
from fxtally.llm.sampling import bottom_k_sample
from fxtally.operators.lookup import join_group_members
from fxtally.workspace import ParquetCheckpointer, materialize

_CELL_KEY = ["label", "width", "cell"]
_FINGERPRINT_COLUMNS = ["high", "low"]
_SYNTHETIC_NEIGHBOURS = 4096


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the multi-index.

    ``sample_rows`` caps the sample used to fit the codebooks, and ``recall_queries`` caps how many sampled
    vectors are searched by brute force to measure recall. ``cell_rows`` is the target number of vectors per
    label and cell. A tile holds at most about ``tile_rows`` query vectors and as many indexed vectors.
    """

    target_recall: float = 0.99
    sample_rows: int = 32_768
    recall_queries: int = 1024
    cell_rows: int = 64
    tile_rows: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class SimilarVectors:
    """Search result. ``rows`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Each vector probed ``probes`` out of ``cells`` cells. ``recall`` is the fraction of the recall queries'
    brute-force neighbours found with that many probes, or None if they have no neighbours.
    """

    rows: DataFrame
    cells: int = 0
    probes: int = 0
    recall: float | None = None


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> SimilarVectors:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    ``component_id`` is the smallest ``vec_id`` in the connected component. Pairs below the threshold are
    never linked.

    A row is kept without links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Identical
    vectors, including duplicate rows, are always linked. Empty input produces an empty result.
    """
    if not 0 < min_cosine < 1 or not 0 < settings.target_recall <= 1:
        raise ValueError("min_cosine and target_recall must lie between 0 and 1")
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    valid_df = df.filter(_is_valid_embedding())
    result = df.filter(~_is_valid_embedding()).select(
        "vec_id", F.lit(0).cast("long"), "vec_id"
    )

    with ParquetCheckpointer(embeddings.sparkSession) as checkpointer:
        deduped = valid_df.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("rows")
        )
        vectors = checkpointer.keep(deduped.withColumn("width", F.size("embedding")))
        group_counts = vectors.groupBy("label", "width").count()
        total, largest = group_counts.agg(
            F.sum("count"), F.max(F.struct("count", "width"))
        ).first()
        index_stats = ()
        if largest:
            index, probes, recall = _fit_index(
                vectors, total, largest["count"], largest["width"], min_cosine, settings
            )
            matches = checkpointer.keep(
                _search_neighbours(
                    vectors, index, probes, min_cosine, settings.tile_rows, checkpointer
                )
            )
            result = result.union(
                _expand_to_input_rows(valid_df, vectors, matches, checkpointer)
            )
            index_stats = index.cells, probes, recall
        output_df = result.toDF("vec_id", "n_links", "component_id")
        is_kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
        return SimilarVectors(
            materialize(output_df.withColumn("kept", is_kept)), *index_stats
        )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return F.coalesce(
        has_id_and_label & is_finite & F.exists("embedding", lambda value: value != 0),
        F.lit(False),
    )


def _fingerprint() -> list[Column]:
    return [
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in _FINGERPRINT_COLUMNS
    ]


def _fit_index(
    vectors: DataFrame,
    num_vectors: int,
    max_group_size: int,
    width: int,
    min_cosine: float,
    settings: IndexSettings,
) -> tuple[MultiIndex, int, float | None]:
    """Fit the codebooks and calibrate the number of cells to probe.

    The target recall must be met for both the queries' true neighbours and synthetic neighbours exactly
    at the threshold. The latter are the hardest to find and exist even if the sample has no duplicates.
    """
    rng = np.random.default_rng(settings.seed)
    keyed_df = vectors.select(
        "node", F.xxhash64("label", "width").alias("kind"), "embedding"
    )
    sample_hash = F.xxhash64(F.lit(settings.seed), "kind", "embedding")
    sample = bottom_k_sample(
        keyed_df, sample_hash, num_vectors, settings.sample_rows
    ).toArrow()
    points = resize_and_normalise(width, sample["embedding"])
    num_codewords = max(
        min(ceil(sqrt(max_group_size / settings.cell_rows)), len(points) // 8), 1
    )
    index = MultiIndex.fit(points, num_codewords, rng)

    anchors = points[np.arange(_SYNTHETIC_NEIGHBOURS) % len(points)]
    noise = rng.standard_normal(anchors.shape)
    orthogonal = normalise_rows(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    neighbour_cells = index.nearest_cells(
        min_cosine * anchors + sqrt(1 - min_cosine**2) * orthogonal, 1
    )
    probes_needed = np.concatenate(
        [
            index.cells_until(anchor, cell)
            for anchor, cell in zip(anchors, neighbour_cells)
        ]
    )
    recall_quantile = partial(
        np.quantile, q=settings.target_recall, method="inverted_cdf"
    )
    probes = int(recall_quantile(probes_needed))

    queries = sample.take(np.arange(min(settings.recall_queries, len(sample))))
    scan = partial(_count_true_neighbours, index, queries, min_cosine)
    histogram = (
        map_batches(keyed_df, scan, "needed long, pairs long")
        .groupBy("needed")
        .sum("pairs")
        .collect()
    )
    if not histogram:
        return index, probes, None
    probes_needed, pair_counts = np.array(histogram).T
    probes = max(probes, int(recall_quantile(probes_needed, weights=pair_counts)))
    return (
        index,
        probes,
        float(pair_counts[probes_needed <= probes].sum() / pair_counts.sum()),
    )


def _count_true_neighbours(
    index: MultiIndex, queries: pa.Table, min_cosine: float, batches: Batches
) -> Batches:
    """Count the queries' true neighbours, grouped by the number of probes needed to find them."""
    query_points = resize_and_normalise(index.width, queries["embedding"])
    group_keys, nodes = (queries[name].to_numpy()[:, None] for name in ("kind", "node"))
    for batch in batches:
        for chunk in map(
            batch.take, split_into_chunks(np.arange(len(batch)), len(query_points))
        ):
            points = resize_and_normalise(index.width, chunk["embedding"])
            is_candidate = (group_keys == chunk["kind"].to_numpy()) & (
                nodes != chunk["node"].to_numpy()
            )
            is_match = is_candidate & (query_points @ points.T >= min_cosine)
            if is_match.any():
                assigned_cells = index.nearest_cells(points, 1)[:, 0]
                matched_idx = np.flatnonzero(is_match.any(axis=1))
                probes_needed = [
                    index.cells_until(query_points[i], assigned_cells[is_match[i]])
                    for i in matched_idx
                ]
                yield pa.record_batch(
                    list(unique_counts(np.concatenate(probes_needed))),
                    ["needed", "pairs"],
                )


def _search_neighbours(
    vectors: DataFrame,
    index: MultiIndex,
    probes: int,
    min_cosine: float,
    tile_rows: int,
    checkpointer: ParquetCheckpointer,
) -> DataFrame:
    """Return ``node``, its ``links`` count and a connected ``parent`` for each matched vector in each tile."""

    def add_probe_cells(batches: Batches) -> Batches:
        for batch in batches:
            cells = index.nearest_cells(
                resize_and_normalise(index.width, batch["embedding"]), probes
            )
            yield batch.append_column("route", matrix_to_list_array(cells))

    routed = checkpointer.keep(
        map_batches(
            vectors, add_probe_cells, f"{vectors.schema.toDDL()}, route array<int>"
        )
    )
    # Emit each vector twice for its nearest cell: first as an indexed vector, then as a query.
    exploded_cells = F.posexplode(F.array_prepend("route", F.col("route")[0])).alias(
        "stop", "cell"
    )
    assignments = routed.select("*", exploded_cells).withColumn(
        "is_resident", F.col("stop") == 0
    )
    is_indexed = F.col("is_resident")
    block_counts = assignments.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if(is_indexed) / tile_rows).alias("resident_blocks"),
        F.ceil(F.count_if(~is_indexed) / tile_rows).alias("visitor_blocks"),
    )
    skewed_cells = checkpointer.keep(block_counts.filter("visitor_blocks > 1"))

    indexed_blocks, query_blocks = (
        F.greatest(name, F.lit(1)) for name in ("resident_blocks", "visitor_blocks")
    )
    vector_hash = F.xxhash64("node", "embedding")
    first_tile = F.pmod(vector_hash, indexed_blocks) * query_blocks
    tiles = F.when(
        is_indexed, F.sequence(first_tile, first_tile + query_blocks - 1)
    ).otherwise(
        F.sequence(
            F.pmod(vector_hash, query_blocks),
            indexed_blocks * query_blocks - 1,
            query_blocks,
        )
    )
    tiled = assignments.join(skewed_cells, _CELL_KEY, "left").select(
        *_CELL_KEY,
        F.explode(tiles).alias("tile"),
        "is_resident",
        "node",
        "rows",
        "route",
        "embedding",
    )
    partitioned = tiled.repartition(
        shuffle_partitions(vectors.sparkSession), *_CELL_KEY, "tile"
    )
    return partitioned.groupBy(*_CELL_KEY, "tile").applyInArrow(
        lambda tile: _verify_candidates(tile, min_cosine),
        "node long, links long, parent long",
    )


def _verify_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    is_indexed = tile["is_resident"].to_numpy()
    points = normalise_rows(as_matrix(tile["embedding"]))
    query, neighbour = np.nonzero(
        points[~is_indexed] @ points[is_indexed].T >= min_cosine
    )
    query = np.flatnonzero(~is_indexed)[query]
    neighbour = np.flatnonzero(is_indexed)[neighbour]

    # Vectors that probe each other's cells match twice. Keep the pair whose query has the smaller id.
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    probe_cells = as_matrix(tile["route"])
    is_mutual = np.zeros(len(query), bool)
    query_cells = probe_cells[query, 0]
    for cells in probe_cells.T:
        is_mutual |= cells[neighbour] == query_cells
    keep_mask = (node_idx[query] < node_idx[neighbour]) | ~is_mutual
    query = query[keep_mask]
    neighbour = neighbour[keep_mask]

    counts = tile["rows"].to_numpy()
    links = sum_by(node_idx[query], counts[neighbour], len(nodes)) + sum_by(
        node_idx[neighbour], counts[query], len(nodes)
    )
    parents = nodes[local_components(len(nodes), node_idx[query], node_idx[neighbour])]
    return pa.table(
        {"node": nodes, "links": links.astype(np.int64), "parent": parents}
    ).filter(links > 0)


def _expand_to_input_rows(
    valid_df: DataFrame,
    vectors: DataFrame,
    matches: DataFrame,
    checkpointer: ParquetCheckpointer,
) -> DataFrame:
    components = connected_components(matches.filter("parent < node"), checkpointer)
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    vector_stats = vectors.select("node", "rows", *_fingerprint()).join(
        link_counts, "node", "left"
    )
    clustered = checkpointer.keep(with_component(vector_stats, components))
    members = join_group_members(
        clustered,
        valid_df.select("vec_id", *_fingerprint()),
        _FINGERPRINT_COLUMNS,
        "rows",
    )
    return members.select(
        "vec_id", F.coalesce("links", F.lit(0)) + F.col("rows") - 1, "component"
    )
