"""Near-duplicate detection with b-bit MinHash.

1. Compute LSH band keys and a packed signature per text. Collapse identical shingle sets into one node.
2. Build candidate clusters from nodes that share a band and pass the signature filter.
3. Join the texts to each cluster once and verify matches by exact Jaccard similarity of their shingles.

Steps 2 and 3 both use ``linking``, so a group of thousands of duplicates yields one edge per member.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import (
    as_matrix,
    lengths_to_offsets,
    map_chunks,
    matrix_to_list_array,
)
from fxtally.llm.columns import keyed_rows, row_key, text_or_empty
from fxtally.llm.components import with_component
from fxtally.llm.linking import components_within_groups
from fxtally.llm.minhash import BitMinHash, shingle_sets
from fxtally.operators.lookup import join_group_members
from fxtally.workspace import ParquetCheckpointer, materialize

_SKETCH_SCHEMA = (
    "key struct<doc_id: long, content: long>, n_shingles long, high long, low long, "
    "bands array<long>, signature array<long>"
)
_SET_HASH_COLUMNS = ["high", "low"]
# A pair at the threshold is underestimated by this many standard errors with probability about 1e-6.
_MAX_STANDARD_ERRORS = 5


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    scheme: BitMinHash = BitMinHash(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the connected
    component) and ``kept`` for each input row. Texts are tokenized on ASCII whitespace, with A-Z lowercased.

    The threshold is inclusive and texts are never truncated. Null texts and texts with no words match
    nothing. Rows with the same ID are treated as one document and share a component. Rows with a null ID
    match nothing, have a null component and are kept. Empty input returns an empty result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and shingle_words must be positive"
        )
    texts = docs.select(row_key(), text_or_empty())
    candidate_filter = partial(_make_candidate_filter, scheme, percent)

    with ParquetCheckpointer(docs.sparkSession) as scratch:
        sketches = scratch.keep(
            map_chunks(
                texts, partial(_compute_sketches, scheme, shingle_words), _SKETCH_SCHEMA
            )
        )
        is_eligible = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
        eligible = sketches.filter(is_eligible)
        distinct_sets = scratch.keep(
            eligible.groupBy(*_SET_HASH_COLUMNS).agg(
                F.min("key").alias("first"), F.count("*").alias("rows")
            )
        )
        is_representative = F.col("key") == F.col("first")
        nodes = eligible.join(
            distinct_sets.select("first"), is_representative
        ).withColumn("node", F.col("key.doc_id"))
        clusters = components_within_groups(
            scratch.keep(_band_buckets(nodes, scratch)), candidate_filter, scratch
        )

        candidates = _cluster_members(clusters).join(
            nodes.select("node", "key", "n_shingles", "signature"), "node"
        )
        with_text = (
            candidates.join(texts, "key")
            .withColumn("bytes", F.octet_length("text"))
            .drop("key")
        )
        jaccard_verifier = partial(
            _make_jaccard_verifier, candidate_filter, percent, shingle_words
        )
        components = components_within_groups(
            scratch.keep(with_text), jaccard_verifier, scratch
        )

        labelled_sets = with_component(
            distinct_sets.select(
                *_SET_HASH_COLUMNS, "rows", F.col("first.doc_id").alias("node")
            ),
            components,
        )
        labelled_docs = join_group_members(
            scratch.keep(labelled_sets),
            eligible.select("key", "n_shingles", *_SET_HASH_COLUMNS),
            _SET_HASH_COLUMNS,
            "rows",
        )
        ineligible = sketches.filter(~is_eligible).select(
            "key", "n_shingles", "key.doc_id"
        )
        rows = labelled_docs.select(
            "key", "n_shingles", F.col("component").alias("component_id")
        ).union(ineligible)
        is_kept = F.col("key.doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return materialize(
            rows.select("key", "key.doc_id", "n_shingles", "component_id", is_kept)
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one full row of ``docs`` per ``find_near_duplicates`` component, and one per key for null IDs."""
    retained = find_near_duplicates(docs, **options).filter("kept")
    representatives = retained.groupBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("key"))
    ).agg(F.min("key").alias("key"))
    rows = keyed_rows(docs, row_key()).join(
        representatives.select("key"), "key", "left_semi"
    )
    return rows.dropDuplicates(["key"]).select("row.*")


def _compute_sketches(
    scheme: BitMinHash, shingle_words: int, docs: pa.RecordBatch
) -> dict:
    shingles = shingle_sets(docs["text"], shingle_words)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingles)), "<i8"
    ).reshape(-1, 2)
    minhashes = scheme.minima(shingles)
    return {
        "key": docs["key"],
        "n_shingles": list(map(len, shingles)),
        "high": digests[:, 0].copy(),
        "low": digests[:, 1].copy(),
        "bands": matrix_to_list_array(scheme.band_keys(minhashes)),
        "signature": matrix_to_list_array(scheme.pack(minhashes).view(np.int64)),
    }


def _band_buckets(nodes: DataFrame, scratch: ParquetCheckpointer) -> DataFrame:
    """Return the nodes and signatures in each shared LSH bucket. Only keys are shuffled for the count."""
    band_entries = nodes.select("node", F.explode("bands").alias("group"))
    membership_aggs = (
        F.count("*").alias("size"),
        F.min("node").alias("least"),
        F.bit_xor(F.xxhash64("node")).alias("all"),
    )
    shared_buckets = (
        band_entries.groupBy("group").agg(*membership_aggs).filter("size > 1")
    )
    # Near-duplicates collide in dozens of bands, so deduplicate buckets that contain the same nodes.
    distinct_buckets = scratch.keep(
        shared_buckets.groupBy("size", "least", "all")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    signatures = nodes.select(
        "node", "n_shingles", "signature", (8 * F.size("signature")).alias("bytes")
    )
    return band_entries.join(distinct_buckets, "group").join(signatures, "node")


def _cluster_members(clusters: DataFrame) -> DataFrame:
    roots = clusters.select(F.col("component").alias("node"), "component").distinct()
    return clusters.union(roots).toDF("node", "group")


def _make_candidate_filter(
    scheme: BitMinHash, percent: int, members: pa.RecordBatch
) -> Callable:
    """Build a filter that prunes pairs whose set size ratio or estimated similarity is too low to match."""
    sizes = members["n_shingles"].to_numpy()
    signatures = as_matrix(members["signature"]).view(np.uint64)
    min_estimate = percent / 100 - _MAX_STANDARD_ERRORS * scheme.standard_error(
        percent / 100
    )

    def filter_candidates(query_idx: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            scheme.estimate(signatures[query_idx], signatures[candidates])
            >= min_estimate
        ]
        smaller = np.minimum(sizes[query_idx], sizes[candidates])
        larger = np.maximum(sizes[query_idx], sizes[candidates])
        return candidates[100 * smaller >= percent * larger]

    return filter_candidates


def _make_jaccard_verifier(
    plausible: Callable, percent: int, shingle_words: int, members: pa.RecordBatch
) -> Callable:
    filter_candidates = plausible(members)
    sizes = members["n_shingles"].to_numpy()
    shingles = shingle_sets(members["text"], shingle_words)

    def verify_candidates(query_idx: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_candidates(query_idx, candidates)
        if not len(candidates):
            return candidates
        candidate_shingles = np.concatenate([shingles[i] for i in candidates])
        is_shared = (
            shingles[query_idx].take(
                np.searchsorted(shingles[query_idx], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= percent * (sizes[query_idx] + sizes[candidates] - intersection_sizes)
        ]

    return verify_candidates
